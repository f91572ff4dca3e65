"""String and boolean column helpers that handle blank, empty and null values consistently."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str

ASCII_WHITE_SPACE = " \t\n\r\f\v"


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a per-element lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def is_true(condition: ColumnOrName) -> Column:
    """Return a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def strip(text: ColumnOrName) -> Column:
    """Trim tabs and line breaks as well as spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def non_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def non_blank(text: ColumnOrName) -> Column:
    """Return the trimmed string, or null if it is blank."""
    return non_empty(strip(text))


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase for comparison. Blank strings become null so that they never match."""
    return non_empty(F.lower(strip(text)))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, returning null instead of an empty string."""
    return non_empty(F.regexp_extract(text, pattern, group))


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first `separator`, or an empty string if there is none."""
    prefix = F.substring_index(text, separator, 1)
    return F.substr(text, F.length(prefix) + len(separator) + 1)


def map_literal_values(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a small static mapping, returning null if the key is missing."""
    literals = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*literals), text)


def is_upper_case(text: ColumnOrName) -> Column:
    """Check that a string contains letters and that all of them are uppercase."""
    text = to_column(text)
    return (F.upper(text) == text) & (F.lower(text) != text)


def concat_distinct(text: ColumnOrName) -> Column:
    """Aggregate distinct values into a sorted, comma-separated string; null if there are none."""
    distinct_values = F.sort_array(F.collect_set(text))
    return F.when(F.size(distinct_values) > 0, F.array_join(distinct_values, ", "))
