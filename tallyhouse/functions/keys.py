"""Normalized join keys for matching addresses, names, emails and phone numbers across systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    ColumnOrName,
    to_column,
    folded,
    non_empty,
    or_empty,
)

# Compass directions and their abbreviations.
DIRECTIONS = {
    "north": "n",
    "south": "s",
    "east": "e",
    "west": "w",
    "northeast": "ne",
    "northwest": "nw",
    "southeast": "se",
    "southwest": "sw",
}
# Street suffixes and unit designators, which are inconsistently abbreviated or omitted.
STREET_STOP_WORDS = (
    "st street rd road dr drive ln lane ct court cir circle pl place ave avenue blvd boulevard "
    "way ter terrace trl trail pkwy parkway hwy highway apt unit ste suite"
).split()

ZIP_PATTERN = r"(?<!\w)(\d{5})(?!\w)"
_COMPLETE_ADDRESS_PATTERN = r"^\d+\|[a-z0-9]+\|\d{5}$"
_PHONE_EXTENSION_PATTERN = r"(?i)(?:x|ext\.?|extension|#)\s*\d+\s*\z"


def address_key(street: ColumnOrName, zip_code: ColumnOrName) -> Column:
    """Build a `house|street|zip` key, leaving missing parts empty. Unit numbers are preserved."""
    street_name = F.lower(F.regexp_extract(street, r"(?s)^\s*\d+\s+(.*)", 1))
    replacements = DIRECTIONS | dict.fromkeys(STREET_STOP_WORDS, "")
    replacement_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{word}:{replacement}" for word, replacement in replacements.items()
            )
        )
    )
    words = F.transform(
        F.split(street_name, r"\W+"),
        lambda word: F.coalesce(F.try_element_at(replacement_map, word), word),
    )
    parts = (
        F.regexp_extract(street, r"^\s*(\d+)", 1),
        _to_alphanumeric(F.array_join(words, "")),
        F.regexp_extract(zip_code, r"\d{5}", 0),
    )
    return F.concat_ws("|", *map(or_empty, parts))


def is_complete_address(key: ColumnOrName) -> Column:
    """Check that a key has all three parts. Joining on partial keys would cause false matches."""
    return to_column(key).rlike(_COMPLETE_ADDRESS_PATTERN)


def complete_address_or_null(key: ColumnOrName) -> Column:
    return F.when(is_complete_address(key), to_column(key))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name by lowercasing it and removing punctuation and parenthesized text."""
    return _normalize_separators(_strip_parentheticals(name))


def inverted_name_key(name: ColumnOrName) -> Column:
    """Like `name_key`, but also reorder 'Last, First' to 'First Last'."""
    return _normalize_separators(
        F.regexp_replace(_strip_parentheticals(name), r"(?s)^([^,]*),(.*)", "$2 $1")
    )


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name into lowercase tokens of three or more letters, preserving order."""
    normalized = F.lower(F.regexp_replace(or_empty(name), "[^A-Za-z ]", ""))
    return F.regexp_extract_all(normalized, F.lit("[a-z]{3,}"), 0)


def names_overlap(name: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether any token of `name` is a substring of `other`; null if `other` is null."""
    has_match = F.exists(
        tokenize_name(name), lambda token: F.contains(F.lower(other), token)
    )
    return F.when(to_column(other).isNotNull(), has_match)


def email_key(email: ColumnOrName) -> Column:
    return folded(email)


def phone_key(phone: ColumnOrName) -> Column:
    """Return the last ten digits of a phone number, or null if it has fewer than ten."""
    return F.regexp_substr(F.regexp_replace(phone, r"\D", ""), F.lit(r"\d{10}$"))


def hash_phone(phone: ColumnOrName, salt: str) -> Column:
    """Return the salted SHA-256 of a valid North American phone number, or null if invalid.

    This is pseudonymization, not anonymization: anyone with the salt can brute-force the numbers.
    """
    digits = F.regexp_replace(
        F.regexp_replace(phone, _PHONE_EXTENSION_PATTERN, ""), r"\D", ""
    )
    national_number = non_empty(
        F.regexp_extract(digits, r"^1?([2-9]\d\d[2-9]\d{6})$", 1)
    )
    return F.sha2(F.concat(F.lit(f"{salt}:"), national_number), 256)


def repair_street(street: ColumnOrName) -> Column:
    """Normalize an invoice's street line so that it starts with the house number.

    Drops text that wrapped from the name line above, and turns 'Sample Road 12' into
    '12 Sample Road'.
    """
    street = to_column(street)
    from_last_number = F.regexp_extract(street, r"(?s)^.*(?<!\w)(\d+\s+[A-Za-z].*)", 1)
    reordered = F.regexp_replace(street, r"(?s)^(.*?)[ ,]+(\d+)\z", "$2 $1")
    return F.when(street.rlike(r"^\d+\s"), street).otherwise(
        F.coalesce(non_empty(from_last_number), reordered)
    )


def account_key(
    subscriber: ColumnOrName,
    street: ColumnOrName,
    city_line: ColumnOrName,
    label: ColumnOrName,
) -> Column:
    """Build a deterministic key for an account that has no vendor-assigned number."""
    parts = F.array(
        F.substring(_to_alphanumeric(subscriber), 1, 16),
        F.substring(_to_alphanumeric(street), 1, 16),
        F.regexp_extract(city_line, ZIP_PATTERN, 1),
        F.substring(_to_alphanumeric(label), 1, 8),
    )
    return F.coalesce(
        non_empty(F.array_join(F.array_remove(parts, ""), "-")), F.lit("unkeyed")
    )


def _to_alphanumeric(text: ColumnOrName) -> Column:
    return F.regexp_replace(F.lower(text), "[^a-z0-9]", "")


def _strip_parentheticals(name: ColumnOrName) -> Column:
    return F.regexp_replace(F.lower(name), r"\([^)]*\)", " ")


def _normalize_separators(text: Column) -> Column:
    return non_empty(F.trim(F.regexp_replace(text, "[^a-z0-9]+", " ")))
