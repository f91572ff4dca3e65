"""Building blocks of the cross-check SQL, in DuckDB's dialect.

Each package's `sql` module states what its models compute as plain SQL over the raw tables, with
no thought for scale and nothing in common with them but their word lists. The tests hold the two
against each other.
"""

from collections.abc import Callable, Iterable

from tallyhouse.functions.keys import DIRECTIONS, STREET_STOP_WORDS

MONEY = "DECIMAL(18,2)"
RATE = "DECIMAL(18,6)"
TODAY = "DATE '2026-10-14'"


def to_in_list(values: Iterable[str]) -> str:
    return (
        "(" + ", ".join("'" + value.replace("'", "''") + "'" for value in values) + ")"
    )


def _json_path(path: str) -> str:
    return "'$" + "".join(f'."{key}"' for key in path.split(".")) + "'"


def text(paths: str, of: str = "p") -> str:
    """The first scalar among comma-separated paths."""
    scalars = (
        f"if(json_type({of}, {_json_path(path)}) IN ('OBJECT', 'ARRAY'), NULL, {of} ->> {_json_path(path)})"
        for path in paths.split(", ")
    )
    return f"coalesce({', '.join(scalars)})"


def as_number(value: str) -> str:
    return rf"TRY_CAST(regexp_extract({value}, '^-?\d+(\.\d+)?$') AS DECIMAL(25,9))"


def as_date(value: str) -> str:
    return rf"TRY_CAST(regexp_extract({value}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def number(paths: str, of: str = "p") -> str:
    return as_number(text(paths, of))


def money(paths: str, of: str = "p") -> str:
    return f"{number(paths, of)}::{MONEY}"


def day(paths: str, of: str = "p") -> str:
    return as_date(text(paths, of))


def to_utc(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))"


def time(paths: str, of: str = "p") -> str:
    written = rf"regexp_extract({text(paths, of)}, '^[\d-]{{10}}T[\d:.]{{8,}}(Z|[+-]\d\d:?\d\d)?$')"
    return to_utc(
        rf"TRY_CAST(regexp_replace({written}, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)"
    )


def equals(paths: str, value: str, of: str = "p") -> str:
    return f"coalesce({text(paths, of)} = '{value}', false)"


def boolean(paths: str, of: str = "p") -> str:
    return f"CASE {text(paths, of)} WHEN 'true' THEN true WHEN 'false' THEN false END"


def columns(read: Callable[[str, str], str], of: str = "p", /, **paths: str) -> str:
    """Select-list items that read each path in the same way."""
    return ", ".join(f"{read(path, of)} AS {name}" for name, path in paths.items())


def unnest_elements(path: str, of: str = "p") -> str:
    """Select-list items that unnest a JSON list into `e`, with its place `n` from 0."""
    found = f"json_extract({of}, '$.{path}[*]')"
    return f"unnest({found}) AS e, unnest(range(len({found}))) AS n"


def landed(source: str, entity: str) -> str:
    """An entity's landed rows, with their `id`, and their payload as JSON in `p`."""
    return f"""(SELECT *, _source_id AS id, TRY_CAST(payload AS JSON) AS p
        FROM raw_{source} WHERE entity = '{entity}')"""


def latest_records(source: str, entity: str) -> str:
    is_timed = source != "vendor" and entity not in ("budgets", "v2_project_billing")
    modified = "_modified_at DESC NULLS LAST," if is_timed else ""
    return f"""(FROM {landed(source, entity)} WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {modified} _loaded_at DESC, payload DESC) = 1)"""


def trim(value: str) -> str:
    return rf"regexp_replace({value}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def normalize_text(value: str) -> str:
    return f"nullif(lower({trim(value)}), '')"


def sum_or_zero(value: str, where: str = "true", as_type: str = MONEY) -> str:
    return f"coalesce(sum({value}) FILTER ({where}), 0)::{as_type}"


def count(where: str) -> str:
    return f"count(*) FILTER ({where})"


def safe_divide(part: str, whole: str) -> str:
    return f"({part})::DOUBLE / nullif({whole}, 0)::DOUBLE"


def rounded_ratio(part: str, whole: str, places: int) -> str:
    """In whole numbers, since DuckDB divides decimals as doubles and so misjudges halves."""
    top, bottom = (
        f"(({side})::DECIMAL(30,6) * 1000000)::HUGEINT" for side in (part, whole)
    )
    units = f"(2 * {10**places} * abs({top}) + abs({bottom})) // nullif(2 * abs({bottom}), 0)"
    return f"(sign({top}) * sign({bottom}) * ({units}) / {10**places})"


def percent(part: str, whole: str, places: int = 1) -> str:
    return rounded_ratio(f"100 * ({part})", whole, places)


def month(value: str) -> str:
    return f"date_trunc('month', {value})::DATE"


def saturday(value: str) -> str:
    return f"({value} + (6 - dayofweek({value}))::INT)"


def week_ending_series(first: str) -> str:
    return f"""(SELECT unnest(generate_series({first}, {saturday(TODAY)}, INTERVAL 7 DAY))::DATE
        AS week_ending)"""


def address_key(street: str, zip_code: str) -> str:
    name = rf"lower(regexp_extract({street}, '(?s)^\s*\d+\s+(.*)', 1))"
    for word, short in DIRECTIONS.items():
        name = rf"regexp_replace({name}, '\b{word}\b', '{short}', 'g')"
    fillers = "|".join(STREET_STOP_WORDS)
    name = rf"regexp_replace({name}, '\b({fillers})\b|[^a-z0-9]', '', 'g')"
    pieces = (
        rf"regexp_extract({street}, '^\s*(\d+)', 1)",
        name,
        rf"regexp_extract({zip_code}, '\d{{5}}')",
    )
    return " || '|' || ".join(f"coalesce({piece}, '')" for piece in pieces)


def is_complete_address(key: str) -> str:
    return f"NOT list_contains(string_split({key}, '|'), '')"
