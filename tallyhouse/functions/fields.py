"""Extract typed columns from JSON payloads using declarative field lists.

A field is the scalar at a dotted path. Missing values, objects, arrays and type mismatches are
read as null and never fail a job. Most values are parsed as strings, which is cheapest. Numbers
and arrays are parsed as Spark's VARIANT type, because the string-based JSON functions round
decimals to doubles and can't distinguish the string '{...}' from an object.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import EXACT_DECIMAL, MONEY, RATE
from tallyhouse.functions.text import ColumnOrName, to_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_payload"

# SQL templates that parse each type from a VARIANT <value> and its <text>. Spark's casts alone
# are too lenient: they accept 'yes' as true and '2026' as a date.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?"
_IS_NUMBER = r"<text> RLIKE r'^[+-]?(\d+(\.\d*)?|\.\d+)\z' OR schema_of_variant(<value>) = 'DOUBLE'"
_IS_TIMESTAMP = rf"<text> RLIKE r'^{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z'"
_IS_FULL_TIMESTAMP = (
    rf"<text> RLIKE r'^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)\z'"
)
_WITH_SECONDS = r"regexp_replace(<text>, '^(.{16})(?!:)', '$1:00')"
_WITH_ZONE = rf"regexp_replace({_WITH_SECONDS}, r'^.{{19}}[.\d]*\z', '$0Z')"
_NORMALIZED_TIMESTAMP = f"CASE WHEN {_IS_FULL_TIMESTAMP} THEN <text> WHEN {_IS_TIMESTAMP} THEN {_WITH_ZONE} END"
_LOOKS_NESTED = "substr(<text>, 1, 1) IN ('{', '[')"
# Use a conditional branch rather than AND, or Spark would eagerly evaluate <value> for every row.
_NULL_IF_NESTED = "if(schema_of_variant(<value>) <> 'STRING', NULL, <text>)"
READER_TEMPLATES = {
    "text": f"if({_LOOKS_NESTED}, {_NULL_IF_NESTED}, <text>)",
    "number": f"if({_IS_NUMBER}, try_cast(<text> AS {EXACT_DECIMAL}), NULL)",
    "money": f"if({_IS_NUMBER}, try_cast(<text> AS {MONEY}), NULL)",
    "rate": f"if({_IS_NUMBER}, try_cast(<text> AS {RATE}), NULL)",
    "double": f"if({_IS_NUMBER}, try_cast(<text> AS double), NULL)",
    "integer": r"try_cast(regexp_extract(<text>, r'^([+-]?\d+)(\.0*)?\z', 1) AS int)",
    "boolean": "CASE <text> WHEN 'true' THEN true WHEN 'false' THEN false END",
    "flag": "<text> <=> 'true'",
    "date": rf"try_cast(regexp_extract(<text>, r'^{_DATE_PATTERN}\z', 0) AS date)",
    "time": f"try_cast({_NORMALIZED_TIMESTAMP} AS timestamp)",
    "items": "try_variant_get(<value>, '$', 'array<variant>')",
    "json": "if(is_variant_null(<value>), NULL, to_json(<value>))",
}
_TEXT_PARSED_KINDS = ("text", "integer", "boolean", "flag", "date", "time")

type Keys = tuple[str, ...]
type Layout = str | dict[str, Layout]


class _PathExpressions(NamedTuple):
    """SQL expressions for the value at a path, as a string and as a VARIANT."""

    text: str
    value: str


@dataclass(frozen=True)
class Field:
    """A column extracted from JSON.

    `paths` may list fallbacks, as in 'stage.name | stage'. The first path that holds a scalar is
    selected before casting, so an object is skipped but an invalid string yields null. `then`
    transforms the typed value. Fields with a leading underscore are only inputs to derived columns.
    """

    kind: str
    name: str
    paths: str
    description: str = ""
    then: Callable[[Column], Column] | None = None

    @property
    def alternatives(self) -> list[Keys]:
        return [tuple(path.split(".")) for path in self.paths.split(" | ")]


@dataclass(frozen=True)
class DerivedField:
    """A column computed from the columns declared before it."""

    name: str
    compute: Callable[[], Column]
    description: str = ""


type Fields = Sequence[Field | DerivedField]

text = partial(Field, "text")
number = partial(Field, "number")
amount = partial(Field, "money")
rate = partial(Field, "rate")
double = partial(Field, "double")
integer = partial(Field, "integer")
boolean = partial(Field, "boolean")
flag = partial(Field, "flag")
day = partial(Field, "date")
time = partial(Field, "time")
items = partial(Field, "items")
json_text = partial(Field, "json")


def alias_field(name: str, source_col: str, description: str = "") -> DerivedField:
    return DerivedField(name, partial(F.col, source_col), description)


def describe(*field_lists: Fields) -> dict[str, str]:
    """Map column names to descriptions in declaration order, excluding helper fields."""
    fields = (field for fields in field_lists for field in fields)
    return {
        field.name: field.description
        for field in fields
        if not field.name.startswith("_")
    }


def get_scalar_paths(fields: Fields, root_path: str = "$") -> dict[str, list[str]]:
    """Map each scalar field's name to its candidate JSON paths."""
    scalar_fields = (
        field
        for field in _get_source_fields(fields)
        if field.kind not in ("items", "json")
    )
    return {
        field.name: [".".join([root_path, *keys]) for keys in field.alternatives]
        for field in scalar_fields
    }


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Stop Spark treating JSON with duplicate keys as malformed. Only this config controls that."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(
    df: DataFrame, fields: Fields, payload_col: str = "payload"
) -> DataFrame:
    """Add `fields` parsed from a JSON string column. Undeclared keys are ignored."""
    allow_duplicate_json_keys(df.sparkSession)
    typed_paths = [
        (path, field.kind)
        for field in _get_source_fields(fields)
        for path in field.alternatives
    ]
    layout = _build_layout(typed_paths)
    # The parser stops after one value, so append a marker to detect trailing garbage. The marker
    # is the second array element only if nothing else follows the payload.
    wrapped = F.concat(
        F.lit('{"value":['), payload_col, F.lit(f',{{"{_END_MARKER}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"value array<{_layout_to_ddl(layout | {_END_MARKER: 'string'})}>",
        STRICT_JSON_OPTIONS,
    )

    def resolve_path(path: Keys) -> _PathExpressions:
        node, depth = layout, 0
        while isinstance(node, dict):
            node, depth = node[path[depth]], depth + 1
        column_ref = ".".join(f"`{key}`" for key in ("_parsed", *path[:depth]))
        if node == "variant":
            return _resolve_variant_path(column_ref, path[depth:])
        # The payload is only re-parsed for strings that start like an object or an array.
        return _PathExpressions(
            column_ref,
            _resolve_variant_path(f"try_parse_json({payload_col})", path).value,
        )

    # Use a generator (explode) to parse each row only once. Catalyst would otherwise inline
    # from_json into every filter and join condition that references one of the fields.
    df = df.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    is_well_formed = f"get(_parsed.value, 1).{_END_MARKER} IS NOT NULL"
    df = df.withColumn(
        "_parsed", F.expr(f"if({is_well_formed}, _parsed.value[0], NULL)")
    )
    return _add_fields(df, fields, resolve_path, "_parsed")


def explode_items(df: DataFrame, array_col: str, fields: Fields) -> DataFrame:
    """Explode an `items` field into one row per `_item`, with a zero-based `_index` and `fields`."""
    element = F.posexplode(array_col).alias("_index", "_item")
    exploded_df = df.drop("_index", "_item").select("*", element).drop(array_col)
    return parse_variant(exploded_df, "_item", fields)


def parse_variant(df: DataFrame, variant: str, fields: Fields) -> DataFrame:
    """Add `fields` extracted from a VARIANT column."""
    return _add_fields(df, fields, partial(_resolve_variant_path, variant))


def field_sql(kind: str, variant: str, path: str) -> str:
    """Build SQL that extracts one field from a VARIANT column or lambda variable."""
    return _build_reader_sql(
        kind, _resolve_variant_path(variant, tuple(path.split(".")))
    )


def extract_field(kind: str, variant: str, path: str) -> Column:
    """Extract one typed field from a VARIANT column."""
    return F.expr(field_sql(kind, variant, path))


def build_json_object(**members: ColumnOrName) -> Column:
    """Build a JSON object from values that are already JSON-encoded."""
    pairs = (
        F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null")))
        for name, value in members.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def prepend_json_member(trimmed_json: Column, name: str, value: ColumnOrName) -> Column:
    """Prepend a member to a JSON object. Return null if the JSON-encoded `value` is SQL NULL."""
    separator = F.when(trimmed_json.rlike(r"^\{\s*\}"), "").otherwise(",")
    return F.concat(
        F.lit(f'{{"{name}":'), value, separator, F.substr(trimmed_json, F.lit(2))
    )


def to_json_value(value: ColumnOrName) -> Column:
    """Serialize a string or number as JSON."""
    return F.to_json(to_column(value).cast("variant"))


def to_payload(*columns: ColumnOrName, **named_columns: ColumnOrName) -> Column:
    """Serialize typed columns as a JSON object that round-trips through `parse_payload`."""
    members = (to_column(value).alias(name) for name, value in named_columns.items())
    return F.to_json(
        F.struct(*columns, *members), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def _get_source_fields(fields: Fields) -> list[Field]:
    return [field for field in fields if isinstance(field, Field)]


def _build_layout(typed_paths: list[tuple[Keys, str]]) -> Layout:
    """Build the parsing schema for a value from the (path, kind) pairs extracted from it."""
    if all(path for path, _ in typed_paths):
        keys = dict.fromkeys(path[0] for path, _ in typed_paths)
        return {
            key: _build_layout(
                [(path[1:], kind) for path, kind in typed_paths if path[0] == key]
            )
            for key in keys
        }
    parse_as_string = all(
        not path and kind in _TEXT_PARSED_KINDS for path, kind in typed_paths
    )
    return "string" if parse_as_string else "variant"


def _layout_to_ddl(layout: Layout) -> str:
    if isinstance(layout, str):
        return layout
    return f"struct<{', '.join(f'`{key}` {_layout_to_ddl(child)}' for key, child in layout.items())}>"


def _resolve_variant_path(variant: str, keys: Keys) -> _PathExpressions:
    path = "".join(f'["{key}"]' for key in keys)
    value = f"try_variant_get({variant}, '${path}')" if keys else variant
    return _PathExpressions(f"try_variant_get({variant}, '${path}', 'string')", value)


def _build_reader_sql(kind: str, exprs: _PathExpressions) -> str:
    return (
        READER_TEMPLATES[kind]
        .replace("<text>", exprs.text)
        .replace("<value>", exprs.value)
    )


def _add_fields(
    df: DataFrame,
    fields: Fields,
    resolve_path: Callable[[Keys], _PathExpressions],
    *drop_cols: str,
) -> DataFrame:
    source_fields = _get_source_fields(fields)
    # Project each string once: templates reference it repeatedly and VARIANT extraction is costly.
    paths = dict.fromkeys(
        path for field in source_fields for path in field.alternatives
    )
    text_cols = {path: f"_text{index}" for index, path in enumerate(paths)}
    df = df.selectExpr(
        "*", *(f"{resolve_path(path).text} AS {text_cols[path]}" for path in paths)
    )

    def build_select_expr(field: Field) -> str:
        *preferred, fallback = (
            _PathExpressions(text_cols[path], resolve_path(path).value)
            for path in field.alternatives
        )
        sql = _build_reader_sql(field.kind, fallback)
        for exprs in reversed(preferred):
            sql = f"if({_build_reader_sql('text', exprs)} IS NOT NULL, {_build_reader_sql(field.kind, exprs)}, {sql})"
        return f"{sql} AS `{field.name}`"

    temp_cols = ", ".join([*drop_cols, *text_cols.values()])
    df = df.selectExpr(
        f"* EXCEPT ({temp_cols})", *map(build_select_expr, source_fields)
    )
    if transformed_cols := {
        field.name: field.then(F.col(field.name))
        for field in source_fields
        if field.then
    }:
        df = df.withColumns(transformed_cols)
    derived_cols = [
        field.compute().alias(field.name)
        for field in fields
        if isinstance(field, DerivedField)
    ]
    return df.select("*", *derived_cols) if derived_cols else df
