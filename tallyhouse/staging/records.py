"""Factories for staging models with one row per current record or per nested array element."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    DerivedField,
    Fields,
    describe,
    items,
    explode_items,
    parse_payload,
    alias_field,
    get_scalar_paths,
)
from tallyhouse.models import Model
from tallyhouse.operators.versions import (
    ORDER_BY_LOADED,
    ORDER_BY_MODIFIED,
    get_latest_version,
)

# Sources and entities whose modified timestamp is missing or isn't updated when the record changes.
# Their latest version is determined by load time instead.
UNTIMED_SOURCES = ("timecards", "vendor")
UNTIMED_ENTITIES = ("budgets", "v2_project_billing")

LOADED_AT_FIELD = alias_field(
    "loaded_at", "_loaded_at", "When the version shown here was landed."
)


def record_id(name: str, description: str) -> DerivedField:
    return alias_field(name, "_source_id", description)


def filter_by_entity(raw_df: DataFrame, entity: str) -> DataFrame:
    return raw_df.filter(F.col("entity") == entity)


def get_version_order(source: str, entity: str) -> Sequence[str]:
    return (
        ORDER_BY_LOADED
        if source in UNTIMED_SOURCES or entity in UNTIMED_ENTITIES
        else ORDER_BY_MODIFIED
    )


def get_current_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest row per `source_name`, entity and record id, with a `versions` count.

    Distinct versions are counted by payload hash, so the full payloads are shuffled only once.
    """
    partition_cols = ["source_name", "entity"]
    source, entity = map(F.col, partition_cols)
    is_untimed = source.isin(*UNTIMED_SOURCES) | entity.isin(*UNTIMED_ENTITIES)
    order_by = [
        F.when(~is_untimed, F.col("_modified_at")),
        *ORDER_BY_LOADED,
        "_modified_at",
    ]
    key_cols = [*partition_cols, "_source_id"]
    payload_hash = F.unhex(F.sha2("payload", 256))
    counts_df = raw_df.groupBy(*key_cols).agg(
        F.count_distinct(payload_hash).alias("versions")
    )
    current_df = get_latest_version(raw_df, order_by, partition_cols).join(
        counts_df, key_cols
    )
    return current_df.select(
        *key_cols, "payload", "_modified_at", "_loaded_at", "versions"
    )


@cache
def current_model(source: str, entity: str) -> Model:
    """Return the model of an entity's latest unparsed rows, shared by its downstream models."""

    def build(raw_df: DataFrame) -> DataFrame:
        return get_latest_version(
            filter_by_entity(raw_df, entity), get_version_order(source, entity)
        )

    description = "The landed row of each record's current version."
    name = f"current_{source}_{entity}"
    return Model(name, description, build, (f"raw_{source}",), entity=entity)


def record_model(source: str, entity: str, description: str, fields: Fields) -> Model:
    """Create the `<source>_<entity>` model, which parses current records into typed columns."""
    fields = (*fields, LOADED_AT_FIELD)

    def build(current_df: DataFrame) -> DataFrame:
        return parse_payload(current_df, fields)

    upstream = current_model(source, entity)
    columns = describe(fields)
    name = f"{source}_{entity}"
    paths = get_scalar_paths(fields)
    return Model(
        name,
        description,
        build,
        upstream.inputs,
        columns,
        first_step=upstream,
        paths=paths,
    )


def child_model(
    name: str,
    description: str,
    *,
    source: str,
    entity: str,
    parent: Fields,
    list_path: str,
    child: Fields,
    then: Callable[[DataFrame], DataFrame] | None = None,
    added: Fields = (),
    dated_by: str | None = None,
) -> Model:
    """Create a model that explodes an array in each current record into one row per element.

    `then` is an optional transform that may filter the rows or add the fields declared in `added`.
    """
    parent = (*parent, items("_children", list_path))
    child = (*child, LOADED_AT_FIELD)

    def build(current_df: DataFrame) -> DataFrame:
        exploded_df = explode_items(
            parse_payload(current_df, parent), "_children", child
        )
        return then(exploded_df) if then else exploded_df

    upstream = current_model(source, entity)
    columns = describe(parent, child, added)
    paths = get_scalar_paths(parent) | get_scalar_paths(child, f"$.{list_path}[]")
    options = {"dated_by": dated_by, "first_step": upstream, "paths": paths}
    return Model(name, description, build, upstream.inputs, columns, **options)
