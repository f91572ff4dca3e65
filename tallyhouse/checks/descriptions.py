"""Check that every published table and column has a description."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import non_blank
from tallyhouse.sources.descriptions import column_descriptions
from tallyhouse.sources.tables import Table

_CATALOG_SCHEMA = pa.schema(
    dict.fromkeys(("table_name", "column_path", "description"), pa.string())
)


def read_description_catalog(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """Return stored table and column descriptions. Table-level rows have a null `column_path`."""
    entries = [
        dict(zip(_CATALOG_SCHEMA.names, (table.name, path, description)))
        for table in tables
        for path, description in [
            (None, table.description),
            *column_descriptions(table.schema),
        ]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries, _CATALOG_SCHEMA))


def find_missing_descriptions(catalog_df: DataFrame) -> DataFrame:
    """Return one row per undocumented table or column, skipping private (`_`-prefixed) tables."""
    is_undocumented = non_blank("description").isNull() & ~F.col(
        "table_name"
    ).startswith("_")
    return catalog_df.filter(is_undocumented).select(
        F.when(F.isnull("column_path"), "table").otherwise("column").alias("kind"),
        F.concat_ws(".", "table_name", "column_path").alias("object_name"),
    )
