"""Performance tuning operators that change the execution plan without affecting the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but stop Catalyst from inlining expensive expressions into filters."""
    struct_array = F.array(
        F.struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    passthrough_cols = (name for name in rows.columns if name not in columns)
    return (
        rows.select(*passthrough_cols, F.explode(struct_array).alias("_once"))
        .select("*", "_once.*")
        .drop("_once")
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE doesn't coalesce small but compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def cluster_by_date(rows: DataFrame, date_col: str) -> DataFrame:
    """Cluster rows for writing, so filters on `date_col` can skip data using Parquet statistics.

    AQE splits large months across files and coalesces small ones. Directory partitioning by period
    would prune equally well, but would split a small table into hundreds of tiny files.
    """
    rebalanced_df = rows.withColumn("_month", month_of(date_col)).hint(
        "rebalance", "_month"
    )
    return rebalanced_df.drop("_month").sortWithinPartitions(date_col)
