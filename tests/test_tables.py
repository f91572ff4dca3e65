from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tallyhouse.checks.descriptions import (
    find_missing_descriptions,
    read_description_catalog,
)
from tallyhouse.session import (
    CHECKPOINT_SETTING,
    IterationCheckpointer,
    run_concurrently,
    materialize,
    short_lived_scratch,
)
from tallyhouse.sources.tables import Batch, MergeOnReadTable, PartitionOverwriteTable
from tests.helpers import make_df, rows


def test_failed_overwrite_preserves_published_version(spark, warehouse):
    table = warehouse.table("marts", "t")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(8).select(
                F.expr("if(id < 7, id, raise_error('stopped midway')) AS id")
            )
        )
    assert table.read().count() == 2
    table.replace(spark.range(3))
    assert (table.read().count(), len(table.expired())) == (3, 1)


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    orphaned_task_dir = (
        "_temporary/0/task_202610140915000000000000000000000_0001_m_000000"
    )
    spark.range(5).write.parquet(f"{warehouse.path('t')}/{orphaned_task_dir}")
    warehouse.append("t", spark.range(5))
    assert warehouse.own("t", "id bigint").count() == 5


def test_descriptions_are_stored_with_table_and_missing_ones_are_reported(
    spark, warehouse
):
    nested_df = make_df(
        [], "id int, deals array<struct<amount int, owner struct<name string>>>"
    )
    descriptions = {"id": "The id.", "deals": " ", "deals.owner.name": "Who sold it."}
    published_df = warehouse.table("marts", "t").replace(nested_df, "", descriptions)
    warehouse.table("marts", "_private").replace(nested_df)

    footer_schema = spark.read.parquet(*published_df.inputFiles()).schema
    assert footer_schema["id"].metadata == {"comment": "The id."}
    assert footer_schema["deals"].dataType.elementType["owner"].dataType[
        "name"
    ].metadata == {"comment": "Who sold it."}
    assert rows(
        find_missing_descriptions(
            read_description_catalog(spark, warehouse.tables("marts"))
        )
    ) == [
        ("column", "t.deals"),
        ("column", "t.deals.amount"),
        ("column", "t.deals.owner"),
        ("table", "t"),
    ]


def test_description_for_unknown_column_raises_before_write(spark, warehouse):
    with pytest.raises(ValueError, match="ghost"):
        warehouse.table("marts", "t").replace(
            spark.range(1), "A table.", {"ghost": "Not there."}
        )
    assert not Path(warehouse.root).exists()


def test_published_tables_can_be_queried_by_name(spark, warehouse):
    warehouse.table("marts", "kpi_example").replace(spark.range(4))
    assert warehouse.register_views() == ["kpi_example"]
    assert spark.sql("SELECT sum(id) FROM kpi_example").first()[0] == 6


def test_overwrite_replaces_only_target_partitions_and_can_clear_one(spark, tmp_path):
    table = PartitionOverwriteTable(spark, str(tmp_path), ["shard"], ["day"])
    schema = "shard string, day int, n int"
    table.replace_slices(
        make_df([("a", 1, 1), ("a", 2, 2), ("b", 2, 3), ("c", 2, 4)], schema)
    )
    table.replace_slices(make_df([("a", 1, 5)], schema))
    table.replace_slices(make_df([], schema), slices=make_df([("c",)], "shard string"))
    assert (rows(table.read()), table.expired()) == ([("a", 1, 5), ("b", 2, 3)], [])
    table.replace_slices(make_df([("b", 3, 6)], schema))
    assert (rows(table.read()), len(table.expired())) == ([("a", 1, 5), ("b", 3, 6)], 1)


def test_read_scans_one_partition_manifest_only_if_a_version_is_partially_overwritten(
    spark, tmp_path
):
    def load_and_get_counts(*shards):
        table.replace_slices(
            make_df([(shard, 1) for shard in shards], "shard string, n int")
        )
        df = table.read()
        manifest_dirs = {
            Path(file).parent for file in df.inputFiles() if "/slices/" in file
        }
        return df.count(), len(manifest_dirs), len(table.expired())

    table = PartitionOverwriteTable(spark, str(tmp_path), ["shard"])
    assert [load_and_get_counts(*shards) for shards in ("ab", "c", "a", "d", "bc")] == [
        (2, 0, 0),
        (3, 0, 0),
        (3, 1, 0),
        (4, 1, 0),
        (4, 0, 2),
    ]


def test_upserts_survive_compaction_and_ignore_replayed_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(spark, str(tmp_path), sum_by_key, compact_after=2)
    for batch_id in (0, 1, 1, 2, 3, 2, 4):
        counts_df = make_df(
            [("all", 1), (str(batch_id % 2), 1)], "key string, n bigint"
        )
        table.upsert(counts_df, Batch("stream", batch_id))
    assert rows(table.read()) == [("0", 3), ("1", 2), ("all", 5)]
    assert len(table.expired()) == 3


def test_materialize_writes_to_session_checkpoint_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(path.removeprefix("file:")).exists()
    assert not Path(path.removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer("state")
    first_df = checkpointer.advance(spark.range(3, numPartitions=1))
    [path] = first_df.inputFiles()
    second_df = checkpointer.advance(first_df.filter("id > 0"))
    assert not Path(path.removeprefix("file:")).exists()
    assert second_df.count() == 2


def test_short_lived_scratch_cleans_up_after_concurrent_actions(spark):
    with short_lived_scratch(spark):
        dfs = run_concurrently(spark, materialize, [spark.range(1), spark.range(2)])
        files = [
            Path(path.removeprefix("file:")) for df in dfs for path in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_concurrent_actions_have_isolated_job_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_and_get_description(description):
        sc.setJobDescription(description)
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    assert run_concurrently(spark, set_and_get_description, ["first", "second"]) == [
        "first",
        "second",
    ]
