import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import components, versions
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import (
    with_events_since,
    lookup_join,
    build_unique_key_index,
)
from tallyhouse.operators.periods import MONTH, fill_gaps
from tallyhouse.session import materialize
from tests.helpers import assert_same_rows, make_df, landed, rows

pytestmark = pytest.mark.usefixtures("spark")


def make_change_log(*entries):
    return make_df([landed("e", *entry) for entry in entries], "raw_crm")


def test_latest_version_prefers_modified_time_over_load_time():
    history_df = make_change_log(
        ("1", "new", 5, 6),
        ("1", "old, landed late", 2, 9),
        ("1", "undated", None, 9),
        ("2", "a", 5, 6),
        ("2", "b", 5, 6),
        (None, "no id", 9, 9),
    )
    assert rows(versions.get_latest_version(history_df), "payload") == [
        ("b",),
        ("new",),
    ]
    assert rows(
        versions.get_latest_version(history_df, versions.ORDER_BY_LOADED), "payload"
    ) == [
        ("b",),
        ("undated",),
    ]


def test_record_missing_from_latest_list_is_deleted_regardless_of_list_size():
    history_df = make_change_log(
        *((key, "x", 1, 1) for key in "abcde"),
        *((key, "x", 1, 2) for key in "abcd"),
        ("f", "x", 3, 3),
    )
    assert rows(versions.get_latest_listed_version(history_df), "_source_id") == [
        ("f",)
    ]


def test_latest_snapshot_excludes_rows_from_older_snapshots():
    history_df = make_change_log(
        ("1", "P&L", None, 1),
        ("2", "P&L", None, 2),
        ("2", "P&L", None, 2),
        ("3", "cash", None, 1),
    )
    latest_loads_df = versions.get_latest_load_times(history_df, "payload")
    assert rows(
        versions.get_latest_snapshot(history_df, "payload", latest_loads_df),
        "_source_id",
    ) == [
        ("2",),
        ("2",),
        ("3",),
    ]


def test_latest_file_version_is_last_loaded_not_highest():
    history_df = make_change_log(
        ("f", "9", None, 1),
        ("f", "3", None, 2),
        ("g", "1", None, 1),
        ("g", None, None, 2),
    )
    assert rows(
        versions.get_latest_file_version(history_df, "_source_id", "payload"), "payload"
    ) == [("3",)]


def test_empty_pull_clears_its_day_and_pull_without_marker_is_ignored():
    timecards_df = make_change_log(
        ("mon", "first", None, 1),
        ("tue", "first", None, 1),
        ("tue", "unmarked", None, 3),
    )
    markers_df = make_change_log(
        ("mon", "", None, 1), ("mon", "", None, 2), ("tue", "", None, 1)
    )
    assert rows(
        versions.get_latest_pull_records(timecards_df, markers_df, "_source_id"),
        "_source_id",
        "payload",
    ) == [("tue", "first")]


def test_only_strictly_shorter_export_supersedes_overlapping_line():
    def make_export(name, start_day, end_day, books="a"):
        return name, books, date(2020, 1, start_day), date(2020, 1, end_day)

    exports_df = make_df(
        [
            make_export("long", 1, 31),
            make_export("x", 1, 10),
            make_export("y", 5, 14),
            make_export("other books", 20, 20, "b"),
        ],
        "name string, books string, period_start date, period_end date",
    )
    day_col = F.explode(F.array(F.lit(date(2020, 1, 7)), F.lit(date(2020, 1, 20))))
    lines_df = exports_df.withColumn("day", day_col).filter(
        "books = 'a' AND day <= period_end"
    )
    deduplicated_df = versions.deduplicate_overlapping_exports(
        lines_df, exports_df, "books", "day"
    )
    assert rows(deduplicated_df, "name", F.day("day")) == [
        ("long", 20),
        ("x", 7),
        ("y", 7),
    ]


def test_null_join_keys_match_only_with_match_nulls():
    left_df = make_df([(None,), (1,)], "k int")
    lookup_df = make_df([(None, "null"), (1, "one")], "k int, v string")
    assert rows(lookup_join(left_df, lookup_df, "k")) == [(1, "one"), (None, None)]
    assert rows(lookup_join(left_df, lookup_df, "k", match_nulls=True)) == [
        (1, "one"),
        (None, "null"),
    ]


@pytest.fixture
def session(spark):
    """Return a session that forces shuffle joins and applies skew handling to tiny inputs."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_salting_spreads_null_keys_across_partitions(session):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    null_skewed_df = session.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, id, NULL) AS k"
    )
    joined_df = lookup_join(
        null_skewed_df, null_skewed_df.groupBy("k").count(), "k", salt="id"
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("count"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < 500
    assert sum(match_count for _, _, match_count in partition_counts) == 3_000


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(session):
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS text", "if(id % 3 = 0, 0, id) AS k"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("k").count(), "k").agg(
        F.sum("count"), F.max("text")
    )
    assert joined_df.collect()[0][0] == 20_000**2 + 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_unique_key_index_excludes_duplicate_and_null_keys():
    people_df = make_df(
        [(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, name string"
    )
    assert rows(build_unique_key_index(people_df, {"name": F.col("name")}, ["id"])) == [
        ("name", "b", 3)
    ]


def test_events_since_matches_brute_force_join():
    rng = random.Random(1)

    def make_random_rows():
        days = [None, *(date(2026, 1, 1) + timedelta(offset) for offset in range(12))]
        return [
            (row_id, rng.choice([1, 1, 2, 3, None]), rng.choice(days))
            for row_id in range(120)
        ]

    left_rows = make_random_rows()
    events = make_random_rows()
    expected = []
    for row_id, key, day in left_rows:
        matching_events = [
            (event_day, event_id)
            for event_id, event_key, event_day in events
            if key and day and event_day and event_key == key and event_day >= day
        ]
        expected.append(
            (
                row_id,
                len(matching_events),
                min(matching_events)[1] if matching_events else None,
            )
        )
    input_dfs = (
        make_df(side, "id int, k int, day date") for side in (left_rows, events)
    )
    result_df = with_events_since(*input_dfs, "k", "day", F.col("id"))
    assert_same_rows(
        rows(result_df, "id", "event_count", "first_event.detail"), expected
    )


def test_fills_series_gaps_through_end_period():
    series_df = make_df(
        [(date(2026, month, 1), 5, 0.5) for month in (1, 3, 9)],
        "month date, n int, rate double",
    )
    filled_df = fill_gaps(
        series_df, "month", MONTH, date(2026, 4, 1), keep_null=["rate"]
    )
    assert rows(filled_df, F.month("month"), "n", "rate") == [
        (1, 5, 0.5),
        (2, 0, None),
        (3, 5, 0.5),
        (4, 0, None),
    ]


def test_connected_components_of_chain_star_and_random_graphs():
    rng = random.Random(2)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1_000, 1_000 + spoke) for spoke in range(1, 400)),
        *(
            (rng.randrange(2_000, 2_300), rng.randrange(2_300, 2_600))
            for _ in range(250)
        ),
    ]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        make_df([*edges, *edges[:9], (7_000, 7_000), (8_000, None)], "a int, b int")
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_same_rows(
        rows(members_df, "nodes"),
        [(sorted(nodes),) for nodes in set(component_by_node.values())],
    )


def test_empty_edge_list_returns_no_components():
    assert connected_components(make_df([], "a int, b int")).isEmpty()


def test_edge_contraction_skips_shuffle_only_for_small_graphs_with_same_result(
    monkeypatch,
):
    edges_df = make_df([(1, 2), (2, 3), (3, 4), (8, 9)], "a int, b int")
    shuffle_flags = []

    def spy_materialize(df, label):
        shuffle_flags.append(
            "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        )
        return materialize(df, label)

    monkeypatch.setattr(components, "materialize", spy_materialize)
    baseline_rows = rows(connected_components(edges_df))
    assert shuffle_flags and not any(shuffle_flags)
    shuffle_flags.clear()
    monkeypatch.setattr(components, "FEW_EDGES", 3)
    assert rows(connected_components(edges_df)) == baseline_rows
    assert shuffle_flags[0] and not shuffle_flags[-1]
