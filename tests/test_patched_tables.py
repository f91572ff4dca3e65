from tallyhouse.sources.patched import PatchedTable
from tallyhouse.sources.tables import Batch
from tests.helpers import assert_same_rows, make_df, rows

STATE_SCHEMA = "key string, value int"


def test_upsert_replaces_by_key_and_reads_avoid_shuffle(spark, tmp_path):
    table = PatchedTable(spark, str(tmp_path), ["key"], patch_bytes=300)
    expected = {}
    # Two patches, a compaction once the patch is full, another patch, then a batch too large to patch.
    for batch_id, (keys, layer_count) in enumerate(
        [("abcdef", 1), ("ag", 2), ("ab", 2), ("bh", 1), ("c", 2), ("acdeij", 1)]
    ):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(make_df(changes.items(), STATE_SCHEMA), Batch("stream", batch_id))
        expected |= changes
        plan = table.read()._jdf.queryExecution().executedPlan().toString()
        assert dict(rows(table.read())) == expected and table.read().count() == len(
            expected
        )
        assert "hashpartitioning" not in plan and ("BroadcastHashJoin" in plan) == (
            layer_count == 2
        )

    table.upsert(make_df([("a", -1)], STATE_SCHEMA), Batch("stream", 0))
    assert dict(rows(table.read())) == expected
    table.upsert(make_df([("z", 0)], STATE_SCHEMA), Batch("another stream", 0))
    assert rows(table.read()) == [("z", 0)]


def test_replace_keys_supports_multi_row_keys_deletes_and_readers_without_key_config(
    spark, tmp_path
):
    table = PatchedTable(spark, str(tmp_path), ["lower(key)"], patch_bytes=400)
    expected = [("a", 0), ("A", 0), ("b", 0), ("c", 0), ("", 0), (None, 0)]
    table.replace(make_df(expected, STATE_SCHEMA))
    for keys, new_rows in [
        (["a", None], [("a", 1), ("a", 1)]),
        (["a", "b"], []),
        ([None], [(None, 3)]),
        (["b", ""], [("B", 4)]),
        ([], []),
    ]:
        keys_df = make_df([(key,) for key in keys], "key string")
        table.replace_keys(
            keys_df, make_df(new_rows, STATE_SCHEMA), "Letters.", {"value": "A number."}
        )
        expected = [
            row for row in expected if (row[0] and row[0].lower()) not in keys
        ] + new_rows
        reader = PatchedTable(spark, str(tmp_path))
        assert_same_rows(rows(reader.read()), expected)
        assert reader.description == "Letters."
        assert reader.read().schema["value"].metadata == {"comment": "A number."}


def test_patch_with_few_keys_but_many_rows_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.patched.SMALL_FILE_BYTES", 10_000)
    table = PatchedTable(spark, str(tmp_path), ["key"])
    table.replace(make_df([("a", 0)], STATE_SCHEMA))
    for key, row_count, expired_count in [("b", 20_000, 0), ("c", 1, 2), ("d", 1, 2)]:
        new_df = make_df([(key, value) for value in range(row_count)], STATE_SCHEMA)
        table.replace_keys(make_df([(key,)], "key string"), new_df)
        assert len(table.expired()) == expired_count
    assert table.read().count() == 20_003
