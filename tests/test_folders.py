"""Tests that executor-side folder listing matches Spark's built-in file source."""

import pytest

from tallyhouse.sources import files
from tallyhouse.sources.files import filter_files_by_id, read_drop_folder
from tests.helpers import rows

VISIBLE_PATHS = ["top.csv", "a b/50% + é#.csv", "a b/c/d/e/deep.pdf", "_day=1/x.csv"]
HIDDEN_PATHS = [
    ".draft",
    "_SUCCESS",
    "a b/.sync/x.csv",
    "_temporary/x.csv",
    "a b/x.csv._COPYING_",
]


def write(root, relative_paths):
    for path in relative_paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)


def test_executor_listing_matches_spark_file_source(spark, tmp_path, monkeypatch):
    expected_paths = VISIBLE_PATHS + [f"many/{i % 20}/{i}.csv" for i in range(60)]
    write(tmp_path, expected_paths + HIDDEN_PATHS)
    (tmp_path / "empty.csv").touch()
    (tmp_path / "nothing").mkdir()
    listing_df = read_drop_folder(spark, str(tmp_path))
    assert sorted(file_id for [file_id] in rows(listing_df, "file_id")) == sorted(
        expected_paths
    )
    assert not any(tmp_path.name in path for path in listing_df.inputFiles())

    monkeypatch.setattr(files, "arrow_uri", lambda root: None)
    assert rows(listing_df) == rows(read_drop_folder(spark, str(tmp_path)))


def test_listing_is_point_in_time_snapshot(spark, tmp_path):
    write(tmp_path, ["stays.csv", "goes.csv"])
    listing_df = read_drop_folder(spark, str(tmp_path))
    (tmp_path / "goes.csv").rename(tmp_path / "late.csv")
    file_contents = rows(
        filter_files_by_id(listing_df, listing_df), "file_id", "file_bytes"
    )
    assert file_contents == [("goes.csv", None), ("stays.csv", b"stays.csv")]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert rows(read_drop_folder(spark, str(tmp_path))) == []
    with pytest.raises(FileNotFoundError):
        read_drop_folder(spark, str(tmp_path / "mistyped"))
