import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.sections import with_section_path
from tests.helpers import make_df, rows

LINE_SCHEMA = "file string, line int, opens string, closes string"


def reference_open_sections(lines):
    stacks = {}
    for file, line, opens, closes in lines:
        stack = stacks.setdefault(file, [])
        if closes and closes.lower() in map(str.lower, stack):
            while stack.pop().lower() != closes.lower():
                continue
        yield file, line, list(stack)
        stack += [opens] if opens else []


def track_open_sections(lines, chunk_rows):
    marker_cols = F.col("opens"), F.col("closes")
    return with_section_path(
        make_df(lines, LINE_SCHEMA), "file", "line", *marker_cols, chunk_rows
    )


@pytest.mark.parametrize("chunk_rows", [1, 7, 4096])
def test_section_paths_match_reference_for_any_chunk_size(spark, chunk_rows):
    rng, lines = random.Random(chunk_rows), []
    for file in ("a", "b", None):
        for line in sorted(rng.sample(range(900), 400)):
            marker_choices = [
                (rng.choice("ABCd"), None),
                (None, rng.choice("abCDZ")),
                (None, None),
            ]
            lines.append((file, line, *rng.choice(marker_choices)))
    actual = rows(
        track_open_sections(lines, chunk_rows), "file", "line", "section_path"
    )
    assert actual == sorted(reference_open_sections(lines), key=str)


def test_long_document_is_split_across_partitions(spark):
    rng = random.Random(1)
    lines = [
        ("a", 0, "All", None),
        *(("a", n, None, str(rng.random())) for n in range(1, 60_000)),
    ]
    result = (
        track_open_sections(lines, 4096)
        .select(F.spark_partition_id(), "line", "section_path")
        .collect()
    )
    assert len({partition_id for partition_id, *_ in result}) > 1
    assert all(path == ["All"] * (line > 0) for _, line, path in result)
