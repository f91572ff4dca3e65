from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import OrderMinHash
from tallyhouse.llm.neighbours import compare_with_neighbours
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_compares_each_row_with_next_by_id_and_wraps_around(spark):
    rows = [
        *edge_case_rows(),
        *((100 + i, random_text(i // 2, 30), None) for i in range(80)),
    ]
    sorted_rows = sorted(
        (doc_id is not None, doc_id or 0, text or "") for doc_id, text, _ in rows
    )
    texts = [text for *_, text in sorted_rows]
    pairs = spark.createDataFrame(
        list(zip(texts, texts[1:] + texts[:1])), ["text", "next"]
    )
    fingerprints = (OrderMinHash().fingerprint(F.col(name)) for name in pairs.columns)
    expected = pairs.withColumn(
        "near", OrderMinHash().likeness(*fingerprints)
    ).collect()

    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = compare_with_neighbours(docs, lambda text, next_text: next_text).collect()
    assert sorted((row.text, row.edited, row.near_next) for row in actual) == sorted(
        expected
    )
    assert all(row.near_edited == row.near_next for row in actual)
    assert all(row.near_next == 1 for row in actual if row.text == row.edited)


def test_empty_input_returns_no_rows(spark):
    assert compare_with_neighbours(make_documents_df(spark, []), F.concat).isEmpty()
