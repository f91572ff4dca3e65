import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.annotations import (
    join_annotations,
    document_key,
    materialize_with_broadcast_hint,
)
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.session import materialize
from tests.llm.corpus import make_documents_df, random_text


def shuffled_columns(df) -> set[str]:
    def iter_exchange_columns(node):
        if node.nodeName() == "Exchange":
            yield from node.schema().fieldNames()
        for i in range(node.children().size()):
            yield from iter_exchange_columns(node.children().apply(i))

    return set(
        iter_exchange_columns(df._jdf.queryExecution().executedPlan().initialPlan())
    )


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(
        make_documents_df(
            spark,
            [(1, random_text(0, 40)), (2, random_text(0, 40)), (3, random_text(1, 40))],
        )
    )


@pytest.mark.parametrize("any_join", ["shuffled"], indirect=True)
def test_shuffle_join_prunes_text_column_unless_selected(docs, any_join):
    annotations_df = docs.filter("doc_id = 2").select(
        document_key().alias("key"), F.lit(7).alias("note")
    )
    annotated_df = join_annotations(
        docs,
        document_key(),
        materialize_with_broadcast_hint(annotations_df),
        lambda annotation: {"mark": annotation},
    )
    assert "text" in shuffled_columns(annotated_df)
    assert "text" not in shuffled_columns(annotated_df.select("doc_id", "mark"))
    assert dict(annotated_df.select("doc_id", "mark").collect()) == {
        1: None,
        2: 7,
        3: None,
    }


def test_deduplication_uses_single_join_when_no_rows_are_identical(docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df._jdf.queryExecution().optimizedPlan().toString().count("Join")
        == 1
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
