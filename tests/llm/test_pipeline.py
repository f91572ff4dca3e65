"""Tests for the corpus pipeline. All texts and the credential are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.session import materialize
from tests.llm.corpus import (
    make_documents_df,
    unpack_token_ids,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

CLEAN_TEXTS = {
    doc_id: random_text(doc_id, 90, vocabulary=300) for doc_id in range(1000, 1040)
}
NOISY_TEXTS = {
    doc_id: random_text(doc_id, 90, vocabulary=300).replace(" ", "$$$ ")
    for doc_id in range(2000, 2020)
}


def table(spark, rows):
    columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return make_documents_df(spark, rows).withColumns(columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        **CLEAN_TEXTS,
        **NOISY_TEXTS,
        **{doc_id: f"Home page\n{CLEAN_TEXTS[doc_id]}" for doc_id in range(1000, 1005)},
        1005: f"{CLEAN_TEXTS[1005]} token=madeup123",
        1: f"{CLEAN_TEXTS[1006]} w1",
        3000: CLEAN_TEXTS[1000],
        3001: None,
    }
    path = tmp_path_factory.mktemp("corpus")
    table(spark, list(texts.items())).write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in [*CLEAN_TEXTS, *NOISY_TEXTS]
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_packed_token_ids_reflect_every_stage(spark, folder, library_ids):
    expected = {
        **CLEAN_TEXTS,
        1005: f"{CLEAN_TEXTS[1005]} [REDACTED]",
        1: f"{CLEAN_TEXTS[1006]} w1",
    }
    del expected[1006]
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted(
        (piece.doc_id, unpack_token_ids(piece.ids)) for piece in pieces
    ) == sorted((doc_id, library_ids(text)) for doc_id, text in expected.items())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, folder, name, stage):
    docs = materialize(with_conflicting_columns(table(spark, edge_case_rows())))
    result = materialize(stage(spark, docs, folder))
    expected = {
        "quality": [row for row in edge_case_rows() if (row[1] or "").strip()],
        "near_dedup": set(edge_case_rows()),
        # The long runs of "a" and "b" are valid hex, so they are redacted as secrets.
        "secrets": [
            (doc_id, text and re.sub("[ab]{600,}", "[REDACTED]", text), source)
            for doc_id, text, source in edge_case_rows()
        ],
    }.get(name, edge_case_rows())
    rows = result.collect()
    assert result.dtypes == docs.dtypes and preserves_conflicting_columns(rows)
    assert Counter(row[:3] for row in rows) == Counter(expected)


def test_drops_boilerplate_only_pages_and_recomputes_n_chars(spark, folder):
    docs = table(spark, [(1, "Menu\n"), (2, "Menu\né😀"), (3, "Menu\nthree")])
    result = corpus_pipeline.strip_boilerplate(spark, docs, folder).select(
        "doc_id", "n_chars"
    )
    assert dict(result.collect()) == {2: 2, 3: 5}


def test_same_host_duplicates_keep_one_intact_copy_without_footer(spark, folder):
    def make_article(seed: int) -> str:
        return "\n".join(random_text(10 * seed + i, 60) for i in range(8))

    def make_near_duplicate(text: str, seed: int) -> str:
        words = text.split(" ")
        for i in random.Random(seed).sample(range(0, len(words), 2), 4):
            words[i] = words[i].replace("w", f"typo{seed}x")
        return " ".join(words)

    originals = list(map(make_article, range(104)))
    duplicates = [originals[0]] * 2 + [originals[1]] * 999
    duplicates += [
        make_near_duplicate(originals[2 if seed < 2 else 3], seed)
        for seed in range(1001)
    ]
    texts = [f"{text}\nAll rights reserved" for text in originals + duplicates]
    docs = table(spark, list(enumerate(texts))).drop("n_chars")
    for stage in (corpus_pipeline.strip_boilerplate, corpus_pipeline.keep_one_of_each):
        docs = materialize(stage(spark, docs, folder))
    assert sorted(row[:2] for row in docs.collect()) == list(enumerate(originals))
    assert "n_chars" not in docs.columns


def test_every_stage_handles_empty_input(spark, folder):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    assert docs.isEmpty()
