import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import nbsvm, quality, queries
from tallyhouse.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    quality_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def made_up(at: int) -> str:
    """Return a synthetic text for index `at`; every third one is deliberately corrupted."""
    text = random_text(at, 30 + at % 20, vocabulary=200)
    return text if at % 3 else text.replace(" ", "$$$ ")


def extract_features(*texts):
    return nbsvm.split_feature_rows(nbsvm.ngram_features(pa.array(texts, pa.string())))


def scores(classifier, *texts):
    return classifier.probabilities(pa.array(texts, pa.string())).tolist()


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(100 + i, made_up(i)) for i in range(90)]
    label_rows = [(100 + i, int(i % 3 > 0)) for i in range(90)]
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (3, 0),
        (3, 1),
        label_rows[0],
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, *edge_case_rows()])
    )
    labels = with_conflicting_columns(
        spark.createDataFrame([*label_rows, *edge_case_labels], LABEL_SCHEMA)
    )
    return fit_quality_classifier(docs, labels, max_examples=60)


def test_features_are_independent_of_other_texts_in_batch():
    for text, batched_features in zip(
        EDGE_CASE_TEXTS * 2, extract_features(*EDGE_CASE_TEXTS * 2), strict=True
    ):
        assert batched_features.tolist() == extract_features(text)[0].tolist()


def test_features_are_binary_indicators_over_full_text():
    few_repeats, many_repeats, with_suffix = extract_features(
        "to be " * 5, "to be " * 9000, "to be " * 9000 + "!"
    )
    assert few_repeats.tolist() == many_repeats.tolist()
    assert set(many_repeats) < set(with_suffix)


def test_coordinate_descent_minimises_hinge_loss(monkeypatch):
    monkeypatch.setattr(nbsvm, "TOLERANCE", 1e-4)
    rows = extract_features(*map(made_up, range(30)))
    labels = np.arange(30) % 3 % 2
    plane = nbsvm.fit_hyperplane(
        nbsvm.count_features_by_class(rows, labels), rows, labels, cost=0.5
    )

    def objective(scale, shift):
        perturbed = nbsvm.Hyperplane(
            plane.ratios, plane.weights * scale, plane.bias + shift
        )
        margins = (2 * labels - 1) * np.array([perturbed.margin(row) for row in rows])
        squared_norm = perturbed.weights @ perturbed.weights + perturbed.bias**2
        return squared_norm / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    nearby_losses = [
        objective(scale, shift) for scale in (0.9, 1, 1.1) for shift in (-0.05, 0, 0.05)
    ]
    assert objective(1, 0) == min(nearby_losses)


def test_log_count_ratios_use_all_examples_when_hyperplane_is_fit_on_sample(classifier):
    labels = np.array([int(i % 3 > 0) for i in range(90)])
    counts = (
        nbsvm.count_features_by_class(
            extract_features(*map(made_up, range(90))), labels
        )
        + 1
    )
    expected = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    assert np.allclose(classifier.plane.ratios, expected, atol=1e-5)


def test_max_labels_sample_is_independent_of_partitioning_and_duplicates(spark):
    docs = make_documents_df(spark, [(i, f"word{i}") for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], LABEL_SCHEMA)
    ratios, repartitioned_ratios = (
        fit_quality_classifier(docs, labels_df, max_labels=50).plane.ratios
        for labels_df in (labels, labels.union(labels).repartition(3))
    )
    assert np.array_equal(ratios, repartitioned_ratios)
    # Each text yields one feature, and features absent from the training set have a ratio near 0.
    assert 40 <= (abs(ratios) > 0.5).sum() <= 50


def test_drops_unseen_corrupted_texts_and_preserves_columns(spark, classifier):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(i, made_up(i)) for i in range(300, 330)] * 2)
    )
    filtered_rows = drop_low_quality(docs, classifier).collect()
    clean_ids = [i for i in range(300, 330) if i % 3]
    assert sorted(row.doc_id for row in filtered_rows) == sorted(clean_ids * 2)
    assert preserves_conflicting_columns(filtered_rows)


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, classifier):
    docs = make_documents_df(spark, edge_case_rows())
    rows = docs.withColumn("score", quality_score(F.col("text"), classifier)).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all((row.score == 0) == (not (row.text or "").strip()) for row in rows)


@pytest.mark.parametrize(("count", "share"), [(0, 1 / 2), (2, 3 / 4)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, count, share):
    docs = make_documents_df(spark, [(i, made_up(i)) for i in range(count)])
    model = fit_quality_classifier(
        docs, spark.createDataFrame([(0, 1), (1, 1)], LABEL_SCHEMA)
    )
    assert scores(model, "any", "other text") == pytest.approx([share, share])
    assert drop_low_quality(docs, model).count() == count


def test_held_out_recall_on_shared_corpus(spark, data_dir):
    table = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    true_labels = dict(zip(table["doc_id"], table["quality"]))
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_hyperplane_matches_dense_solver(monkeypatch):
    monkeypatch.setattr(nbsvm, "TOLERANCE", 1e-5)
    rows = extract_features(*map(made_up, range(24)))
    labels = np.arange(24) % 3 % 2
    plane = nbsvm.fit_hyperplane(
        nbsvm.count_features_by_class(rows, labels), rows, labels, cost=0.5
    )

    feature_ids = np.unique(np.concatenate(rows))
    dense = np.array(
        [np.isin(feature_ids, row) * plane.ratios[feature_ids] for row in rows], float
    )
    dense = np.hstack(
        [dense / np.linalg.norm(dense, axis=1, keepdims=True), np.ones((24, 1))]
    )
    signed = dense * (2 * labels - 1)[:, None]
    gram = signed @ signed.T
    multipliers = np.zeros(24)
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers - (gram @ multipliers - 1) / np.trace(gram), 0, 0.5
        )
    expected = dense @ (multipliers @ signed)
    assert [plane.margin(row) for row in rows] == pytest.approx(expected, abs=1e-2)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs = make_documents_df(spark, [(i, made_up(i)) for i in range(60)])

    def train(flip_held_out: bool):
        held_out = {i for i in range(60) if zlib.crc32(str(i).encode()) % 5 == 0}
        label_rows = [
            (i, int((i % 3 > 0) != (flip_held_out and i in held_out)))
            for i in range(60)
        ]
        spark.createDataFrame(label_rows, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{flip_held_out}/labels.parquet"
        )
        return queries.train_quality_classifier(
            spark, docs, f"{tmp_path}/{flip_held_out}"
        )

    texts = list(map(made_up, range(60)))
    assert scores(train(False), *texts) == scores(train(True), *texts)


def test_training_sample_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_classifier", lambda counts, rows, *_: rows)
    docs = make_documents_df(spark, [(i, made_up(i)) for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], LABEL_SCHEMA)
    sample = fit_quality_classifier(docs, labels, max_example_bytes=5000)
    assert 4000 < sum(row.nbytes for row in sample) <= 5000


def test_training_sample_is_collected_in_small_batches(spark, monkeypatch):
    docs = make_documents_df(spark, [(i, random_text(i, 1500)) for i in range(240)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], LABEL_SCHEMA)
    original_to_arrow = type(docs).toArrow
    batch_bytes = []

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if "features" in table.column_names:
            batch_bytes.extend(batch.nbytes for batch in table.to_batches())
        return table

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    monkeypatch.setattr(quality, "fit_classifier", lambda counts, rows, *_: rows)
    assert len(fit_quality_classifier(docs, labels)) == 240
    assert sum(batch_bytes) > 1024**2 and max(batch_bytes) < 512 * 1024


def test_training_sample_keeps_duplicates_up_to_size_limit(spark):
    features = [np.array([i], nbsvm.FEATURE_DTYPE).tobytes() for i in range(3)]
    rows = (
        [(0.002, 0, features[1])] * 50
        + [(0.001, 1, features[0])] * 2
        + [(0.003, 1, features[2])]
    )
    examples = spark.createDataFrame(rows, "lot double, label int, features binary")
    sample, labels = quality._collect_training_sample(examples, 5, 1000)
    assert [row.tolist() for row in sample] == [[0], [0], [1], [1], [1]]
    assert labels.tolist() == [1, 1, 0, 0, 0]
