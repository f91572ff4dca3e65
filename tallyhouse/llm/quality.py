"""Train a text quality classifier on labelled documents and use it to score and filter a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.annotations import materialize_with_broadcast_hint
from tallyhouse.llm.batches import map_values
from tallyhouse.llm.nbsvm import (
    NUM_FEATURES,
    NbsvmClassifier,
    count_features_by_class,
    split_feature_rows,
    fit_classifier,
    ngram_features,
)
from tallyhouse.session import materialize

# Small enough that the labels can always be broadcast, which avoids shuffling the texts.
MAX_LABELS = 500_000
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 128 * 1024**2
# Target result size per task when collecting the sample. The driver holds several copies of each.
FETCH_CHUNK_BYTES = 256 * 1024
SVM_COST = 1.0
MIN_SCORE = 0.3


def is_held_out(doc_id: Column, num_buckets: int = 5) -> Column:
    """Deterministically assign about one in `num_buckets` documents to the holdout set."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % num_buckets == 0, F.lit(False))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    cost: float = SVM_COST,
    max_labels: int = MAX_LABELS,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> NbsvmClassifier:
    """Train a classifier to predict the binary `quality` in `labels` from document text alone.

    Training examples are the documents of at most `max_labels` labelled ids. Log-count ratios are
    computed over all examples on the executors. The hyperplane is fitted to at most `max_examples`
    of them, with at most `max_example_bytes` of features. Both samples are hash-based. `cost` is
    the SVM's C parameter, which trades training error against margin width.

    Labels with a null id or a quality other than 0 or 1 are ignored, as are ids with conflicting
    labels. Every row of `docs` with a labelled id is an example, including duplicates. Unless both
    classes are present, every text gets the smoothed class 1 prior, which is 0.5 with no examples.
    """
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
        .select("doc_id", "label", _sampling_key("doc_id"))
    )
    sampled_labels = materialize_with_broadcast_hint(
        _bottom_k_sample(valid_labels, max_labels).drop("lot")
    )
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features = map_values(ngram_features, F.col("text"), "binary").alias("features")
    examples = materialize(
        labelled_docs.select(_sampling_key("doc_id", "text"), "label", features),
        "examples",
    )

    sample = _collect_training_sample(examples, max_examples, max_example_bytes)
    return fit_classifier(_count_features(examples), *sample, cost)


def quality_score(text: Column, classifier: NbsvmClassifier) -> Column:
    """Return the predicted probability that a text has quality 1.

    The score depends only on the full text, so identical texts score the same, and duplicate rows,
    empty tables and other columns have no effect. Null, empty and blank texts score 0.
    """
    return map_values(
        lambda texts: pa.array(classifier.probabilities(texts)), text, "double"
    )


def drop_low_quality(
    docs: DataFrame, classifier: NbsvmClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose `quality_score` is at least `min_score`, unchanged."""
    return docs.filter(quality_score(F.col("text"), classifier) >= min_score)


def _sampling_key(*columns: str) -> Column:
    return (F.xxhash64(*columns) / 2.0**64 + 0.5).alias("lot")


def _bottom_k_sample(rows: DataFrame, k: int) -> DataFrame:
    # Prefilter so that each task doesn't send k rows of its own to the global sort.
    candidates = rows.filter(F.col("lot") * rows.count() <= 1.1 * k)
    return candidates.orderBy("lot").limit(k)


def _collect_training_sample(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and labels of the examples with the smallest sampling keys, in key order.

    Rows are collected in small partitions and ordered on the driver, because a sort with a limit
    would return them all as a single task result. Duplicates share a sampling key (`lot`), so only
    one row is fetched for the cutoff key, however many duplicates it has.
    """
    sizes = _bottom_k_sample(
        examples.select("lot", F.length("features")), max_examples
    ).collect()
    within_budget = sizes[
        : np.count_nonzero(np.cumsum([size for _, size in sizes]) <= max_bytes)
    ]
    cutoff_key = within_budget[-1].lot if within_budget else -1
    cutoff_example = examples.filter(F.col("lot") == cutoff_key).limit(1)
    num_partitions = sum(size for _, size in within_budget) // FETCH_CHUNK_BYTES + 1
    collected = (
        examples.filter(F.col("lot") < cutoff_key)
        .union(cutoff_example)
        .repartition(num_partitions)
        .toArrow()
    )

    index_by_key = {key: i for i, key in enumerate(collected["lot"].to_pylist())}
    indices = [index_by_key[key] for key, _ in within_budget]
    feature_rows = [
        row
        for chunk in collected["features"].chunks
        for row in split_feature_rows(chunk)
    ]
    return [feature_rows[i] for i in indices], collected["label"].to_numpy()[indices]


def _count_features(examples: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NUM_FEATURES), np.int64)
        for batch in batches:
            counts += count_features_by_class(
                split_feature_rows(batch["features"]), batch["label"].to_numpy()
            )
        feature_ids = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [feature_ids, *counts[:, feature_ids]], ["feature", "bad", "good"]
        )

    totals = (
        examples.select("label", "features")
        .mapInArrow(count_partition, "feature long, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    return counts
