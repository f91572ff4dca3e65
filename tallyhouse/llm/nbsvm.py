"""A linear support vector machine on naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (ACL 2012): each n-gram present in a text is
weighted by its log-count ratio between the two classes. The hinge loss is minimised as in Hsieh et
al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (ICML 2008), and margins are
calibrated to probabilities with Platt scaling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    from_binary,
    splitmix64,
    sorted_distinct,
    string_hashes,
    to_binary,
)

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
FEATURE_DTYPE = np.dtype("<i4")
SHAPE_NGRAM_SIZE = 5
NUM_FOLDS = 3
MAX_EPOCHS = 100
TOLERANCE = 0.1
# Maps each byte to whitespace (0), word character (1) or punctuation (2).
BYTE_CLASS = np.array(
    [
        0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.int8,
)


def ngram_features(texts: pa.Array) -> pa.BinaryArray:
    """Return each text's distinct hashed n-gram features.

    A token is a case-sensitive word or a run of punctuation. The features are token unigrams and
    bigrams, plus longer n-grams of token shapes. A shape encodes only whether a token is a word and
    whether it repeats one of the previous two, which detects keyword stuffing even with words that
    are absent from the training data.
    """
    data, offsets = from_binary(texts.fill_null(""), np.uint8)
    classes = np.append(BYTE_CLASS[data], np.int8(0))
    is_boundary = np.diff(classes, prepend=np.int8(0)) != 0
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    classes = classes[boundaries[:-1]]
    tokens = string_hashes(to_binary(data, boundaries).filter(classes != 0))
    row_ids = np.arange(len(texts), dtype=np.uint64)
    row = np.repeat(row_ids, np.diff(np.searchsorted(boundaries, offsets)))[
        classes != 0
    ]

    shapes = 2 * classes[classes != 0].astype(np.uint64)
    for lag in (1, 2):
        shapes[lag:] |= (tokens[lag:] == tokens[:-lag]) & (row[lag:] == row[:-lag])
    ngrams = [
        _hash_ngrams(tokens, row, 1),
        _hash_ngrams(tokens, row, 2),
        _hash_ngrams(shapes, row, SHAPE_NGRAM_SIZE),
    ]
    feature_keys = sorted_distinct(np.concatenate(ngrams))
    row_offsets = np.append(
        np.searchsorted(feature_keys, row_ids << FEATURE_BITS), len(feature_keys)
    )
    return to_binary(
        (feature_keys & NUM_FEATURES - 1).astype(FEATURE_DTYPE), row_offsets
    )


def _hash_ngrams(items: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Return a key per n-gram within a row: row index in the high bits, feature in the low bits."""
    num_ngrams = max(len(items) - n + 1, 0)
    hashes = items[:num_ngrams]
    for shift in range(1, n):
        hashes = hashes * np.uint64(0x100000001B3) + items[shift : shift + num_ngrams]
    return (row[:num_ngrams] << FEATURE_BITS | splitmix64(hashes) >> 64 - FEATURE_BITS)[
        row[:num_ngrams] == row[n - 1 :]
    ]


@dataclass(frozen=True)
class Hyperplane:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return (
            self.weights.take(features) @ _normalize_ratios(self.ratios, features)
            + self.bias
        )


@dataclass(frozen=True)
class NbsvmClassifier:
    plane: Hyperplane
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, or 0 for a text with no features."""
        rows = split_feature_rows(ngram_features(texts))
        margins = np.array([self.plane.margin(row) for row in rows])
        return _sigmoid(self.slope * margins + self.intercept) * [
            len(row) > 0 for row in rows
        ]


def split_feature_rows(features: pa.Array) -> list[np.ndarray]:
    values, offsets = from_binary(features, FEATURE_DTYPE)
    return np.split(values, offsets[1:])[:-1]


def count_features_by_class(
    rows: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Count the rows containing each feature, separately for class 0 and class 1."""
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for row, label in zip(rows, labels.tolist()):
        counts[label][row] += 1
    return counts


def fit_classifier(
    counts: np.ndarray, rows: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> NbsvmClassifier:
    """Fit a calibrated classifier on a sample of the training examples.

    `counts` is the result of `count_features_by_class` for all examples, including `rows`. A row's
    own counts leak its label and inflate its margin, so the sigmoid is fitted on out-of-fold
    margins, with the held-out rows also excluded from the log-count ratios.
    """
    margins = np.zeros(len(rows))
    folds = np.argsort(np.argsort(labels, kind="stable")) % NUM_FOLDS
    for fold in range(NUM_FOLDS):
        train, holdout = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
        train_counts = counts - count_features_by_class(
            [rows[i] for i in holdout], labels[holdout]
        )
        plane = fit_hyperplane(
            train_counts, [rows[i] for i in train], labels[train], cost
        )
        margins[holdout] = [plane.margin(rows[i]) for i in holdout]
    return NbsvmClassifier(
        fit_hyperplane(counts, rows, labels, cost), *_fit_sigmoid(margins, labels)
    )


def fit_hyperplane(
    counts: np.ndarray, rows: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> Hyperplane:
    """Fit the SVM by dual coordinate descent, updating one alpha at a time within [0, `cost`]."""
    smoothed_freqs = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    ratios = np.log(smoothed_freqs[1] / smoothed_freqs[0]).astype(np.float32)
    vectors = [_normalize_ratios(ratios, row) for row in rows]
    signs = (2.0 * labels - 1).tolist()
    # The bias is the weight of a constant feature, which adds 1 to each squared norm.
    squared_norms = [float(vector @ vector) + 1 for vector in vectors]

    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = signs[i] * (float(weights.take(rows[i]) @ vectors[i]) + bias) - 1
            delta = (
                min(max(alphas[i] - gradient / squared_norms[i], 0), cost) - alphas[i]
            )
            if delta:
                alphas[i] += delta
                weights[rows[i]] += delta * signs[i] * vectors[i]
                bias += delta * signs[i]
                max_violation = max(max_violation, abs(delta) * squared_norms[i])
        if max_violation < TOLERANCE:
            break
    return Hyperplane(ratios, weights, bias)


def _normalize_ratios(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the features' L2-normalised ratios, so margins are comparable across text lengths."""
    values = ratios.take(features)
    return values / (np.sqrt(values @ values) or 1)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Smoothed targets avoid divergence on separable data."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefs = np.zeros(2)
    for _ in range(MAX_EPOCHS):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    if coefs[0] <= 0 or not positives * negatives:
        # The margins have no predictive power on unseen texts, so fall back to the base rate.
        return 0.0, float(np.log((positives + 1) / (negatives + 1)))
    return float(coefs[0]), float(coefs[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
