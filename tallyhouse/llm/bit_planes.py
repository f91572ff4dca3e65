"""Exact integer inner products without multiplication, using the Method of Four Russians.

Each candidate vector is stored as bit planes, packed into bytes that cover eight dimensions each.
A byte is a bitmask selecting a subset of those dimensions. Each anchor's sums over all 256 subsets
are precomputed, so a plane's partial score takes one table lookup per byte. The partial scores are
then combined by shift-and-add.
"""

import numpy as np
import pyarrow as pa

DIMENSIONS_PER_GROUP = 8
INT64_INFO = np.iinfo(np.int64)


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a multiple of the group size."""
    lengths = vectors.value_lengths().to_numpy()
    width = -(-max(lengths.max(), 1) // DIMENSIONS_PER_GROUP) * DIMENSIONS_PER_GROUP
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def to_bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Pack into minimal two's complement bit planes, sign first, with shape (plane, group, vector)."""
    num_planes = int(np.maximum(matrix, ~matrix).max()).bit_length() + 1
    planes = (matrix.T >> bit & 1 for bit in reversed(range(num_planes)))
    return np.stack([np.packbits(plane, axis=0, bitorder="little") for plane in planes])


class SubsetSums:
    """Lookup tables of all subset sums within each dimension group, for a batch of anchors."""

    def __init__(self, anchors: np.ndarray, max_planes: int):
        score_bound = np.abs(anchors.astype(float)).sum(axis=1).max() * 2.0**max_planes
        dtype = (
            np.int32
            if score_bound < 2**31
            else np.int64 if score_bound < 2**63 else object
        )
        groups = anchors.T.reshape(-1, DIMENSIONS_PER_GROUP, len(anchors)).astype(dtype)
        self._tables = np.zeros(
            (len(groups), 2**DIMENSIONS_PER_GROUP, len(anchors)), dtype
        )
        for bit in range(DIMENSIONS_PER_GROUP):
            sums_without_bit = self._tables[:, : 1 << bit]
            self._tables[:, 1 << bit : 2 << bit] = (
                sums_without_bit + groups[:, bit, None]
            )

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Return int64 inner products with shape (anchor, candidate), saturating on overflow."""
        scores = np.zeros((planes.shape[2], self._tables.shape[2]), self._tables.dtype)
        for plane_index, plane in enumerate(planes):
            scores <<= 1
            for table, subset_masks in zip(self._tables, plane):
                scores += table.take(subset_masks, axis=0)
            if plane_index == 0:
                np.negative(scores, out=scores)
        if scores.dtype == object:
            scores = scores.clip(-INT64_INFO.max, INT64_INFO.max)
        return np.ascontiguousarray(scores.T, np.int64)
