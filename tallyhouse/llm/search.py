"""Exact top-k inner product search using branch and bound over columnar vectors.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (SIGMOD 2002).
Scores are accumulated one block of dimensions at a time. The contribution of the remaining
dimensions is bounded by the product of the query's and the candidate's remaining norms. Candidates
whose upper bound is below the k-th best score are pruned, and the rest are compacted before the
next block.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

INT64_INFO = np.iinfo(np.int64)
# Candidate vector components per task. Each task also holds a quarter as many query components.
TILE_COMPONENTS = 1 << 21
DIMENSIONS_PER_BLOCK = 16
# Norms are floating point, so the bound is widened by a margin well above their rounding error.
ROUNDING_TOLERANCE = 1e-9


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Return floor(`scale` * x) for each component, or null if any is null, infinite or NaN."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for up to `k` top candidates per query.

    Both inputs have a long `vec_id` and a `vector` of longs. Each is hash-partitioned by id into
    groups, and a task searches one candidate group for one query group. Neither side has to fit in
    memory, and identical vectors don't cause skew.

    Ties are broken by the smaller `vec_id`, and a query never matches its own id. Rows with a null
    id, vector or component are ignored. Shorter vectors are zero-padded, and scores are clamped to
    the long range. Duplicate candidates are kept; queries are deduplicated by id, keeping the
    smallest vector. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = _filter_valid_vectors(candidates)
    queries = _filter_valid_vectors(queries)
    group_counts = {
        "query_group": _required_group_count(queries, tile_components / 4),
        "candidate_group": _required_group_count(candidates, tile_components),
    }
    distinct_queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        replica_ids = F.explode(
            F.sequence(F.lit(0), F.lit(group_counts[replica_col] - 1))
        )
        df = df.withColumn(
            hash_col, F.pmod(F.hash("vec_id"), F.lit(group_counts[hash_col]))
        )
        return df.withColumn(replica_col, replica_ids).groupBy(*group_counts)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            vectors = _to_matrix(
                pa.chunked_array(
                    query_table["vector"].chunks + candidate_table["vector"].chunks
                )
            )
            index = ColumnarVectorIndex(
                candidate_table["vec_id"].to_numpy(), vectors[len(query_table) :]
            )
            for query_id, query in zip(query_table["vec_id"].to_numpy(), vectors):
                ids, scores = index.best(query, k, query_id)
                hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        group_by_tile(distinct_queries, "query_group", "candidate_group")
        .cogroup(group_by_tile(candidates, "candidate_group", "query_group"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


class ColumnarVectorIndex:
    """Candidate vectors stored with one row per dimension, in descending order of squared norm."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block: int = DIMENSIONS_PER_BLOCK
    ):
        self._ids, self._block = ids, block
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._norms = self._remaining_norms(self._columns)
        self._largest_norm = self._norms[0].max()

    def best(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, highest score first."""
        indices, scores = self.survivors(query, k, exclude_id)
        ids = self._ids[indices]
        scores = np.clip(scores, INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        top_k = np.lexsort((ids, ~scores))[:k]
        return ids[top_k], scores[top_k]

    def survivors(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and full scores of the candidates that were not pruned."""
        query = query[self._order]
        query_norms = self._remaining_norms(query)
        score_bound = query_norms[0] * self._largest_norm
        # Fall back to Python integers when a sum could overflow int64.
        query = query.astype(object) if score_bound > INT64_INFO.max / 2 else query

        active = np.flatnonzero(self._ids != exclude_id)
        scores = np.zeros(len(active), query.dtype)
        for next_block, start in enumerate(range(0, len(query), self._block), 1):
            block = slice(start, start + self._block)
            remaining = slice(start + self._block, None)
            scores += query[block] @ self._columns[block].take(active, axis=1)
            if len(active) > k:
                # The full scores of the current top k give a lower bound on the k-th best score.
                top_k = np.argpartition(scores, -k)[-k:]
                threshold = (
                    scores[top_k]
                    + query[remaining] @ self._columns[remaining, active[top_k]]
                ).min()
                max_gain = (
                    query_norms[next_block] * self._norms[next_block].take(active)
                    + ROUNDING_TOLERANCE * score_bound
                )
                retained = np.flatnonzero(scores + max_gain >= threshold)
                active = active[retained]
                scores = scores[retained]
        return active, scores

    def _remaining_norms(self, columns: np.ndarray) -> np.ndarray:
        """Return suffix norms: entry b covers dimensions from block b on, and the last is 0."""
        suffix_sums = np.cumsum(np.square(columns[::-1], dtype=float), axis=0)[::-1][
            :: self._block
        ]
        return np.sqrt(np.concatenate([suffix_sums, np.zeros((1, *columns.shape[1:]))]))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _required_group_count(df: DataFrame, components_per_group: float) -> int:
    num_rows, max_dims = df.select(F.count("*"), F.max(F.size("vector"))).first()
    return ceil(num_rows * (max_dims or 1) / components_per_group) or 1


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
