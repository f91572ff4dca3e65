"""Byte-level BPE tokenizer that loads a ranks file and selects merges with a segment tree.

Each pre-tokenized piece starts as one token per byte. A segment tree over the byte positions stores
the minimum (rank, position) of the pairs starting there, so its root is the leftmost lowest-rank
pair. A merge updates three leaves: the merged token, the absorbed token and the preceding token. A
piece of n bytes therefore takes O(n log n), compared with O(n^2) when rescanning for each merge.

Merging is vectorized by storing the trees of many pieces as rows of one array and applying one merge
per tree per step. Small batches, which very long pieces always form, are merged one piece at a time.
"""

import base64
from array import array
from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyhouse.llm.batches import (
    WorkerSingleton,
    byte_lengths,
    from_binary,
    map_values,
    split_by_weight,
    counts_to_offsets,
    to_binary,
)
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, PieceCache

# The pre-tokenization pattern used with the public 50,000-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches characters missing from Arrow's Unicode tables: recently assigned or still unassigned.
UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

PIECES_TYPE = pa.list_(pa.string())
NO_TOKEN = -1
NO_MERGE = np.iinfo(np.int64).max
POSITION_BITS = 32
# Leaves per vectorized batch; larger batches would not fit in the CPU cache.
LEAVES_PER_STEP = 1 << 16
# Below this many trees, NumPy's per-step overhead makes plain Python faster.
MIN_TREES_PER_STEP = 32


class BytePairEncoding:
    """Column functions that convert between text and token ids packed as little-endian uint32.

    They run row by row with no shuffle, so duplicate rows, empty tables and other columns need no
    special handling. Null is treated as empty, and empty input gives empty output. Texts and pieces
    are never truncated. Ties in rank are broken by merging the leftmost pair first. Special tokens
    are not supported and are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
    ):
        self._codec = WorkerSingleton(spark, BpeCodec, read_ranks(ranks_file), pattern)

    def encode(self, text: Column) -> Column:
        return map_values(lambda texts: self._codec.get().encode(texts), text, "binary")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        return map_values(
            lambda values: self._codec.get().decode(values), ids, "binary"
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single UDF call, returning a struct of `ids` and `decoded` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            codec = self._codec.get()
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return map_values(
            encode_and_decode, text, "struct<ids: binary, decoded: binary>"
        )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a file with a Base64 token and its rank on each line. All 256 bytes must be tokens."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class PreTokenizer:
    """Splits texts into pieces that match a regex pattern.

    Regex engines disagree on whether recently added Unicode characters are letters. The `regex`
    module is the fastest, but the `tokenizers` engine has the same Unicode tables as tiktoken, so
    it is used as a fallback for the few texts that contain such characters.
    """

    def __init__(self, pattern: str):
        self._fast = regex.compile(pattern)
        self._exact = Split(Regex(pattern), "removed", invert=True)

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string()).fill_null("")
        fallback_mask = pc.match_substring_regex(
            texts, UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        matches_per_text = (
            self._matches(text.as_py(), use_fallback)
            for text, use_fallback in zip(texts, fallback_mask)
        )
        return pa.concat_arrays(
            [pa.array([matches], PIECES_TYPE) for matches in matches_per_text]
        )

    def _matches(self, text: str, use_fallback: bool) -> list[str]:
        if use_fallback:
            return [piece for piece, _ in self._exact.pre_tokenize_str(text)]
        return self._fast.findall(text)


class BpeCodec:
    """Per-worker BPE encoder and decoder for Arrow arrays. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._splitter = PreTokenizer(pattern)
        self._cache = PieceCache()
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = to_binary(
            np.array(list(ranks.values()), TOKEN_ID_DTYPE), np.arange(len(ranks) + 1)
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

        token_by_rank = {rank: token for token, rank in ranks.items()}
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        ids = range(max(token_by_rank) + 2)
        self._spellings = pa.array(
            [token_by_rank.get(rank, unknown_token) for rank in ids]
        )

        self._merges = merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # Lookups of unknown pairs return index -1, which selects the trailing NO_MERGE sentinel.
        leaves = (rank << POSITION_BITS for rank in merges.values())
        self._pair_leaves = np.array([*leaves, NO_MERGE])

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return to_binary(
            *self._cache.encode(self._splitter.pieces(texts), self._encode_pieces)
        )

    def decode(self, values: pa.Array) -> pa.BinaryArray:
        ids, row_offsets = from_binary(values.fill_null(b""), TOKEN_ID_DTYPE)
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data, token_offsets = from_binary(token_bytes, np.uint8)
        return to_binary(data, token_offsets[row_offsets])

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Merge pieces in buckets of similar length. An exact vocabulary match takes precedence."""
        pieces = pieces.cast(pa.binary())
        tree_heights = np.frexp(byte_lengths(pieces) - 1)[1]
        merged = []
        for height in np.unique(tree_heights).tolist():
            bucket = pieces.filter(tree_heights == height)
            for row_slice in split_by_weight(
                np.full(len(bucket), 1 << height), LEAVES_PER_STEP
            ):
                merged.append(self._merge(bucket[row_slice], height))
        inverse_permutation = np.argsort(np.argsort(tree_heights, kind="stable"))
        exact_match_ids = self._token_ids.take(pc.index_in(pieces, self._tokens))
        return pc.coalesce(
            exact_match_ids, pa.concat_arrays(merged).take(inverse_permutation)
        )

    def _merge(self, pieces: pa.BinaryArray, height: int) -> pa.BinaryArray:
        """Apply BPE merges to pieces of at most 2^`height` bytes until no mergeable pair remains."""
        if len(pieces) >= MIN_TREES_PER_STEP:
            return self._merge_together(pieces, height)
        return pa.array(
            [self._merge_alone(piece) for piece in pieces.to_pylist()], pa.binary()
        )

    def _merge_alone(self, piece: bytes) -> bytes:
        # A sentinel follows the last byte. Through index -1, it also precedes the first.
        tokens = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), NO_TOKEN]
        prev_pos = array("i", range(-1, len(piece)))
        next_pos = array("i", range(1, len(tokens)))

        def merge_priority(pos: int) -> int:
            rank = self._merges.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            return NO_MERGE if rank is None else rank << POSITION_BITS | pos

        tree = MinSegmentTree(map(merge_priority, range(len(piece))))
        while tree.least() != NO_MERGE:
            rank, left = divmod(tree.least(), 1 << POSITION_BITS)
            right, previous = next_pos[left], prev_pos[left]
            tokens[left], tokens[right] = rank, NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for pos in (right, left) if previous < 0 else (right, previous, left):
                tree.update(pos, merge_priority(pos))
        return np.array(
            [token for token in tokens if token != NO_TOKEN], TOKEN_ID_DTYPE
        ).tobytes()

    def _merge_together(self, pieces: pa.BinaryArray, height: int) -> pa.BinaryArray:
        data, offsets = from_binary(pieces, np.uint8)
        # One row per piece, padded with at least one sentinel to separate it from the next.
        width = (1 << height) + 1
        token_matrix = np.full((len(pieces), width), NO_TOKEN)
        token_matrix[np.arange(width) < np.diff(offsets)[:, None]] = self._byte_ids[
            data
        ]
        tokens = token_matrix.ravel()
        positions = np.arange(token_matrix.size)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def merge_priority(pos: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                tokens[pos] << 32 | tokens[next_pos[pos]]
            )
            return self._pair_leaves[pair_indices] | pos

        trees = BatchedMinSegmentTree(
            merge_priority(positions).reshape(token_matrix.shape)[:, :-1]
        )
        active_rows = np.arange(len(pieces))
        while len(active_rows := active_rows[trees.least(active_rows) != NO_MERGE]):
            rank, left = np.divmod(trees.least(active_rows), 1 << POSITION_BITS)
            right, previous = next_pos[left], prev_pos[left]
            tokens[left], tokens[right] = rank, NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            changed_positions = np.concatenate(
                [previous[tokens[previous] != NO_TOKEN], left, right]
            )
            trees.update(
                *np.divmod(changed_positions, width), merge_priority(changed_positions)
            )

        token_mask = token_matrix != NO_TOKEN
        return to_binary(
            token_matrix[token_mask].astype(TOKEN_ID_DTYPE),
            counts_to_offsets(token_mask.sum(axis=1)),
        )


class MinSegmentTree:
    """An array-backed min segment tree. Node n has children 2n and 2n + 1; leaves are stored last."""

    def __init__(self, leaves: Iterable[int]):
        self._nodes = nodes = (array("q", leaves) or array("q", [NO_MERGE])) * 2
        self._width = len(nodes) // 2
        for node in reversed(range(1, self._width)):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def least(self) -> int:
        return self._nodes[1]

    def update(self, position: int, value: int) -> None:
        nodes, node = self._nodes, position + self._width
        while node and nodes[node] != value:
            nodes[node] = value
            value = min(value, nodes[node ^ 1])
            node >>= 1


class BatchedMinSegmentTree:
    """Vectorized min segment trees, one per row of `leaves`. The width must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        self._width = level_width = leaves.shape[1]
        nodes = np.concatenate([np.empty_like(leaves), leaves], axis=1)
        while level_width > 1:
            children = nodes[:, level_width : 2 * level_width]
            nodes[:, level_width // 2 : level_width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level_width //= 2
        self._nodes = nodes.ravel()

    def least(self, tree_indices: np.ndarray) -> np.ndarray:
        return self._nodes[tree_indices * (2 * self._width) + 1]

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, values: np.ndarray
    ) -> None:
        nodes = self._nodes
        tree_offsets = tree_indices * (2 * self._width)
        node = positions + self._width
        nodes[tree_offsets + node] = values
        for _ in range(self._width.bit_length() - 1):
            child = tree_offsets + node
            node >>= 1
            nodes[tree_offsets + node] = np.minimum(nodes[child], nodes[child ^ 1])
