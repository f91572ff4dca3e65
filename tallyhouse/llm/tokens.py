"""Encode text as token ids, serialized as little-endian unsigned 32-bit integers."""

import json
import os
from array import array
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    WorkerSingleton,
    byte_lengths,
    from_binary,
    split_by_weight,
    splitmix64,
    counts_to_offsets,
    to_binary,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 32 * 1024**2
SLOT_BITS = 23
# Peak memory during encoding is about 20 times the size of the input text.
STEP_BYTES = 1024**2
WORDS_PER_CALL = 128

# The normalizers and pre-tokenizer pattern that `WordEncoder` requires of an end-of-word vocabulary.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of the combining marks, some of which compose with only one letter case.
COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return a vocabulary's path on the driver, under `folder` or, by default, $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class _AppendableBinaryArray:
    """A binary array that appends in place, avoiding the full copy of an Arrow concatenation."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = from_binary(values, np.uint8)
        self._offsets.extend((offsets[1:] + len(self._data)).tolist())
        self._data += data.data

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class PieceCache:
    """A direct-mapped cache of token ids for pre-tokenized pieces. Only cache misses are encoded.

    Each piece hashes to a slot that points to the last piece stored there. A hit requires the two
    to be equal, so collisions affect speed but not correctness. The cache is cleared when full.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self._size = max_bytes
        self._forget()

    def encode(
        self,
        texts: pa.ListArray,
        encode_misses: Callable[[pa.StringArray], pa.BinaryArray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._pieces.nbytes + self._ids.nbytes > self._size:
            self._forget()
        pieces = texts.flatten()
        slots = _hash_to_slots(pieces)
        entries = self._entry_in.take(slots)
        is_miss = pc.not_equal(self._pieces.take(entries), pieces.view(pa.binary()))
        miss_indices = pc.indices_nonzero(is_miss).to_numpy()
        if len(miss_indices):
            new_pieces = pieces.take(miss_indices).dictionary_encode()
            entries[miss_indices] = len(self._pieces) + new_pieces.indices.to_numpy()
            self._entry_in[slots[miss_indices]] = entries[miss_indices]
            self._pieces.extend(new_pieces.dictionary)
            self._ids.extend(encode_misses(new_pieces.dictionary))
        ids, piece_offsets = from_binary(self._ids.take(entries), TOKEN_ID_DTYPE)
        return ids, piece_offsets[counts_to_offsets(texts.value_lengths().to_numpy())]

    def _forget(self) -> None:
        # Both arrays start with an empty sentinel value, which unused slots point to.
        self._pieces, self._ids = _AppendableBinaryArray(), _AppendableBinaryArray()
        self._entry_in = np.zeros(1 << SLOT_BITS, np.int32)


class WordEncoder:
    """A caching wrapper around `tokenizers` for lowercasing vocabularies with end-of-word suffixes.

    No token spans two words, so each distinct word is tokenized once instead of tokenizing every
    text in full. This produces the same ids several times faster.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._cache = PieceCache()
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._fragile = {
            *COMBINING_MARK_LEAD_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Each text ends with `end_id`."""
        texts = texts.cast(pa.string()).fill_null("")
        id_chunks = []
        counts = []
        for rows in split_by_weight(byte_lengths(texts), STEP_BYTES):
            words = pc.ascii_split_whitespace(self._eased(texts[rows]))
            ids, offsets = self._cache.encode(words, self._encode_words)
            id_chunks.append(np.insert(ids, offsets[1:], self._end_id))
            counts.append(np.diff(offsets) + 1)
        return np.concatenate(id_chunks), counts_to_offsets(np.concatenate(counts))

    def _eased(self, texts: pa.StringArray) -> pa.StringArray:
        """Normalize `Word,` to `word ,` for more cache hits, unless that could change the ids."""
        lowercased = pc.ascii_lower(texts).cast(pa.binary())
        data, offsets = from_binary(lowercased, np.uint8)
        is_letter = data - ord("a") < 26
        is_punct_or_digit = data - ord("!") < 32
        split_points = np.flatnonzero(is_letter[:-1] & is_punct_or_digit[1:]) + 1
        normalized = to_binary(
            np.insert(data, split_points, ord(" ")),
            offsets + np.searchsorted(split_points, offsets),
        )
        skip_normalization = [
            any(substring in text for substring in self._fragile)
            for text in lowercased.to_pylist()
        ]
        return pc.if_else(
            pa.array(skip_normalization, pa.bool_()),
            texts,
            normalized.view(pa.string()),
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        # Sort alphabetic words first so that they are batched separately from the rest.
        sort_indices = pc.array_sort_indices(
            pc.utf8_is_alpha(words), order="descending"
        )
        ids, counts = [], []
        for batch in batched(
            words.take(sort_indices).to_numpy(zero_copy_only=False), WORDS_PER_CALL
        ):
            [batch_ids] = self._library_ids([" ".join(batch)])
            word_ends = np.flatnonzero(self._ends_word[batch_ids])
            if len(word_ends) == len(batch) and "".join(batch).isalpha():
                counts.append(np.diff(word_ends, prepend=-1))
            else:
                counts.append([len(word_ids) for word_ids in self._library_ids(batch)])
            ids.append(batch_ids)
        encoded = to_binary(
            np.concatenate(ids), counts_to_offsets(np.concatenate(counts))
        )
        return encoded.take(pc.array_sort_indices(sort_indices))

    def _library_ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]


def broadcast_word_encoder(
    spark: SparkSession, path: str | Path, end_id: int
) -> WorkerSingleton[WordEncoder]:
    """Broadcast a `tokenizers` file to the executors. Raise ValueError if it is unsupported."""
    definition = Path(path).read_text(encoding="utf-8")
    match json.loads(definition):
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {"pretokenizers": [{"pattern": {"Regex": pattern}}, *_]},
            "model": {"end_of_word_suffix": str()},
        } if (
            pattern == WORD_PATTERN
            and [normalizer["type"] for normalizer in normalizers] == WORD_NORMALIZERS
        ):
            return WorkerSingleton(
                spark, _build_single_threaded_encoder, definition, end_id
            )
    raise ValueError(f"{path} is not a lower-casing vocabulary with word ends")


def _build_single_threaded_encoder(definition: str, end_id: int) -> WordEncoder:
    """Build an encoder with parallelism disabled, since Spark already runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition, end_id)


def _hash_to_slots(pieces: pa.StringArray) -> np.ndarray:
    """Map each piece to a cache slot by hashing its length and its first and last eight bytes."""
    data, offsets = from_binary(pieces, np.uint8)
    uint64_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets).view(np.uint64)
    hashes = uint64_windows[offsets[:-1]] << 8 * (8 - np.minimum(lengths, 8))
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] += splitmix64(
        uint64_windows[offsets[long_indices + 1] - 8] + lengths[long_indices]
    )
    return (splitmix64(hashes) >> 64 - SLOT_BITS).view(np.int64)
