"""Per-task shingling, one-permutation MinHash with LSH banding, and exact Jaccard comparison.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import (
    from_binary,
    splitmix64,
    sorted_distinct,
    counts_to_offsets,
    string_hashes,
    to_binary,
)

SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, bands: array<long>>"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A shingle is `words` consecutive words, or the whole text if it is shorter. Words are split on
    ASCII whitespace, and only A to Z are lowercased. The number of bands is chosen so that a pair
    exactly at the threshold shares no band with probability at most `miss_chance`. The false
    negative rate is far lower for more similar pairs.
    """

    percent: int = 80
    words: int = 5
    bins_per_band: int = 7
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.bins_per_band
        return (
            1
            if collision_prob == 1
            else ceil(log(self.miss_chance) / log(1 - collision_prob))
        )

    def shingle_sets(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        is_word = pc.not_equal(tokens.flatten(), "")
        text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
        word_counts = np.bincount(text_indices, minlength=len(texts))

        # Pad each text with zeros so that its shingles don't extend into the next text.
        pad_indices = np.repeat(np.cumsum(word_counts), self.words)
        word_hashes = np.insert(
            string_hashes(tokens.flatten().filter(is_word)), pad_indices, 0
        )
        shingles = np.zeros(len(word_hashes) - self.words, np.uint64)
        for shift, multiplier in enumerate(_odd_multipliers(self.words)):
            shingles += word_hashes[shift : shift + len(shingles)] * multiplier
        shingles = splitmix64(shingles)

        sizes = np.maximum(word_counts - self.words + 1, word_counts > 0)
        spans = zip(
            counts_to_offsets(word_counts + self.words).tolist(), sizes.tolist()
        )
        sets = [
            sorted_distinct(shingles[start : start + size]) for start, size in spans
        ]
        return to_binary(
            np.concatenate(sets), counts_to_offsets([len(hashes) for hashes in sets])
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return a `SKETCH_SCHEMA` struct per text: set size, 128-bit set digest and band keys."""
        sets = self.shingle_sets(texts)
        shingles, offsets = from_binary(sets, np.uint64)
        signatures = compute_signatures(
            shingles, offsets, self.bands * self.bins_per_band
        )
        band_hashes = signatures.reshape(len(texts), self.bands, -1) @ _odd_multipliers(
            self.bins_per_band
        )
        keys = splitmix64(band_hashes + np.arange(self.bands, dtype=np.uint64)).view(
            np.int64
        )
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": [xxhash.xxh3_128_digest(hashes.as_buffer()) for hashes in sets],
            "bands": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.bands, keys.ravel()
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def are_alike(self, left: bytes, right: bytes) -> bool:
        """Return whether two sets from `shingle_sets` meet the similarity threshold."""
        a = np.frombuffer(left, np.uint64)
        b = np.frombuffer(right, np.uint64)
        return self._suffices(
            len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
        )

    def spanning_links(
        self, sets: pa.Array, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges between `groups` to connect all that contain similar shingle sets.

        Each set in turn acts as a star centre and is compared with all sets outside its group in
        one vectorised pass. Sets in the largest group never need to be centres, and sets with too
        many unique shingles to reach the threshold are pruned.
        """
        shingles, offsets = from_binary(sets, np.uint64)
        sizes, groups = np.diff(offsets), groups.copy()
        _, codes, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        shared_counts = np.add.reduceat(doc_freqs[codes] > 1, offsets[:-1])
        pending = self._suffices(shared_counts, sizes, shared_counts)

        group_ids, group_sizes = np.unique(groups, return_counts=True)
        for centre in np.flatnonzero(
            pending & (groups != group_ids[group_sizes.argmax()])
        ):
            pending[centre] = False
            candidates = pending & (groups != groups[centre])
            if candidates.any():
                in_centre = np.zeros(len(doc_freqs), bool)
                in_centre[codes[offsets[centre] : offsets[centre + 1]]] = True
                overlap = np.add.reduceat(in_centre.take(codes), offsets[:-1])
                matched = np.unique(
                    groups[candidates & self._suffices(overlap, sizes, sizes[centre])]
                )
                yield from ((int(groups[centre]), other) for other in matched.tolist())
                groups[np.isin(groups, matched)] = groups[centre]

    def _suffices(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return each sorted set's MinHash signature: its minimum hash in each of `bins` equal ranges.

    Empty bins are densified by copying the first non-empty bin in a probe sequence. The sequence is
    pseudorandom but identical for every set. An empty set produces all zeros.
    """
    sizes = np.diff(offsets)
    bin_indices = ((shingles >> 32) * bins >> 32).view(int)
    slots = np.repeat(np.arange(len(sizes)) * bins, sizes) + bin_indices
    min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
    signatures = np.zeros(len(sizes) * bins, np.uint64)
    is_filled = np.zeros(len(sizes) * bins, bool)
    signatures[slots[min_indices]], is_filled[slots[min_indices]] = (
        shingles[min_indices],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled & np.repeat(sizes > 0, bins))
    empty_bins = empty_slots % bins
    for attempt in count():
        if not len(empty_slots):
            return signatures.reshape(-1, bins)
        probed_bins = (splitmix64(np.arange(bins) + attempt * bins) % bins).view(int)
        source_slots = empty_slots + (probed_bins - np.arange(bins)).take(empty_bins)
        signatures[empty_slots] = signatures.take(source_slots)
        still_empty = np.flatnonzero(~is_filled.take(source_slots))
        empty_slots = empty_slots[still_empty]
        empty_bins = empty_bins[still_empty]


def _odd_multipliers(n: int) -> np.ndarray:
    return splitmix64(np.arange(n)) | 1
