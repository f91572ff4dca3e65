"""Order MinHash fingerprints implemented with built-in Spark functions.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each word k-mer
is tagged with its occurrence number, so repeats are counted. Each slot selects its smallest k-mers,
restores their text order and hashes them as a tuple. Two texts match in a slot only if they share
those k-mers in the same order, so unlike MinHash, similarity also drops when passages are reordered.

Each slot orders the k-mers by their position on a hash ring, starting from a slot-specific point.
This requires one sort per text instead of one per slot.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import evaluate_once, or_empty
from tallyhouse.llm.columns import lower_bound

# Kana and Han are written without spaces, so each character is treated as a word.
WORD_PATTERN = r"[^\s\u3040-\u9fff]+|[\u3040-\u9fff]"
DIGITS_PER_SLOT = 8
# Each k-mer is packed into a long: hash in the upper 32 bits, position in the lower 32.
POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `slots` tuples, each holding `tuple_size` k-mers of `k` words."""

    k: int = 2
    tuple_size: int = 2
    slots: int = 64

    def fingerprint(self, text: Column) -> Column:
        """Return a fingerprint with eight hex digits per slot, ignoring whitespace between words.

        This is a deterministic per-row expression that needs no shuffle and is unaffected by
        duplicate rows, empty tables or other columns. Null, empty and blank texts share one
        fingerprint. Trailing k-mers are truncated, so even a single word produces a k-mer. Runs in
        O(n log n) for n words, regardless of how often they repeat.
        """
        words = F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)
        kmers = evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._sorted_kmers
        )
        return evaluate_once(evaluate_once(kmers, _build_hash_ring), self._signature)

    def likeness(self, a: Column, b: Column) -> Column:
        """Estimate from two fingerprints the fraction of k-mers their texts share in the same order.

        A slot matches only if its whole tuple does, so the estimate is the `tuple_size`-th root of
        the fraction of matching slots. It ranges from 0 to 1, and is null if either input is null.
        """
        slot_hashes = (
            F.regexp_extract_all(signature, F.lit("." * DIGITS_PER_SLOT), 0)
            for signature in (a, b)
        )
        slot_matches = F.zip_with(*slot_hashes, lambda left, right: left == right)
        return (F.array_size(F.array_remove(slot_matches, False)) / self.slots) ** (
            1 / self.tuple_size
        )

    def _sorted_kmers(self, word_hashes: Column) -> Column:
        def build_kmer(word_hash: Column, idx: Column) -> Column:
            next_hashes = (
                F.get(word_hashes, idx + offset) for offset in range(1, self.k)
            )
            return _pack_hash_and_position(F.xxhash64(word_hash, *next_hashes), idx)

        return F.sort_array(F.transform(word_hashes, build_kmer))

    def _signature(self, ring: Column) -> Column:
        def take_from_ring(start_idx: Column) -> Column:
            size = F.greatest(F.size(ring), F.lit(1))
            return F.array(
                *(
                    F.get(ring, (start_idx + offset) % size)
                    for offset in range(self.tuple_size)
                )
            )

        def compare_positions(a: Column, b: Column) -> Column:
            diff = a.bitwiseAND(POSITION_MASK) - b.bitwiseAND(POSITION_MASK)
            return F.coalesce(diff.cast("int"), F.lit(0))

        def hash_slot(point: Column) -> Column:
            ordered_kmers = F.array_sort(
                evaluate_once(lower_bound(ring, point), take_from_ring),
                compare_positions,
            )
            digest = F.xxhash64(point, F.transform(ordered_kmers, _hash_bits))
            return F.lpad(F.hex(F.shiftrightunsigned(digest, 32)), DIGITS_PER_SLOT, "0")

        points = (
            f"{2**64 * slot_idx // self.slots - 2**63}L"
            for slot_idx in range(self.slots)
        )
        return F.lower(
            F.array_join(
                F.transform(F.expr(f"array({', '.join(points)})"), hash_slot), ""
            )
        )


def _build_hash_ring(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence number, then sort by the new hash."""

    def rehash_with_occurrence(kmer: Column, idx: Column) -> Column:
        is_repeat = F.get(kmers, idx - 1) >= _hash_bits(kmer)
        occurrence = F.when(
            is_repeat, idx - lower_bound(kmers, _hash_bits(kmer))
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(_hash_bits(kmer) + occurrence), kmer.bitwiseAND(POSITION_MASK)
        )

    return F.sort_array(F.transform(kmers, rehash_with_occurrence))


def _hash_bits(kmer: Column) -> Column:
    return kmer.bitwiseAND(~POSITION_MASK)


def _pack_hash_and_position(digest: Column, position: Column) -> Column:
    return _hash_bits(digest).bitwiseOR(position)
