"""Re-Pair compression of token ids into a grammar whose rules each replace a frequent pair.

Based on Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000). Each pass replaces all
frequent pairs rather than one at a time. Overlaps are resolved in favor of the more frequent pair.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.batches import splitmix64, counts_to_offsets
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbols below `first_rule` are token ids. Symbol `first_rule + r` expands to the pair `rules[r]`,
    and `lengths[r]` is the number of token ids in its full expansion.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, min_count: int) -> Self:
        """Build a grammar by replacing pairs until none occurs at least `min_count` times."""
        size = len(token_ids)
        first_rule = int(token_ids.max(initial=0)) + 1
        symbols = token_ids.astype(np.int32)
        is_active = np.ones(size, bool)
        next_idx = np.arange(1, size + 1, dtype=np.int32)
        prev_idx = np.arange(-1, size, dtype=np.int32)
        rules = [np.empty((0, 2), np.int32)]
        lengths = [np.empty(0, np.int64)]
        next_rule = first_rule

        # Candidate start positions of frequent pairs. An existing pair's count can only decrease,
        # so infrequent pairs are pruned permanently.
        candidates = np.arange(max(size - 1, 0))
        while len(candidates):
            pairs = np.stack(
                [symbols[candidates], symbols[next_idx[candidates]]], axis=1
            )
            frequent_idx, pair_ids, counts = _find_frequent_values(
                pairs.view(np.uint64).ravel(), min_count
            )
            if not len(candidates := candidates[frequent_idx]):
                break

            selected = _select_non_overlapping(
                next_idx[candidates[:-1]] == candidates[1:], pair_ids, counts
            )
            meets_threshold = (
                np.bincount(pair_ids[selected], minlength=len(counts))
                >= (min_count + 1) // 2
            )
            selected = selected[meets_threshold[pair_ids[selected]]]
            left = candidates[selected]
            rule_ids = (np.cumsum(meets_threshold) - 1)[pair_ids[selected]]
            right = next_idx[left]
            successors = next_idx[right]

            representatives = np.empty(np.count_nonzero(meets_threshold), np.int64)
            representatives[rule_ids] = np.arange(len(rule_ids))
            rules.append(
                np.stack(
                    [symbols[left[representatives]], symbols[right[representatives]]],
                    axis=1,
                )
            )
            lengths.append(successors[representatives] - left[representatives])
            symbols[left], is_active[right] = next_rule + rule_ids, False
            next_idx[left], prev_idx[successors] = successors, left
            next_rule += len(representatives)

            is_candidate = np.zeros(size, bool)
            is_candidate[candidates] = is_candidate[prev_idx[left[left > 0]]] = True
            is_candidate[prev_idx[size]] = False
            candidates = np.flatnonzero(is_candidate & is_active)
        return cls(
            first_rule,
            np.concatenate(rules),
            np.concatenate(lengths),
            symbols[is_active],
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in [`start`, `stop`), expanding only the rules covering that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.lengths]
        )
        offsets = counts_to_offsets(symbol_lengths[self.symbols]) - start
        start_idx = np.searchsorted(offsets, 0, "right") - 1
        stop_idx = np.searchsorted(offsets, stop - start)
        symbols = self.symbols[start_idx:stop_idx]
        positions = offsets[start_idx:stop_idx]

        token_ids = np.empty(stop - start, TOKEN_ID_DTYPE)
        while len(symbols) and len(token_ids):
            # Symbols are sorted by position, so only the first and last can be out of range.
            is_before_range = positions[0] + symbol_lengths[symbols[0]] <= 0
            in_range = slice(
                int(is_before_range), np.searchsorted(positions, len(token_ids))
            )
            symbols = symbols[in_range]
            positions = positions[in_range]
            # Rule symbols are also written, then overwritten by their first in-range token id.
            token_ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            children = self.rules.take(
                symbols[nonterminal_idx] - self.first_rule, axis=0
            )
            symbols = children.ravel()
            positions = positions[nonterminal_idx]
            positions = np.stack(
                [positions, positions + symbol_lengths[children[:, 0]]], axis=1
            ).ravel()
        return token_ids


def _find_frequent_values(
    values: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of frequent values, their dense group ids, and the count for each group.

    A hash table maps equal values to one representative index. Values that collide with a different
    value in their slot are rehashed and retried.
    """
    hash_bits = len(values).bit_length()
    hash_table = np.empty(1 << hash_bits, np.int32)
    representatives = np.empty(len(values), np.int64)
    pending_idx = np.arange(len(values))
    while len(pending_idx):
        values = splitmix64(values)
        slots = (values >> 64 - hash_bits).view(np.int64)
        hash_table[slots] = np.arange(len(pending_idx), dtype=np.int32)
        slot_owners = hash_table.take(slots).astype(np.int64)
        representatives[pending_idx] = pending_idx.take(slot_owners)
        collisions = np.flatnonzero(values.take(slot_owners) != values)
        pending_idx = pending_idx[collisions]
        values = values[collisions]

    counts = np.bincount(representatives)
    frequent_groups = np.flatnonzero(counts >= min_count)
    group_ids = np.full(len(counts), -1, np.int32)
    group_ids[frequent_groups] = np.arange(len(frequent_groups))
    group_ids = group_ids.take(representatives)
    frequent_idx = np.flatnonzero(group_ids >= 0)
    return (
        frequent_idx,
        group_ids[frequent_idx].astype(np.int64),
        counts[frequent_groups],
    )


def _select_non_overlapping(
    overlaps: np.ndarray, pair_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of pair occurrences that outrank their overlapping neighbors.

    `overlaps[i]` is true if occurrences i and i + 1 share a symbol. Pairs are ranked by frequency,
    with ties broken by a hash of the pair id. In a run of one symbol, every other occurrence is
    selected.
    """
    tiebreakers = np.arange(len(counts), dtype=np.uint32) * np.uint32(0x9E3779B1)
    priority_diff = np.diff((counts << 32 | tiebreakers)[pair_ids])
    is_rejected = np.zeros(len(pair_ids), bool)
    is_rejected[:-1] = overlaps & (priority_diff > 0)
    is_rejected[1:] |= overlaps & (priority_diff < 0)

    repeats = np.flatnonzero(overlaps & (priority_diff == 0)) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    is_rejected[repeats[(repeats - run_start) % 2 == 0]] = True
    return np.flatnonzero(~is_rejected)
