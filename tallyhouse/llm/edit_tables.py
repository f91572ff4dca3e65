"""Block lookup tables for the minimum-cost edits that make conversation roles alternate.

The roles of a valid conversation match `(s?(ua)+)?`, which a four-state automaton accepts. The cost
of repairing a suffix of the rows is a vector with one entry per state. After subtracting the minimum
entry, only a few dozen distinct vectors exist, regardless of conversation length. The effect of
every possible block of rows on every such vector is therefore precomputed, as in the Method of Four
Russians.

A backward pass looks up the vector at the end of each block. Each block is then expanded backward
from that vector, giving the exact suffix cost for every row. A forward pass selects the edits,
breaking ties alphabetically to produce the lexicographically smallest edit script.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Inserts required to complete a conversation, indexed by state.
CLOSING_EDITS = ("", 2 * INSERT, INSERT, "")

# A row's symbol is the target state of its role (0 for an unrecognized role), plus `TRUNCATED` if
# its text is truncated. Rows that must be deleted are encoded as `UNUSABLE`.
TRUNCATED, UNUSABLE = 4, 8
SYMBOLS = range(UNUSABLE + 1)
BLOCK_SIZE = 4

CostVector = tuple[int, ...]


def next_turn_state(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


class EditTables:
    """Precomputed transition tables over normalized cost vectors.

    Vectors are referenced by index. `END` is the index of the vector at the end of a conversation.
    """

    END = 0

    def __init__(self, block: int = BLOCK_SIZE):
        self._block = block
        self.vectors = [
            tuple(EDIT_COSTS[INSERT] * len(inserts) for inserts in CLOSING_EDITS)
        ]
        self._before_row, self._choices = [], []
        for suffix_costs in self.vectors:
            best = [
                [
                    min(_enumerate_transitions(s, state, suffix_costs))
                    for state in STATES
                ]
                for s in SYMBOLS
            ]
            self._before_row.append(
                [self._number([cost for cost, *_ in row]) for row in best]
            )
            self._choices.append([[choice[1:] for choice in row] for row in best])

        # Indexed by the vector after a block, then by the block's symbols in reverse order.
        self._before_block = np.arange(len(self.vectors))
        for _ in range(block):
            self._before_block = np.array(self._before_row, np.uint8)[
                self._before_block
            ]

    def script(
        self, symbols: list[int], vector: int, state: int
    ) -> tuple[str, list[int]]:
        """Return the edit script and the state after each edit.

        `state` is the state before the rows, and `vector` is the cost vector after them.
        """
        blocks = self._blocks(symbols)
        end_vectors = []
        for block in reversed(blocks):
            end_vectors.append(vector)
            vector = self._before_block.item(vector, *reversed(block))

        choices = []
        for block, end_vector in zip(blocks, reversed(end_vectors)):
            for symbol, next_vector in zip(block, self._expanded(block, end_vector)):
                choices.append(self._choices[next_vector][symbol][state])
                state = choices[-1][1][-1]
        del choices[len(symbols) :]
        return "".join(edits for edits, _ in choices), [
            s for _, path in choices for s in path
        ]

    def vectors_before(self, symbols: list[int]) -> list[int]:
        """Map each possible cost vector after these rows to the cost vector before them."""
        vectors = np.arange(len(self.vectors))
        for block in reversed(self._blocks(symbols)):
            vectors = self._before_block[vectors, *reversed(block)]
        return vectors.tolist()

    def _blocks(self, symbols: list[int]) -> list[tuple[int, ...]]:
        """Split into blocks, padding the last with `UNUSABLE`, which costs the same in every state."""
        return list(
            batched(
                [*symbols, *[UNUSABLE] * (-len(symbols) % self._block)], self._block
            )
        )

    def _expanded(self, block: tuple[int, ...], end_vector: int) -> list[int]:
        """Return the cost vector after each row of a block."""
        vectors = [end_vector]
        for symbol in block[:0:-1]:
            vectors.append(self._before_row[vectors[-1]][symbol])
        return vectors[::-1]

    def _number(self, costs: list[int]) -> int:
        normalized = tuple(cost - min(costs) for cost in costs)
        if normalized not in self.vectors:
            self.vectors.append(normalized)
        return self.vectors.index(normalized)


def _enumerate_transitions(
    symbol: int, state: int, suffix_costs: CostVector
) -> Iterator[tuple[int, str, list[int]]]:
    """Yield (cost including the suffix, edits, resulting states) for each way to consume one row.

    Two inserts return to the same speaker's turn, so a third is never optimal.
    """
    role = symbol % TRUNCATED
    truncation_penalty = TRUNCATION_COST * (symbol >= TRUNCATED)
    path = []
    for num_inserts in range(3):
        transitions = [(DELETE, state, 0)]
        if symbol != UNUSABLE:
            transitions.append((REROLE, next_turn_state(state), truncation_penalty))
            if role == next_turn_state(state) or (state, role) == (START, AFTER_SYSTEM):
                transitions.append((KEEP, role, truncation_penalty))
        for edit, next_state, penalty in transitions:
            cost = (
                num_inserts * EDIT_COSTS[INSERT]
                + EDIT_COSTS[edit]
                + penalty
                + suffix_costs[next_state]
            )
            yield cost, num_inserts * INSERT + edit, [*path, next_state]
        state = next_turn_state(state)
        path.append(state)
