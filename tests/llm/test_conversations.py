"""Check conversation repair against a reference search. All conversation turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise, product

import pytest

from tallyhouse.llm.conversations import (
    compute_repair_edits,
    build_repair_report,
    apply_repair_edits,
)
from tallyhouse.llm.edit_tables import CLOSING_EDITS, START, TRUNCATED, EditTables
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Find the minimum-cost edit script for (role, text, fault) rows by best-first search.

    Return (cost, edit script, repaired turns).
    """
    queue, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, script, position, role_initials, turns = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, turns
        visited.add((position, role_initials[-1:]))
        candidate_edits = [(2, "I", 0, [(role, "")]) for role in ROLES]
        if position < len(rows):
            role, text, fault = rows[position]
            candidate_edits.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = fault == "truncated"
                candidate_edits.append((penalty, "K", 1, [(role, text)]))
                candidate_edits += [
                    (2 + penalty, "R", 1, [(new_role, text)]) for new_role in ROLES
                ]
        for edit_cost, edit, rows_consumed, new_turns in candidate_edits:
            next_initials = role_initials + "".join(
                role[:1] or "?" for role, _ in new_turns
            )
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + edit,
                    position + rows_consumed,
                    next_initials,
                    turns + new_turns,
                ),
            )


def expected_report(rows: list[tuple]) -> tuple:
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for _, turn, role, text in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    classified_rows = []
    for i, (_, role, text) in enumerate(rows):
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        is_duplicate = any(row[1:] == (role, text) for row in rows[:i])
        faults = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        classified_rows.append(
            (role, text, next((name for name in faults if faults[name]), None))
        )
    turn_numbers = {turn for turn, *_ in rows} - {None}
    cost, script, turns = find_min_cost_repair(classified_rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(row[2] == fault for row in classified_rows)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(classified_rows)
        ),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )


def random_rows(
    seed: int, conv_id: int | None, num_rows: int, turn_numbers: list
) -> list[tuple]:
    rng = random.Random(seed)
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    )
    endings = [".", "!\n", "? ", "", "…"]

    def generate_text() -> str | None:
        text = f"turn {rng.randrange(3 * num_rows)}{rng.choice(endings)}"
        return text if rng.random() < 0.9 else rng.choice([None, "", " \t"])

    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), generate_text())
        for _ in range(num_rows)
    ]


def collect_repair_reports(edits_df, expected_ids_df=None) -> dict:
    return {
        row[0]: tuple(row[1:])
        for row in build_repair_report(edits_df, expected_ids_df).collect()
    }


@pytest.mark.parametrize("block", [1, 3, 4])
def test_edit_tables_return_lexicographically_smallest_min_cost_script(block):
    tables = EditTables(block)
    rng = random.Random(block)
    short_sequences = (
        list(sequence)
        for size in range(1, 5)
        for sequence in product(range(9), repeat=size)
    )
    long_sequences = (
        [rng.randrange(9) for _ in range(rng.randrange(5, 40))] for _ in range(200)
    )
    for symbols in (*short_sequences, *long_sequences):
        fault_role_pairs = (divmod(symbol, TRUNCATED) for symbol in symbols)
        rows = [
            ("xsua"[role], "", (None, "truncated", "blank")[fault])
            for fault, role in fault_role_pairs
        ]
        edits, states = tables.script(symbols, tables.END, START)
        assert edits + CLOSING_EDITS[states[-1]] == find_min_cost_repair(rows)[1]


@pytest.mark.parametrize("part_rows", [4096, 7])
def test_reports_match_reference_regardless_of_chunk_size(spark, part_rows):
    rows = [
        row
        for n in range(60)
        for row in random_rows(n, n, 1 + n % 12, [None, *range(14)])
    ]
    rows += random_rows(1, 100, 300, list(range(-50, 900)))
    rows += random_rows(2, None, 40, [None])
    rows += [(101, 3, "user", "Again.")] * 50 + [(102, 0, "user", "long " * 200_000)]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA).repartition(5)
    )
    grouped = groupby(sorted(rows, key=lambda row: str(row[0])), lambda row: row[0])
    expected = {
        conv_id: expected_report(list(conv_rows)) for conv_id, conv_rows in grouped
    }
    assert collect_repair_reports(compute_repair_edits(turns_df, part_rows)) == expected


def test_long_conversation_is_split_into_bounded_chunks(spark):
    turns_df = spark.createDataFrame([(1, None, "user", "Hello.")] * 500, TURN_SCHEMA)
    chunk_sizes = (
        compute_repair_edits(turns_df, 16)
        .filter("edit != 'I'")
        .groupBy("part")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in chunk_sizes) == 500
        and max(row["count"] for row in chunk_sizes) <= 16
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi there"),
        (1, 5, "user", "Bye."),
    ]
    edits_df = compute_repair_edits(spark.createDataFrame(rows, TURN_SCHEMA))
    # KKDRKI also costs 8, but loses the lexicographic tie-break.
    assert collect_repair_reports(edits_df)[1][:-1] == (2, 0, 1, 1, 3, 8, "KKDDR")
    turns = (
        apply_repair_edits(edits_df)
        .orderBy("part", "step")
        .select("role", "text")
        .collect()
    )
    assert list(map(tuple, turns)) == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Bye."),
    ]


def test_empty_conversation_is_reported_only_if_expected(spark):
    edits_df = compute_repair_edits(spark.createDataFrame([], TURN_SCHEMA))
    assert collect_repair_reports(edits_df) == {}
    expected_ids_df = spark.createDataFrame([(4,), (4,)], "conv_id int")
    assert collect_repair_reports(edits_df, expected_ids_df) == {
        4: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    }
