"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark sorts the rows, detects faults and encodes each row as a symbol. Only the symbols are sent to
Python, where `EditTables` computes the minimum-cost edits.

Long conversations are split into parts. Each part is summarized by two small lookup tables: one
propagates the cost vector backward, and the other propagates the automaton state forward. Only
these tables are processed sequentially. Each part is then repaired independently, producing the
same edits as for the unsplit conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyhouse.functions.text import strip
from tallyhouse.llm.batches import WorkerSingleton, map_batches
from tallyhouse.llm.edit_tables import (
    AFTER_USER,
    CLOSING_EDITS,
    EDIT_COSTS,
    DELETE,
    INSERT,
    KEEP,
    START,
    STATES,
    TRUNCATED,
    TRUNCATION_COST,
    UNUSABLE,
    EditTables,
    next_turn_state,
)
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.session import materialize

MAX_ROWS_PER_PART = 4096
FAULTS = ("blank", "duplicate", "truncated")
# Allowed pairs of consecutive roles, identified by their first letters.
VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
INT64_MAX = 2**63 - 1

_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEY = ["conv_id", "part"]
_STEP_TYPE = pa.struct(
    {"edit": "string", "row": "int32", "state": "int32", "cost": "int64"}
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "gaps", *FAULTS, "illegal", "cost"), "int64")
    | dict.fromkeys(("audit", "repaired_sha256"), "string")
)


def compute_repair_edits(
    conversations: DataFrame, max_rows_per_part: int = MAX_ROWS_PER_PART
) -> DataFrame:
    """Return one row per edit in the minimum-cost repair of each conversation.

    The input columns are `conv_id`, `turn`, `role` and `text`. A row's `fault` is the first that
    applies: blank, duplicate (same role and text as an earlier row) or truncated (not ending in
    `.`, `!` or `?`). Each `edit` has a `cost`:

    - K (0): keep the row.
    - R (2): reassign the row to the expected role.
    - D (3): delete the row. Blank and duplicate rows are always deleted.
    - I (2): insert an empty turn.

    Retaining a truncated row adds 1 to the cost. Roles are identified by their first letter. Ties
    are broken by choosing the lexicographically smallest edit script. `part` and `step` define the
    edit order; `old_role` and `role` hold the role before and after the edit.

    Rows are sorted by turn (nulls first), role and text. A null role or text is replaced with a
    single space, and null ids form one conversation. Repeated rows count as duplicates. Texts and
    conversations may be of any length; `max_rows_per_part` only limits how many rows are collected
    together. Empty input produces no edits, and other columns are ignored.
    """
    filled_cols = (
        F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")
    )
    turns_df = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled_cols
    )
    tables = WorkerSingleton(turns_df.sparkSession, EditTables)
    long_convs_df = materialize(
        turns_df.groupBy("conv_id").count().where(F.col("count") > max_rows_per_part),
        "long",
    )
    if long_convs_df.isEmpty():
        return _expand_edits(_group_as_single_part(turns_df), tables)

    short_conv_turns_df, long_conv_turns_df = (
        lookup_join(turns_df, long_convs_df, "conv_id", how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    parts_df = _add_boundary_state(
        _split_into_parts(long_conv_turns_df, max_rows_per_part), tables
    )
    return _expand_edits(
        _group_as_single_part(short_conv_turns_df).unionByName(parts_df), tables
    )


def apply_repair_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired turns from the output of `compute_repair_edits`.

    Sort the result by `part` and `step` to read a conversation in order.
    """
    return edits.where(F.col("edit") != DELETE).select(
        "conv_id", "part", "step", "role", "text"
    )


def build_repair_report(
    edits: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Summarize `compute_repair_edits` output per conversation: faults, edits and a checksum.

    `gaps` counts missing turn numbers between the first and last turn, ignoring nulls. `illegal`
    counts invalid role transitions between adjacent rows. `audit` is the edit script.
    `repaired_sha256` hashes the repaired turns, formatted as `role:text` and joined by newlines.

    A `conv_id` in `expected_ids` with no rows gets zero counts and the hash of the empty string.
    Edits are streamed in order, so only a conversation's `audit` accumulates in memory.
    """
    input_cols = [
        "conv_id",
        "edit",
        "turn",
        "fault",
        "cost",
        "old_role",
        "role",
        "text",
    ]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        reports = (
            (conv_id, *_summarize_edits(group))
            for conv_id, group in groupby(rows, itemgetter(0))
        )
        for chunk in batched(reports, 1000):
            yield pa.record_batch(list(zip(*chunk)), schema=_REPORT_SCHEMA)

    if expected_ids is not None:
        edits = union_by_name(
            [edits, expected_ids.select(F.col("conv_id").cast("long")).distinct()]
        )
    sorted_df = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "step"
    )
    return map_batches(
        sorted_df.select(input_cols),
        summarize_partition,
        from_arrow_schema(_REPORT_SCHEMA).toDDL(),
    )


def _group_as_single_part(df: DataFrame) -> DataFrame:
    """Group each conversation into a single part, using one shuffle."""
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged_df = df.repartition("conv_id").withColumn("is_repeat", occurrence > 1)
    boundary_cols = {
        "vector": F.lit(EditTables.END),
        "state": F.lit(START),
        "is_last": F.lit(True),
    }
    return _collect_part_turns(
        flagged_df.withColumn("part", F.lit(0).cast("long"))
    ).withColumns(boundary_cols)


def _split_into_parts(df: DataFrame, max_rows_per_part: int) -> DataFrame:
    """Split into parts of at most `max_rows_per_part`, even if turn numbers or rows are all equal."""
    row_id = F.monotonically_increasing_id()
    sorted_df = df.withColumn("place", row_id).orderBy(
        "conv_id", *_SORT_COLUMNS, "place"
    )
    indexed_df = materialize(sorted_df.withColumn("place", row_id), "turns")
    first_occurrences_df = (
        indexed_df.groupBy("conv_id", "role", F.sha2("text", 256))
        .agg(F.min("place").alias("place"))
        .select("place", F.lit(False).alias("is_repeat"))
    )
    flagged_df = indexed_df.join(first_occurrences_df, "place", "left").fillna(
        {"is_repeat": True}
    )
    return materialize(
        _collect_part_turns(
            flagged_df.selectExpr("*", f"place div {max_rows_per_part} AS part")
        ),
        "parts",
    )


def _collect_part_turns(df: DataFrame) -> DataFrame:
    last_char = F.right(strip("text"), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    role_code = F.array_position(F.lit([*"sua"]), F.left("role", F.lit(1)))
    symbol = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", role_code + TRUNCATED)
        .otherwise(UNUSABLE)
    )
    turn = F.struct(
        *_SORT_COLUMNS, "is_repeat", "fault", symbol.cast("byte").alias("symbol")
    )
    by_part = df.withColumn("fault", fault).groupBy("conv_id", "part")
    return by_part.agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _add_boundary_state(
    parts_df: DataFrame, tables: WorkerSingleton[EditTables]
) -> DataFrame:
    """Add the cost `vector` after each part, the `state` before it, and an `is_last` flag."""

    def compute_end_states(
        tables: EditTables, symbols: list[int], vector: int
    ) -> list[int]:
        return [tables.script(symbols, vector, state)[1][-1] for state in STATES]

    int_list_type = pa.list_(pa.int32())
    backward_table = _make_part_udf(tables, EditTables.vectors_before, int_list_type)(
        "turns.symbol"
    )
    end_vectors_df = _propagate_across_parts(
        parts_df, F.desc("part"), backward_table, EditTables.END
    )
    with_vectors_df = lookup_join(
        parts_df,
        end_vectors_df.toDF(*_PART_KEY, "vector", "is_last"),
        _PART_KEY,
        match_nulls=True,
    )
    forward_table = _make_part_udf(tables, compute_end_states, int_list_type)(
        "turns.symbol", "vector"
    )
    start_states_df = _propagate_across_parts(
        with_vectors_df, F.asc("part"), forward_table, START
    ).selectExpr(*_PART_KEY, "value AS state")
    return lookup_join(with_vectors_df, start_states_df, _PART_KEY, match_nulls=True)


def _propagate_across_parts(
    parts_df: DataFrame,
    sort_order: Column,
    transition_table: Column,
    initial_value: int,
) -> DataFrame:
    """Scan each conversation's parts in `sort_order` and return the input `value` of each part.

    The first part receives `initial_value`. Each part maps its input through `transition_table` to
    produce the input of the next.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_conv_id = value = None
        for batch in batches:
            values, is_first = [], []
            for conv_id, transitions in zip(
                batch["conv_id"].to_pylist(), batch["table"].to_pylist()
            ):
                is_first.append(value is None or conv_id != current_conv_id)
                values.append(initial_value if is_first[-1] else value)
                current_conv_id = conv_id
                value = transitions[values[-1]]
            output_batch = batch.select(_PART_KEY).append_column(
                "value", pa.array(values, pa.int32())
            )
            yield output_batch.append_column("leads", pa.array(is_first, pa.bool_()))

    transitions_df = parts_df.select(*_PART_KEY, transition_table.alias("table"))
    sorted_df = transitions_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", sort_order
    )
    propagated_df = sorted_df.mapInArrow(
        scan_partition, "conv_id long, part long, value int, leads boolean"
    )
    return materialize(propagated_df, "chain")


def _expand_edits(
    parts_df: DataFrame, tables: WorkerSingleton[EditTables]
) -> DataFrame:
    def build_edit_struct(step: Column, idx: Column) -> Column:
        row = F.get("turns", step["row"])
        expected_role = F.when(step["state"] == AFTER_USER, "user").otherwise(
            "assistant"
        )
        role = F.when(step["edit"] == KEEP, row["role"]).when(
            step["edit"] != DELETE, expected_role
        )
        return F.struct(
            idx.alias("step"),
            step["edit"].alias("edit"),
            step["cost"].alias("cost"),
            row["turn"].alias("turn"),
            row["fault"].alias("fault"),
            row["role"].alias("old_role"),
            role.alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
        )

    steps = _make_part_udf(tables, _trace_edit_steps, pa.list_(_STEP_TYPE))(
        "turns.symbol", "vector", "state", "is_last"
    )
    with_steps_df = parts_df.withColumn("steps", steps)
    return with_steps_df.select(
        "conv_id", "part", F.inline(F.transform("steps", build_edit_struct))
    )


def _trace_edit_steps(
    tables: EditTables, symbols: list[int], vector: int, state: int, is_last: bool
) -> list[tuple]:
    """Return (edit, row index, resulting state, cost) for each edit in a part."""
    edits, states = tables.script(symbols, vector, state)
    for edit in CLOSING_EDITS[states[-1]] if is_last else "":
        edits += edit
        states.append(next_turn_state(states[-1]))
    steps, indexed_symbols = [], enumerate(symbols)
    for edit, next_state in zip(edits, states):
        row_idx, symbol = (None, 0) if edit == INSERT else next(indexed_symbols)
        penalty = TRUNCATION_COST * (symbol >= TRUNCATED and edit != DELETE)
        steps.append((edit, row_idx, next_state, EDIT_COSTS[edit] + penalty))
    return steps


def _make_part_udf(
    tables: WorkerSingleton[EditTables], func: Callable, return_type: pa.DataType
) -> Callable:
    @F.arrow_udf(from_arrow_type(return_type))
    def apply(*columns: pa.Array) -> pa.Array:
        parts = zip(*(column.to_pylist() for column in columns))
        return pa.array([func(tables.get(), *part) for part in parts], return_type)

    return apply.asNondeterministic()


def _summarize_edits(edits: Iterable[tuple]) -> tuple:
    fault_counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    gaps = illegal_transitions = total_cost = 0
    prev_turn = prev_role = None
    separator = ""
    for _, edit, turn, fault, cost, old_role, role, text in edits:
        if edit is None:
            continue
        audit += edit.encode()
        total_cost += cost
        if edit != INSERT:
            fault_counts[fault] += 1
            gaps += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            illegal_transitions += (
                prev_role is not None
                and prev_role[:1] + old_role[:1] not in VALID_ROLE_TRANSITIONS
            )
            prev_turn, prev_role = turn, old_role
        if edit != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    counts = (fault_counts[fault] for fault in FAULTS)
    return (
        min(gaps, INT64_MAX),
        *counts,
        illegal_transitions,
        total_cost,
        audit.decode(),
        digest.hexdigest(),
    )
