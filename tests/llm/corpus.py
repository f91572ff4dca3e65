"""Small test corpora and related helpers. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "a",
    "It's two WORDS,  we'll see... don't!!  \n\n  1234 5.6e7 ",
    "Ünïcödé ÉTÉ straße İstanbul ΟΔΟΣ J\u030c e\u0301 =\u0338 a\u00a0 b\u2003c\x85d\x1ce",
    "日本語のテキスト、漢字。 😀👩\u200d👩\u200d👧 𝔘𝔫𝔦 \x00\x01",
    "one<|endoftext|>two <|ENDOFTEXT|> <|startoftext|>",
    "a" * 700 + " " + "ab" * 300 + " " * 90 + "!" * 65,
]

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key note line host at lot part count rank first group node start features label a.b `c`"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, a reused ID and null IDs."""
    rows = [(doc_id, text, "site") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (50, random_text(1, 40), None)
    return [
        *rows,
        (-7, random_text(0, 30_000), "site"),
        duplicate_row,
        duplicate_row,
        (50, random_text(2, 40), "site"),
        (None, random_text(3, 40), "site"),
        (None, None, None),
    ]


def make_documents_df(spark, rows, partitions: int = 3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"7 AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == 7 for row in rows for name in CONFLICTING_COLUMNS)


def unpack_token_ids(packed) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def has_no_python_udfs(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
