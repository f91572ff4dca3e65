"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.credentials import SECRET_KINDS, find_secrets, redact_secrets
from tests.llm.corpus import (
    make_documents_df,
    has_no_python_udfs,
    preserves_conflicting_columns,
    edge_case_rows,
    with_conflicting_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_RANDOM_SECRET = "MadeUp4Tests/" * 3
VALUE_PATTERN = r"([\w+/.=-]+)"
STRONG_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        + VALUE_PATTERN,
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

LINKS = {
    f"just {FAKE_RANDOM_SECRET} here": [],
    "user=alice at https://db.example.com:5432/path, host=db1": [],
    f"see https://example.com/{FAKE_RANDOM_SECRET} for more": [],
    "pin: 1234 and pwd=abc": [],
    f"{FAKE_ACCESS_KEY} {FAKE_RANDOM_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("random", FAKE_RANDOM_SECRET),
    ],
    f"{FAKE_RANDOM_SECRET}\n{FAKE_ACCESS_KEY}": [
        ("random", FAKE_RANDOM_SECRET),
        ("access", FAKE_ACCESS_KEY),
    ],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_RANDOM_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("random", FAKE_RANDOM_SECRET),
    ],
    f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_RANDOM_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_RANDOM_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY} {'lowercase1' * 4}": [("access", FAKE_ACCESS_KEY)],
    "😀 Login: bob, PWD='x!z'": [("login", "Login: bob"), ("passcode", "PWD='x!z")],
    "server=db1:99;token=abcdef": [
        ("host", "server=db1:99"),
        ("assign", "token=abcdef"),
    ],
    "pg://bob:hunter@db.example.com/x": [
        ("userinfo", "://bob:hunter"),
        ("url", "@db.example.com"),
    ],
    "redis://:hunter22@cache:6379": [
        ("userinfo", "://:hunter22"),
        ("url", "@cache:6379"),
    ],
    "ssh://git@host.example pwd=x!z": [
        ("url", "@host.example"),
        ("passcode", "pwd=x!z"),
    ],
    "mail bob@host.example pwd=x!z": [],
}


def find_strong_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def linked(spark):
    rows = find_secrets(make_documents_df(spark, list(enumerate(LINKS)))).collect()
    return {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in rows
    }


@pytest.mark.parametrize("text", LINKS, ids=range(len(LINKS)))
def test_weak_matches_require_a_nearby_complementary_match(linked, text):
    assert linked[text] == LINKS[text]


def test_strong_spans_match_reference_regex_search(spark, any_join):
    fragments = [
        *"\"' :=\n😀é",
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "abc",
        FAKE_ACCESS_KEY,
        "AKIA1",
        FAKE_HEX_SECRET[:12],
    ]
    rng = random.Random(0)
    fuzzed_rows = [
        (100 + i, "".join(rng.choices(fragments, k=150)), None) for i in range(150)
    ]
    many_secrets_row = (99, f"user=bob token={FAKE_HEX_SECRET} " * 3000, None)
    rows = [
        *fuzzed_rows,
        fuzzed_rows[0],
        (None, FAKE_ACCESS_KEY, None),
        (50, FAKE_HEX_SECRET, None),
        many_secrets_row,
        *edge_case_rows(),
    ]
    result_df = find_secrets(with_conflicting_columns(make_documents_df(spark, rows)))
    result_rows = result_df.collect()
    assert Counter(row[:3] for row in result_rows) == Counter(rows)
    assert preserves_conflicting_columns(result_rows) and has_no_python_udfs(result_df)
    for row in result_rows:
        assert [
            tuple(s) for s in row.secrets if s.kind in STRONG_PATTERNS
        ] == find_strong_spans(row.text)


def test_linking_matches_brute_force_pairwise_comparison(spark):
    def iter_candidates(text: str):
        for rank, kind in enumerate(SECRET_KINDS):
            for match in re.finditer(kind.pattern, text, re.ASCII):
                start = match.start() + len(kind.lead and match[kind.lead] or "")
                if len(match[kind.value]) >= kind.min_length:
                    yield start, rank, match.end(), len(
                        re.findall(r"\n *\n", text[:start])
                    ), kind

    def find_expected_spans(text: str) -> list[tuple]:
        candidates = sorted(iter_candidates(text))
        return [
            (kind.name, start, end)
            for start, _, end, paragraph, kind in candidates
            if kind.is_strong
            or any(
                (kind.role == "secret") != (other_kind.role == "secret")
                and paragraph == other_paragraph
                and 0 <= max(start - other_end, other_start - end) <= 30
                for other_start, _, other_end, other_paragraph, other_kind in candidates
            )
        ]

    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_HEX_SECRET,
        FAKE_RANDOM_SECRET,
        "user=bob",
        "pin: 1234",
        "host=db1",
        "x://a:b@c",
        "y://d",
        "\n\n",
    ]
    rng = random.Random(1)
    separators = [" ", " é😀 ", " " * 29, " " * 30, " " * 31, " " * 70]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(20))
        for _ in range(100)
    ]
    for row in find_secrets(
        make_documents_df(spark, list(enumerate(texts))), reach=30
    ).collect():
        assert list(map(tuple, row.secrets)) == find_expected_spans(row.text)


def test_redacts_url_passwords_of_any_length(spark):
    urls = [
        f"pg://{user}:{'z' * n}@db/x"
        for user in ("bob", "")
        for n in (256, 257, 10_000)
    ]
    redacted_df = redact_secrets(
        make_documents_df(spark, list(enumerate(urls))), placeholder="#"
    )
    assert [row.text for row in redacted_df.collect()] == ["pg#/x"] * len(urls)


def test_rejected_match_still_consumes_its_text(spark):
    assert (
        find_secrets(make_documents_df(spark, [(1, "token:token:abcdefgh")]))
        .first()
        .secrets
        == []
    )


def test_redaction_merges_overlapping_and_adjacent_spans(spark):
    expected = {
        None: None,
        "nothing here": "nothing here",
        FAKE_HEX_SECRET: "#",
        f"é😀 token = '{FAKE_HEX_SECRET}' and {FAKE_ACCESS_KEY}{FAKE_HEX_SECRET}.": "é😀 #' and #.",
        f"{FAKE_ACCESS_KEY} then secret={FAKE_HEX_SECRET}": "# then #",
        f"token={FAKE_HEX_SECRET}+{FAKE_HEX_SECRET}+x y": "# y",
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(expected)))
    )
    rows = sorted(redact_secrets(docs_df, placeholder="#").collect())
    assert [row.text for row in rows] == list(
        expected.values()
    ) and preserves_conflicting_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_shared_corpus_digests_match_reference(spark, data_dir):
    def build_expected_row(doc_id, text):
        spans = find_strong_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    actual = queries.secret_spans(spark, data_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        map(build_expected_row, table["doc_id"], table["text"])
    )
    assert any(row.spans for row in actual)
