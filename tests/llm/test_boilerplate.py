import random
from collections import Counter

from tallyhouse.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import (
    make_documents_df,
    has_no_python_udfs,
    preserves_conflicting_columns,
    edge_case_rows,
    with_conflicting_columns,
)


def run_boilerplate_removal(spark, rows, **thresholds) -> dict:
    result_rows = remove_boilerplate(
        make_documents_df(spark, rows), **thresholds
    ).collect()
    return {row.doc_id: (row.text, row.lines_removed) for row in result_rows}


def test_max_share_threshold_is_applied_per_host(spark):
    def make_host_pages(host, first_id, num_pages):
        texts = [f"Menu\nstory {i}" if i < 3 else None for i in range(num_pages)]
        return [(first_id + i, text, host) for i, text in enumerate(texts)]

    pages = (
        make_host_pages("over", 0, 5)
        + make_host_pages("at", 10, 6)
        + make_host_pages(None, 20, 3)
    )
    actual = run_boilerplate_removal(spark, pages, max_share=0.5)
    assert actual[0] == actual[20] == ("story 0", 1)
    assert actual[10] == ("Menu\nstory 0", 0)
    assert actual[4] == (None, 0)


def test_counts_lines_once_per_page_and_removes_every_occurrence(spark):
    texts = [
        "Menu\n\nfirst\n Menu\t\r\nMenu",
        "Menu\r\n\nmenu\nchorus\nchorus\nchorus\n",
        "Menu",
        "\nchorus\nMenu items",
    ]
    assert run_boilerplate_removal(
        spark, [(doc_id, text, "site") for doc_id, text in enumerate(texts)]
    ) == {
        0: ("\nfirst", 3),
        1: ("\nmenu\nchorus\nchorus\nchorus\n", 1),
        2: ("", 1),
        3: (texts[3], 0),
    }


def test_removes_only_the_footer_from_edge_case_rows(spark, any_join):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (doc_id, text, "site")
        for doc_id, text, _ in [*edge_case_rows(), (99, long_text, None)]
    ]
    rows_with_footer = [
        (doc_id, text and f"{text}\nFooter", host) for doc_id, text, host in rows
    ]
    result_df = remove_boilerplate(
        with_conflicting_columns(make_documents_df(spark, rows_with_footer))
    )
    result_rows = result_df.collect()
    assert Counter(row[:3] for row in result_rows) == Counter(rows)
    assert preserves_conflicting_columns(result_rows) and has_no_python_udfs(result_df)


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, []) == {}


def test_matches_reference_implementation(spark):
    rng = random.Random(2)
    lines = [f"{pad}line {i}" for i in range(150) for pad in ("", " ")] + ["", "\t"]
    weights = [1 / (1 + i) for i in range(len(lines))]
    texts = (
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 6))) for _ in range(600)
    )
    pages = [
        (doc_id, text, rng.choice(["big"] * 5 + ["small", None]))
        for doc_id, text in enumerate(texts)
    ]
    pages_per_host = Counter(host for *_, host in pages)
    pages_per_line = Counter()
    for _, text, host in pages:
        pages_per_line.update(
            {(host, line.strip()) for line in text.split("\n") if line.strip()}
        )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= 3 and n / pages_per_host[key[0]] > 0.02
    }
    expected = {}
    for doc_id, text, host in pages:
        content_lines = [
            line for line in text.split("\n") if (host, line.strip()) not in boilerplate
        ]
        expected[doc_id] = (
            "\n".join(content_lines),
            text.count("\n") + 1 - len(content_lines),
        )
    assert run_boilerplate_removal(spark, pages) == expected
