"""Remove boilerplate lines repeated across a host's pages, using only built-in Spark functions.

Lines are shuffled as 64-bit hashes and counted per host and line with partial aggregation. This
avoids skew from large hosts or common lines, and never collects a host's lines into a single array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_true, evaluate_once, strip
from tallyhouse.llm.annotations import (
    join_annotations,
    document_key,
    materialize_with_broadcast_hint,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize

MAX_PAGE_SHARE = 0.02
MIN_PAGES = 3
# Documents that are 80% similar fall below this share of unique text.
MIN_UNIQUE_TEXT_SHARE = 0.25
LINE_AFFIX_CHARS = 32


def find_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    spare_copies: bool = False,
) -> DataFrame:
    """Return the hashed `host` and `line` of each boilerplate line, with `pages` and `host_pages` counts.

    A line is boilerplate if it appears on more than `max_share` of its host's pages and on at least
    `min_pages` pages. The minimum prevents every line on a small host from being flagged.

    A frequently duplicated document would also be flagged in full. With `spare_copies`, a host's
    duplicates and near-duplicates (pages below `MIN_UNIQUE_TEXT_SHARE`) together count as one page.
    """
    pages = docs.select(F.xxhash64(host_col).alias("host"), "text")
    # Deduplicate lines within each page and exclude blank lines.
    line_hashes = F.array_except(
        F.transform(_split_lines(), _line_hash), F.array(_line_hash(F.lit("")))
    )
    page_count = F.count("*")
    if spare_copies:
        pages = _flag_near_duplicate_pages(
            pages.withColumn("hashes", line_hashes), min_pages
        )
        line_hashes = F.col("hashes")
        page_count = F.count_if(~F.col("is_copy")) + F.bool_or("is_copy").cast("int")
    frequent_lines = _find_frequent_lines(pages, line_hashes, page_count, min_pages)
    host_totals = materialize_with_broadcast_hint(
        pages.groupBy("host").agg(page_count.alias("host_pages"))
    )
    return frequent_lines.join(host_totals, "host").filter(
        F.col("pages") / F.col("host_pages") > max_share
    )


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    count_as: str = "lines_removed",
    spare_copies: bool = False,
) -> DataFrame:
    """Remove the lines found by `find_boilerplate_lines` from `text` and count them in `count_as`.

    Lines are split on line feeds and compared with surrounding ASCII whitespace trimmed. Blank lines
    are kept. A line counts once per page toward the thresholds, but every occurrence is removed.
    A line on exactly `max_share` of the pages is kept.

    Every row is kept and counts as a page, including duplicates and rows with a null text or id.
    Null hosts are grouped as one host. Null text stays null, and text that is all boilerplate
    becomes empty. Long texts are not truncated, and empty input gives empty output. Other columns
    are preserved, except that an existing `count_as` column is overwritten.
    """
    boilerplate = find_boilerplate_lines(
        docs, host_col, max_share, min_pages, spare_copies
    )
    doc_lines = docs.select(
        document_key(host_col).alias("key"),
        F.xxhash64(host_col).alias("host"),
        F.posexplode(F.transform(_split_lines(), _line_hash)).alias("at", "line"),
    )
    removals = (
        doc_lines.join(
            materialize_with_broadcast_hint(boilerplate.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("key")
        .agg(F.collect_set("at").alias("note"))
    )

    def build_output_columns(removed_indices: Column) -> dict[str, Column]:
        def filter_lines(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )
            return F.transform(retained_indices, lambda index: F.get(lines, index))

        cleaned_text = F.array_join(evaluate_once(_split_lines(), filter_lines), "\n")
        return {
            "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
            count_as: F.coalesce(F.array_size(removed_indices), F.lit(0)),
        }

    return join_annotations(
        docs,
        document_key(host_col),
        materialize_with_broadcast_hint(removals, 4 * F.size("note")),
        build_output_columns,
    )


def _find_frequent_lines(
    pages: DataFrame, line_hashes: Column, page_count: Column, min_pages: int
) -> DataFrame:
    return (
        pages.withColumn("line", F.explode(line_hashes))
        .groupBy("host", "line")
        .agg(page_count.alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )


def _flag_near_duplicate_pages(pages: DataFrame, min_pages: int) -> DataFrame:
    """Add an `is_copy` flag for pages with too little unique text.

    A line is not unique if its prefix or suffix occurs on at least `min_pages` of the host's pages.
    A near-duplicate may change a word in most lines, but rarely at both ends of the same line.
    """

    def fingerprint_line(line: Column) -> Column:
        prefix_hash, suffix_hash = (
            F.xxhash64(affix_func(line, F.lit(LINE_AFFIX_CHARS)))
            for affix_func in (F.left, F.right)
        )
        return F.struct(
            prefix_hash.alias("head"),
            suffix_hash.alias("tail"),
            F.octet_length(line).alias("size"),
        )

    fingerprints = F.transform(
        F.transform(_split_lines(), lambda line: strip(line)), fingerprint_line
    ).alias("lines")
    page_id = F.monotonically_increasing_id().alias("page")
    pages = materialize(pages.select(page_id, "host", "hashes", fingerprints), "lines")
    frequent_affixes = _find_frequent_lines(
        pages, F.array_union("lines.head", "lines.tail"), F.count("*"), min_pages
    )
    frequent_affixes = materialize(frequent_affixes.drop("pages"), "ends")

    unique_lines = pages.select("page", "host", F.inline("lines"))
    for affix_col in ("head", "tail"):
        unique_lines = lookup_join(
            unique_lines,
            frequent_affixes.toDF("host", affix_col),
            ["host", affix_col],
            "left_anti",
        )
    unique_sizes = unique_lines.groupBy("page").agg(F.sum("size").alias("own_size"))
    total_size = F.aggregate("lines.size", F.lit(0), lambda acc, x: acc + x)
    page_sizes = pages.select("page", "host", "hashes", total_size.alias("size"))
    is_near_duplicate = ~is_true(
        F.col("own_size") >= MIN_UNIQUE_TEXT_SHARE * F.col("size")
    )
    flagged_pages = page_sizes.join(unique_sizes, "page", "left").withColumn(
        "is_copy", is_near_duplicate
    )
    return materialize(flagged_pages.select("host", "hashes", "is_copy"), "pages")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(strip(line))
