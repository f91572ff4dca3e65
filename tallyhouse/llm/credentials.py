"""Detect secrets in text by pairing credential components, using built-in Spark functions.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns
are reported on their own. Weak patterns, such as a URL or a random-looking token, are reported only
when a complementary match occurs nearby in the same paragraph. A pair must consist of a secret and
either an identifier or an endpoint. An identifier next to an endpoint grants no access, so the two
do not form a pair.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import evaluate_once
from tallyhouse.llm.annotations import (
    join_annotations,
    document_key,
    materialize_with_broadcast_hint,
)
from tallyhouse.session import materialize

MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"
SPAN_BYTES = 64


@dataclass(frozen=True)
class Kind:
    """A regex detection rule.

    Matches are leftmost and non-overlapping. After matching, those whose `value` group is shorter
    than `min_length` are dropped. A span covers the whole match, excluding the prefix group given
    by `lead`, if set.
    """

    name: str
    role: str | None
    pattern: str
    is_strong: bool = False
    value: int = 0
    min_length: int = 0
    lead: int | None = None


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# This order breaks ties between spans with the same start offset.
SECRET_KINDS = (
    Kind(
        "assign",
        "secret",
        rf"((?i:password|passwd|secret|token|api_?key)){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        is_strong=True,
        value=2,
        min_length=6,
    ),
    Kind("access", "identifier", r"AKIA[A-Z0-9]{16,}", is_strong=True),
    Kind("hex", "secret", r"[0-9a-f]{24,}", is_strong=True),
    Kind(
        "login",
        "identifier",
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|(?:client|account|key)_?id){ASSIGNMENT_PATTERN}"
        r"[\w.@-]{3,}",
    ),
    Kind(
        "passcode",
        "secret",
        rf"""(?<![A-Za-z])(?i:pwd|pin|pass(?:word|wd|phrase)?){ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}""",
    ),
    # Password in a URL, including the username if present.
    Kind("userinfo", "secret", r"://[^\s:/@]*+:[^\s/@]++(?=@)"),
    # At least 30 Base64 characters, including a digit, an uppercase and a lowercase letter.
    Kind(
        "random",
        "secret",
        r"(?<![\w+/.-])(?=[A-Za-z0-9+/]{30})(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])"
        r"(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]++=*",
    ),
    # URL host and optional port, skipping a username and password of any length.
    Kind(
        "url",
        "endpoint",
        r"(?:(://[^\s/@]*+)@|://(?![^\s/@]*+@))[A-Za-z0-9.-]+(?::\d+)?",
        lead=1,
    ),
    Kind(
        "host",
        "endpoint",
        rf"(?<![A-Za-z])(?i:host(?:name)?|server){ASSIGNMENT_PATTERN}[A-Za-z0-9.-]{{3,}}(?::\d+)?",
    ),
)
PARAGRAPH_BREAK = Kind("break", None, r"\n[\x20\t\r]*\n")


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`), sorted by start, then `SECRET_KINDS` order.

    Offsets are zero-based code point positions with exclusive ends. Matches are paired if they don't
    overlap and are at most `reach` code points apart. Spans of different kinds may overlap.

    Null or empty text has no secrets, and texts of any length are scanned in full. Each row's result
    depends only on its text, even if its id is null or duplicated. Empty input produces no rows.
    Other columns are preserved, and an existing `secrets` column is overwritten.
    """

    def build_secrets_column(spans: Column) -> dict[str, Column]:
        return {"secrets": F.coalesce(spans, F.array())}

    return join_annotations(
        docs,
        document_key(),
        _collect_spans_by_document(docs, reach),
        build_secrets_column,
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_PAIR_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with `placeholder` in `text`, keeping all rows.

    Adjacent or overlapping spans are merged. Null texts and texts without secrets are unchanged.
    """

    def build_redacted_column(spans: Column) -> dict[str, Column]:
        redacted_text = evaluate_once(
            F.split("text", ""), lambda chars: _replace_spans(chars, spans, placeholder)
        )
        return {"text": F.when(spans.isNull(), F.col("text")).otherwise(redacted_text)}

    return join_annotations(
        docs,
        document_key(),
        _collect_spans_by_document(docs, reach),
        build_redacted_column,
    )


def _collect_spans_by_document(docs: DataFrame, reach: int) -> DataFrame:
    matches_df = materialize(_extract_matches(docs), "parts")
    findings_df = matches_df.filter("is_strong").unionByName(
        _find_paired_weak_matches(matches_df, reach)
    )
    span = F.struct(F.col("start").alias("at"), "rank", "kind", "start", "end")
    spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda s: s.dropFields("at", "rank")
    )
    return materialize_with_broadcast_hint(
        findings_df.groupBy("key").agg(spans.alias("note")), SPAN_BYTES * F.size("note")
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract matches with offsets and paragraph numbers from documents that may have findings."""
    trigger_patterns = (
        f"(?:{kind.pattern})"
        for kind in SECRET_KINDS
        if kind.is_strong or kind.role == "secret"
    )
    candidates_df = (
        docs.filter(
            _may_contain_secret() & F.col("text").rlike("|".join(trigger_patterns))
        )
        .select(document_key().alias("key"), "text")
        .distinct()
    )
    all_matches = F.concat(
        *(
            _matches(kind, rank)
            for rank, kind in enumerate((*SECRET_KINDS, PARAGRAPH_BREAK))
        )
    )
    matches_df = candidates_df.select("key", F.posexplode(all_matches)).select(
        "key", "pos", "col.*"
    )

    kind_window = Window.partitionBy("key", "rank").orderBy("pos")
    with_offsets_df = (
        matches_df.repartition("key")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(kind_window))
        .withColumn("start", F.col("end") - F.col("length"))
    )
    paragraph_idx = F.count_if(F.col("role").isNull()).over(
        Window.partitionBy("key").orderBy("start")
    )
    return (
        with_offsets_df.withColumn("paragraph", paragraph_idx)
        .filter("role IS NOT NULL AND is_long_enough")
        .select("key", "paragraph", "kind", "rank", "role", "is_strong", "start", "end")
    )


def _may_contain_secret() -> Column:
    """Return a cheap prefilter that keeps all texts with a secret or strong match, and few others."""
    text = F.col("text")
    has_long_run = text.rlike("(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20}")
    return text.contains(":") | text.contains("=") | has_long_run


def _matches(kind: Kind, rank: int) -> Column:
    """Return each match's length and preceding gap, whose running sum gives the match offsets."""

    def get_lengths(strings: Column, name: str) -> Column:
        return F.transform(strings, lambda string: F.length(string)).alias(name)

    def build_match_struct(match: Column) -> Column:
        prefix_length = match["lead"] if kind.lead else F.lit(0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(kind.role).cast("string").alias("role"),
            F.lit(kind.is_strong).alias("is_strong"),
            (match["gap"] + prefix_length).alias("gap"),
            (match["length"] - prefix_length).alias("length"),
            (match["value" if kind.value else "length"] >= kind.min_length).alias(
                "is_long_enough"
            ),
        )

    capture_groups = {"length": 0, "value": kind.value or None, "lead": kind.lead}
    match_lengths = F.arrays_zip(
        get_lengths(F.split("text", kind.pattern), "gap"),
        *(
            get_lengths(F.regexp_extract_all("text", F.lit(kind.pattern), group), name)
            for name, group in capture_groups.items()
            if group is not None
        ),
    )
    return F.transform(
        F.filter(match_lengths, lambda match: match["length"].isNotNull()),
        build_match_struct,
    )


def _find_paired_weak_matches(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a complementary match within `reach`.

    The range join is implemented as an equi-join on offset bins of width `reach + 1`. Each bin has
    a bounded number of nearby matches, so the cost stays linear even for match-dense documents.
    """

    def to_bin(offset_expr: str) -> Column:
        return F.expr(f"({offset_expr}) div {reach + 1}")

    nearby_bins = F.sequence(to_bin(f"start - {reach}"), to_bin(f"end + {reach}"))
    candidates_df = matches_df.withColumn("stretch", F.explode(nearby_bins)).alias("b")
    boundary_bins = F.array_distinct(F.array(to_bin("start"), to_bin("end")))
    weak_df = (
        matches_df.filter("NOT is_strong")
        .withColumn("stretch", F.explode(boundary_bins))
        .alias("a")
    )
    join_condition = F.expr(
        "a.key = b.key AND a.paragraph = b.paragraph AND a.stretch = b.stretch"
        " AND (a.role = 'secret') != (b.role = 'secret')"
        f" AND greatest(a.start - b.end, b.start - a.end) BETWEEN 0 AND {reach}"
    )
    return (
        weak_df.join(candidates_df, join_condition, "left_semi")
        .drop("stretch")
        .distinct()
    )


def _replace_spans(chars: Column, spans: Column, placeholder: str) -> Column:
    """Join the text segments outside the spans with `placeholder`.

    Starts and ends are sorted independently, so each segment runs from an end to the next start.
    """
    ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    starts = F.array_append(spans["start"], F.size(chars).cast("long"))

    def extract_gap(end: Column, start: Column) -> Column:
        is_first_or_last = (end == 0) | (start == F.size(chars))
        text = F.array_join(
            F.slice(chars, (end + 1).cast("int"), (start - end).cast("int")), ""
        )
        return F.when((start > end) | is_first_or_last, text)

    return F.array_join(F.zip_with(ends, starts, extract_gap), placeholder)
