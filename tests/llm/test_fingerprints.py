import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import OrderMinHash
from tests.llm.corpus import (
    make_documents_df,
    has_no_python_udfs,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def spark_xxhash64(*values) -> int:
    """Compute Spark's xxhash64 of strings and longs as an unsigned integer."""
    digest = 42
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else (value % 2**64).to_bytes(8, "little")
        )
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest


def reference_fingerprint(text: str | None, k: int, tuple_size: int, slots: int) -> str:
    words = re.findall(r"[^\s\u3040-\u9fff]+|[\u3040-\u9fff]", text or "", re.ASCII)
    word_hashes = [spark_xxhash64(word) for word in words]
    occurrences = Counter()
    indexed_kmers = []
    for position in range(len(words)):
        kmer = spark_xxhash64(*word_hashes[position : position + k]) >> 32 << 32
        indexed_kmers.append(
            (position, spark_xxhash64(kmer + occurrences[kmer]) >> 32 << 32)
        )
        occurrences[kmer] += 1
    fingerprint = ""
    for slot in range(slots):
        ring_offset = 2**64 * slot // slots - 2**63
        ranked = sorted(indexed_kmers, key=lambda kmer: (kmer[1] - ring_offset) % 2**64)
        min_kmers = (ranked[:tuple_size] * tuple_size)[:tuple_size]
        fingerprint += f"{spark_xxhash64(ring_offset, *(value for _, value in sorted(min_kmers))) >> 32:08x}"
    return fingerprint


def test_edge_case_fingerprints_match_reference_implementation(spark):
    minhash = OrderMinHash(k=3, tuple_size=3, slots=10)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*edge_case_rows(), (99, "la " * 5000 + random_text(4, 300, 3))]
        )
    )
    fingerprinted_df = docs_df.withColumn(
        "fingerprint", minhash.fingerprint(F.col("text"))
    )
    assert has_no_python_udfs(fingerprinted_df)
    for row in fingerprinted_df.collect():
        assert row.fingerprint == reference_fingerprint(row.text, 3, 3, 10)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    first = random_text(1, 400)
    second = random_text(2, 400)
    variants = {
        "respaced": f"  {first}\n{second}",
        "touched": f"{first} extra {second}",
        "swapped": f"{second} {first}",
        "repeated": f"{first} {second} " * 3,
        "unrelated": random_text(3, 800),
    }
    minhash = OrderMinHash(slots=256)
    similarity = minhash.likeness(
        *map(minhash.fingerprint, (F.lit(f"{first} {second}"), F.col("text")))
    )
    docs_df = make_documents_df(
        spark, [(0, text, name) for name, text in variants.items()]
    )
    scores = dict(docs_df.select("source", similarity).collect())
    assert (
        scores["respaced"] == 1
        and scores["touched"] > 0.975
        and scores["unrelated"] == 0
    )
    # Standard MinHash would score these two variants as nearly identical to the original.
    assert 0.6 < scores["swapped"] < 0.8
    assert 0.2 < scores["repeated"] < 0.5


def test_handles_null_fingerprint_and_empty_input(spark):
    null_similarity = OrderMinHash().likeness(F.lit(None), F.lit("0" * 512))
    assert spark.range(1).select(null_similarity).first()[0] is None
    assert (
        not make_documents_df(spark, [])
        .select(OrderMinHash().fingerprint(F.col("text")))
        .collect()
    )
