"""Run each operator on a directory of tables with production settings, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import or_empty
from tallyhouse.llm.batches import WorkerSingleton
from tallyhouse.llm.boilerplate import remove_boilerplate
from tallyhouse.llm.byte_bpe import BytePairEncoding
from tallyhouse.llm.credentials import SECRET_KINDS, find_secrets
from tallyhouse.llm.hard_negatives import mine_hard_negatives
from tallyhouse.llm.minhash import JaccardSimilarity
from tallyhouse.llm.nbsvm import NbsvmClassifier
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import (
    MIN_SCORE,
    fit_quality_classifier,
    is_held_out,
    quality_score,
)
from tallyhouse.llm.search import quantize, top_inner_products
from tallyhouse.llm.sharding import assign_shards, build_uniform_layout, shard_placement
from tallyhouse.llm.style_trees import extract_main_text
from tallyhouse.llm.token_shards import read_documents, write_token_shards
from tallyhouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    WordEncoder,
    resolve_vocabulary_path,
    broadcast_word_encoder,
)
from tallyhouse.session import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 1
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_training_encoder(spark: SparkSession) -> WorkerSingleton[WordEncoder]:
    return broadcast_word_encoder(
        spark, resolve_vocabulary_path(WORD_VOCABULARY), END_ID
    )


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> NbsvmClassifier:
    """Train on the labels in `data_dir`, excluding the 20% held out for evaluation."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality_classifier(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), load_training_encoder(spark)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    encoding = BytePairEncoding(spark, resolve_vocabulary_path(BYTE_RANKS))
    docs = read_table(spark, sf_dir, "documents")
    return docs.select(
        "doc_id", encoding.round_trip(F.col("text")).alias("trip")
    ).select(
        "doc_id",
        (F.length("trip.ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def token_shard_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token shards, read it back and checksum each document."""
    output_dir = scratch_path(spark, "tokens")
    write_token_shards(
        read_table(spark, sf_dir, "documents"), output_dir, load_training_encoder(spark)
    )
    stored_docs = read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by inner product for every 100th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    score = quality_score(F.col("text"), train_quality_classifier(spark, docs, sf_dir))
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at a shingle Jaccard threshold of 85%."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), JaccardSimilarity(percent=85)
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards, and report their shard after adding a 41st in a new region."""
    digests = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(or_empty("text")).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(or_empty("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_placement(
        F.col("doc_id"), build_uniform_layout(NUM_SHARDS + 1)
    )["shard"]
    return assign_shards(digests, build_uniform_layout(NUM_SHARDS)).withColumn(
        "grown_shard", rebalanced_shard
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the lines repeated across many pages of its source."""
    cleaned = remove_boilerplate(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "lines_removed")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of secrets in each document.

    `base_sha256` covers only the strong kinds, which are reported without an accompanying match.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    strong_kinds = [kind.name for kind in SECRET_KINDS if kind.is_strong]
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page, with one text block per line."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, each with three hard negatives, for every 50th labelled embedding."""
    vector = quantize(F.col("embedding"), scale=256).alias("vector")
    vectors = embeddings.select("vec_id", "label", vector)
    triples = mine_hard_negatives(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
    return triples.drop("positive_rank")
