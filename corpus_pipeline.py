"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema. Each stage's output is materialized to the shared
scratch directory, so losing an executor never causes an earlier stage to be recomputed.

Every stage handles nulls in any column, empty and very long texts, duplicate rows and empty input,
as documented by its underlying operator. Columns a stage doesn't reference pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.annotations import temp_column_name
from tallyhouse.llm.boilerplate import remove_boilerplate
from tallyhouse.llm.credentials import redact_secrets
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import (
    train_quality_classifier,
    read_table,
    load_training_encoder,
)
from tallyhouse.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a classifier trained on labels in `sf_dir`."""
    return drop_low_quality(docs, train_quality_classifier(spark, docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and drop documents that become blank as a result.

    Duplicate documents don't count as repetition. They are left intact so that the next stage can
    deduplicate them.
    """
    removed_count_col = temp_column_name()
    cleaned_df = remove_boilerplate(docs, count_as=removed_count_col, spare_copies=True)
    is_emptied = (F.col(removed_count_col) > 0) & ~F.col("text").rlike(r"\S")
    return _update_char_count(cleaned_df.filter(~is_emptied).drop(removed_count_col))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts at 80% similarity, keeping the lowest id per group and all blank texts."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped."""
    return _update_char_count(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return its token ids as segments of 2,048-token sequences."""
    return pack_documents(docs, load_training_encoder(spark))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
