"""Queries that run the corpus operators on a snapshot folder's tables with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.decontamination import flag_contamination
from earshot.llm.discriminant import score_quality
from earshot.llm.licenses import scan_licenses
from earshot.llm.mixing import MixPlan, cyclic_weights, plan_mix
from earshot.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from earshot.llm.quality_rules import evaluate_quality
from earshot.llm.surrogates import replace_personal_data
from earshot.llm.token_store import (
    SMALL_BATCH_CONF,
    ids_checksum,
    read_token_store,
    write_token_store,
)
from earshot.plans.scratch import materialize, scratch_path
from earshot.session import temporary_settings
from earshot.sources import folders

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 2
TOKEN_STORE_SETTING = "spark.earshot.tokenStore"
SOURCE_WEIGHTS = (5, 2, 1)
NEAR_DUPLICATE_THRESHOLD = 0.85
NUM_FOLDS = 5
MIN_GOOD_SCORE = 0.3
SURROGATE_KEY_SETTING = "spark.earshot.surrogateSecret"
# This key is public, so its surrogates are open to dictionary attacks. Set your own before
# publishing data.
PUBLIC_SURROGATE_KEY = "earshot"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a snapshot folder."""
    return spark.read.parquet(folders.join(folder, f"{name}.parquet"))


def store_and_check_tokens(
    documents: DataFrame, path: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, length and checksum.

    ``path`` defaults to the session's ``TOKEN_STORE_SETTING``. If neither is set, the store is
    temporary and lasts as long as the Spark application. ``tokenizer_folder`` defaults to the
    ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    path = (
        path
        or spark.conf.get(TOKEN_STORE_SETTING, None)
        or scratch_path(spark, "tokens")
    )
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_store(documents, path, tokenizer_path, END_ID)
    stored_tokens = read_token_store(spark, path)
    with temporary_settings(spark, SMALL_BATCH_CONF):
        return materialize(
            stored_tokens.withColumn("ids_crc32", ids_checksum(F.col("ids"))).drop(
                "ids"
            )
        )


def standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with ``SOURCE_WEIGHTS`` assigned round-robin to the sources."""
    return plan_mix(documents, cyclic_weights(SOURCE_WEIGHTS))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to an ORC token store and return each document's offset, length and checksum."""
    return store_and_check_tokens(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilarityConfig(NEAR_DUPLICATE_THRESHOLD),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different parameters."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, folder, "benchmark")).drop(
        "text"
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with personal data (PII) replaced by surrogates."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    return replace_personal_data(documents, key)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license mention positions and all licenses whose text it matches."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    mentions = F.filter("matches", lambda match: match["kind"] == "mention")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, language reference distances and quality verdict."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(documents).drop("text", "lang")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out one of five label folds."""
    labels = read_table(spark, folder, "labels").filter(~_is_holdout())
    training_labels = labels.select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read_table(spark, folder, "documents"), training_labels)
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count and its source's target in the standard mix."""
    return standard_mix(read_table(spark, folder, "documents")).report()


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
