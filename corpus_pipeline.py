"""Build a training token store from a table of raw documents.

Each stage's output is materialized as Parquet in the cluster's shared directory and read back by
the next stage, so losing an executor only requires recomputing part of one stage.

Every stage handles null, empty and very long texts, nulls in other columns, duplicate rows and
empty input. All but the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from earshot.llm.decontamination import drop_contaminated
from earshot.llm.near_duplicates import drop_near_duplicates
from earshot.llm.quality_rules import drop_low_quality
from earshot.llm.queries import (
    TOKEN_STORE_SETTING,
    read_table,
    standard_mix,
    store_and_check_tokens,
)
from earshot.plans.scratch import materialize
from earshot.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts. Duplicate rows pass or fail together."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Rows with no words or id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix, preserving ids. Documents with no words are dropped."""
    return standard_mix(docs).take(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids (only EOS for null text); return offset, length and checksum."""
    return store_and_check_tokens(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the snapshot's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the token store to the output directory."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the token store")
    args = parser.parse_args()
    spark = build_session(settings={TOKEN_STORE_SETTING: args.out})
    run(spark, args.data).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
