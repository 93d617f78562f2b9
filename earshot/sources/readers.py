"""Batch and streaming readers that always apply an input table's declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.sources import folders

INPUT_SCHEMAS = {
    "raw_social_posts": schemas.RAW_POSTS,
    "post_messages": schemas.POST_MESSAGES,
    "message_repairs": schemas.MESSAGE_REPAIRS,
    "post_changes": schemas.POST_CHANGES,
    "searched_posts": schemas.RAW_POSTS,
    "analysis_posts": schemas.ANALYSIS_POSTS,
    "model_replies": schemas.MODEL_REPLIES,
    "execution_log": schemas.EXECUTION_LOG,
    "brand_master": schemas.BRAND_MASTER,
    "brand_feed": schemas.BRAND_FEED,
    "platform_master": schemas.PLATFORM_MASTER,
}
STREAM_OPTIONS = {
    # Split a large backlog into micro-batches so an interruption loses at most one batch of work.
    "maxBytesPerTrigger": str(256 * 1024**3),
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}
# Column in which the JSON and CSV readers store records that do not match the schema.
CORRUPT_RECORD_COLUMN = "unreadable_record"
POST_FILE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    "csv": {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
    },
}
KAFKA_PARTITION_BITS = 16


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a folder or a single file as a streaming DataFrame."""
    if folders.is_file(spark, path):
        # The file source only accepts folders and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(
        path, file_format, schema, **{**STREAM_OPTIONS, **options}
    )


@dataclass(frozen=True)
class Inputs:
    """A folder with one ``<table>.parquet`` file or folder for each input table."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return folders.join(self.folder, f"{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read an input table's files as a streaming DataFrame."""
        return stream_files(
            self.spark, self.path(table_name), INPUT_SCHEMAS[table_name]
        )


def read_raw_posts(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV post files into the 21-column raw schema.

    An extra column, ``unreadable_record``, holds the text of records that do not match the schema.
    CSV files must have a header, use ``\\N`` for null and encode ``hashtags`` as a JSON array.
    """
    if file_format not in POST_FILE_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {list(POST_FILE_OPTIONS)}."
        )
    column_types = {column.name: column.dataType for column in schemas.RAW_POSTS}
    if file_format == "csv":
        column_types["hashtags"] = schemas.STRING
    schema = schemas.build_schema(
        **column_types, **{CORRUPT_RECORD_COLUMN: schemas.STRING}
    )
    options = POST_FILE_OPTIONS[file_format]
    if streaming:
        posts_df = stream_files(spark, path, schema, file_format, **options)
    else:
        posts_df = spark.read.load(path, file_format, schema, **options)
    if file_format == "csv":
        hashtags = F.from_json("hashtags", schemas.STRING_ARRAY)
        corrupt_record = F.coalesce(
            CORRUPT_RECORD_COLUMN, F.when(hashtags.isNull(), F.col("hashtags"))
        )
        posts_df = posts_df.withColumns(
            {"hashtags": hashtags, CORRUPT_RECORD_COLUMN: corrupt_record}
        )
    return posts_df.select(*schema.names)


def stream_messages(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read queue messages from any streaming source, given its Spark format and options.

    File formats require the ``path`` option. Other sources must produce either the message
    columns or records with the ``kafka`` source's schema.
    """
    if source_format in POST_FILE_OPTIONS:
        return stream_files(
            spark, schema=schemas.POST_MESSAGES, file_format=source_format, **options
        )
    source_df = spark.readStream.format(source_format).options(**options).load()
    if "payload" in source_df.columns:
        return source_df.select(*schemas.POST_MESSAGES.names)
    return messages_from_kafka(source_df)


def messages_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to queue messages.

    The message ID is unique within a topic and increases within each partition, and thus per key.
    """
    message_id = F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL 1 MICROSECOND")
    return kafka_df.select(
        message_id.alias("message_id"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("enqueued_at"),
    )
