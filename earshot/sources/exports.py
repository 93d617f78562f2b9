"""Reader for exported insight documents."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.sources import folders
from earshot.sources.table import OWNERSHIP_MARKER

# Matches the part files produced by a partitioned Spark write.
PART_FILE_PATTERN = re.compile(r"/part-\d+-[0-9a-f-]{36}\.c\d+\.json$")


def read_insights(
    spark: SparkSession, path: str, run_dates: Collection[date] | None = None
) -> DataFrame:
    """Read insight documents from a file or export folder, optionally filtered to ``run_dates``.

    Each file is either JSON Lines or a single JSON array of documents, as written by other tools.
    A malformed file fails the read rather than yielding empty insights.
    """
    if folders.is_file(spark, path):
        root_paths, base_options = [path], {}
    else:
        root_paths, base_options = _resolve_run_folders(spark, path, run_dates), {
            "basePath": path
        }

    def read_json(paths: list[str], **options: object) -> DataFrame:
        schema = schemas.INSIGHT_DOCUMENTS
        return spark.read.load(
            paths, "json", schema, mode="FAILFAST", **base_options, **options
        )

    documents_df = read_json(root_paths)
    files = [unquote(file) for file in documents_df.inputFiles()]
    # This library always exports JSON Lines, so only external files need format detection.
    is_export = base_options and folders.exists(
        spark, folders.join(path, OWNERSHIP_MARKER)
    )
    external_files = (
        file for file in files if not (is_export and PART_FILE_PATTERN.search(file))
    )
    array_files = {
        file
        for file in external_files
        if folders.read_first_visible_char(spark, file) == "["
    }
    if array_files:
        file_groups = {
            True: sorted(array_files),
            False: sorted(set(files) - array_files),
        }
        dfs = (
            read_json(paths, multiLine=multiline)
            for multiline, paths in file_groups.items()
            if paths
        )
        documents_df = reduce(DataFrame.unionByName, dfs)
    if run_dates is not None:
        documents_df = documents_df.filter(F.col("run_date").isin(list(run_dates)))
    return documents_df.select(*schemas.INSIGHT_DOCUMENTS.names)


def _resolve_run_folders(
    spark: SparkSession, path: str, run_dates: Collection[date] | None
) -> list[str]:
    """Return the partition folders for ``run_dates``, or ``[path]`` if pruning does not apply."""
    run_folders = {
        name
        for name in folders.list_children(spark, path)
        if name.startswith("run_date=")
    }
    if run_dates is None or not run_folders:
        return [path]
    return [
        folders.join(path, name)
        for name in run_folders & {f"run_date={day}" for day in run_dates}
    ]
