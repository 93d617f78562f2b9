"""Call a model from Spark tasks. Only the call runs in Python; reply parsing does not."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.enrichment.insights import MODEL, RULES
from earshot.enrichment.prompts import REPORT_INSTRUCTIONS
from earshot.enrichment.reports import format_digest, format_fallback_report
from earshot.functions.logic import first_label

# Takes instructions and input text and returns the reply. Must be thread-safe.
ModelClient = Callable[[str, str], str]
# Creates a model client. Must be picklable; called once per task.
ModelClientFactory = Callable[[], ModelClient]

DEFAULT_CONCURRENT_CALLS = 32


def call_model(
    requests: DataFrame,
    key: str,
    client_factory: ModelClientFactory,
    instructions: str | Column,
    max_concurrent_calls: int = DEFAULT_CONCURRENT_CALLS,
) -> DataFrame:
    """Send each request's ``text`` to the model and return ``key``, ``reply`` and ``call_error``.

    Concurrency is capped at ``max_concurrent_calls`` across the cluster. A call that raises fails
    only its own row, whereas a client initialization error fails the job. Every action on the
    result calls the model again, so write it to storage before using it.
    """
    if max_concurrent_calls < 1:
        raise ValueError("At least one call must be allowed at a time.")
    num_tasks = min(
        max_concurrent_calls, requests.sparkSession.sparkContext.defaultParallelism
    )
    threads_per_task = max_concurrent_calls // num_tasks

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = client_factory()

        def try_call(system_prompt: str, text: str) -> tuple[str | None, str | None]:
            try:
                # Round-trip through UTF-8 so a reply that is not valid text fails only this row.
                return client(system_prompt, text).encode().decode(), None
            except Exception as error:
                return None, ascii(error)

        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                system_prompts, texts = (
                    batch["instructions"].to_pylist(),
                    batch["text"].to_pylist(),
                )
                results = list(pool.map(try_call, system_prompts, texts))
                yield pa.record_batch(
                    {
                        key: batch[key],
                        "reply": pa.array([reply for reply, _ in results], pa.string()),
                        "call_error": pa.array(
                            [error for _, error in results], pa.string()
                        ),
                    }
                )

    schema = schemas.build_schema(
        requests.select(key).schema, reply=schemas.STRING, call_error=schemas.STRING
    )
    prompts = requests.select(key, "text", F.lit(instructions).alias("instructions"))
    return prompts.repartition(num_tasks, key).mapInArrow(process_partition, schema)


def executive_reports(
    digest: DataFrame, client_factory: ModelClientFactory | None = None
) -> DataFrame:
    """Generate a report from each run's digest with the model, falling back to a template."""
    if client_factory is None:
        null_string = F.lit(None).cast("string")
        with_replies = digest.withColumns(
            {"reply": null_string, "call_error": null_string}
        )
    else:
        requests = digest.select("run_date", format_digest().alias("text"))
        # There is only one request per run, so call serially to respect any concurrency limit.
        replies = call_model(
            requests, "run_date", client_factory, REPORT_INSTRUCTIONS, 1
        )
        with_replies = digest.join(replies, "run_date")
    has_content = F.col("reply").rlike(r"\S")
    return with_replies.withColumns(
        {
            "source": first_label({MODEL: has_content}, RULES),
            "report": F.when(has_content, F.col("reply")).otherwise(
                format_fallback_report()
            ),
        }
    ).select(*schemas.EXECUTIVE_REPORTS.names)
