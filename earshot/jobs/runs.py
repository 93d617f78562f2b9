"""Run logging: record the start and outcome of each job, and alert on failures."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.clock import time_literal, utc_now
from earshot.jobs.monitoring import raise_failure_alerts
from earshot.operators.executions import FAILED, RUNNING, SUCCESS, current_executions
from earshot.plans.execution import run_in_parallel
from earshot.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)

# A callable that runs a job and returns the number of records processed.
Job = Callable[[], int]


class Clock:
    """System UTC clock. Inject a different clock into ``RunLog`` for replays or tests."""

    def now(self) -> datetime:
        """Return the current UTC time."""
        return utc_now()

    def wait(self, delay: timedelta) -> None:
        """Sleep for ``delay``."""
        time.sleep(delay.total_seconds())


class RunLog:
    """Records the jobs of one run in the execution log and tracks which have completed.

    An execution id combines the job name and ``run_id``, so instances with the same ``run_id``,
    such as the date of a nightly refresh, resume the same run. By default a new id is generated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: date | str | None = None,
        clock: Clock = Clock(),
    ) -> None:
        self._warehouse = warehouse
        self._suffix = f"@{run_id or uuid4().hex}"
        self._clock = clock

    def entries(self) -> DataFrame:
        """Return all log entries for this run."""
        log = self._warehouse.execution_log.read()
        return log.filter(F.col("execution_id").endswith(self._suffix))

    def executions(self) -> DataFrame:
        """Return the current state of each job started in this run."""
        return current_executions(self.entries())

    def finished(self) -> dict[str, datetime]:
        """Return the end time of each job whose latest attempt succeeded, keyed by job name."""
        succeeded = self.executions().filter(F.col("status") == SUCCESS)
        return dict(succeeded.select("job_name", "end_time").collect())

    def run(
        self,
        job_names: Sequence[str],
        load: Callable[[], Mapping[str, int]],
        continuous: bool = False,
    ) -> None:
        """Run ``load``, which returns a record count per job, and log its start and outcome.

        A ``continuous`` load, such as a stream, logs only its outcome to avoid appearing stalled.
        """
        start_time = self._clock.now()
        zero_counts = dict.fromkeys(job_names, 0)
        log_status = partial(
            self._append, start_time, None if continuous else start_time.date()
        )
        if not continuous:
            log_status(zero_counts, RUNNING)
        try:
            record_counts = load()
        except Exception as error:
            log_status(zero_counts, FAILED, f"{type(error).__name__}: {error}")
            raise
        log_status(record_counts, SUCCESS)

    def run_independently(
        self,
        jobs: Mapping[str, Job],
        max_retries: int = 1,
        retry_delay: timedelta = RETRY_DELAY,
        continuous: bool = False,
    ) -> dict[str, Exception]:
        """Run ``jobs`` in parallel, retry failures, and return the remaining errors by job name.

        A failure does not stop other jobs. Each poll that detects it writes an alert to the outbox,
        even if a retry succeeds.
        """

        def try_run_job(name: str) -> Exception | None:
            try:
                self.run([name], lambda: {name: jobs[name]()}, continuous)
            except Exception as error:
                logger.warning("%s failed; the run log has the whole error.", name)
                return error
            return None

        def run_jobs(names: Sequence[str]) -> dict[str, Exception]:
            outcomes = run_in_parallel(
                self._warehouse.spark, [partial(try_run_job, n) for n in names]
            )
            return {
                name: error for name, error in zip(names, outcomes) if error is not None
            }

        errors = run_jobs(list(jobs))
        if errors:
            for _ in range(max_retries):
                self._clock.wait(retry_delay)
                if not (errors := run_jobs(list(errors))):
                    break
            raise_failure_alerts(self._warehouse, self._warehouse.execution_log.read())
        return errors

    def _append(
        self,
        start_time: datetime,
        execution_date: date | None,
        record_counts: Mapping[str, int],
        status: str,
        error: str | None = None,
    ) -> None:
        now = self._clock.now()
        has_ended = F.lit(status != RUNNING)
        counts_map = F.create_map(
            *(F.lit(item) for pair in record_counts.items() for item in pair)
        )
        entries = self._warehouse.spark.range(0, 1, 1, 1).select(
            F.explode(counts_map).alias("job_name", "records_processed"),
            F.lit(execution_date or now.date()).alias("execution_date"),
            time_literal(start_time).alias("start_time"),
            F.when(has_ended, time_literal(now)).alias("end_time"),
            F.when(has_ended, int((now - start_time).total_seconds())).alias(
                "duration_seconds"
            ),
            F.lit(status).alias("status"),
            F.lit(error).alias("error_message"),
            time_literal(now).alias("created_at"),
        )
        with_ids = entries.withColumn(
            "execution_id", F.concat("job_name", F.lit(self._suffix))
        )
        self._warehouse.execution_log.append_beside_others(with_ids)
