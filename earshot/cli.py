"""Command-line interface with one subcommand per job, for manual or scheduled runs.

Every command that writes to a warehouse records its run in that warehouse's run log.
"""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial, update_wrapper
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.enrichment.calls import DEFAULT_CONCURRENT_CALLS
from earshot.enrichment.hosted import hosted_model
from earshot.functions.clock import utc_now
from earshot.jobs import analysis, marts, masters, monitoring, posts, refresh, retention
from earshot.jobs.runs import RETRY_DELAY, RunLog
from earshot.jobs.sql_access import run_sql
from earshot.learning import models
from earshot.operators import quality
from earshot.operators.anomalies import recent_scored_posts, sentiment_baselines
from earshot.operators.masters import prepend_standard_platforms
from earshot.operators.retention import RAW_RETENTION_DAYS
from earshot.operators.sketches import rolling_reach
from earshot.queries.catalog import all_queries
from earshot.session import build_session
from earshot.sources.readers import POST_FILE_OPTIONS, stream_files, stream_messages
from earshot.sources.warehouse import Warehouse
from earshot.streaming import ingestion, live
from earshot.streaming.runner import AVAILABLE_NOW, EVERY_FIVE_MINUTES

# A job may return its record count. If it returns None, the number of rows written is logged.
Handler = Callable[[Namespace], int | None]

OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "target": {
        "choices": ["scores", "engagement", "labels", "triage"],
        "help": "what to learn",
    },
    "statement": {"help": "a SQL statement"},
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet for each input table",
    },
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--input": {
        "required": True,
        "help": "folder or file to read; Parquet unless --format is given",
    },
    "--format": {"choices": list(POST_FILE_OPTIONS), "default": "parquet"},
    "--as-of": {"type": date.fromisoformat, "help": "the date to take as today"},
    "--now": {"type": datetime.fromisoformat, "help": "the UTC time to take as now"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only runs logged from this UTC time on",
    },
    "--from-date": {
        "type": date.fromisoformat,
        "help": "skip posts ingested before this date",
    },
    "--holdout-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "train before this",
    },
    "--days": {
        "type": int,
        "default": RAW_RETENTION_DAYS,
        "help": "days to keep (default: %(default)s)",
    },
    "--cadence": {
        "default": EVERY_FIVE_MINUTES,
        "help": f"time between batches (default: %(default)s), or '{AVAILABLE_NOW}' to catch up and stop",
    },
    "--layers": {"nargs": "+", "choices": refresh.LAYERS, "default": refresh.LAYERS},
    "--again": {
        "action": "store_true",
        "help": "also redo the loads that have succeeded today",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "default: all dates",
    },
    "--model": {
        "type": resolve_name,
        "help": "a model of your own, as package.module:name",
    },
    "--hosted-model": {"type": hosted_model, "help": "the name of a hosted model"},
    "--attempts": {
        "type": int,
        "default": 1,
        "help": "calls allowed per post, over all runs",
    },
    "--concurrent-calls": {"type": int, "default": DEFAULT_CONCURRENT_CALLS},
    "--posts": {
        "help": "folder with the analyzed posts; needed to learn labels or triage"
    },
    "--platforms": {
        "help": "folder with a list of platforms, read after the standard ones"
    },
    "--tables": {
        "nargs": "+",
        "choices": list(quality.GRADED_COLUMNS),
        "default": list(quality.GRADED_COLUMNS),
    },
    "--source": {
        "default": "parquet",
        "help": "Spark's name of the queue's format, such as kafka",
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "an option of the source; --input stands for path=",
    },
    "--retries": {
        "type": int,
        "default": 0,
        "help": "further attempts after a failure",
    },
    "--retry-delay": {
        "type": float,
        "default": RETRY_DELAY.total_seconds(),
        "help": "in seconds",
    },
    "--replies": {"help": "folder with stored model replies"},
}
QUEUE_OPTIONS = ("--input", "--source", "--option", "--cadence")
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(
        prog="earshot", description="Brand sentiment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            argument = subparser.add_argument(option, **OPTIONS[option])
            if option == "--input" and "--source" in options:
                argument.required = False
    args = parser.parse_args(argv)
    if "warehouse" in args:
        args.warehouse = Warehouse(build_session(), args.warehouse)
    args.handler(args)


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


def _register_job(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        wrapper = update_wrapper(partial(_run_logged, name, handler), handler)
        return _register_command(
            name, "--warehouse", *options, "--retries", "--retry-delay"
        )(wrapper)

    return register


def _run_logged(name: str, handler: Handler, args: Namespace) -> None:
    run_log = RunLog(args.warehouse)
    write_counts = args.warehouse.tally

    def run_job() -> int:
        rows_before = write_counts.total()
        record_count = handler(args)
        return (
            write_counts.total() - rows_before if record_count is None else record_count
        )

    is_long_running = getattr(args, "cadence", AVAILABLE_NOW) != AVAILABLE_NOW
    delay = timedelta(seconds=args.retry_delay)
    for error in run_log.run_independently(
        {name: run_job}, args.retries, delay, is_long_running
    ).values():
        raise error


def _resolve_as_of_date(args: Namespace) -> date:
    return args.as_of or utc_now().date()


def _resolve_now(args: Namespace) -> datetime:
    return args.now or utc_now()


def _read_parquet(
    args: Namespace, schema: StructType, path: str | None = None
) -> DataFrame:
    return args.warehouse.spark.read.schema(schema).parquet(path or args.input)


def _read_file_stream(
    args: Namespace, schema: StructType, path: str | None = None
) -> DataFrame:
    return stream_files(args.warehouse.spark, path or args.input, schema)


def _read_queue_stream(args: Namespace) -> DataFrame:
    options = dict(option.split("=", 1) for option in args.option)
    if args.input:
        options["path"] = args.input
    if args.source in POST_FILE_OPTIONS and "path" not in options:
        raise ValueError(f"A source of {args.source} files needs --input.")
    return stream_messages(args.warehouse.spark, args.source, options)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=60)


@_register_command("list")
def _list_queries(_: Namespace) -> None:
    """List the available queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:34}{query.__doc__}")


@_register_command("query", "name", "--data", "--as-of", "--out")
def _run_query(args: Namespace) -> None:
    """Run a query over a snapshot of the input tables."""
    query = all_queries()[args.name]
    date_kwargs = {"as_of": args.as_of} if args.as_of else {}
    if date_kwargs and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} does not depend on the date; leave out --as-of.")
    _write_or_show(query(build_session(), args.data, **date_kwargs), args)


@_register_job("land", "--input", "--format", "--now")
def _ingest_files(args: Namespace) -> int:
    """Load new post files into the raw table."""
    rows_before = args.warehouse.raw_posts.rows_written
    ingestion.ingest_raw_posts(
        args.warehouse, args.input, args.format, args.now
    ).awaitTermination()
    return args.warehouse.raw_posts.rows_written - rows_before


@_register_job("ingest", *QUEUE_OPTIONS)
def _ingest_messages(args: Namespace) -> None:
    """Consume queue messages into the raw table."""
    ingestion.ingest_post_messages(
        args.warehouse, _read_queue_stream(args), args.cadence
    ).awaitTermination()


@_register_job("live-warehouse", *QUEUE_OPTIONS)
def _stream_warehouse(args: Namespace) -> None:
    """Stream queue messages through raw and staging to the daily mart, rankings and checks."""
    ingestion.queue_to_warehouse(
        args.warehouse, _read_queue_stream(args), args.cadence
    ).awaitTermination()


@_register_job("replay", "--input")
def _replay_dead_letters(args: Namespace) -> int:
    """Resolve dead letters using the submitted repairs, and load the replayed posts."""
    return posts.replay_dead_letters(
        args.warehouse, _read_parquet(args, schemas.MESSAGE_REPAIRS)
    )


@_register_job("stage", "--cadence")
def _stage(args: Namespace) -> None:
    """Incrementally load new raw posts into staging."""
    ingestion.stage_new_posts(args.warehouse, cadence=args.cadence).awaitTermination()


@_register_job("stage-changes", "--input", "--cadence")
def _stage_changes(args: Namespace) -> None:
    """Load inserted posts from the CDC feed into staging."""
    changes = _read_file_stream(args, schemas.POST_CHANGES)
    ingestion.stage_change_feed(
        args.warehouse, changes, args.cadence
    ).awaitTermination()


@_register_job("score", "--input")
def _score(args: Namespace) -> None:
    """Score raw posts with the sentiment lexicon."""
    posts.load_scored_posts(args.warehouse, _read_parquet(args, schemas.RAW_POSTS))


@_register_job("merge-posts", "--input")
def _merge_posts(args: Namespace) -> int:
    """Upsert raw posts into the current posts table, keeping the latest version of each."""
    return posts.merge_posts(
        args.warehouse.current_posts, _read_parquet(args, schemas.RAW_POSTS)
    )


@_register_job("merge-messages", "--input")
def _merge_messages(args: Namespace) -> int:
    """Upsert posts from queue messages into the current posts table."""
    return posts.merge_post_messages(
        args.warehouse, _read_parquet(args, schemas.POST_MESSAGES)
    )


@_register_job("copy-posts", "--input")
def _initialize_replica(args: Namespace) -> None:
    """Overwrite the raw table's replica with a full load of raw posts."""
    args.warehouse.replica_posts.replace_all(_read_parquet(args, schemas.RAW_POSTS))


@_register_job("apply-changes", "--input")
def _apply_changes(args: Namespace) -> None:
    """Apply CDC records to the replica."""
    posts.apply_post_changes(
        args.warehouse.replica_posts, _read_parquet(args, schemas.POST_CHANGES)
    )


@_register_job("load-brands", "--input", "--now")
def _load_brands(args: Namespace) -> None:
    """Merge the brand feed into the brand master."""
    merged = masters.load_brand_master(
        args.warehouse, _read_parquet(args, schemas.BRAND_FEED), _resolve_now(args)
    )
    merged.groupBy("merge_action").count().show()


@_register_job("load-platforms", "--platforms", "--now")
def _load_platforms(args: Namespace) -> None:
    """Load the platform master with listed platforms and types, then platforms in the raw table."""
    custom_platforms = (
        _read_parquet(args, schemas.PLATFORM_LIST, args.platforms)
        if args.platforms
        else None
    )
    platforms = prepend_standard_platforms(args.warehouse.spark, custom_platforms)
    masters.load_platform_types(args.warehouse, platforms, _resolve_now(args))
    masters.load_platform_master(
        args.warehouse, args.warehouse.raw_posts.read(), _resolve_now(args)
    )


@_register_job("refresh", "--as-of", "--from-date", "--layers", "--again")
def _refresh(args: Namespace) -> None:
    """Load staging and all marts from the raw table, resuming an interrupted run."""
    as_of = _resolve_as_of_date(args)
    refresh.refresh_warehouse(
        args.warehouse,
        as_of,
        since=args.from_date,
        layers=args.layers,
        resume=not args.again,
    )
    executions = RunLog(args.warehouse, as_of).executions()
    executions.select("job_name", "status", "records_processed", "attempts").show(
        truncate=False
    )


@_register_job("restate", "--input", "--as-of")
def _restate(args: Namespace) -> None:
    """Apply CDC records to the raw table and recompute the affected dates in all marts."""
    refresh.restate_warehouse(
        args.warehouse,
        _read_parquet(args, schemas.POST_CHANGES),
        _resolve_as_of_date(args),
    )


@_register_job("check-layers", "--tables", "--as-of")
def _run_quality_checks(args: Namespace) -> None:
    """Run per-day data quality checks on the raw, processed and staging tables."""
    tables = {
        quality.RAW_TABLE: args.warehouse.raw_posts,
        quality.PROCESSED_TABLE: args.warehouse.scored_posts,
        quality.STAGING_TABLE: args.warehouse.staged_posts,
    }
    layers = {name: tables[name].read() for name in args.tables}
    monitoring.run_quality_checks(args.warehouse, layers, _resolve_as_of_date(args))


@_register_job("load-day", "--as-of")
def _load_daily_metrics(args: Namespace) -> None:
    """Load or reload one date of the daily brand mart."""
    staged = args.warehouse.staged_posts.read()
    print(
        marts.load_daily_brand_metrics(
            args.warehouse, staged, _resolve_as_of_date(args)
        )
    )


@_register_job("catch-up")
def _refresh_daily_metrics(args: Namespace) -> None:
    """Recompute the daily brand mart for dates affected by late-arriving posts."""
    print(f"Replaced {len(marts.refresh_daily_metrics(args.warehouse))} dates.")


@_register_command("sql", "--warehouse", "statement", "--as-of", "--out")
def _sql(args: Namespace) -> None:
    """Run SQL over the warehouse tables and reporting views."""
    _write_or_show(
        run_sql(args.warehouse, _resolve_as_of_date(args), args.statement), args
    )


@_register_job(
    "analyze",
    "--input",
    "--run-date",
    "--model",
    "--hosted-model",
    "--replies",
    "--attempts",
    "--concurrent-calls",
)
def _analyze(args: Namespace) -> None:
    """Run the daily text analysis, using keyword rules unless a model or its replies are given."""
    if sum(map(bool, (args.model, args.hosted_model, args.replies))) > 1:
        raise ValueError("Give only one of --model, --hosted-model and --replies.")
    brand_master = args.warehouse.brands
    reports = analysis.run_daily_analysis(
        args.warehouse,
        _read_parquet(args, schemas.ANALYSIS_POSTS),
        args.run_date,
        brands=None if brand_master.is_new() else brand_master.read(),
        model=args.model or args.hosted_model,
        replies=(
            _read_parquet(args, schemas.MODEL_REPLIES, args.replies)
            if args.replies
            else None
        ),
        max_attempts=args.attempts,
        max_concurrent_calls=args.concurrent_calls,
    )
    reports.orderBy("run_date").show(truncate=False)


@_register_job("train", "target", "--holdout-from", "--posts", "--replies", "--out")
def _train(args: Namespace) -> None:
    """Train and save a model, and score the rows that it was not trained on."""
    warehouse = args.warehouse
    if args.target == "scores":
        train_and_score = partial(models.impute_scores, warehouse.raw_posts.read())
    elif args.target == "engagement":
        train_and_score = partial(
            models.forecast_engagement, warehouse.staged_posts.read()
        )
    elif args.posts:
        train_fn = (
            models.classify_sentiment
            if args.target == "labels"
            else models.triage_responses
        )
        replies = _read_parquet(
            args, schemas.MODEL_REPLIES, args.replies or warehouse.model_replies.path
        )
        train_and_score = partial(
            train_fn, _read_parquet(args, schemas.ANALYSIS_POSTS, args.posts), replies
        )
    else:
        raise ValueError(f"Learning {args.target} needs --posts.")
    _write_or_show(
        train_and_score(warehouse.model_folder(args.target), args.holdout_from), args
    )


@_register_job("reach", "--from-date", "--out")
def _estimate_reach(args: Namespace) -> None:
    """Load daily author sketches from staging and use them to estimate each brand's reach."""
    staged = args.warehouse.staged_posts.read()
    if args.from_date:
        staged = staged.filter(staged["processing_date"] >= args.from_date)
    marts.load_author_sketches(args.warehouse, staged)
    _write_or_show(rolling_reach(args.warehouse.author_sketches.read()), args)


@_register_job("alerts", "--now")
def _poll_alerts(args: Namespace) -> None:
    """Poll for failed quality checks and failed jobs, and write alerts to the outboxes."""
    now = _resolve_now(args)
    monitoring.raise_quality_alerts(args.warehouse, now.date())
    monitoring.raise_failure_alerts(
        args.warehouse, args.warehouse.execution_log.read(), now
    )


@_register_job("executions", "--since")
def _update_executions(args: Namespace) -> None:
    """Merge the run log into the current executions table."""
    log = args.warehouse.execution_log.read()
    monitoring.update_current_executions(args.warehouse, log, args.since)


@_register_job("purge-raw", "--as-of", "--days")
def _purge_raw(args: Namespace) -> int:
    """Delete expired raw posts."""
    return retention.purge_raw_posts(
        args.warehouse, _resolve_as_of_date(args), args.days
    )


@_register_job("purge-log", "--now")
def _purge_log(args: Namespace) -> int:
    """Delete run-log entries older than a year."""
    return retention.purge_execution_log(args.warehouse, _resolve_now(args))


@_register_job("live-hours", *QUEUE_OPTIONS)
def _stream_hourly_metrics(args: Namespace) -> None:
    """Incrementally update hourly brand metrics from queue messages."""
    live.hourly_sentiment(
        args.warehouse, _read_queue_stream(args), args.cadence
    ).awaitTermination()


@_register_job("live-first-posts", *QUEUE_OPTIONS)
def _stream_deduplicated_posts(args: Namespace) -> None:
    """Deduplicate the queue stream, emitting each post once."""
    live.first_posts(
        args.warehouse, _read_queue_stream(args), args.cadence
    ).awaitTermination()


@_register_job("live-leaders", *QUEUE_OPTIONS)
def _stream_top_posts(args: Namespace) -> None:
    """Incrementally update each brand's top posts by engagement from queue messages."""
    live.viral_leaders(
        args.warehouse, _read_queue_stream(args), cadence=args.cadence
    ).awaitTermination()


@_register_job("live-anomalies", *QUEUE_OPTIONS, "--as-of")
def _stream_anomalies(args: Namespace) -> None:
    """Flag sentiment anomalies in queue messages using per-brand baselines from staging."""
    baselines = sentiment_baselines(
        recent_scored_posts(
            args.warehouse.staged_posts.read(), _resolve_as_of_date(args)
        )
    )
    live.sentiment_anomalies(
        args.warehouse, _read_queue_stream(args), baselines, args.cadence
    ).awaitTermination()


@_register_job("live-dashboard", "--as-of", "--cadence")
def _stream_dashboard(args: Namespace) -> None:
    """Update each brand's dashboard metrics for the past week from the raw table stream."""
    live.brand_dashboard(
        args.warehouse, as_of=args.as_of, cadence=args.cadence
    ).awaitTermination()


@_register_job("live-actions", "--input", "--replies", "--cadence")
def _stream_action_items(args: Namespace) -> None:
    """Create action items as posts and replies arrive, using the warehouse's replies by default."""
    if args.replies:
        replies = _read_file_stream(args, schemas.MODEL_REPLIES, args.replies)
    else:
        replies = args.warehouse.model_replies.stream()
    analysis_posts = _read_file_stream(args, schemas.ANALYSIS_POSTS)
    live.action_items(
        args.warehouse, analysis_posts, replies, args.cadence
    ).awaitTermination()


@_register_job("live-stalls", "--now", "--cadence")
def _stream_stalled_attempts(args: Namespace) -> None:
    """Monitor the run log for attempts that do not finish within an hour."""
    log = args.warehouse.execution_log.stream()
    live.stalled_runs(
        args.warehouse, log, args.now, cadence=args.cadence
    ).awaitTermination()
