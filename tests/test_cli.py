"""End-to-end CLI tests, from landing files to querying views."""

import json

import pytest

from earshot import schemas
from earshot.cli import COMMANDS, main
from earshot.operators.alerts import failure_alerts
from tests.support import (
    make_analysis_post,
    append_parquet_file,
    make_message,
    payload,
    post,
    rows,
    values,
)


@pytest.fixture(autouse=True)
def keep_the_time_zone(spark):
    """Restore the time zone after each test, since the CLI reconfigures the shared SparkSession."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_query_writes_output_and_rejects_existing_directory(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    args = [
        "query",
        "platform_metrics",
        "--data",
        str(data_root / "sf0.001"),
        "--out",
        output_path,
    ]
    main([*args, "--as-of", "2030-01-01"])
    assert spark.read.parquet(output_path).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        main(args)


def test_daily_warehouse_pipeline_end_to_end(spark, warehouse, tmp_path, capsys):
    def run_cli(command, *options, schema=None, records=()):
        input_args = (
            [
                "--input",
                str(append_parquet_file(tmp_path / command, schema, records).parent),
            ]
            if schema
            else []
        )
        main([command, *options, *input_args, "--warehouse", warehouse.root])

    run_cli(
        "load-brands",
        schema=schemas.BRAND_FEED,
        records=[{"feed_id": 1, "brand_name": "Acme"}],
    )
    run_cli("land", schema=schemas.RAW_POSTS, records=[post("a", score=0.9)])
    run_cli(
        "ingest",
        "--cadence",
        "drain",
        schema=schemas.POST_MESSAGES,
        records=[make_message(1, payload("b"))],
    )
    run_cli("stage", "--cadence", "drain")
    run_cli("load-day", "--as-of", "2024-06-30")
    run_cli("purge-raw", "--as-of", "2024-07-02", "--days", "1")
    run_cli(
        "analyze",
        schema=schemas.ANALYSIS_POSTS,
        records=[make_analysis_post(1, "love it")],
    )
    output_path = str(tmp_path / "summary")
    run_cli(
        "sql",
        "SELECT * FROM vw_brand_sentiment_summary",
        "--as-of",
        "2024-06-30",
        "--out",
        output_path,
    )

    assert "loaded successfully for 2024-06-30" in capsys.readouterr().out
    assert rows(spark.read.parquet(output_path), "brand_name", "total_mentions") == [
        ("Acme", 2)
    ]
    assert warehouse.raw_posts.read().isEmpty()
    assert values(warehouse.run_reports.read(), "positive") == [1]
    successful_runs_df = warehouse.execution_log.read().filter("status = 'SUCCESS'")
    record_counts = dict(rows(successful_runs_df, "job_name", "records_processed"))
    assert len(record_counts) == 7 and (
        record_counts["land"],
        record_counts["purge-raw"],
    ) == (1, 2)


def test_failed_command_is_logged_and_triggers_alert(warehouse, tmp_path):
    with pytest.raises(Exception, match="absent"):
        main(
            [
                "analyze",
                "--input",
                str(tmp_path / "absent"),
                "--warehouse",
                warehouse.root,
            ]
        )
    log_df = warehouse.execution_log.read()
    assert rows(log_df, "job_name", "status") == [
        ("analyze", "FAILED"),
        ("analyze", "RUNNING"),
    ]
    assert rows(warehouse.failure_outbox.read()) == rows(failure_alerts(log_df))


def test_queue_source_format_is_configurable(warehouse, tmp_path):
    queue_dir = tmp_path / "queue"
    queue_dir.mkdir()
    (queue_dir / "messages.json").write_text(
        json.dumps(make_message(1, payload()), default=str)
    )
    source_args = ["--source", "json", "--option", f"path={queue_dir}"]
    main(
        [
            "live-warehouse",
            *source_args,
            "--cadence",
            "drain",
            "--warehouse",
            warehouse.root,
        ]
    )
    assert rows(warehouse.rankings.read(), "brand_name", "overall_rank") == [
        ("ACME", 1)
    ]
