"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every Column costs more than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active override.
_conf_overrides: dict[tuple[SparkSession, str], list[tuple[object, str | None]]] = {}
_conf_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("earshot").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for actions run inside the context, then restore the previous values.

    Contexts may overlap across threads: a setting's original value is restored only when the last
    context that overrides it exits.
    """
    context_token = object()
    with _conf_overrides_lock:
        for key, value in settings.items():
            if (spark, key) not in _conf_overrides:
                _conf_overrides[spark, key] = [(None, spark.conf.get(key, None))]
            _conf_overrides[spark, key].append((context_token, value))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                remaining = [
                    entry
                    for entry in _conf_overrides.pop((spark, key))
                    if entry[0] is not context_token
                ]
                if len(remaining) > 1:
                    _conf_overrides[spark, key] = remaining
                if (value := remaining[-1][1]) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
