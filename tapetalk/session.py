"""Spark session helpers."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

# An isolated session, such as the clone that each streaming query runs in, starts its own Python workers and
# recompiles all generated code.
SESSION_ISOLATION = "spark.sql.artifact.isolation.enabled"

# These settings do not affect results; they only improve performance and display timestamps in UTC.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    SESSION_ISOLATION: "false",
}

_settings_lock = threading.Lock()
_active_overrides: dict[tuple[str, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tapetalk").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. The last thread to exit restores the original value."""
    override_key = (spark._jsparkSession.sessionUUID(), name)
    with _settings_lock:
        ref_count, original_value = _active_overrides.get(override_key) or (
            0,
            spark.conf.get(name, None),
        )
        _active_overrides[override_key] = (ref_count + 1, original_value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_value = _active_overrides.pop(override_key)
            if ref_count > 1:
                _active_overrides[override_key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order.

    All actions finish before the first error is raised, so no writes are still running when the caller sees it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
