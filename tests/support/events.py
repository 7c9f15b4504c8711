"""Collect Spark task metrics for a ``with`` block from a dedicated event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    most_shuffled_to_a_task: int = 0


@contextmanager
def recorded_work(spark: SparkSession, scratch: Path) -> Iterator[WorkloadMetrics]:
    """Record Spark task metrics. The yielded object is only populated when the block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = scratch / f"events-{uuid.uuid4().hex}"
    metrics = WorkloadMetrics()
    log_dir.mkdir()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "work").open() as event_log:
        for task_metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in event_log)
        ):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_shuffled_to_a_task = max(
                metrics.most_shuffled_to_a_task, shuffle_records_read
            )
