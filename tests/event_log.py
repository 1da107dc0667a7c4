"""Collect input and shuffle row counts from Spark's event log, including those of eagerly executed jobs."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


class StageRowMetrics(Counter):
    """Input rows read per stage id. ``shuffled`` is the total number of shuffle rows written by all stages."""

    shuffled = 0

    def passes_over(self, row_count: int) -> int:
        """Count the stages that read exactly ``row_count`` rows, i.e. the full scans of a table of that size."""
        return sum(rows_read == row_count for rows_read in self.values())


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[StageRowMetrics]:
    """Record Spark events within the ``with`` block. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = StageRowMetrics()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        attempt_id = jvm.scala.Option.empty()
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(
            json.loads, Path(log_dir, "events").read_text().split("\n")[:-1]
        ):
            if event["Event"] == "SparkListenerTaskEnd":
                metrics[event["Stage ID"]] += event["Task Metrics"]["Input Metrics"][
                    "Records Read"
                ]
                metrics.shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
