"""Collect scan, shuffle and sort metrics from the Spark event log."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ExecutionMetrics:
    rows_read: Counter[str]
    """Rows scanned, keyed by table name. Intermediate tables are unnamed and not counted."""
    shuffled_bytes: list[int]
    """Shuffle bytes written per stage, in descending order."""
    sorted_rows: list[int]
    """Rows written to files by each task that performed a sort, in descending order."""


def measure_work(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> ExecutionMetrics:
    # Use the SparkContext config: the session setting changes each time the session is requested, but the log never moves.
    [event_log_path] = Path(
        spark.sparkContext.getConf().get("spark.eventLog.dir")
    ).glob("[!.]*")
    with event_log_path.open() as file:
        _wait_for_listener_bus(spark)
        file.seek(0, 2)
        query().write.format("noop").mode("append").save()
        _wait_for_listener_bus(spark)
        events = [
            json.loads(line)
            for line in file
            if line.startswith('{"Event"') and line.endswith("\n")
        ]

    tables_by_metric_id = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _find_scan_metrics(event["sparkPlanInfo"])
    )
    rows_read = Counter()
    shuffle_bytes_by_stage = Counter()
    sorted_rows = []
    for task in (event for event in events if "Task Metrics" in event):
        shuffle_bytes_by_stage[task["Stage ID"]] += task["Task Metrics"][
            "Shuffle Write Metrics"
        ]["Shuffle Bytes Written"]
        for metric in task["Task Info"]["Accumulables"]:
            if metric["ID"] in tables_by_metric_id:
                rows_read[tables_by_metric_id[metric["ID"]]] += int(metric["Update"])
        if any(
            metric.get("Name") == "sort time"
            for metric in task["Task Info"]["Accumulables"]
        ):
            sorted_rows.append(
                task["Task Metrics"]["Output Metrics"]["Records Written"]
            )
    return ExecutionMetrics(
        rows_read,
        sorted(shuffle_bytes_by_stage.values(), reverse=True),
        sorted(sorted_rows, reverse=True),
    )


def _wait_for_listener_bus(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()


def _find_scan_metrics(node: dict) -> Iterator[tuple[int, str]]:
    """Yield the row-count accumulator ID and table name for each scan of a named table in the plan."""
    if table_match := re.search(
        r"(\w+)\.parquet", node.get("metadata", {}).get("Location", "")
    ):
        [row_count_metric] = [
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        ]
        yield row_count_metric["accumulatorId"], table_match[1]
    for child in node["children"]:
        yield from _find_scan_metrics(child)
