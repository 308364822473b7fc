"""History lines for a log visualiser, and a colour legend identifying their senders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from logflow.functions.colors import palette_color
from logflow.functions.templates import render
from logflow.operators.ordering import (
    ARRIVAL_ORDER,
    row_index,
    row_count,
    with_running_aggregates,
)
from logflow.storage.workspace import materialize

PROGRESS_INTERVAL = 10


@dataclass(frozen=True)
class HistoryFormat:
    """Field templates for a ``time|user|M|file`` line, where M is the visualiser's code for "modified"."""

    time: str = "${DATE}"
    user: str = "${HOST}@${SOURCE}"
    file: str = "${HOST}/${PROGRAM}/msgs"

    def line(self, resolve_field: Callable[[str], Column]) -> Column:
        time, user, file = (
            render(template, resolve_field)
            for template in (self.time, self.user, self.file)
        )
        return concat_ws("|", time, user, lit("M"), file)


LIVE_FORMAT = HistoryFormat(time="${UNIXTIME}", file="${HOST}/${PROGRAM}/messages")


def build_color_legend(
    df: DataFrame,
    key: Column,
    order: Sequence[str] = ARRIVAL_ORDER,
    start_hue: float = 0.0,
) -> DataFrame:
    """Return one row per ``color_key``, numbered and coloured in order of first appearance.

    ``first`` holds the ``order`` columns of the key's first row, and ``messages`` is its row count.
    Key cardinality can be as high as the input row count, so keys are numbered with a distributed scan.
    """
    first_seen = F.min(struct(*order)).alias("first")
    key_stats = df.groupBy(key.alias("color_key")).agg(
        first_seen, count("*").alias("messages")
    )
    numbered = with_running_aggregates(
        materialize(key_stats), order=["first"], key_no=row_index(1)
    )
    return numbered.withColumn("color", palette_color(col("key_no"), start_hue))


def with_progress(
    df: DataFrame, order: Sequence[str], interval: int = PROGRESS_INTERVAL
) -> DataFrame:
    """Add a zero-based ``scan_no`` in the given order, and a ``progress`` percentage every ``interval`` rows."""
    scan_no = col("scan_no")
    progress = when(scan_no % interval == 0, scan_no * 100 / row_count(df))
    return with_running_aggregates(df, order=order, scan_no=row_index()).withColumn(
        "progress", progress
    )
