"""Split payloads from listening sockets into raw single-line messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
)

from logflow.functions.text import byte_size, count_newlines, lines, remove_suffix
from logflow.functions.times import MINUTE, to_epoch_seconds, from_epoch_seconds
from logflow.operators.ordering import OrderedScan, key_total, running_sum
from logflow.storage.workspace import materialize

FRAME_ORDER = ("recvd", "frame_id")
LINE_SCHEMA = "socket string, line_no bigint, frame_id bigint, recvd timestamp_ntz, message string"
CARRY_SCHEMA = "socket string, frame_id bigint, recvd timestamp_ntz, payload string, line_count bigint"
TOTALS_SCHEMA = "socket string, frames bigint, line_count bigint, bytes bigint, last_recvd timestamp_ntz"


class LineAssemblyResult(NamedTuple):
    lines: DataFrame
    """Complete lines, numbered from 1 per socket."""
    carry: DataFrame
    """State for the next run: each socket's line count and the fragments of its incomplete line."""


def split_frames(frames: DataFrame) -> DataFrame:
    """Split each payload independently into one row per line. Supports streaming DataFrames."""
    return frames.select(
        "frame_id", "socket", "recvd", posexplode(lines("payload"))
    ).select(
        "frame_id",
        (col("pos") + 1).alias("line_no"),
        "socket",
        "recvd",
        col("col").alias("message"),
    )


def assemble_lines(
    frames: DataFrame, state_df: DataFrame | None = None
) -> LineAssemblyResult:
    """Treat each socket's payloads as continuous text and reassemble lines that span frames.

    A running newline count assigns each fragment its line number. Lines contained in a single
    frame need no further work; only fragments at frame boundaries are grouped, one group per line.
    """
    new_frames = frames.select(
        "socket",
        *FRAME_ORDER,
        "payload",
        count_newlines("payload").cast("bigint").alias("line_count")
    )
    all_frames = new_frames if state_df is None else new_frames.unionByName(state_df)
    scan = OrderedScan(all_frames, ["socket"], FRAME_ORDER)
    counted_df = materialize(
        scan.add(ended=running_sum("line_count"), total=key_total("line_count")).rows
    )

    pos = col("pos")
    fragments = counted_df.select(
        "*", posexplode(split("payload", "\n")).alias("pos", "piece")
    ).select(
        "socket",
        (col("ended") - col("line_count") + pos + 1).alias("line_no"),
        "frame_id",
        "recvd",
        "piece",
        "total",
        ((pos > 0) & (pos < col("line_count"))).alias("is_whole"),
        (pos < col("line_count")).alias("ends_line"),
    )
    boundary_fragments = fragments.filter(
        ~col("is_whole") & (col("ends_line") | (col("piece") != ""))
    )
    is_complete = col("line_no") <= col("total")

    last_fragment = element_at("parts", -1)
    reassembled_lines = (
        boundary_fragments.filter(is_complete)
        .groupBy("socket", "line_no")
        .agg(sort_array(collect_list(struct(*FRAME_ORDER, "piece"))).alias("parts"))
        .select(
            "socket",
            "line_no",
            last_fragment["frame_id"],
            last_fragment["recvd"],
            array_join("parts.piece", ""),
        )
    )
    complete_lines = (
        fragments.filter("is_whole")
        .drop("total", "is_whole", "ends_line")
        .union(reassembled_lines)
    )

    # Keep incomplete lines as fragments, so a socket that never sends a newline cannot create an
    # oversized group. The line count goes in a row with a null timestamp, which sorts before all frames.
    pending_fragments = boundary_fragments.filter(~is_complete).select(
        "socket",
        "frame_id",
        "recvd",
        col("piece").alias("payload"),
        lit(0).cast("bigint").alias("line_count"),
    )
    line_counts = counted_df.groupBy("socket").agg(F.max("total").alias("line_count"))
    return LineAssemblyResult(
        lines=complete_lines.withColumn(
            "message", remove_suffix(col("piece"), "\r")
        ).drop("piece"),
        carry=pending_fragments.unionByName(line_counts, allowMissingColumns=True),
    )


def line_rates(frames: DataFrame) -> DataFrame:
    """Compute lines per second for each socket and minute, using whole elapsed seconds (at least 1)."""
    second = col("second")
    return (
        frames.withColumn("second", to_epoch_seconds("recvd"))
        .groupBy("socket", (second - pmod(second, MINUTE)).alias("minute"))
        .agg(
            F.sum(count_newlines("payload")).alias("line_count"),
            (F.max(second) - F.min(second)).alias("elapsed_s"),
        )
        .select(
            "socket",
            from_epoch_seconds(col("minute")).alias("minute_start"),
            "line_count",
            "elapsed_s",
            expr("line_count div greatest(elapsed_s, 1)").alias("per_second"),
        )
    )


def socket_totals(frames: DataFrame) -> DataFrame:
    """Return each socket's frame, newline and byte counts and its latest receive time."""
    return frames.groupBy("socket").agg(
        count("*").alias("frames"),
        F.sum(count_newlines("payload")).alias("line_count"),
        F.sum(byte_size("payload")).alias("bytes"),
        F.max("recvd").alias("last_recvd"),
    )
