"""Batch messages as JSON documents into bulk index requests for a search server."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from logflow.errors import require_non_empty, require_positive
from logflow.functions.fields import pairs_to_json
from logflow.functions.selection import Selection
from logflow.functions.text import remove_suffix
from logflow.operators.ordering import (
    ARRIVAL_ORDER,
    BLOCK_COLUMN,
    partition_into_aligned_blocks,
)
from logflow.operators.records import select_pairs

# Bulk request format: the action line preceding each document, and the fields added to every document.
ACTION_LINE = '\n{"create":null}\n'
DOCUMENT_MEMBERS = {
    "HOST": "${HOST}",
    "PROGRAM": "${PROGRAM}",
    "MESSAGE": "${MESSAGE}",
    "@message": "${MESSAGE}",
    "@timestamp": "${R_ISODATE}",
}


@dataclass(frozen=True)
class BulkSettings:
    batch_size: int = 100
    index: str = "logs"
    document_type: str = "message"

    def __post_init__(self):
        require_positive(batch_size=self.batch_size)
        require_non_empty(index=self.index, document_type=self.document_type)

    @property
    def path(self) -> str:
        return f"/{self.index}/{self.document_type}/_bulk"


REQUEST_SCHEMA = (
    "batch_no bigint, path string, msg_ids array<bigint>, members bigint, last_number bigint,"
    " closed_at timestamp_ntz, is_full boolean, body string"
)
_PART_TYPE = (
    "struct<msg_ids:array<bigint>,members:bigint,closed_at:timestamp_ntz,text:string>"
)


def build_bulk_requests(
    messages: DataFrame,
    settings: BulkSettings,
    previous_requests: DataFrame | None = None,
) -> DataFrame:
    """Return one row per bulk request, with the documents of consecutive messages in its ``body``.

    Messages are numbered from 1 in arrival order, and a new request starts at every multiple of the
    batch size, so the first request holds one message fewer. ``is_full`` is false for a partial final
    request. Pass the previous run's output as ``previous_requests`` to continue its numbering and fill
    its partial request. Each group is bounded by the request size, and messages are shuffled once.
    """
    first_number = 1
    partial_request = lit(None).cast(_PART_TYPE)
    df = messages.withColumn("unfinished", partial_request)
    if previous_requests is not None:
        # The partial request sorts before all messages and reuses the number of its last message.
        last_number, partial_count = previous_requests.agg(
            F.max("last_number"), count_if(~col("is_full"))
        ).first()
        first_number += (last_number or 0) - partial_count
        partial_request = struct(
            "msg_ids", "members", "closed_at", remove_suffix(col("body"), "\n")
        ).cast(_PART_TYPE)
        carryover = previous_requests.filter(~col("is_full")).select(
            partial_request.alias("unfinished")
        )
        df = df.unionByName(carryover, allowMissingColumns=True)

    numbered = partition_into_aligned_blocks(
        df, ARRIVAL_ORDER, "last_number", first_number, settings.batch_size
    )
    text = concat(lit(ACTION_LINE), pairs_to_json("selected"))
    part = struct(array("msg_id"), array_size("selected"), "recvd", text).cast(
        _PART_TYPE
    )
    return (
        select_pairs(numbered, Selection(keys=["*"], add=DOCUMENT_MEMBERS))
        .select(
            BLOCK_COLUMN, "last_number", inline(array(coalesce("unfinished", part)))
        )
        .groupBy(
            BLOCK_COLUMN,
            expr(f"last_number div {settings.batch_size:d}").alias("batch_no"),
        )
        .agg(
            sort_array(collect_list(struct("last_number", "msg_ids", "text"))).alias(
                "parts"
            ),
            F.sum("members").alias("members"),
            F.max("last_number").alias("last_number"),
            F.max("closed_at").alias("closed_at"),
        )
        .select(
            "batch_no",
            lit(settings.path).alias("path"),
            flatten("parts.msg_ids").alias("msg_ids"),
            "members",
            "last_number",
            "closed_at",
            ((col("last_number") + 1) % settings.batch_size == 0).alias("is_full"),
            concat(array_join("parts.text", ""), lit("\n")).alias("body"),
        )
    )
