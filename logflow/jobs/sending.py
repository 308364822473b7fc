"""Jobs that route messages to configured destinations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from logflow.jobs.result import JobResult, finalize_job
from logflow.operators.delivery import build_pending_queues
from logflow.operators.ordering import ARRIVAL_ORDER
from logflow.operators.records import as_messages
from logflow.operators.routing import (
    Destination,
    validate_destinations,
    route_payloads,
    route_to_peers,
)
from logflow.operators.topics import Topic, build_keyed_records, build_topic_records
from logflow.patterns.parser import Parser
from logflow.sinks.files import output_folder, write_table
from logflow.sinks.queue import Producer
from logflow.sources.sockets import assemble_lines
from logflow.storage.workspace import materialize


def route_to_destinations(
    messages: DataFrame, destinations: Sequence[Destination], output: str
) -> JobResult:
    """Write each valid destination's payloads to ``output/routed/dest_id=<id>`` in a single pass."""
    folder = output_folder(messages.sparkSession, output)
    target = folder / "routed"
    valid, invalid = validate_destinations(destinations)
    payloads = route_payloads(messages, valid).select(
        "dest_id", "msg_id", "driver", "payload"
    )
    output_df = write_table(payloads, target, by=["dest_id"])
    sent_counts = {
        destination.dest_id: 0 for destination in valid
    } | _count_per_destination(output_df)
    for dest_id, count in sent_counts.items():
        if not count:
            (target / f"dest_id={dest_id}").create()
    return finalize_job(
        folder, output_df, sent=sent_counts, invalid_destinations=invalid
    )


def send_to_sockets(
    messages: DataFrame, destinations: Sequence[Destination], output: str
) -> JobResult:
    """Write the records for each socket destination and peer to ``output/sockets/dest_id=<id>/peer=<n>``."""
    folder = output_folder(messages.sparkSession, output)
    sockets, invalid = validate_destinations(
        dest for dest in destinations if dest.driver == "socket"
    )
    output_df = write_table(
        route_to_peers(messages, sockets), folder / "sockets", by=["dest_id", "peer"]
    )
    return finalize_job(folder, output_df, invalid_destinations=invalid)


def write_topics(
    messages: DataFrame,
    destinations: Sequence[Destination],
    output: str,
    *,
    keyed_only: bool = False,
) -> JobResult:
    """Write topic records to ``output/topics/topic=<name>/partition_no=<n>``, in arrival order per partition."""
    folder = output_folder(messages.sparkSession, output)
    topics, invalid = validate_destinations(
        dest for dest in destinations if dest.driver == "topic"
    )
    records = build_topic_records(
        messages,
        [dest for dest in topics if dest.key_template is not None or not keyed_only],
    )
    output_df = write_table(
        records, folder / "topics", by=["topic", "partition_no"], order=ARRIVAL_ORDER
    )
    return finalize_job(folder, output_df, invalid_destinations=invalid)


def forward_lines(
    frames: DataFrame, parser: Parser, topic: Topic, output: str
) -> JobResult:
    """Assemble socket frames into lines, parse them, and write them as keyed records, like :func:`write_topics`.

    The topic's templates can reference the line as MESSAGE, its socket as SOURCE, and any captured fields.
    """
    folder = output_folder(frames.sparkSession, output)
    parsed_df = parser.parse(as_messages(assemble_lines(frames).lines, source="socket"))
    sort_columns = ["recvd", "frame_id", "line_no"]
    metrics = Observation()
    records = build_keyed_records(
        parsed_df, topic, keep=["socket", *sort_columns, "rule_id", "tags"]
    )
    # Sorting reads its input twice, so materialize to parse only once.
    records = materialize(
        records.observe(
            metrics, F.count("*").alias("lines"), F.count("rule_id").alias("matched")
        )
    )
    output_df = write_table(
        records, folder / "topics", by=["topic", "partition_no"], order=sort_columns
    )
    return finalize_job(folder, output_df, **metrics.get, **parser.complaints)


def deliver_topics(
    messages: DataFrame,
    destinations: Sequence[Destination],
    output: str,
    producer: Producer | None,
) -> JobResult:
    """Spool the records of all topics with :func:`write_topics`, then send them with ``producer``.

    Returns a receipt per topic and partition. Sending raises unless every record was acknowledged.
    Without a producer, the records stay in the spool and ``is_sent`` is false on the receipts.
    """
    folder = output_folder(messages.sparkSession, output)
    spool_result = write_topics(messages, destinations, output)
    if producer:
        producer.send(spool_result.records)
    receipts = (
        spool_result.records.groupBy("topic", "partition_no")
        .agg(F.count("*").alias("records"), F.sum(octet_length("value")).alias("bytes"))
        .withColumn("is_sent", lit(producer is not None))
    )
    return finalize_job(
        folder, receipts, **spool_result.report, is_sent=producer is not None
    )


def rebuild_queues(
    messages: DataFrame,
    attempts: DataFrame,
    destinations: Sequence[Destination],
    output: str,
) -> JobResult:
    """Write the ordered pending queue of each destination that uses acks to ``output/queues/dest_id=<id>``."""
    folder = output_folder(messages.sparkSession, output)
    queues = build_pending_queues(messages, attempts, destinations)
    output_df = write_table(
        queues, folder / "queues", by=["dest_id"], order=["queue_no"]
    )
    return finalize_job(folder, output_df, queued=_count_per_destination(output_df))


def _count_per_destination(output_df: DataFrame) -> dict[int, int]:
    """Count rows per destination. Output partitioned by ``dest_id`` needs only partition paths and file footers."""
    return dict(output_df.groupBy("dest_id").count().collect())
