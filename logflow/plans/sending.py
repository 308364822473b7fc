"""Queries for routing messages to destinations and auditing delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from logflow.functions.text import null_to_empty
from logflow.jobs.sending import (
    deliver_topics,
    rebuild_queues,
    route_to_destinations,
    send_to_sockets,
    write_topics,
)
from logflow.operators.delivery import (
    compute_latency_quantiles,
    count_outcomes,
    compute_queue_depths,
)
from logflow.operators.failover import assign_failover_partitions
from logflow.operators.routing import Destination, load_destinations
from logflow.operators.topics import checksum_key, random_key, with_partition
from logflow.plans import sql
from logflow.sinks.queue import Producer
from logflow.sources.tables import read_table
from logflow.storage.workspace import new_folder

TOPIC_WIDTH = 8


def configured_destinations(spark: SparkSession, data_dir: str) -> list[Destination]:
    return load_destinations(read_table(spark, data_dir, "destinations"))


def log_path_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the routing configuration and return each message's payload for every valid matching destination."""
    messages = read_table(spark, data_dir, "log_messages")
    job = route_to_destinations(
        messages, configured_destinations(spark, data_dir), new_folder(spark, "routed")
    )
    return job.records


LOG_PATH_ROUTING_JOB_SQL = f"""
SELECT dest_id, msg_id, driver, {sql.PAYLOAD} AS payload FROM {sql.ROUTED_MESSAGES}
WHERE driver = 'socket' AND coalesce(socket_type, 'push') IN ('push', 'request', 'publish')
   OR driver IN ('topic', 'file', 'script') AND target <> ''
"""


def socket_send_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute messages round-robin across each socket destination's peers, or to all peers for publish sockets."""
    messages = read_table(spark, data_dir, "log_messages")
    job = send_to_sockets(
        messages, configured_destinations(spark, data_dir), new_folder(spark, "sockets")
    )
    return job.records.drop("recvd")


SOCKET_SEND_JOB_SQL = f"""
SELECT dest_id, msg_id, unnest(if(socket_type = 'publish', range(width), [turn % width]))::INTEGER AS peer, payload
FROM (
    SELECT *, {sql.PAYLOAD} AS payload, row_number() OVER (PARTITION BY dest_id ORDER BY recvd, msg_id) - 1 AS turn
    FROM {sql.ROUTED_MESSAGES}
    WHERE driver = 'socket' AND width >= 1 AND coalesce(socket_type, 'push') IN ('push', 'request', 'publish'))
"""


def partition_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records for all keyed topics, grouped by topic and partition, in arrival order."""
    messages = read_table(spark, data_dir, "log_messages")
    job = write_topics(
        messages,
        configured_destinations(spark, data_dir),
        new_folder(spark, "topics"),
        keyed_only=True,
    )
    crc = col("record_key").alias("crc")
    key_hex = lower(F.hex("key")).alias("key_hex")
    return job.records.select(
        "dest_id", "msg_id", "topic", crc, key_hex, "partition_no", "value"
    )


PARTITION_BY_FIELD_SQL = f"""
SELECT dest_id, msg_id, target AS topic, {sql.crc32("key_text")} AS crc,
       printf('%02x%02x%02x%02x', crc & 255, crc >> 8 & 255, crc >> 16 & 255, crc >> 24) AS key_hex,
       (crc % width)::INTEGER AS partition_no, {sql.PAYLOAD} AS value
FROM (
    SELECT *, {sql.render("key_template")} AS key_text FROM {sql.ROUTED_MESSAGES}
    WHERE driver = 'topic' AND target <> '' AND key_template IS NOT NULL AND width >= 1)
"""


def topic_sync_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spool all topics' records and deliver them, each acknowledged, to the cluster in ``spark.logflow.brokers``.

    Producer and topic properties come from ``spark.logflow.property.[TOPIC:]NAME``. Without brokers
    nothing leaves the spool, and the receipts say so.
    """
    producer = Producer.of_session(spark)
    messages = read_table(spark, data_dir, "log_messages")
    job = deliver_topics(
        messages,
        configured_destinations(spark, data_dir),
        new_folder(spark, "spool"),
        producer,
    )
    return job.records


def partition_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute messages evenly across a topic's partitions using a random key."""
    records = with_partition(
        read_table(spark, data_dir, "log_messages"), random_key(), TOPIC_WIDTH
    )
    return records.select(
        "msg_id", "record_key", "partition_no", null_to_empty("message").alias("value")
    )


def partition_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign messages to partitions of the ``events`` topic by host, failing over during partition outages."""
    preferred_partition = (checksum_key(null_to_empty("host")) % TOPIC_WIDTH).cast(
        "int"
    )
    records = read_table(spark, data_dir, "log_messages").select(
        "msg_id", "recvd", preferred_partition.alias("wanted")
    )
    return assign_failover_partitions(
        records, read_table(spark, data_dir, "partition_outages"), "events", TOPIC_WIDTH
    ).drop("recvd")


PARTITION_FAILOVER_SQL = f"""
WITH records AS (
    SELECT msg_id, ({sql.crc32("coalesce(host, '')")} % 8)::INTEGER AS wanted, coalesce((
        SELECT list(partition_no) FROM partition_outages
        WHERE topic = 'events' AND down_from <= recvd AND (down_until IS NULL OR down_until > recvd)), []) AS down
    FROM log_messages)
SELECT msg_id, wanted, ((wanted + coalesce(steps, 7)) % 8)::INTEGER AS partition_no, steps IS NOT NULL AS is_available
FROM (SELECT *, list_filter(range(8), lambda step: NOT list_contains(down, (wanted + step) % 8))[1] AS steps
      FROM records)
"""


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, delivered, dropped and pending messages for each destination."""
    return count_outcomes(
        read_table(spark, data_dir, "delivery_attempts"),
        read_table(spark, data_dir, "destinations"),
    )


DELIVERY_STATS_SQL = """
SELECT dest_id, dest_name, coalesce(sum(len(outcomes)), 0)::BIGINT AS attempts, count(msg_id) AS processed,
       count(*) FILTER ('success' IN outcomes) AS delivered,
       count(*) FILTER ('drop' IN outcomes AND 'success' NOT IN outcomes) AS dropped,
       processed - delivered - dropped AS pending
FROM destinations LEFT JOIN (
    SELECT dest_id, msg_id, list(outcome) AS outcomes FROM (SELECT DISTINCT * FROM delivery_attempts) GROUP BY 1, 2
) USING (dest_id)
GROUP BY 1, 2
"""


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency from receipt to successful delivery for each destination."""
    messages, attempts = (
        read_table(spark, data_dir, table)
        for table in ("log_messages", "delivery_attempts")
    )
    return compute_latency_quantiles(messages, attempts)


def delivery_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly queue depth for each destination that uses acknowledgements, to help size its buffer."""
    messages, attempts = (
        read_table(spark, data_dir, table)
        for table in ("log_messages", "delivery_attempts")
    )
    return compute_queue_depths(
        messages, attempts, configured_destinations(spark, data_dir)
    )


DELIVERY_QUEUE_DEPTH_SQL = f"""
WITH owed AS (SELECT dest_id, msg_id, recvd FROM {sql.ROUTED_MESSAGES} WHERE acked),
moves AS (
    SELECT dest_id, msg_id, recvd AS moment, 1 AS step FROM owed
    UNION ALL
    SELECT dest_id, msg_id, greatest(recvd, min(attempted)), -1
    FROM owed JOIN delivery_attempts USING (dest_id, msg_id)
    WHERE outcome IN ('success', 'drop') GROUP BY dest_id, msg_id, recvd
), hours AS (
    SELECT dest_id, date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 1) AS queued,
           count(*) FILTER (step = -1) AS settled, max(greatest(depth, depth - step))::BIGINT AS peak_depth
    FROM (SELECT *, sum(step) OVER (PARTITION BY dest_id ORDER BY moment, msg_id, step DESC) AS depth FROM moves)
    GROUP BY 1, 2
), every_hour AS (
    SELECT dest_id, unnest(generate_series(min(hour_start), (SELECT max(hour_start) FROM hours), INTERVAL 1 HOUR))
        AS hour_start
    FROM hours GROUP BY dest_id
), filled AS (
    SELECT *, (sum(queued - settled) OVER (PARTITION BY dest_id ORDER BY hour_start))::BIGINT AS end_depth
    FROM every_hour LEFT JOIN hours USING (dest_id, hour_start))
SELECT dest_id, hour_start, coalesce(queued, 0) AS queued, coalesce(settled, 0) AS settled,
       coalesce(peak_depth, end_depth) AS peak_depth, end_depth
FROM filled
"""


def undelivered_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue messages that were neither delivered nor dropped, for each destination that uses acknowledgements."""
    messages, attempts = (
        read_table(spark, data_dir, table)
        for table in ("log_messages", "delivery_attempts")
    )
    job = rebuild_queues(
        messages,
        attempts,
        configured_destinations(spark, data_dir),
        new_folder(spark, "queues"),
    )
    return job.records


UNDELIVERED_REPLAY_SQL = f"""
WITH owed AS (SELECT * FROM {sql.ROUTED_MESSAGES} WHERE acked)
SELECT dest_id, msg_id, row_number() OVER (PARTITION BY dest_id ORDER BY recvd, msg_id) AS queue_no,
       (SELECT coalesce(max(attempt), 0) + 1 FROM delivery_attempts tried
        WHERE tried.dest_id = owed.dest_id AND tried.msg_id = owed.msg_id) AS next_attempt,
       message
FROM owed ANTI JOIN (SELECT * FROM delivery_attempts WHERE outcome IN ('success', 'drop')) USING (dest_id, msg_id)
"""
