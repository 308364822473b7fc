"""Queries that profile the log data: activity gaps, key distribution, fields and severities."""

from pyspark.sql import Column, DataFrame, SparkSession

from logflow.functions.templates import render
from logflow.jobs.classifying import classify_severity
from logflow.operators.activity import count_messages_per_period, find_activity_gaps
from logflow.operators.profiling import profile_fields, find_frequent_values
from logflow.operators.topics import compute_partition_loads
from logflow.plans import sql
from logflow.sources.tables import read_table
from logflow.storage.workspace import new_folder


def _render_keys(**templates: str) -> dict[str, Column]:
    return {name: render(template) for name, template in templates.items()}


def resample_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per ten-second window, including empty windows."""
    return count_messages_per_period(read_table(spark, data_dir, "log_messages"))


RESAMPLE_TO_TICKS_SQL = """
WITH placed AS (SELECT msg_id, time_bucket(INTERVAL 10 SECOND, recvd) AS period_start FROM log_messages)
SELECT period_start, count(msg_id) AS messages
FROM (SELECT unnest(generate_series(min(period_start), max(period_start), INTERVAL 10 SECOND)) AS period_start
      FROM placed)
LEFT JOIN placed USING (period_start) GROUP BY 1
"""


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least three hours in which a known host sent no messages."""
    return find_activity_gaps(read_table(spark, data_dir, "log_messages"))


SILENT_HOSTS_SQL = """
WITH heard AS (SELECT host, date_trunc('hour', recvd) AS tick, max(tick) OVER () AS last_tick FROM log_messages),
expected AS (
    SELECT host, last_tick, unnest(generate_series(min(tick), last_tick, INTERVAL 1 HOUR)) AS tick
    FROM heard WHERE host <> '' GROUP BY 1, 2
), silent AS (
    SELECT *, tick - to_hours(row_number() OVER (PARTITION BY host ORDER BY tick)) AS run
    FROM expected ANTI JOIN heard USING (host, tick))
SELECT host, min(tick) AS silent_from, count(*) AS hours, bool_or(tick = last_tick) AS is_open
FROM silent GROUP BY host, run HAVING count(*) >= 3
"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of three candidate partition keys for a topic with 8 or 32 partitions."""
    keys = _render_keys(
        host="${HOST}", host_program="${HOST}/${PROGRAM}", session="${session}"
    )
    return compute_partition_loads(
        read_table(spark, data_dir, "log_messages"), keys, widths=[8, 32]
    )


PARTITION_BALANCE_SQL = f"""
WITH keyed AS (
    SELECT *, {sql.crc32("key_text")} AS crc
    FROM (
        SELECT message, unnest(['host', 'host_program', 'session']) AS key_name,
               unnest([concat(host), concat(host, '/', program), concat({sql.last_value("session")})]) AS key_text
        FROM log_messages)
), partitions AS (
    SELECT *, unnest(range(width))::INTEGER AS partition_no
    FROM (SELECT *, unnest([8, 32]) AS width FROM (SELECT unnest(['host', 'host_program', 'session']) AS key_name)))
SELECT partitions.*, count(crc) AS messages, count(DISTINCT key_text) AS distinct_keys,
       coalesce(sum(strlen(message)), 0)::BIGINT AS bytes,
       count(crc) * width / (SELECT nullif(count(*), 0) FROM log_messages) AS load_ratio
FROM partitions LEFT JOIN keyed ON keyed.key_name = partitions.key_name AND crc % width = partition_no GROUP BY 1, 2, 3
"""


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts, programs and sessions with at least 1% of all messages, which would cause partition skew."""
    keys = _render_keys(host="${HOST}", program="${PROGRAM}", session="${session}")
    return find_frequent_values(
        read_table(spark, data_dir, "log_messages"), keys
    ).withColumnRenamed("messages", "estimate")


HOT_KEYS_SQL = f"""
SELECT key_name, coalesce(key_value, '') AS key_value, count(*) AS estimate
FROM (
    SELECT unnest(['host', 'program', 'session']) AS key_name,
           unnest([host, program, {sql.last_value("session")}]) AS key_value
    FROM log_messages)
GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT count(*) FROM log_messages)
"""


def field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dynamic fields in use: how often they hold integers and their approximate cardinality."""
    return profile_fields(read_table(spark, data_dir, "log_messages"))


def severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity from message text for the last day's messages and all messages without a severity."""
    messages = read_table(spark, data_dir, "log_messages")
    return classify_severity(messages, new_folder(spark, "severity")).records
