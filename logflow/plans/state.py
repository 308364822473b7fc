"""Queries that track running counters and keyed state across messages."""

from pyspark.sql import DataFrame, SparkSession

from logflow.functions.fields import field
from logflow.functions.full_templates import FullTemplate
from logflow.functions.text import null_to_empty
from logflow.operators.chains import resolve_chains
from logflow.operators.ordering import ARRIVAL_ORDER, with_row_numbers
from logflow.operators.state import (
    lookup_state,
    track_state,
    traffic_per_user,
    volume_fill,
)
from logflow.operators.template_calls import with_rendered_templates
from logflow.plans import sql
from logflow.sources.tables import read_table


def running_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message a 0-based global row number and a 1-based counter per host and program."""
    partition_cols = ["host", "program"]
    messages = (
        read_table(spark, data_dir, "log_messages")
        .select(*ARRIVAL_ORDER, *partition_cols)
        .fillna("")
    )
    return with_row_numbers(messages, ordinal=[], earlier=partition_cols).selectExpr(
        "msg_id", "ordinal", "earlier + 1 AS counter"
    )


RUNNING_COUNTER_SQL = """
SELECT msg_id, row_number() OVER (ORDER BY recvd, msg_id) - 1 AS ordinal,
       row_number() OVER (PARTITION BY coalesce(host, ''), coalesce(program, '') ORDER BY recvd, msg_id) AS counter
FROM log_messages
"""


def state_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the latest reported release across each host's messages."""
    tracked = track_state(
        read_table(spark, data_dir, "log_messages"),
        null_to_empty("host"),
        field("release"),
    )
    return tracked.select("msg_id", "state_key", "is_set", "state_value")


STATE_TRACK_SQL = f"""
SELECT msg_id, state_key, announced IS NOT NULL AS is_set,
       coalesce(last_value(announced IGNORE NULLS) OVER (PARTITION BY state_key ORDER BY recvd, msg_id), '')
           AS state_value
FROM (SELECT *, coalesce(host, '') AS state_key, {sql.field("release")} AS announced FROM log_messages)
"""

SESSIONS = f"""(SELECT *, {sql.field("session")} AS session, {sql.field("user")} AS who FROM log_messages)"""


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session message with no user, look up the user from the session's latest preceding login."""
    lookups = lookup_state(
        read_table(spark, data_dir, "log_messages"), field("session"), field("user")
    )
    return lookups.withColumnsRenamed(
        {"state_key": "session", "state_value": "user_name"}
    )


STATE_LOOKUP_SQL = f"""
SELECT msg_id, session, coalesce(last_value(who IGNORE NULLS) OVER earlier, '') AS user_name,
       last_value(if(who IS NULL, NULL, msg_id) IGNORE NULLS) OVER earlier AS set_by
FROM {SESSIONS} WHERE session IS NOT NULL
WINDOW earlier AS (PARTITION BY session ORDER BY recvd, msg_id)
QUALIFY who IS NULL
"""


def user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes by day and user, attributing traffic through session logins."""
    return traffic_per_user(read_table(spark, data_dir, "log_messages"))


USER_TRAFFIC_SQL = f"""
SELECT recvd::DATE AS day, coalesce(if(session IS NULL, NULL, holder), '') AS user_name, count(*) AS requests,
       count(DISTINCT session) AS sessions, coalesce(sum({sql.parse_digits("size", 12)}), 0)::BIGINT AS bytes,
       count(*) - count({sql.parse_digits("size", 12)}) AS unreadable
FROM (
    SELECT *, {sql.field("bytes")} AS size,
           last_value(who IGNORE NULLS) OVER (PARTITION BY session ORDER BY recvd, msg_id) AS holder
    FROM {SESSIONS})
WHERE size IS NOT NULL GROUP BY 1, 2
"""


def template_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each host's previous program, current program and fill ratio using template functions."""
    template = FullTemplate(
        "${HOST}: $(state ${HOST}) -> $(state ${HOST} ${PROGRAM}), fill $(// ${used} ${total})"
    )
    return with_rendered_templates(
        read_table(spark, data_dir, "log_messages"), {"line": template}
    ).select("msg_id", "line")


TEMPLATE_FUNCTIONS_SQL = f"""
SELECT msg_id, concat(
    host, ': ', lag(program) OVER (PARTITION BY coalesce(host, '') ORDER BY recvd, msg_id), ' -> ', program,
    ', fill ', {sql.float_div(sql.field("used"), sql.field("total"))}) AS line
FROM log_messages
"""


def state_chain_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job message, return the user who started the root job and the job's depth in the parent chain."""
    resolved = resolve_chains(
        read_table(spark, data_dir, "log_messages"),
        field("job"),
        field("user"),
        field("parent"),
    )
    return resolved.withColumnsRenamed({"key": "job", "value": "owner"})


def disk_fill_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume's disk utilization from its latest valid report."""
    return volume_fill(read_table(spark, data_dir, "log_messages"))


DISK_FILL_LATEST_SQL = f"""
SELECT host, volume, msg_id, used, total, used / total AS fill
FROM (
    SELECT coalesce(host, '') AS host, {sql.field("volume")} AS volume, msg_id, recvd,
           {sql.parse_suffixed_number(sql.field("used"))} AS used, {sql.parse_suffixed_number(sql.field("total"))} AS total
    FROM log_messages)
WHERE volume IS NOT NULL AND used IS NOT NULL AND total <> 0
QUALIFY row_number() OVER (PARTITION BY host, volume ORDER BY recvd DESC, msg_id DESC) = 1
"""
