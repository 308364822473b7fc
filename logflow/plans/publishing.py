"""Queries for publishing messages as feeds, bulk index requests, events and log visualiser history files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, element_at, octet_length

from logflow.functions.templates import render
from logflow.jobs.publishing import (
    HISTORY_ORDER,
    export_history,
    publish_feed,
    write_bulk_requests,
    write_events,
)
from logflow.operators.feed import Feed, build_backlog
from logflow.operators.history import build_color_legend, with_progress
from logflow.plans import sql
from logflow.sources.documents import parse_documents
from logflow.sources.tables import read_table
from logflow.storage.workspace import materialize, new_folder

SAMPLE_FEED = Feed(
    title="A sample RSS feed",
    entry_title="${HOST} has a new message for you [${DATE}]",
    entry_description="${MESSAGE}",
    link="localhost:8192",
)


def atom_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest 100 messages as a single Atom document."""
    return publish_feed(
        read_table(spark, data_dir, "log_messages"),
        SAMPLE_FEED,
        new_folder(spark, "feed"),
    ).records


ATOM_FEED_JOB_SQL = f"""
SELECT count(*)::INTEGER AS entries, concat(
    '<?xml version="1.0"?>\n<feed xmlns="http://www.w3.org/2005/Atom">\n',
    '<title>A sample RSS feed</title><link>localhost:8192</link>',
    string_agg(concat('<entry>\n <title>', {sql.escape_entry_text("title")}, '</title>\n <description>',
                      {sql.escape_entry_text("message")}, '</description>\n <id>', id, '</id>\n</entry>\n'), '' ORDER BY id),
    '</feed>\n') AS feed
FROM (
    SELECT concat(host, ' has a new message for you [', {sql.classic_date(sql.SENT_TIME)}, ']') AS title, message,
           row_number() OVER (ORDER BY recvd, msg_id) - 1 AS id
    FROM log_messages ORDER BY id DESC LIMIT 100)
"""


def latest_n_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feed backlog of the latest 100 messages for each host."""
    messages = read_table(spark, data_dir, "log_messages")
    return build_backlog(messages, by=["host"]).select(
        "msg_id", "host", "entry_id", "recvd", "message"
    )


LATEST_N_PER_HOST_SQL = """
SELECT msg_id, host, row_number() OVER (PARTITION BY host ORDER BY recvd, msg_id) - 1 AS entry_id, recvd, message
FROM log_messages QUALIFY entry_id >= count(*) OVER (PARTITION BY host) - 100
"""


def bulk_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch all messages into bulk index requests of up to 100 JSON documents."""
    job = write_bulk_requests(
        read_table(spark, data_dir, "log_messages"), new_folder(spark, "bulk")
    )
    return job.records.select(
        "batch_no",
        "path",
        array_size("msg_ids").alias("records"),
        "members",
        element_at("msg_ids", 1).alias("first_msg_id"),
        element_at("msg_ids", -1).alias("last_msg_id"),
        "is_full",
        "body",
        octet_length("body").cast("bigint").alias("content_length"),
    )


BULK_INDEX_JOB_SQL = f"""
WITH members AS (
    SELECT * FROM {sql.explode_fields()} WHERE name NOT IN ('HOST', 'PROGRAM', 'MESSAGE', '@message', '@timestamp')
    UNION ALL
    SELECT msg_id, unnest(['HOST', 'PROGRAM', 'MESSAGE', '@message', '@timestamp']),
           unnest([host, program, message, message, {sql.iso_date("recvd")}])
    FROM log_messages
), documents AS (
    SELECT msg_id, count(*) AS members, to_json(map(list(name ORDER BY name), list(value ORDER BY name))) AS document
    FROM members WHERE value <> '' GROUP BY msg_id
), numbered AS (SELECT msg_id, row_number() OVER (ORDER BY recvd, msg_id) AS n FROM log_messages)
SELECT n // 100 AS batch_no, '/logs/message/_bulk' AS path, count(*)::INTEGER AS records,
       sum(members)::BIGINT AS members,
       arg_min(msg_id, n) AS first_msg_id, arg_max(msg_id, n) AS last_msg_id, max(n) % 100 = 99 AS is_full,
       string_agg('\n{{"create":null}}\n' || document, '' ORDER BY n) || '\n' AS body, strlen(body) AS content_length
FROM documents JOIN numbered USING (msg_id) GROUP BY 1
"""


def event_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message as a record for the ``logs`` topic, using the versioned JSON event schema."""
    messages = read_table(spark, data_dir, "log_messages")
    return write_events(messages, "logs", new_folder(spark, "events")).records


EVENT_TOPIC_JOB_SQL = f"""
WITH candidates AS (
    SELECT msg_id, name[10:] AS name, value, 1 AS priority FROM {sql.explode_fields()} WHERE starts_with(name, '.eventv1.')
    UNION ALL
    SELECT msg_id, unnest(['host', '@version', '@timestamp', 'message', 'type']),
           unnest([coalesce(host, ''), '1', {sql.iso_date(sql.SENT_TIME)}, coalesce(message, ''), 'generic']),
           unnest([2, 2, 0, 0, 0])
    FROM log_messages)
SELECT msg_id, 'logs' AS topic, list({{name: name, value: text}} ORDER BY name) AS members,
       to_json(map(list(name ORDER BY name), list(text ORDER BY name)))::VARCHAR AS value
FROM (SELECT msg_id, name, arg_max(value, priority) AS text FROM candidates GROUP BY 1, 2) GROUP BY msg_id
"""


def ordered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored documents in order of their HOST field, reporting progress on every tenth row."""
    documents = parse_documents(read_table(spark, data_dir, "stored_docs"), ["HOST"])
    sort_keys = materialize(
        documents.select(
            "object_id", "is_readable", col("members")[0].alias("sort_value")
        )
    )
    return with_progress(
        sort_keys.filter("is_readable").drop("is_readable"), HISTORY_ORDER
    )


ORDERED_SCAN_SQL = f"""
SELECT *, CASE WHEN scan_no % 10 = 0 THEN 100 * scan_no / count(*) OVER () END AS progress
FROM (
    SELECT object_id, {sql.json_string_member("HOST")} AS sort_value,
           row_number() OVER (ORDER BY sort_value NULLS FIRST, object_id) - 1 AS scan_no
    FROM {sql.READABLE_DOCS})
"""


def history_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored documents, in date order, as a history file for a log visualiser."""
    job = export_history(
        read_table(spark, data_dir, "stored_docs"), new_folder(spark, "history")
    )
    return job.records.select("object_id", "line_no", "line")


_HISTORY = f"""(
    SELECT object_id, coalesce({sql.json_string_member("DATE")}, '') AS date, coalesce({sql.json_string_member("HOST")}, '') AS host,
           row_number() OVER (ORDER BY date, object_id) - 1 AS line_no,
           concat(date, '|', host, '@', {sql.json_string_member("SOURCE")}, '|M|', host, '/', {sql.json_string_member("PROGRAM")},
               '/msgs') AS line
    FROM {sql.READABLE_DOCS})"""

HISTORY_EXPORT_JOB_SQL = f"SELECT object_id, line_no, line FROM {_HISTORY}"


def history_color_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored documents as a history file, colour-coded by host."""
    documents = read_table(spark, data_dir, "stored_docs")
    job = export_history(documents, new_folder(spark, "history"), color_key="${HOST}")
    return job.records.select("object_id", "line_no", "color", "line")


HISTORY_COLOR_EXPORT_JOB_SQL = f"""
SELECT object_id, line_no, {sql.color("key_no")} AS color, line || '|' || color AS line
FROM (
    SELECT *, dense_rank() OVER (ORDER BY first_line) AS key_no
    FROM (SELECT *, min(line_no) OVER (PARTITION BY host) AS first_line FROM {_HISTORY}))
"""


def color_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a colour legend for the host/program pairs, in order of first appearance."""
    legend = build_color_legend(
        read_table(spark, data_dir, "log_messages"), render("${HOST}/${PROGRAM}")
    )
    return legend.select(
        "color_key",
        "key_no",
        col("first.msg_id").alias("first_msg_id"),
        "messages",
        "color",
    )


COLOR_ASSIGN_SQL = f"""
SELECT *, {sql.color("key_no")} AS color
FROM (
    SELECT concat(host, '/', program) AS color_key, row_number() OVER (ORDER BY min(n)) AS key_no,
           arg_min(msg_id, n) AS first_msg_id, count(*) AS messages
    FROM (SELECT *, row_number() OVER (ORDER BY recvd, msg_id) AS n FROM log_messages) GROUP BY 1)
"""
