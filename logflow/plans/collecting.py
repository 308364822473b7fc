"""Queries over ingested source data: socket frames, timers, probes and process listings."""

from pyspark.sql import DataFrame, SparkSession

from logflow.jobs.collecting import (
    write_heartbeats,
    write_probe_records,
    write_process_records,
)
from logflow.plans import sql
from logflow.sources.probes import compute_counter_rates, find_missed_ticks
from logflow.sources.processes import PROCESS_COLUMNS, parse_processes, top_memory_users
from logflow.sources.sockets import line_rates, split_frames
from logflow.sources.tables import read_table
from logflow.storage.workspace import new_folder


def ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each payload independently into one record per line."""
    return split_frames(read_table(spark, data_dir, "socket_frames"))


INGEST_LINES_SQL = """
SELECT frame_id, line_no::INTEGER AS line_no, socket, recvd, message
FROM (
    SELECT *, unnest(pieces) AS message, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT *, string_split(payload, chr(10)) AS pieces FROM socket_frames))
WHERE line_no < len(pieces) OR message <> ''
"""


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput in lines per second for each socket and minute."""
    return line_rates(read_table(spark, data_dir, "socket_frames"))


THROUGHPUT_SQL = f"""
SELECT socket, date_trunc('minute', recvd) AS minute_start, sum({sql.count_line_feeds("payload")})::BIGINT AS line_count,
       second(max(recvd)) - second(min(recvd)) AS elapsed_s,
       if(elapsed_s = 0, line_count, line_count // elapsed_s) AS per_second
FROM socket_frames GROUP BY 1, 2
"""


def heartbeat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each timer's heartbeat records as JSON lines, applying its overrides and tags."""
    return write_heartbeats(
        read_table(spark, data_dir, "timer_runs"), new_folder(spark, "heartbeats")
    ).records


TICKS = """(
    SELECT *, started + to_seconds(tick_no * period) AS tick_at
    FROM (
        SELECT *, if(freq_s > 0, freq_s, 10)::BIGINT AS period,
               unnest(generate_series(1, (epoch_us(stopped) - epoch_us(started)) // (period * 1000000))) AS tick_no
        FROM timer_runs))"""

HEARTBEAT_JOB_SQL = f"""
SELECT *, json_merge_patch('{{}}', json_object(
    'HOST', host, 'PROGRAM', program, 'MESSAGE', message, 'PRIORITY', severity, 'DATE',
    {sql.iso_date("tick_at")}))::VARCHAR AS json
FROM (
    SELECT run_id, tick_no, tick_at, coalesce(host_override, host) AS host, program_override AS program,
           'info' AS severity,
           coalesce(message, 'Trigger source is trigger happy.') AS message, {sql.tag_set("tags")} AS tags
    FROM {TICKS})
"""


def probe_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert probe results to log records, quarantining failed polls with their errors."""
    return write_probe_records(
        read_table(spark, data_dir, "probe_results"), new_folder(spark, "probes")
    ).records


REPORTED_VALUES = """(
    SELECT monitor_id, e.name, arg_max(e.value, i) AS value, poll_id, polled
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS i FROM probe_results)
    WHERE error_text IS NULL AND kind = 'table' AND e.kind IN ('string', 'number') AND e.name IS NOT NULL
      AND e.value IS NOT NULL
    GROUP BY ALL
    UNION
    SELECT monitor_id, 'MESSAGE', scalar_text, poll_id, polled FROM probe_results
    WHERE error_text IS NULL AND kind IN ('string', 'number') AND scalar_text IS NOT NULL)"""

PROBE_NORMALIZE_SQL = f"""
SELECT poll_id, polled, host, 'info' AS severity, coalesce(any_value(value) FILTER (name = 'MESSAGE'), '') AS message,
       coalesce(list({{name: name, value: value}} ORDER BY name) FILTER (name <> 'MESSAGE'), []) AS fields
FROM (SELECT DISTINCT poll_id, polled, host FROM probe_results WHERE error_text IS NULL)
LEFT JOIN {REPORTED_VALUES} USING (poll_id, polled) GROUP BY 1, 2, 3
"""


def probe_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the traffic probes' cumulative byte counters to rates."""
    return compute_counter_rates(read_table(spark, data_dir, "probe_results"))


PROBE_COUNTER_RATES_SQL = f"""
WITH readings AS (
    SELECT poll_id, monitor_id, polled, e.name, {sql.parse_digits("e.value", 18)} AS amount
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS i FROM probe_results)
    WHERE error_text IS NULL AND kind = 'table' AND e.name IN ('rx_bytes', 'tx_bytes')
    QUALIFY row_number() OVER (PARTITION BY poll_id, e.name ORDER BY i DESC) = 1
        AND e.kind IN ('string', 'number') AND amount IS NOT NULL)
SELECT poll_id, name, monitor_id, if(rise < 0, NULL, rise) AS delta, elapsed_s,
       delta / nullif(elapsed_s, 0) AS per_second
FROM (
    SELECT *, amount - lag(amount) OVER counter AS rise,
           (epoch_us(polled) - lag(epoch_us(polled)) OVER counter) / 1e6 AS elapsed_s
    FROM readings WINDOW counter AS (PARTITION BY monitor_id, name ORDER BY polled, poll_id))
WHERE rise IS NOT NULL
"""


def probe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a monitor's polls were skipped or failed."""
    return find_missed_ticks(read_table(spark, data_dir, "probe_results"))


PROBE_GAPS_SQL = """
SELECT poll_id, monitor_id, gap_from, polled AS gap_until,
       floor((epoch_us(polled) - epoch_us(gap_from)) / (if(freq_s > 0, freq_s, 10) * 1e6) + 0.5)::BIGINT - 1 AS missed
FROM (
    SELECT *, lag(polled) OVER (PARTITION BY monitor_id ORDER BY polled, poll_id) AS gap_from
    FROM (SELECT DISTINCT * FROM probe_results WHERE error_text IS NULL))
WHERE missed >= 1
"""

_LISTING_LINES = f"""(
    SELECT *, {sql.tokens("line")} AS cells,
           regexp_replace(line, '^[[:space:]]*([^[:space:]]+[[:space:]]+){{4}}', '') AS cmd
    FROM (
        SELECT sample_id, polled, host, len(pieces) AS piece_count, unnest(pieces) AS line,
               generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT DISTINCT *, string_split(listing, chr(10)) AS pieces FROM process_listings))
    WHERE line_no > 1 AND (line_no < piece_count OR line <> ''))"""


def parse_process_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing into one typed row per process."""
    listings = read_table(spark, data_dir, "process_listings")
    return parse_processes(listings).select(
        "sample_id", "line_no", "host", *PROCESS_COLUMNS
    )


PARSE_PROCESS_TABLE_SQL = f"""
SELECT sample_id, line_no::INTEGER AS line_no, host, {sql.parse_digits("cells[1]", 12)} AS pid,
       CASE WHEN regexp_full_match(cells[2], '[0-9]{{1,12}}([.][0-9]+)?') THEN try_cast(cells[2] AS DOUBLE) END AS cpu,
       {sql.parse_digits("cells[3]", 12)} AS rss, {sql.parse_digits("cells[4]", 12)} AS vsize, cmd
FROM {_LISTING_LINES} WHERE len(cells) >= 5
"""


def process_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each process listing as one JSON record of name-value pairs, quarantining failed polls."""
    listings = read_table(spark, data_dir, "process_listings")
    return write_process_records(listings, new_folder(spark, "processes")).records


PROCESS_MONITOR_JOB_SQL = f"""
SELECT sample_id, polled, host, coalesce(listed, []) AS pairs, to_json(map_from_entries(pairs))::VARCHAR AS json
FROM (SELECT DISTINCT * FROM process_listings WHERE listing IS NOT NULL)
LEFT JOIN (
    SELECT sample_id, min(len(cells)) AS fewest, flatten(list([
        {{name: line_no || '.pid', value: cells[1]}}, {{name: line_no || '.cpu', value: cells[2]}},
        {{name: line_no || '.rss', value: cells[3]}}, {{name: line_no || '.vsize', value: cells[4]}},
        {{name: line_no || '.cmd', value: cmd}}] ORDER BY line_no)) AS listed
    FROM {_LISTING_LINES} GROUP BY sample_id) USING (sample_id)
WHERE coalesce(fewest, 5) >= 5
"""


def process_usage_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five commands by peak memory usage for each host and day."""
    return top_memory_users(read_table(spark, data_dir, "process_listings"))


PROCESS_USAGE_TOP_SQL = f"""
SELECT host, day, (row_number() OVER (PARTITION BY host, day ORDER BY max(rss) DESC, command))::INTEGER AS place,
       command,
       max(rss)::BIGINT AS peak_rss, max(processes) AS peak_processes, count(*) AS samples
FROM (
    SELECT sample_id, coalesce(host, '') AS host, polled::DATE AS day, cells[5] AS command,
           sum({sql.parse_digits("cells[3]", 12)}) AS rss, count(*) AS processes
    FROM {_LISTING_LINES} WHERE len(cells) >= 5 AND {sql.parse_digits("cells[3]", 12)} IS NOT NULL GROUP BY 1, 2, 3, 4)
GROUP BY host, day, command QUALIFY place <= 5
"""
