"""Schemas and batch and streaming readers for the collector's tables."""

from pyspark.sql import DataFrame, Row, SparkSession

from logflow.errors import ConfigError
from logflow.functions.fields import PAIRS_TYPE

SCHEMAS = {
    "log_messages": (
        "msg_id bigint, recvd timestamp_ntz, stamp timestamp_ntz, source string, host string, program string,"
        f" pid string, facility string, severity string, message string, tags array<string>, pairs {PAIRS_TYPE}"
    ),
    "stored_docs": "object_id string, doc string",
    "socket_frames": "frame_id bigint, recvd timestamp_ntz, socket string, payload string",
    "probe_results": (
        "poll_id bigint, monitor_id bigint, polled timestamp_ntz, host string, probe string, freq_s int, kind string,"
        " scalar_text string, entries array<struct<name:string,kind:string,value:string>>, error_text string"
    ),
    "process_listings": "sample_id bigint, polled timestamp_ntz, host string, listing string",
    "timer_runs": (
        "run_id bigint, started timestamp_ntz, stopped timestamp_ntz, freq_s int, host string, message string,"
        " host_override string, program_override string, tags array<string>"
    ),
    "delivery_attempts": (
        "msg_id bigint, dest_id bigint, attempt int, attempted timestamp_ntz, outcome string, error_text string"
    ),
    "destinations": (
        "dest_id bigint, dest_name string, driver string, sources array<string>, target string, template string,"
        " key_template string, width int, socket_type string, acked boolean"
    ),
    "partition_outages": "topic string, partition_no int, down_from timestamp_ntz, down_until timestamp_ntz",
    "pattern_lines": "line_id bigint, origin string, file_name string, line_text string",
    "match_rules": "rule_id bigint, ruleset string, pattern_text string, tags array<string>",
}

MAX_SETTINGS_ROWS = 10_000


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return read_with_schema(spark, f"{data_dir}/{table}.parquet", table)


def read_stream_with_schema(
    spark: SparkSession,
    input_dir: str,
    table: str,
    *,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories with the schema of ``table``.

    ``max_files`` or ``max_bytes`` limits the input per micro-batch. The rest is deferred to later batches.
    """
    if max_files is not None and max_bytes is not None:
        raise ConfigError("limit the intake by files or by bytes, not by both")
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    options = {name: limit for name, limit in limits.items() if limit is not None}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


def collect_settings(
    settings: DataFrame, description: str, max_rows: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect settings to compile into a query plan, sorted by the first column. Raise if over ``max_rows``."""
    rows = settings.orderBy(settings.columns[0]).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ConfigError(f"one job cannot take more than {max_rows} {description}")
    return rows
