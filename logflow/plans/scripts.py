"""Queries that run the example scripts as user-defined destinations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logflow.functions.fields import PAIRS_TYPE
from logflow.functions.selection import Selection
from logflow.jobs.scripts import run_counting_scripts, run_script, run_scripts
from logflow.operators.records import Hinted, OnError
from logflow.plans import sql
from logflow.scripting import examples
from logflow.scripting.destination import ScriptDestination
from logflow.sources.tables import read_table
from logflow.storage.workspace import new_folder


def _outcomes(
    spark: SparkSession, data_dir: str, destination: ScriptDestination
) -> DataFrame:
    messages = read_table(spark, data_dir, "log_messages")
    return run_script(messages, destination, new_folder(spark, "script")).records


def script_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two scripts that print each message with a running count, one on formatted text and one on raw records."""
    destinations = {
        "formatted": ScriptDestination(examples.TEXT_PRINTER),
        "raw": ScriptDestination(examples.MESSAGE_PRINTER, mode="raw"),
    }
    job = run_counting_scripts(
        read_table(spark, data_dir, "log_messages"),
        destinations,
        new_folder(spark, "printed"),
    )
    return job.records.select(
        "msg_id",
        col("destination").alias("mode"),
        "counter",
        col("output").alias("line"),
    )


SCRIPT_COUNTER_JOB_SQL = """
SELECT msg_id, unnest(['formatted', 'raw']) AS mode, counter, concat(message, ' ', counter) AS line
FROM (SELECT *, row_number() OVER (ORDER BY recvd, msg_id) AS counter FROM log_messages)
"""


def script_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each message as typed name-value pairs to a script whose return value marks it delivered or dropped."""
    destination = ScriptDestination(
        examples.PAIR_LISTER,
        mode="pairs",
        params={
            "HOST": Hinted("${HOST}"),
            "PROGRAM": Hinted("${PROGRAM}"),
            "MESSAGE": Hinted("${MESSAGE}"),
            "PID": Hinted("${PID}", "int"),
            "foo.bar": Hinted("baz"),
            "some-int": Hinted("42", "int"),
        },
        on_error=OnError.FALLBACK_TO_STRING,
        output_type=examples.PAIR_LISTER_OUTPUT,
    )
    return _outcomes(spark, data_dir, destination).select(
        "msg_id", col("output").alias("received"), "status"
    )


SCRIPT_PAIRS_JOB_SQL = f"""
SELECT msg_id, list_filter([
           {{name: 'HOST', kind: 'string', value: host}}, {{name: 'MESSAGE', kind: 'string', value: message}},
           {{name: 'PID', kind: if(number IS NULL, 'string', 'int'), value: coalesce(number::VARCHAR, pid)}},
           {{name: 'PROGRAM', kind: 'string', value: program}}, {{name: 'foo.bar', kind: 'string', value: 'baz'}},
           {{name: 'some-int', kind: 'int', value: '42'}}], lambda p: p.value <> '') AS received,
       if(host <> '' AND message <> '', 'delivered', 'dropped') AS status
FROM (SELECT *, {sql.int32("pid")} AS number FROM log_messages)
"""


def script_scopes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name-value pairs a script receives when selected by scope, by default, or by scope and key pattern."""
    selections = {
        "base": Selection(["base"]),
        "default": None,
        "custom": Selection(["nv-pairs"], keys=[".eventv1.*"], exclude=["*secret*"]),
    }
    destinations = {
        name: ScriptDestination(
            examples.PAIR_ECHO, "pairs", output_type=PAIRS_TYPE, selection=selection
        )
        for name, selection in selections.items()
    }
    job = run_scripts(
        read_table(spark, data_dir, "log_messages"),
        destinations,
        new_folder(spark, "scopes"),
    )
    return job.records.selectExpr(
        "msg_id", "destination AS selection", "output AS received"
    )


SCRIPT_SCOPES_JOB_SQL = f"""
WITH headers AS (
    SELECT msg_id,
           unnest(['HOST', 'PROGRAM', 'PID', 'MESSAGE', 'FACILITY', 'PRIORITY', 'DATE', 'TAGS', 'SOURCE']) AS name,
           unnest([host, program, pid, message, facility, severity, {sql.classic_date(sql.SENT_TIME)},
                   array_to_string(list_filter({sql.tag_set("tags")}, lambda tag: tag <> ''), ','), source]) AS value
    FROM log_messages
), fields AS (SELECT * FROM {sql.explode_fields()} WHERE name NOT IN (SELECT name FROM headers)
), chosen AS (
    SELECT 'base' AS selection, * FROM headers WHERE name NOT IN ('TAGS', 'SOURCE')
    UNION ALL SELECT 'default', * FROM headers
    UNION ALL SELECT 'default', * FROM fields WHERE name NOT LIKE '.%' OR name LIKE '.SDATA.%'
    UNION ALL SELECT 'custom', * FROM headers WHERE name IN ('HOST', 'SOURCE', 'PROGRAM', 'PID', 'MESSAGE')
    UNION ALL SELECT 'custom', * FROM fields
        WHERE (name NOT LIKE '.%' OR name LIKE '.eventv1.%') AND NOT contains(name, 'secret'))
SELECT msg_id, selection,
       coalesce(list({{name: name, value: value}} ORDER BY name) FILTER (value <> ''), []) AS received
FROM chosen GROUP BY 1, 2
"""


def script_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script that raises on malformed sizes, routing only the failed records to a dead-letter table."""
    destination = ScriptDestination(examples.SIZE_CHECKER, mode="raw")
    return _outcomes(spark, data_dir, destination).select(
        "msg_id", "status", "error_text"
    )


SCRIPT_DEAD_LETTER_SQL = f"""
SELECT msg_id, if(regexp_matches(size, '[^0-9]'), 'dropped', 'delivered') AS status,
       CASE WHEN status = 'dropped' THEN 'ValueError: bytes is no count: ' || size END AS error_text
FROM (SELECT msg_id, {sql.field("bytes")} AS size FROM log_messages)
"""


def script_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script with typed parameters and a configured constant that overrides the script's default."""
    destination = ScriptDestination(
        examples.SIZE_WATCHER,
        template="",
        params={"who": Hinted("${HOST}"), "size": Hinted("${bytes}", "int")},
        constants={"threshold": Hinted("5000", "int")},
        output_type=examples.SIZE_WATCHER_OUTPUT,
    )
    return _outcomes(spark, data_dir, destination).select("msg_id", "output.*")


SCRIPT_PARAMS_SQL = f"""
SELECT msg_id, coalesce(host, '') AS who, {sql.int32(sql.last_value("bytes"))} AS size, 5000 AS threshold,
       coalesce(size > threshold, false) AS is_over
FROM log_messages
"""


def script_message_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script that builds a new message from each record and renders it with a template."""
    messages = read_table(spark, data_dir, "log_messages")
    results = ScriptDestination(examples.SUMMARIZER, mode="raw").run(messages)
    return results.select("msg_id", col("output").alias("line"))


SCRIPT_MESSAGE_API_SQL = f"""
SELECT msg_id, concat({sql.epoch_seconds("recvd")}, ' ', {sql.last_value("user")}, '@', host) AS line FROM log_messages
"""
