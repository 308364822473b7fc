"""Queries for row-level message transformations: templates, fields, casts and filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    first,
    inline,
    json_object_keys,
)

from logflow.functions import numbers, text
from logflow.functions.fields import (
    explode_pairs,
    field,
    pairs_to_json,
    to_pairs,
    set_fields,
)
from logflow.functions.selection import Selection
from logflow.functions.templates import COLUMN_MACROS, TIME_MACROS, render
from logflow.jobs.shaping import write_casts, write_rendered, write_typed_json
from logflow.operators.records import (
    Hinted,
    OnError,
    SetField,
    filter_messages,
    union_producers,
    override_source,
    rewrite,
    select_pairs,
)
from logflow.plans import sql
from logflow.sources.tables import read_table
from logflow.storage.workspace import new_folder


def fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union messages, socket frames and probe results into a single log, keeping duplicates."""
    messages, frames, probe_results = (
        read_table(spark, data_dir, table)
        for table in ("log_messages", "socket_frames", "probe_results")
    )
    producers = {
        "log_messages": messages.selectExpr(
            "msg_id AS origin_id", "recvd", "host", "program", "message"
        ),
        "socket_frames": frames.selectExpr(
            "frame_id AS origin_id", "recvd", "payload AS message"
        ),
        "probe_results": probe_results.selectExpr(
            "poll_id AS origin_id",
            "polled AS recvd",
            "host",
            "probe AS program",
            "scalar_text AS message",
        ),
    }
    return union_producers(producers)


FAN_IN_SQL = """
SELECT 'log_messages' AS origin, msg_id AS origin_id, recvd, host, program, message FROM log_messages
UNION ALL SELECT 'socket_frames', frame_id, recvd, NULL, NULL, payload FROM socket_frames
UNION ALL SELECT 'probe_results', poll_id, polled, host, probe, scalar_text FROM probe_results
"""


def override_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override the host and program of messages from the relay source and tag them as relayed."""
    messages = read_table(spark, data_dir, "log_messages")
    overridden = override_source(
        messages, "s_relay", host="relay.test", program="relay", tags=["relayed"]
    )
    return overridden.select("msg_id", "host", "program", "tags")


OVERRIDE_FIELDS_SQL = f"""
SELECT msg_id, if(source = 's_relay', 'relay.test', host) AS host, if(source = 's_relay', 'relay', program) AS program,
       {sql.tag_set("list_append(tags, if(source = 's_relay', 'relayed', NULL))")} AS tags
FROM log_messages
"""


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure and rejection messages that have no ``user`` value, excluding gateway hosts."""
    filtered = filter_messages(
        read_table(spark, data_dir, "log_messages"),
        unset=["user"],
        matching={"MESSAGE": "failed|DENY|refused|rejected"},
        not_matching={"HOST": "^gw-"},
    )
    return filtered.select("msg_id", "host", "message")


FILTER_RECORDS_SQL = f"""
SELECT msg_id, host, message FROM log_messages
WHERE {sql.field("user")} IS NULL AND regexp_matches(message, 'failed|DENY|refused|rejected')
  AND NOT starts_with(coalesce(host, ''), 'gw-')
"""


def time_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamps in Unix epoch, ISO 8601 and syslog formats."""
    macros = {
        "recvd_epoch": "R_UNIXTIME",
        "unixtime": "UNIXTIME",
        "r_isodate": "R_ISODATE",
        "isodate": "ISODATE",
        "date_text": "DATE",
    }
    columns = (TIME_MACROS[macro]().alias(name) for name, macro in macros.items())
    return read_table(spark, data_dir, "log_messages").select("msg_id", *columns)


TIME_MACROS_SQL = f"""
SELECT msg_id, {sql.epoch_seconds("recvd")} AS recvd_epoch, {sql.epoch_seconds(sql.SENT_TIME)} AS unixtime,
       {sql.iso_date("recvd")} AS r_isodate, {sql.iso_date(sql.SENT_TIME)} AS isodate,
       {sql.classic_date(sql.SENT_TIME)} AS date_text
FROM log_messages
"""


def format_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one line per message from its columns and dynamic fields."""
    line = render(
        "${HOST} ${PROGRAM}[${PID}] user=${user} region=${app.region}: ${MESSAGE}"
    )
    return read_table(spark, data_dir, "log_messages").select(
        "msg_id", line.alias("line")
    )


FORMAT_TEMPLATE_SQL = f"""
SELECT msg_id, concat(host, ' ', program, '[', pid, '] user=', {sql.last_value("user")},
                      ' region=', {sql.last_value("app.region")}, ': ', message) AS line
FROM log_messages
"""


def rewrite_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message with its user and origin by applying chained rewrite rules in order."""
    rules = [
        SetField("origin", "${HOST}/${PROGRAM}"),
        SetField("user", "${session}", only_if_unset=True),
        SetField("user", "nobody", only_if_unset=True),
        SetField("label", "${user}@${origin}"),
    ]
    rewritten = rewrite(read_table(spark, data_dir, "log_messages"), rules)
    return rewritten.select("msg_id", set_fields().alias("fields"))


REWRITE_FIELDS_SQL = f"""
WITH settled AS (
    SELECT msg_id, concat(host, '/', program) AS origin,
           coalesce({sql.field("user")}, {sql.field("session")}, 'nobody') AS who
    FROM log_messages)
SELECT msg_id, list({{name: name, value: value}} ORDER BY name) AS fields
FROM (
    SELECT * FROM {sql.explode_fields()} WHERE name NOT IN ('origin', 'user', 'label')
    UNION ALL SELECT msg_id, unnest(['origin', 'user', 'label']), unnest([origin, who, who || '@' || origin])
        FROM settled)
GROUP BY msg_id
"""


def value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-secret ``app.*`` fields, strip their prefix and add two computed name-value pairs."""
    computed_pairs = {"HOST": "${HOST}", "origin": "${PROGRAM}@${SOURCE}"}
    selection = Selection(
        keys=["app.*"], exclude=["app.secret*"], shift=len("app."), add=computed_pairs
    )
    return select_pairs(read_table(spark, data_dir, "log_messages"), selection).select(
        "msg_id", explode_pairs("selected")
    )


VALUE_PAIRS_SQL = f"""
SELECT * FROM (
    SELECT msg_id, name[5:] AS name, value FROM {sql.explode_fields()}
    WHERE name LIKE 'app.%' AND name NOT LIKE 'app.secret%' AND name NOT IN ('app.HOST', 'app.origin')
    UNION ALL SELECT msg_id, unnest(['HOST', 'origin']), unnest([host, concat(program, '@', source)]) FROM log_messages)
WHERE name <> '' AND value <> ''
"""


def format_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message's header values and fields as a JSON object, excluding dot-prefixed fields."""
    header_templates = {name: f"${{{name}}}" for name in COLUMN_MACROS}
    selection = Selection(keys=["*"], exclude=[".*"], add=header_templates)
    selected = select_pairs(read_table(spark, data_dir, "log_messages"), selection)
    return selected.select("msg_id", pairs_to_json("selected").alias("json"))


FORMAT_JSON_SQL = f"""
WITH members AS (
    SELECT * FROM {sql.explode_fields()}
    WHERE name NOT LIKE '.%' AND name NOT IN ('HOST', 'SOURCE', 'PROGRAM', 'PID', 'MESSAGE')
    UNION ALL
    SELECT msg_id, unnest(['HOST', 'SOURCE', 'PROGRAM', 'PID', 'MESSAGE']),
           unnest([host, source, program, pid, message])
    FROM log_messages)
SELECT msg_id,
       coalesce(to_json(map_from_entries(list((name, value) ORDER BY name) FILTER (value <> '')))::VARCHAR,
           '{{}}') AS json
FROM members GROUP BY msg_id
"""


def template_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render full templates for three destinations: a visualiser line, a JSON event and the host's last-seen hour."""
    templates = {
        "history": "$UNIXTIME|$HOST@$SOURCE|M|$HOST/$PROGRAM/messages",
        "event": "$(format-json --key .eventv1.* --rekey .eventv1.* --shift 9)",
        "seen": "$(state $HOST)>$(state $HOST $(// $UNIXTIME 3600)) ${MSG}",
    }
    job = write_rendered(
        read_table(spark, data_dir, "log_messages"),
        templates,
        new_folder(spark, "rendered"),
    )
    pivoted = (
        job.records.groupBy("msg_id")
        .pivot("destination", list(templates))
        .agg(first("payload"))
    )
    member_count = array_size(json_object_keys("event")).alias("members")
    return pivoted.select("msg_id", "history", "event", member_count, "seen")


TEMPLATE_OUTPUTS_JOB_SQL = f"""
WITH events AS (
    SELECT msg_id, to_json(map_from_entries(list((name[10:], value) ORDER BY name)))::VARCHAR AS event,
           count(*)::INTEGER AS members
    FROM {sql.explode_fields()} WHERE name LIKE '.eventv1._%' GROUP BY msg_id
), timed AS (
    SELECT *, {sql.epoch_seconds(sql.SENT_TIME)} AS unixtime, printf('%f', unixtime / 3600) AS hours FROM log_messages)
SELECT msg_id, concat(unixtime, '|', host, '@', source, '|M|', host, '/', program, '/messages') AS history,
       coalesce(event, '{{}}') AS event, coalesce(members, 0) AS members,
       concat(lag(hours) OVER (PARTITION BY coalesce(host, '') ORDER BY recvd, msg_id), '>', hours, ' ', message)
           AS seen
FROM timed LEFT JOIN events USING (msg_id)
"""


def typed_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build JSON payloads with ``PID``, ``status`` and ``bytes`` cast to integers under each error policy."""
    pairs = {name: Hinted(f"${{{name}}}") for name in ("HOST", "PROGRAM", "MESSAGE")}
    pairs |= {
        name: Hinted(f"${{{name}}}", "int") for name in ("PID", "status", "bytes")
    }
    messages = read_table(spark, data_dir, "log_messages").select(
        "msg_id", *COLUMN_MACROS.values(), "pairs"
    )
    return write_typed_json(
        messages, pairs, list(OnError), new_folder(spark, "typed")
    ).records


TYPED_JSON_PAYLOAD_SQL = f"""
WITH offered AS (
    SELECT msg_id, unnest(['HOST', 'PROGRAM', 'MESSAGE', 'PID', 'status', 'bytes']) AS name,
           unnest([host, program, message, pid, {sql.field("status")}, {sql.field("bytes")}]) AS text
    FROM log_messages
), judged AS (
    SELECT *, name IN ('PID', 'status', 'bytes') AS hinted, if(hinted, {sql.int32("text")}, NULL) AS number,
           hinted AND text <> '' AND number IS NULL AS fails,
           text <> '' AND (NOT fails OR policy = 'fallback-to-string') AS stays
    FROM (SELECT *, unnest(['drop-message', 'drop-property', 'fallback-to-string']) AS policy FROM offered))
SELECT msg_id, policy, (count(*) FILTER (fails))::INTEGER AS failed,
       coalesce(list({{name: name, kind: if(number IS NULL, 'string', 'int'), value: coalesce(number::VARCHAR, text)}}
           ORDER BY name) FILTER (stays), []) AS members,
       concat('{{', string_agg(concat(to_json(name), ':', coalesce(number::VARCHAR, to_json(text)::VARCHAR)), ','
           ORDER BY name) FILTER (stays), '}}') AS payload
FROM judged GROUP BY 1, 2 HAVING failed = 0 OR policy <> 'drop-message'
"""


def cast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ``bytes`` field to a 32-bit integer under each error policy. The job report counts failed casts."""
    messages = read_table(spark, data_dir, "log_messages").select("msg_id", "pairs")
    records = write_casts(
        messages, "bytes", list(OnError), new_folder(spark, "casts")
    ).records
    return records.select(
        "msg_id",
        "policy",
        col("as_int").alias("bytes_int"),
        col("as_text").alias("bytes_text"),
    )


CAST_PAIRS_SQL = f"""
SELECT msg_id, policy, {sql.int32("raw")} AS bytes_int,
       CASE WHEN bytes_int IS NULL AND policy = 'fallback-to-string' THEN raw END AS bytes_text
FROM (
    SELECT msg_id, {sql.field("bytes")} AS raw,
           unnest(['drop-message', 'drop-property', 'fallback-to-string']) AS policy
    FROM log_messages)
WHERE raw IS NULL OR bytes_int IS NOT NULL OR policy <> 'drop-message'
"""


def parse_number_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse size values such as ``12Gi`` into exact numbers, returning null for invalid values."""
    sizes = to_pairs({name: field(name) for name in ("used", "total", "bytes")})
    return (
        read_table(spark, data_dir, "log_messages")
        .select("msg_id", inline(sizes).alias("name", "raw"))
        .filter(col("raw").isNotNull())
        .withColumn("amount", numbers.parse_suffixed("raw"))
    )


PARSE_NUMBER_SUFFIX_SQL = f"""
SELECT msg_id, name, value AS raw, {sql.parse_suffixed_number("value")} AS amount
FROM {sql.explode_fields()} WHERE name IN ('used', 'total', 'bytes')
"""


def float_div(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide ``used`` by ``total`` and format the result as in templates: six decimal places, or NaN."""
    return (
        read_table(spark, data_dir, "log_messages")
        .select("msg_id", field("used").alias("used"), field("total").alias("total"))
        .filter(coalesce("used", "total").isNotNull())
        .select("msg_id", numbers.float_div("used", "total").alias("quotient"))
    )


FLOAT_DIV_SQL = f"""
SELECT msg_id, {sql.float_div("used", "total")} AS quotient
FROM (SELECT msg_id, {sql.field("used")} AS used, {sql.field("total")} AS total FROM log_messages)
WHERE used IS NOT NULL OR total IS NOT NULL
"""


def xml_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape each message for safe use in XML."""
    return read_table(spark, data_dir, "log_messages").select(
        "msg_id", text.xml_escape("message").alias("escaped")
    )


XML_ESCAPE_SQL = (
    f"SELECT msg_id, {sql.xml_escape('message')} AS escaped FROM log_messages"
)
