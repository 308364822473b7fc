"""Queries for parsing log messages and maintaining parser rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logflow.functions.fields import explode_pairs, get_last_value
from logflow.functions.full_templates import FullTemplate
from logflow.jobs.parsing import (
    ParsedTable,
    write_parsed_messages,
    write_learned_templates,
    write_parsed_lines,
)
from logflow.jobs.sending import forward_lines
from logflow.operators.access import (
    detect_failed_login_streaks,
    aggregate_hourly_web_traffic,
    parse_web_requests,
)
from logflow.operators.topics import Topic
from logflow.patterns.coverage import (
    most_common_shapes,
    rule_coverage,
    rule_overlap,
    sample_per_program,
)
from logflow.patterns.library import (
    expand_library,
    load_library,
    select_effective_definitions,
)
from logflow.patterns.parser import Parser
from logflow.patterns.rules import Rule
from logflow.patterns.suggestion import suggest_rules
from logflow.plans import sql
from logflow.plans.sending import TOPIC_WIDTH
from logflow.sources.tables import read_table
from logflow.storage.workspace import new_folder

WORDS_AND_NUMBERS = {"STRING": "[a-zA-Z]+", "NUMBER": "[0-9]+"}


def configured_parser(
    spark: SparkSession, data_dir: str, ruleset: str = "main"
) -> Parser:
    """Build a parser from the ``match_rules`` and ``pattern_lines`` tables."""
    rules, pattern_lines = (
        read_table(spark, data_dir, table) for table in ("match_rules", "pattern_lines")
    )
    return Parser.from_tables(rules, pattern_lines, ruleset)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_messages")


def grok_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message with the main ruleset and write it with the resulting fields and tags."""
    job = write_parsed_messages(
        _messages(spark, data_dir),
        configured_parser(spark, data_dir),
        new_folder(spark, "parsed"),
    )
    return job.records.select("msg_id", "rule_id", "tags", "fields")


def socket_log_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert socket frames to lines, parse the lines and forward their fields to a topic as JSON."""
    frames = read_table(spark, data_dir, "socket_frames")
    parser = configured_parser(spark, data_dir)
    topic = Topic(
        "logs",
        TOPIC_WIDTH,
        "${SOURCE}/${client}",
        FullTemplate("$(format-json --key * --key MESSAGE)"),
    )
    records = forward_lines(
        frames, parser, topic, new_folder(spark, "log-path")
    ).records
    return records.select(
        "socket", "line_no", "rule_id", "tags", "topic", "key", "partition_no", "value"
    )


def word_or_number_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's first word, falling back to its first number, and tag the message by match type."""
    rules = [
        Rule(1, "%{STRING:field}", ["matched", "string"]),
        Rule(2, "%{NUMBER:field}", ["matched", "number"]),
    ]
    parser = Parser(spark, rules, WORDS_AND_NUMBERS)
    job = write_parsed_lines(
        _messages(spark, data_dir), parser, new_folder(spark, "tagged")
    )
    captured_value = when(col("rule_id").isNotNull(), get_last_value("field"))
    return job.records.select("msg_id", captured_value.alias("field"), "tags")


WORD_OR_NUMBER_TAG_JOB_SQL = f"""
SELECT msg_id, coalesce(word, number) AS field, {sql.tag_set("list_concat(tags, added)")} AS tags
FROM (
    SELECT *, nullif(regexp_extract(message, '[a-zA-Z]+'), '') AS word,
           nullif(regexp_extract(message, '[0-9]+'), '') AS number,
           CASE WHEN word IS NOT NULL THEN ['matched', 'string']
                WHEN number IS NOT NULL THEN ['matched', 'number'] END AS added
    FROM log_messages)
"""


def grok_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web access log lines into typed columns, keeping unmatched messages with null values."""
    request_columns = ("client", "method", "path", "query", "status", "bytes", "ms")
    return parse_web_requests(_messages(spark, data_dir)).select(
        "msg_id", "is_matched", *request_columns
    )


_WEB_REQUESTS = r"""(
    SELECT msg_id, host, recvd, coalesce(m.client <> '', false) AS is_matched, nullif(m.client, '') AS client,
           nullif(m.method, '') AS method, nullif(m.path, '') AS path, nullif(m.query, '')[2:] AS query,
           try_cast(m.status AS INTEGER) AS status, try_cast(m.bytes AS BIGINT) AS bytes,
           try_cast(m.ms AS INTEGER) AS ms
    FROM (
        SELECT *, regexp_extract(
            message,
            '^([^ ]+) "([A-Z]+) ([^ ?]+)(\?[^ ]*)? HTTP/1\.[01]" ([0-9]{3}) (?:([0-9]{1,12})|-) ([0-9]{1,9})ms',
            ['client', 'method', 'path', 'query', 'status', 'bytes', 'ms']) AS m
        FROM log_messages))"""

GROK_EXTRACT_SQL = f"SELECT * EXCLUDE (host, recvd) FROM {_WEB_REQUESTS}"


def web_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct clients, server errors, bytes and response times by host and hour."""
    return aggregate_hourly_web_traffic(_messages(spark, data_dir))


WEB_TRAFFIC_HOURLY_SQL = f"""
SELECT coalesce(host, '') AS host, date_trunc('hour', recvd) AS hour_start, count(*) AS requests,
       count(DISTINCT client) AS clients, count(*) FILTER (status >= 500) AS faults,
       coalesce(sum(bytes), 0)::BIGINT AS bytes, avg(ms) AS mean_ms, max(ms) AS max_ms
FROM {_WEB_REQUESTS} WHERE is_matched GROUP BY 1, 2
"""


def login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every fifth consecutive failed login from the same client address."""
    return detect_failed_login_streaks(read_table(spark, data_dir, "log_messages"))


LOGIN_FAILURE_ALERTS_SQL = """
WITH logins AS (
    SELECT msg_id, recvd, unnest(regexp_extract(
        message, '^login (ok|failed) for (?:stranger )?([^ ]+) from ([^ ]+) port [0-9]',
        ['outcome', 'user_name', 'client']))
    FROM log_messages
), streaks AS (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER (PARTITION BY client ORDER BY recvd, msg_id) AS resets FROM logins)
SELECT msg_id, client, user_name, row_number() OVER streak AS failures, min(recvd) OVER streak AS since, recvd
FROM streaks WHERE outcome = 'failed'
WINDOW streak AS (PARTITION BY client, resets ORDER BY recvd, msg_id)
QUALIFY failures % 5 = 0
"""


def grok_capture_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate capture naming: a prefix plus the text after the first colon, or the pattern name if unnamed."""
    parser = Parser(
        spark,
        [Rule(1, "%{STRING} %{NUMBER:took:int} ms")],
        WORDS_AND_NUMBERS,
        prefix=".parsed.",
    )
    return parser.match(_messages(spark, data_dir)).select(
        "msg_id", explode_pairs("captures")
    )


GROK_CAPTURE_NAMES_SQL = """
SELECT msg_id, unnest(['.parsed.STRING', '.parsed.took:int']) AS name,
       unnest(string_split(regexp_extract(message, '[a-zA-Z]+ [0-9]+ ms'), ' ')[1:2]) AS value
FROM log_messages WHERE regexp_matches(message, '[a-zA-Z]+ [0-9]+ ms')
"""


def grok_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective definition and the number of definitions for each pattern name."""
    return select_effective_definitions(read_table(spark, data_dir, "pattern_lines"))


GROK_LIBRARY_SQL = f"SELECT * FROM {sql.DEFINITIONS}"


def grok_library_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each pattern into a plain regular expression and flag those that cannot be resolved."""
    return expand_library(grok_library(spark, data_dir))


GROK_LIBRARY_EXPAND_SQL = f"""
WITH {sql.LIBRARY}
SELECT name, depth IS NOT NULL AS is_resolved, depth, expanded FROM {sql.DEFINITIONS} LEFT JOIN library USING (name)
"""


def grok_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and share of messages parsed by each rule or left unmatched, and flag invalid rules."""
    return rule_coverage(_messages(spark, data_dir), configured_parser(spark, data_dir))


GROK_COVERAGE_SQL = f"""
WITH {sql.RULES}, outcomes AS (
    SELECT rule_id, regex IS NOT NULL AS is_usable FROM rules WHERE ruleset = 'main' UNION ALL SELECT NULL, NULL)
SELECT outcomes.rule_id, is_usable, count(msg_id) AS messages, messages / nullif(sum(messages) OVER (), 0) AS share
FROM outcomes LEFT JOIN parsed ON outcomes.rule_id IS NOT DISTINCT FROM parsed.rule_id GROUP BY 1, 2
"""


def grok_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between each first-matching rule and later rules that match the same messages."""
    return rule_overlap(_messages(spark, data_dir), configured_parser(spark, data_dir))


GROK_RULE_OVERLAP_SQL = f"""
WITH {sql.RULES}
SELECT winner_id, rule_id, count(*) AS messages, min(msg_id) AS first_msg_id
FROM (SELECT *, min(rule_id) OVER (PARTITION BY msg_id) AS winner_id FROM matches WHERE ruleset = 'main')
GROUP BY 1, 2
"""


def grok_reparse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store messages parsed with the main ruleset, merge in the trial ruleset's results and return the changes."""
    table = ParsedTable(spark, new_folder(spark, "reparsed"))
    table.add(_messages(spark, data_dir), configured_parser(spark, data_dir), "main")
    reparsed = table.reparse(configured_parser(spark, data_dir, "trial"), "trial")
    changed = reparsed.filter(col("change").isNotNull())
    return changed.select(
        "msg_id", "old_rule_id", col("rule_id").alias("new_rule_id"), "change"
    )


GROK_REPARSE_MERGE_SQL = f"""
WITH {sql.RULES}, winners AS (
    SELECT msg_id, min(rule_id) FILTER (ruleset = 'main') AS old_rule_id,
           min(rule_id) FILTER (ruleset = 'trial') AS new_rule_id
    FROM matches GROUP BY msg_id)
SELECT winners.*,
       CASE WHEN old_rule_id IS NULL THEN 'gained' WHEN new_rule_id IS NULL THEN 'lost' ELSE 'moved' END AS change
FROM winners LEFT JOIN rules old ON old.rule_id = old_rule_id LEFT JOIN rules new ON new.rule_id = new_rule_id
WHERE old.pattern_text IS DISTINCT FROM new.pattern_text
"""


def unmatched_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent shapes of unmatched messages, to help prioritise new rules."""
    return most_common_shapes(
        configured_parser(spark, data_dir).unmatched(_messages(spark, data_dir))
    )


UNMATCHED_SHAPES_SQL = f"""
WITH {sql.RULES}, shapes AS (
    SELECT coalesce(array_to_string(
               list_transform({sql.tokens("message")}, lambda t: if(regexp_matches(t, '[0-9]'), '<*>', t)),
               ' '), '') AS shape,
           count(*) AS messages, min(msg_id) AS first_msg_id
    FROM parsed WHERE rule_id IS NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY messages DESC, shape))::INTEGER AS place, * FROM shapes QUALIFY place <= 100
"""


def unmatched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, reproducible sample of 20 unmatched messages per program as examples for rule authors."""
    unmatched = configured_parser(spark, data_dir).unmatched(_messages(spark, data_dir))
    return sample_per_program(unmatched).withColumnRenamed("group_size", "unmatched")


def pattern_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mined log template for each unmatched message and write the templates with their counts."""
    parser = configured_parser(spark, data_dir)
    return write_learned_templates(
        _messages(spark, data_dir), parser, new_folder(spark, "mined")
    ).records


def rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 20 rules built from library patterns, with each rule's coverage of the unmatched messages."""
    unmatched = configured_parser(spark, data_dir).unmatched(_messages(spark, data_dir))
    return suggest_rules(
        unmatched, load_library(read_table(spark, data_dir, "pattern_lines"))
    )
