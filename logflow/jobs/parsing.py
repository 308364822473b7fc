"""Jobs that parse messages and store the results."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from logflow.functions.columns import LOSSLESS_JSON_OPTIONS, filter_without_pushdown
from logflow.functions.fields import PAIRS_TYPE, merge_pairs, set_fields, merge_tags
from logflow.jobs.result import JobResult, finalize_job
from logflow.operators.ordering import latest_per_key
from logflow.patterns.mining import assign_templates, count_by_template
from logflow.patterns.parser import Parser
from logflow.sinks.files import output_folder, write_lines, write_table
from logflow.sources.tables import SCHEMAS
from logflow.storage.keyed_table import KeyedTable

_PARSE_RESULT_COLUMNS = ("rule_id", "pattern_text", "tags", "fields")
_REPARSED_SCHEMA = (
    f"{SCHEMAS['log_messages']}, own_tags array<string>, rule_id bigint, pattern_text string, fields {PAIRS_TYPE},"
    " revision int, old_rule_id bigint, change string"
)


def write_parsed_messages(
    messages: DataFrame, parser: Parser, output: str
) -> JobResult:
    """Write every message, matched or not, with its rule, tags and fields to ``output/parsed``.

    Input columns are preserved (the original tags as ``own_tags``) so that messages can be reparsed.
    """
    folder = output_folder(messages.sparkSession, output)
    metrics = Observation()
    parsed_df = _with_parse_result(
        messages.withColumnRenamed("tags", "own_tags"), parser
    )
    observed_df = parsed_df.observe(
        metrics, count("*").alias("messages"), count("rule_id").alias("matched")
    )
    output_df = write_table(observed_df, folder / "parsed")
    return finalize_job(folder, output_df, **metrics.get, **parser.complaints)


def write_parsed_lines(messages: DataFrame, parser: Parser, output: str) -> JobResult:
    """Write every message, matched or not, with its tags and pairs as a JSON line to ``output/lines``."""
    folder = output_folder(messages.sparkSession, output)
    parsed_df = parser.parse(messages)
    record = struct(
        "msg_id", "recvd", "host", "program", "message", "rule_id", "tags", "pairs"
    )
    write_lines(parsed_df, to_json(record, LOSSLESS_JSON_OPTIONS), folder / "lines")
    return finalize_job(folder, parsed_df, **parser.complaints)


def write_learned_templates(
    messages: DataFrame, parser: Parser, output: str
) -> JobResult:
    """Mine templates from unmatched messages and write them with their counts to ``output/templates``."""
    folder = output_folder(messages.sparkSession, output)
    templated_df = assign_templates(parser.unmatched(messages), keep=["msg_id"])
    metrics = Observation()
    write_table(
        count_by_template(templated_df).observe(metrics, count("*").alias("templates")),
        folder / "templates",
    )
    return finalize_job(folder, templated_df, **metrics.get)


class ParsedTable(KeyedTable):
    """A table of parsed messages that can be reparsed when the rules change."""

    def __init__(self, spark: SparkSession, output: str):
        folder = output_folder(spark, output)
        key = ["msg_id"]
        super().__init__(
            folder,
            _REPARSED_SCHEMA,
            key,
            lambda df: latest_per_key(df, key, ["revision"]),
        )

    def add(self, messages: DataFrame, parser: Parser, load_id: str) -> None:
        """Parse and insert messages, which must not already be in the table."""
        # Rebalance first: an input row group may be too large for one task to sort, and parsing widens the rows.
        rebalanced_df = messages.hint("rebalance", "msg_id")
        parsed_df = _with_parse_result(
            rebalanced_df.withColumnRenamed("tags", "own_tags"), parser
        )
        revision_columns = {
            "revision": lit(0),
            "old_rule_id": lit(None).cast("bigint"),
            "change": lit(None).cast("string"),
        }
        self.upsert(parsed_df.withColumns(revision_columns), load_id, unique=True)

    def reparse(self, parser: Parser, load_id: str) -> DataFrame:
        """Reparse all stored messages, then upsert and return those whose parse result changed.

        Messages are parsed from their original tags and pairs, so nothing carries over from the old rule.
        ``change`` records whether a message gained a match, lost one or moved to another pattern. It is
        null if the pattern is the same and only its id, tags or definitions changed.
        """
        existing_df = (
            self.read()
            .withColumn("_old", struct(*_PARSE_RESULT_COLUMNS))
            .drop(*_PARSE_RESULT_COLUMNS)
        )
        old_pattern = col("_old.pattern_text")
        new_pattern = col("pattern_text")
        change_type = (
            when(old_pattern.eqNullSafe(new_pattern), None)
            .when(old_pattern.isNull(), "gained")
            .when(new_pattern.isNull(), "lost")
            .otherwise("moved")
        )
        changed_df = filter_without_pushdown(
            _with_parse_result(existing_df, parser),
            ~col("_old").eqNullSafe(struct(*_PARSE_RESULT_COLUMNS)),
        )
        revision_columns = {
            "revision": col("revision") + 1,
            "old_rule_id": col("_old.rule_id"),
            "change": change_type,
        }
        return self.upsert(
            changed_df.withColumns(revision_columns).drop("_old"), load_id, unique=True
        )


def _with_parse_result(messages: DataFrame, parser: Parser) -> DataFrame:
    return (
        parser.match(messages)
        .withColumns(
            {
                "tags": merge_tags("own_tags", "rule_tags"),
                "fields": merge_pairs("pairs", "captures"),
            }
        )
        .withColumn("fields", set_fields("fields"))
        .drop("rule_tags", "captures")
    )
