"""Measure how well a parser's rules cover the messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from logflow.functions.columns import create_literal_df
from logflow.functions.text import shape
from logflow.functions.times import HOUR, period_start
from logflow.operators.ordering import top_per_key, top_rows
from logflow.patterns.parser import Parser
from logflow.storage.workspace import materialize


def rule_coverage(messages: DataFrame, parser: Parser) -> DataFrame:
    """Return the message count and share per first matching rule. Unmatched messages have a null ``rule_id``."""
    zero_counts = [{"rule_id": rule.rule_id, "won": 0} for rule in parser.rules] + [
        {"won": 0}
    ]
    first_matches = messages.select(
        parser.winning_rule().alias("rule_id"), lit(1).alias("won")
    )
    all_outcomes = create_literal_df(
        messages.sparkSession, zero_counts, "rule_id:bigint,won:int"
    )
    counts = (
        first_matches.unionByName(all_outcomes)
        .groupBy("rule_id")
        .agg(F.sum("won").alias("messages"))
    )
    rule_id = col("rule_id")
    # There is only one row per rule, so it is safe to collect the counts into an array alongside their total.
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"), F.sum("messages").alias("total")
        )
        .select(inline("counts"), "total")
        .select(
            rule_id,
            when(rule_id.isNotNull(), ~rule_id.isin(list(parser.unusable))).alias(
                "is_usable"
            ),
            "messages",
            try_divide("messages", "total").alias("share"),
        )
    )


def hourly_coverage(messages: DataFrame, parser: Parser) -> DataFrame:
    """Count messages per hour and first matching rule. On a stream, this is a stateful aggregation."""
    hour = period_start("recvd", HOUR).alias("hour_start")
    rule_id = parser.winning_rule().alias("rule_id")
    return (
        messages.select(hour, rule_id)
        .groupBy("hour_start", "rule_id")
        .agg(count("*").alias("messages"))
    )


def rule_overlap(messages: DataFrame, parser: Parser) -> DataFrame:
    """For each first matching rule (``winner_id``), count how many of its messages each rule would match.

    A rule that only appears under other rules is shadowed by them. Messages are pre-aggregated by
    their set of matching rules, so only the few distinct sets are exploded.
    """
    return (
        messages.groupBy(parser.matching_rules().alias("matching"))
        .agg(count("*").alias("messages"), F.min("msg_id").alias("first_msg_id"))
        .select(
            get("matching", 0).alias("winner_id"),
            explode("matching").alias("rule_id"),
            "*",
        )
        .groupBy("winner_id", "rule_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_msg_id").alias("first_msg_id"),
        )
    )


def most_common_shapes(messages: DataFrame, limit: int = 100) -> DataFrame:
    """Return the ``limit`` most frequent message shapes, with their rank (``place``) and an example message ID."""
    shape_counts = messages.groupBy(shape("message").alias("shape")).agg(
        count("*").alias("messages"), F.min("msg_id").alias("first_msg_id")
    )
    return top_rows(shape_counts, [-col("messages"), col("shape")], limit).select(
        "place", *shape_counts.columns
    )


def sample_per_program(
    messages: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``sample_size`` messages per program, with each program's ``group_size``.

    The messages with the lowest seeded hash of their ID are selected, so the sample does not depend on
    row order or partitioning.
    """
    population = materialize(messages.select("msg_id", "program", "message"))
    sample_hash = xxhash64(lit(seed), "msg_id")
    sampled = top_per_key(population, ["program"], [sample_hash, "msg_id"], sample_size)
    return sampled.drop("place").withColumnRenamed("key_size", "group_size")
