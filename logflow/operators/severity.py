"""Predict severity from message text for records that arrive without a header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    log,
    max_by,
    regexp_replace,
    struct,
)

from logflow.functions.text import WILDCARD, null_to_empty, split_on_whitespace
from logflow.operators.skew import salted_join
from logflow.storage.workspace import materialize

# Additive smoothing: the pseudocount per severity and term, and the assumed vocabulary size.
SMOOTHING = 0.1
VOCABULARY_SIZE = 1 << 16

_TERMS_SCHEMA = "term string, severity string, messages bigint"
_SEVERITIES_SCHEMA = "severity string, messages bigint, terms bigint"


@dataclass(frozen=True)
class SeverityModel:
    """A Naive Bayes classifier stored as two sparse count tables, so it supports any number of severities."""

    terms: DataFrame
    """The number of ``messages`` containing each ``term``, per ``severity``."""
    severities: DataFrame
    """The total number of ``messages`` and ``terms`` per ``severity``."""

    @classmethod
    def train(cls, messages: DataFrame) -> "SeverityModel":
        """Train on messages that have a severity. Masking leaves few distinct texts, so they are pre-aggregated."""
        labelled = messages.filter(col("severity").isNotNull())
        text_counts = materialize(
            labelled.groupBy("severity", _masked_message().alias("masked")).count()
        )
        message_count = F.sum("count").alias("messages")
        return cls(
            text_counts.withColumn("term", explode(_distinct_terms()))
            .groupBy("term", "severity")
            .agg(message_count),
            text_counts.groupBy("severity").agg(
                message_count,
                F.sum(col("count") * array_size(_distinct_terms())).alias("terms"),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        terms = spark.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms")
        return cls(
            terms, spark.read.schema(_SEVERITIES_SCHEMA).parquet(f"{path}/severities")
        )

    def save(self, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms")
        self.severities.write.parquet(f"{path}/severities")

    def predict(self, messages: DataFrame) -> DataFrame:
        """Return each message's ``msg_id``, original ``severity``, and the one ``predicted`` from its text alone.

        The prediction is the most likely severity among those seen with any of the message's terms.
        It falls back to the most frequent severity overall, or null if the model is empty. Each
        distinct masked text is scored once.
        """
        masked_messages = materialize(
            messages.select("msg_id", "severity", _masked_message().alias("masked"))
        )
        text_counts = masked_messages.groupBy("masked").agg(count("*").alias("copies"))
        predictions = salted_join(
            masked_messages,
            self._best(text_counts),
            "masked",
            "msg_id",
            how="left",
            counted_in="copies",
        )
        majority_class = self.severities.agg(
            max_by("severity", struct("messages", "severity"))
        ).scalar()
        return predictions.select(
            "msg_id", "severity", coalesce("best", majority_class).alias("predicted")
        )

    def _best(self, text_counts: DataFrame) -> DataFrame:
        text_terms = materialize(
            text_counts.select(
                "*",
                array_size(_distinct_terms()).alias("size"),
                explode(_distinct_terms()).alias("term"),
            )
        )
        log_likelihood_gains = (
            salted_join(text_terms, self.terms, "term", "masked")
            .groupBy("masked", "copies", "size", "severity")
            .agg(F.sum(_fixed_point_log(1 + col("messages") / SMOOTHING)).alias("gain"))
        )
        unseen_term_log_prob = _fixed_point_log(
            SMOOTHING / (col("terms") + SMOOTHING * VOCABULARY_SIZE)
        )
        score = (
            _fixed_point_log(col("messages"))
            + col("size") * unseen_term_log_prob
            + col("gain")
        )
        candidates = salted_join(
            materialize(log_likelihood_gains), self.severities, "severity", "masked"
        ).groupBy("masked", "copies")
        return materialize(
            candidates.agg(max_by("severity", struct(score, "severity")).alias("best"))
        )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as an integer scaled by 1e6, so sums do not depend on aggregation order."""
    return (log(value) * 1e6).cast("bigint")


def _distinct_terms() -> Column:
    return array_distinct(split_on_whitespace("masked"))


def _masked_message() -> Column:
    """Mask IDs, addresses and measurements in the message, keeping short codes like ``503`` or ``rc=1``."""
    token_with_digit = r"(?<!\S)(?!(?:\w++=)?[0-9]{1,3}(?!\S))[^\s0-9]*+[0-9]\S*+"
    return regexp_replace(null_to_empty("message"), token_with_digit, WILDCARD)
