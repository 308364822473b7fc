"""Mine message templates to use as drafts for new rules.

A message's *shape* is its text with every token that contains a digit masked as ``<*>``. Tokens without
digits can vary too (users, pools, ...): if enough shapes differ in only one position, it is also masked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_size,
    arrays_zip,
    col,
    collect_list,
    count,
    lit,
    posexplode_outer,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from logflow.functions.text import WILDCARD, shape
from logflow.operators.skew import salted_join
from logflow.storage.workspace import materialize

MIN_VARIANTS = 10
MIN_TOKENS = 4


def assign_templates(
    messages: DataFrame,
    keep: Sequence[str],
    min_variants: int = MIN_VARIANTS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return the ``keep`` columns and the ``template`` of every non-blank message.

    Mining runs on distinct shapes and avoids pairwise comparison: shapes that differ in only one
    position are grouped by the hash of their remaining tokens.
    """
    message_shapes = materialize(
        messages.filter(col("message").rlike(r"\S")).select(
            *keep, shape("message").alias("shape")
        )
    )
    shape_counts = materialize(
        message_shapes.groupBy("shape").agg(count("*").alias("messages"))
    )
    positions = _explode_token_positions(
        shape_counts.withColumn("tokens", split("shape", " ")).filter(
            array_size("tokens") >= min_tokens
        )
    )

    frequent_contexts = materialize(
        positions.groupBy("context").count().filter(col("count") >= min_variants)
    )
    wildcard_positions = salted_join(
        positions, frequent_contexts, "context", "shape_id", counted_in="count"
    )
    shape_wildcards = materialize(
        wildcard_positions.groupBy("shape_id", "messages").agg(
            collect_list("pos").alias("open")
        )
    )
    masked_tokens = transform(
        split("shape", " "),
        lambda token, i: when(array_contains("open", i), WILDCARD).otherwise(token),
    )
    template = when(col("open").isNull(), col("shape")).otherwise(
        array_join(masked_tokens, " ")
    )
    keyed_shapes = message_shapes.withColumn("shape_id", _shape_id())
    joined = salted_join(
        keyed_shapes,
        shape_wildcards,
        "shape_id",
        struct(*keep),
        how="left",
        counted_in="messages",
    )
    return joined.select(*keep, template.alias("template"))


def count_by_template(templated: DataFrame) -> DataFrame:
    return templated.groupBy("template").agg(
        count("*").alias("messages"), F.min("msg_id").alias("first_msg_id")
    )


def _shape_id() -> Column:
    return unhex(sha2("shape", 256))


def _explode_token_positions(shapes: DataFrame) -> DataFrame:
    """Return one row per shape and position, with a 128-bit ``context`` hash of the other tokens.

    The context is the XOR of the (position, token) hashes at all other positions, so a shape of
    n tokens takes O(n) time rather than O(n^2).
    """

    def hash_contexts(seed: int) -> Column:
        hashes = transform("tokens", lambda token, i: xxhash64(lit(seed), i, token))
        return aggregate(
            hashes,
            lit(0).cast("bigint"),
            lambda acc, token_hash: acc.bitwiseXOR(token_hash),
            lambda acc: transform(
                hashes, lambda token_hash: acc.bitwiseXOR(token_hash)
            ),
        )

    hash_halves = arrays_zip(
        hash_contexts(1).alias("high"), hash_contexts(2).alias("low")
    )
    return (
        shapes.select(
            _shape_id().alias("shape_id"), "messages", hash_halves.alias("halves")
        )
        .select(
            "shape_id", "messages", posexplode_outer("halves").alias("pos", "others")
        )
        .select(
            "shape_id",
            "messages",
            "pos",
            struct("pos", "others.high", "others.low").alias("context"),
        )
    )
