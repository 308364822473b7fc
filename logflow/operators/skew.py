"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from logflow.session import shuffle_partitions

# Cap the number of hot keys to bound the broadcast size. Any key beyond the cap holds less than
# 1 / MAX_HOT_KEYS of all rows, so it does not need salting.
MAX_HOT_KEYS = 1 << 16
_MIN_ROWS_PER_SALT_BUCKET = 128
_SALT_BUCKETS_PER_PARTITION = 8


def find_hot_keys(key_counts: DataFrame, threshold: int) -> DataFrame:
    """Return the most frequent keys with a ``count`` above ``threshold``. The result is small enough to broadcast."""
    return (
        key_counts.filter(col("count") > threshold)
        .orderBy(desc("count"), *key_counts.columns)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    *,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys by the hash of ``salt_by`` to distribute their rows across tasks.

    Lookup rows for a hot key are replicated to each of its salt buckets. If the lookup has unique keys,
    ``counted_in`` can name a lookup column with each key's row count in ``df``, which saves a scan.
    """
    key_counts = (
        lookup.select(key, col(counted_in).alias("count"))
        if counted_in
        else df.groupBy(key).count()
    )
    hot_keys = broadcast(_allocate_salt_buckets(key_counts))
    num_buckets = coalesce("_shares", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_share", pmod(F.hash(salt_by), num_buckets)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_share", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [key, "_share"], how)
        .drop("_share")
    )


def _allocate_salt_buckets(key_counts: DataFrame) -> DataFrame:
    """Allocate a fixed budget of salt buckets to hot keys by row count, which bounds lookup replication."""
    hot_keys = find_hot_keys(key_counts, _MIN_ROWS_PER_SALT_BUCKET).withColumn(
        "_shares", spark_partition_id()
    )
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("_shares"))
    num_buckets = least(
        col("count") / _MIN_ROWS_PER_SALT_BUCKET,
        row_fraction * _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(key_counts),
    )
    return hot_keys.withColumn("_shares", ceil(num_buckets).cast("int")).drop("count")
