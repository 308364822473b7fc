"""Build records for partitioned message queue topics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    crc32,
    explode,
    inline,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    substring,
    try_divide,
    unhex,
    xxhash64,
)

from logflow.errors import require_non_empty, require_positive
from logflow.functions.columns import create_literal_df
from logflow.functions.fields import to_pairs
from logflow.functions.templates import DEFAULT_TEMPLATE
from logflow.functions.text import byte_size
from logflow.operators.routing import Destination, route_payloads
from logflow.operators.template_calls import with_rendered_templates

RECORD_SCHEMA = (
    "dest_id bigint, msg_id bigint, recvd timestamp_ntz, topic string, partition_no int, record_key bigint,"
    " key binary, value string"
)


@dataclass(frozen=True)
class Topic:
    """A topic that receives every message, with its name, partition count, and record key and value templates."""

    name: str
    width: int
    key_template: str
    template: str = DEFAULT_TEMPLATE

    def __post_init__(self):
        require_non_empty(topic=self.name, key_template=self.key_template)
        require_positive(width=self.width)


def checksum_key(text: Column | str) -> Column:
    """Return the unsigned CRC-32 of ``text`` as a record key, so equal strings map to the same partition."""
    return crc32(text)


def random_key(seed: int = 0) -> Column:
    """Return a uniformly distributed 31-bit record key.

    Hashing the message ID instead of using ``rand()`` keeps the key deterministic, so a task retried
    after executor loss sends each message to the same partition.
    """
    return shiftrightunsigned(xxhash64(lit(seed), "msg_id"), 33)


def key_bytes(key: Column) -> Column:
    """Serialize a 32-bit key to its wire format: four bytes, little-endian."""
    hex_digits = lpad(F.hex(key), 8, "0")
    return unhex(concat(*(substring(hex_digits, start, 2) for start in (7, 5, 3, 1))))


def with_partition(
    records: DataFrame, key: Column, num_partitions: Column | int
) -> DataFrame:
    """Add the numeric ``record_key``, the serialized ``key`` and the resulting ``partition_no``."""
    record_key = col("record_key")
    return records.withColumn("record_key", key).withColumns(
        {
            "key": key_bytes(record_key),
            "partition_no": (record_key % num_partitions).cast("int"),
        }
    )


def build_keyed_records(
    messages: DataFrame, topic: Topic, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``topic``, ``key_text``, ``key``, ``partition_no`` and ``value`` per message."""
    rendered = with_rendered_templates(
        messages, {"value": topic.template, "key_text": topic.key_template}
    )
    records = with_partition(rendered, checksum_key("key_text"), topic.width)
    return records.select(
        *keep,
        lit(topic.name).alias("topic"),
        "key_text",
        "key",
        "partition_no",
        "value"
    )


def build_topic_records(
    messages: DataFrame, topics: Sequence[Destination]
) -> DataFrame:
    """Build records for valid topic destinations, using random keys for those without a key template."""
    topics = [topic for topic in topics if topic.has_outlets]
    key = coalesce(checksum_key("key_text"), random_key())
    return with_partition(route_payloads(messages, topics), key, col("width")).select(
        "dest_id",
        "msg_id",
        "recvd",
        col("target").alias("topic"),
        "partition_no",
        "record_key",
        "key",
        col("payload").alias("value"),
    )


def compute_partition_loads(
    messages: DataFrame, keys: Mapping[str, Column], widths: Sequence[int]
) -> DataFrame:
    """Compute the load per partition for every candidate key and partition count in ``widths``.

    ``load_ratio`` is 1 for a partition with exactly the average message count. Pre-aggregating by key
    value combines hot keys map-side and turns the distinct key count into a plain count.
    """
    key_totals = (
        messages.select(inline(to_pairs(keys)), byte_size("message").alias("bytes"))
        .groupBy(col("name").alias("key_name"), "value")
        .agg(count("*").alias("messages"), F.sum("bytes").alias("bytes"))
        .withColumn("width", explode(lit(list(widths))))
        .withColumn("partition_no", (checksum_key("value") % col("width")).cast("int"))
    )
    zero_totals = [
        {"key_name": name, "width": width, "messages": 0, "bytes": 0}
        for name in keys
        for width in widths
    ]
    all_partitions = create_literal_df(
        messages.sparkSession,
        zero_totals,
        "key_name:string,width:int,messages:bigint,bytes:bigint",
    ).withColumn("partition_no", explode(sequence(lit(0), col("width") - 1)))
    total_messages = F.sum("messages").over(Window.partitionBy("key_name", "width"))
    return (
        key_totals.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy("key_name", "width", "partition_no")
        .agg(
            F.sum("messages").alias("messages"),
            count("value").alias("distinct_keys"),
            F.sum("bytes").alias("bytes"),
        )
        .withColumn(
            "load_ratio", try_divide(col("messages") * col("width"), total_messages)
        )
    )
