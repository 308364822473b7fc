"""Parse document collection dumps, which contain one JSON object per stored message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from logflow.functions.numbers import parse_digits
from logflow.functions.times import from_epoch_seconds

# Maps each output column to its JSON member in a stored message.
MESSAGE_MEMBERS = {
    "host": "HOST",
    "source": "SOURCE",
    "program": "PROGRAM",
    "pid": "PID",
    "facility": "FACILITY",
    "severity": "PRIORITY",
    "message": "MESSAGE",
}
DATE_MEMBER = "DATE"


def parse_documents(dump_df: DataFrame, member_names: Sequence[str]) -> DataFrame:
    """Parse each document into ``object_id``, ``is_readable`` and a ``members`` array of the requested values.

    A document is readable if it is exactly one valid JSON object. Missing or non-string members
    are null. Deduplication runs after parsing, so only the requested members are shuffled.
    """
    # Spark's parser stops after the first value. Wrap the document in an array with its own hash
    # as a sentinel, so that trailing content either fails the parse or displaces the hash.
    doc_hash = xxhash64("doc")
    wrapped_doc = try_parse_json(
        concat(lit("["), "doc", lit(","), doc_hash.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("sealed", "$[1]", "bigint") == doc_hash
    member_values = array(
        *(_string_or_null(col("object")[name]) for name in member_names)
    ).cast("array<string>")
    return (
        dump_df.withColumn("sealed", wrapped_doc)
        .withColumn(
            "object",
            when(
                is_single_value,
                try_variant_get("sealed", "$[0]", "map<string,variant>"),
            ),
        )
        .select(
            "object_id",
            col("object").isNotNull().alias("is_readable"),
            member_values.alias("members"),
        )
        .distinct()
    )


def to_typed_messages(dump_df: DataFrame) -> DataFrame:
    """Return one row per document, with ``is_readable`` and its members as message columns."""
    parsed_df = parse_documents(dump_df, [DATE_MEMBER, *MESSAGE_MEMBERS.values()])
    members = col("members")
    return parsed_df.select(
        "object_id",
        "is_readable",
        from_epoch_seconds(parse_digits(members[0], 10)).alias("stamp"),
        *(
            members[i].alias(column)
            for i, column in enumerate(MESSAGE_MEMBERS, start=1)
        ),
    )


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
