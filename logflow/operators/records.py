"""Record transformations: union, override, rewrite, select and cast. All support streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    explode,
    lit,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType

from logflow.errors import ConfigError
from logflow.functions.columns import to_column
from logflow.functions.fields import (
    field,
    deduplicate_pairs,
    merge_pairs,
    pair,
    to_pairs,
    set_fields,
    merge_tags,
)
from logflow.functions.numbers import parse_int32
from logflow.functions.selection import Selection, render_pairs
from logflow.functions.templates import (
    COLUMN_MACROS,
    message_or_time_value,
    message_value,
    render,
)
from logflow.functions.text import null_to_empty, empty_to_null
from logflow.operators.template_calls import with_rendered_templates
from logflow.sources.tables import SCHEMAS

# Versioned event schema: the prefix of its fields, the forced values, and the defaults.
EVENT_PREFIX = ".eventv1."
EVENT_FORCED = {"host": "${HOST}", "@version": "1"}
EVENT_DEFAULTS = {
    "@timestamp": "${ISODATE}",
    "message": "${MESSAGE}",
    "type": "generic",
}

INT_HINTS = ("int", "int32")
MEMBERS_TYPE = "array<struct<name:string,kind:string,value:string>>"
_WITHOUT_NULLS = {"ignoreNullFields": "true"}


class OnError(StrEnum):
    """Error policy for values that cannot be cast to their hinted type."""

    DROP_MESSAGE = "drop-message"
    DROP_PROPERTY = "drop-property"
    FALLBACK_TO_STRING = "fallback-to-string"


@dataclass(frozen=True)
class Hinted:
    """A configured constant or value template with its type hint."""

    text: str
    hint: str = "string"

    @property
    def is_int(self) -> bool:
        return self.hint in INT_HINTS

    def rendered(self) -> Column:
        return render(self.text, message_or_time_value)

    def fails(self) -> Column:
        """Return whether the rendered value is non-empty but cannot be cast to the hinted type."""
        return (
            is_invalid_int32(empty_to_null(self.rendered()))
            if self.is_int
            else lit(False)
        )


@dataclass(frozen=True)
class SetField:
    """A rewrite rule that sets ``name`` to the rendered template, either always or only where it is unset."""

    name: str
    template: str
    only_if_unset: bool = False


def as_messages(records: DataFrame, **columns: Column | str) -> DataFrame:
    """Conform source records to the message schema expected by parsers and destinations.

    ``columns`` maps message columns to input columns or expressions, such as ``source="socket"``.
    Message columns that are neither mapped nor present are added as null. Existing columns are kept.
    """
    mapped_cols = {name: to_column(column) for name, column in columns.items()}
    schema = DataType.fromDDL(SCHEMAS["log_messages"])
    missing_cols = {
        col.name: lit(None).cast(col.dataType)
        for col in schema
        if col.name not in records.columns
    }
    return records.withColumns(missing_cols | mapped_cols)


def union_producers(producers: Mapping[str, DataFrame]) -> DataFrame:
    """Union all producers' records, labelling each with its ``origin``. Missing columns are filled with null."""
    labelled_dfs = (
        records.select(lit(name).alias("origin"), "*")
        for name, records in producers.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def override_source(
    messages: DataFrame,
    source: str,
    *,
    host: str | None = None,
    program: str | None = None,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Override the host and program and add tags for messages from ``source``."""
    matches_source = F.col("source") == source
    overrides = {
        column: when(matches_source, value).otherwise(F.col(column))
        for column, value in {"host": host, "program": program}.items()
        if value is not None
    }
    return messages.withColumns(
        {**overrides, "tags": merge_tags("tags", when(matches_source, lit(list(tags))))}
    )


def filter_messages(
    messages: DataFrame,
    *,
    unset: Sequence[str] = (),
    matching: Mapping[str, str] | None = None,
    not_matching: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the messages that satisfy all filter conditions.

    Names are resolved as in templates. ``matching`` and ``not_matching`` map names to regular
    expressions, which may match anywhere in the value. Unset values are treated as empty strings.
    """

    def get_text(name: str) -> Column:
        return null_to_empty(message_value(name))

    conditions = [
        *(get_text(name) == "" for name in unset),
        *(~get_text(name).rlike(regex) for name, regex in (not_matching or {}).items()),
        *(get_text(name).rlike(regex) for name, regex in (matching or {}).items()),
    ]
    return reduce(lambda df, condition: df.filter(condition), conditions, messages)


def rewrite(messages: DataFrame, rules: Sequence[SetField]) -> DataFrame:
    """Apply the rewrite rules in order, each to the output of the previous one."""
    for rule in rules:
        condition = (
            null_to_empty(message_value(rule.name)) == ""
            if rule.only_if_unset
            else lit(True)
        )
        column = COLUMN_MACROS.get(rule.name, "pairs")
        value = F.col("_value")
        if column == "pairs":
            value = when(
                value.isNotNull(), merge_pairs("pairs", to_pairs({rule.name: value}))
            )
        messages = with_rendered_templates(
            messages,
            {"_value": rule.template},
            message_or_time_value,
            {"_value": condition},
        )
        messages = messages.withColumn(column, coalesce(value, column)).drop("_value")
    return messages


def select_pairs(messages: DataFrame, selection: Selection) -> DataFrame:
    """Add a ``selected`` column with the selection's pairs, excluding unset ones and sorted by name."""
    return messages.withColumn("selected", selection.candidates()).withColumn(
        "selected", set_fields("selected")
    )


def to_events(messages: DataFrame) -> DataFrame:
    """Add a ``members`` column with the message in the versioned event schema, as pairs sorted by name."""
    name_start = lit(len(EVENT_PREFIX) + 1)
    event_pairs = transform(
        set_fields("members"), lambda p: pair(substr(p["name"], name_start), p["value"])
    )
    return (
        messages.withColumn(
            "members", Selection(keys=[EVENT_PREFIX + "*"]).candidates()
        )
        .withColumn("members", when(array_size("members") > 0, event_pairs))
        .withColumn(
            "members",
            merge_pairs(
                render_pairs(EVENT_DEFAULTS), "members", render_pairs(EVENT_FORCED)
            ),
        )
        .withColumn("members", deduplicate_pairs("members"))
    )


def is_invalid_int32(text: Column) -> Column:
    """Return whether a value is non-null but not a valid 32-bit integer."""
    return text.isNotNull() & parse_int32(text).isNull()


def cast_field(
    messages: DataFrame, name: str, policies: Sequence[OnError]
) -> DataFrame:
    """Cast a field to a 32-bit integer, once for each error ``policy``.

    A column can only have one type, so ``as_int`` holds the parsed number and ``as_text`` holds the
    string fallback. An unset field is not a cast failure and leaves both columns null.
    """
    policy = F.col("policy")
    cast_failed = F.col("as_text").isNotNull() & F.col("as_int").isNull()
    return (
        messages.withColumn("as_text", field(name))
        .withColumn("as_int", parse_int32("as_text"))
        .withColumn("policy", _explode_policies(policies))
        .filter(~cast_failed | (policy != OnError.DROP_MESSAGE.value))
        .withColumn(
            "as_text",
            when(
                cast_failed & (policy == OnError.FALLBACK_TO_STRING.value),
                F.col("as_text"),
            ),
        )
    )


def to_typed_json(
    messages: DataFrame, pairs: Mapping[str, Hinted], policies: Sequence[OnError]
) -> DataFrame:
    """Build a JSON ``payload`` per message and ``policy``, serializing integer-hinted pairs as numbers.

    ``members`` lists the same pairs sorted by name, each with its ``kind``, and ``failed`` counts the
    cast failures. Empty values are omitted and do not count as failures.
    """
    if not pairs:
        raise ConfigError("no pair given")
    names, policy = sorted(pairs), F.col("policy")
    texts = array(*(empty_to_null(pairs[name].rendered()) for name in names))
    int_texts = (
        when(lit(pairs[name].is_int), F.col("texts")[i]) for i, name in enumerate(names)
    )

    # Each pair has one variant per output type, of which at most one is non-null.
    variants, failure_count = [], lit(0)
    for i, name in enumerate(names):
        text = F.col("texts")[i]
        number = F.col("numbers")[i]
        if pairs[name].is_int:
            failure_count += (text.isNotNull() & number.isNull()).cast("int")
            variants.append((name, "int", number))
            text = when(
                number.isNull() & (policy == OnError.FALLBACK_TO_STRING.value), text
            )
        variants.append((name, "string", text))
    members = (
        when(
            value.isNotNull(),
            array(struct(lit(name), lit(kind), value)).cast(MEMBERS_TYPE),
        )
        for name, kind, value in variants
    )
    return (
        messages.select("msg_id", texts.alias("texts"))
        .select("*", array(*map(parse_int32, int_texts)).alias("numbers"))
        .select(
            "*",
            failure_count.alias("failed"),
            _explode_policies(policies).alias("policy"),
        )
        .filter((F.col("failed") == 0) | (policy != OnError.DROP_MESSAGE.value))
        .withColumn("members", merge_pairs(*members))
        .withColumn(
            "payload",
            to_json(
                struct(*(value.alias(name) for name, _, value in variants)),
                _WITHOUT_NULLS,
            ),
        )
        .select("msg_id", "policy", "failed", "members", "payload")
    )


def _explode_policies(policies: Sequence[OnError]) -> Column:
    return explode(lit([OnError(policy).value for policy in policies]))
