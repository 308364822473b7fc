"""Maintain a backlog of the latest messages and render it as an Atom feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    format_string,
    lit,
    sort_array,
    struct,
)

from logflow.errors import require_non_empty, require_positive
from logflow.functions.templates import message_or_time_value
from logflow.functions.text import escape_control_chars, xml_escape
from logflow.operators.ordering import ARRIVAL_ORDER, row_count, top_per_key, top_rows
from logflow.operators.template_calls import with_rendered_templates

BACKLOG_SIZE = 100

# Format strings for the feed document (title, link and entries) and for a single entry.
FEED_FORMAT = '<?xml version="1.0"?>\n<feed xmlns="http://www.w3.org/2005/Atom">\n<title>%s</title><link>%s</link>%s</feed>\n'
ENTRY_FORMAT = "<entry>\n <title>%s</title>\n <description>%s</description>\n <id>%d</id>\n</entry>\n"


@dataclass(frozen=True)
class Feed:
    """A feed's title, link and entry templates. All fields except ``link`` are required."""

    title: str
    entry_title: str
    entry_description: str
    link: str = ""

    def __post_init__(self):
        require_non_empty(
            title=self.title,
            entry_title=self.entry_title,
            entry_description=self.entry_description,
        )


def build_backlog(
    messages: DataFrame, size: int = BACKLOG_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``size`` messages per ``by`` key, or overall if no key is given.

    ``entry_id`` is a message's zero-based position among all messages with the same key. It is derived
    from the key's row count and the descending rank, so older messages are counted but never sorted.
    """
    require_positive(size=size)
    if by:
        latest = top_per_key(messages, by, ARRIVAL_ORDER, size, ascending=False)
        total = col("key_size")
    else:
        latest = top_rows(messages, [desc(name) for name in ARRIVAL_ORDER], size)
        total = row_count(messages)
    return latest.select((total - col("place")).alias("entry_id"), *messages.columns)


def extend_backlog(
    backlog: DataFrame, messages: DataFrame, size: int = BACKLOG_SIZE
) -> DataFrame:
    """Merge new, possibly out-of-order messages into a backlog. Evicted messages still count towards entry IDs."""
    evicted_count = coalesce(backlog.agg(F.min("entry_id")).scalar(), lit(0))
    merged = build_backlog(messages.unionByName(backlog.drop("entry_id")), size)
    return merged.withColumn("entry_id", col("entry_id") + evicted_count)


def with_entry_texts(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add each message's ``entry_title`` and ``entry_description``."""
    templates = {
        "entry_title": feed.entry_title,
        "entry_description": feed.entry_description,
    }
    return with_rendered_templates(messages, templates, message_or_time_value)


def render_atom_feed(entries: DataFrame, feed: Feed) -> DataFrame:
    """Render an unkeyed backlog with entry texts as a single row with the ``entries`` count and ``feed`` XML."""
    title, description = (
        escape_control_chars(xml_escape(name))
        for name in ("entry_title", "entry_description")
    )
    entry = struct(
        "entry_id",
        format_string(ENTRY_FORMAT, title, description, "entry_id").alias("xml"),
    )
    body = array_join(sort_array(collect_list(entry))["xml"], "")
    return entries.agg(
        count("*").cast("int").alias("entries"),
        format_string(
            FEED_FORMAT, xml_escape(lit(feed.title)), xml_escape(lit(feed.link)), body
        ).alias("feed"),
    )
