"""Jobs that export messages for downstream systems: feeds, search indexes, queues and visualisers."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from logflow.errors import require_non_empty
from logflow.functions.fields import pairs_to_json
from logflow.functions.templates import extract_macro_names, render
from logflow.functions.text import null_to_empty
from logflow.jobs.result import JobResult, finalize_job
from logflow.operators.bulk import BulkSettings, build_bulk_requests
from logflow.operators.feed import (
    BACKLOG_SIZE,
    Feed,
    render_atom_feed,
    build_backlog,
    with_entry_texts,
)
from logflow.operators.history import HistoryFormat, build_color_legend
from logflow.operators.ordering import sort_with_row_number
from logflow.operators.records import to_events
from logflow.operators.skew import salted_join
from logflow.sinks.files import output_folder, write_document, write_lines, write_table
from logflow.sources.documents import DATE_MEMBER, parse_documents
from logflow.storage.workspace import materialize

HISTORY_ORDER = ("sort_value", "object_id")


def publish_feed(
    messages: DataFrame, feed: Feed, output: str, size: int = BACKLOG_SIZE
) -> JobResult:
    """Write the newest ``size`` messages as the Atom document ``output/feed/feed.xml``."""
    folder = output_folder(messages.sparkSession, output)
    target = folder / "feed"
    document = materialize(
        render_atom_feed(build_backlog(with_entry_texts(messages, feed), size), feed)
    )
    write_document(document, "feed", target, "feed.xml")
    return finalize_job(folder, document, file=(target / "feed.xml").path)


def write_bulk_requests(
    messages: DataFrame, output: str, settings: BulkSettings = BulkSettings()
) -> JobResult:
    """Write bulk index requests to ``output/requests``.

    Full batches go to the ``box=outbox`` partition for sending; a final partial batch goes to ``box=unfinished``.
    """
    folder = output_folder(messages.sparkSession, output)
    metrics = Observation()
    requests = (
        build_bulk_requests(messages, settings)
        .withColumn("box", when(col("is_full"), "outbox").otherwise("unfinished"))
        .observe(
            metrics, count("*").alias("requests"), count_if("is_full").alias("full")
        )
    )
    output_df = write_table(requests, folder / "requests", by=["box"])
    return finalize_job(folder, output_df.drop("box"), **metrics.get)


def write_events(messages: DataFrame, topic: str, output: str) -> JobResult:
    """Write every message as a versioned JSON event for ``topic`` to ``output/records``."""
    require_non_empty(topic=topic)
    folder = output_folder(messages.sparkSession, output)
    metrics = Observation()
    events = to_events(messages).select("msg_id", lit(topic).alias("topic"), "members")
    records = events.withColumn("value", pairs_to_json("members")).observe(
        metrics, count("*").alias("events")
    )
    output_df = write_table(records, folder / "records")
    return finalize_job(folder, output_df, **metrics.get)


def export_history(
    dump: DataFrame,
    output: str,
    *,
    sort_member: str = DATE_MEMBER,
    line_format: HistoryFormat = HistoryFormat(),
    color_key: str | None = None,
    start_hue: float = 0.0,
) -> JobResult:
    """Write one history line per stored document to ``output/history``, ordered by ``sort_member``.

    Template macros refer to document members. If a ``color_key`` template is given, the key's color is
    appended to each line. ``output/index`` lists every line with its ``line_no`` and document id. The ids
    of unreadable documents are written to ``output/unreadable``.
    """
    folder = output_folder(dump.sparkSession, output)
    require_non_empty(sort_member=sort_member)
    templates = (line_format.time, line_format.user, line_format.file, color_key or "")
    member_names = list(dict.fromkeys([sort_member, *extract_macro_names(*templates)]))

    def get_member(name: str) -> Column:
        return col("members")[member_names.index(name)]

    metrics = Observation()
    is_readable = col("is_readable")
    documents = materialize(
        parse_documents(dump, member_names)
        .select(
            "object_id",
            is_readable,
            null_to_empty(get_member(sort_member)).alias("sort_value"),
            line_format.line(get_member).alias("line"),
            render(color_key or "", get_member).alias("color_key"),
        )
        .observe(
            metrics,
            count_if(is_readable).alias("lines"),
            count_if(~is_readable).alias("unreadable"),
        )
    )
    write_table(
        documents.filter(~is_readable).select("object_id"), folder / "unreadable"
    )

    history = documents.filter(is_readable).drop(is_readable)
    if color_key:
        legend = build_color_legend(history, col("color_key"), HISTORY_ORDER, start_hue)
        legend = materialize(legend.select("color_key", "color", "messages"))
        joined_df = salted_join(
            history, legend, "color_key", "object_id", counted_in="messages"
        )
        history = joined_df.withColumn("line", concat_ws("|", "line", "color")).drop(
            "messages"
        )

    # Persist so that both outputs reuse the same sorted result.
    sorted_df = sort_with_row_number(
        history.drop("color_key"), HISTORY_ORDER, "line_no"
    ).persist(StorageLevel.DISK_ONLY)
    try:
        write_lines(sorted_df, "line", folder / "history")
        index_df = write_table(sorted_df, folder / "index")
    finally:
        sorted_df.unpersist()
    return finalize_job(folder, index_df, **metrics.get)
