"""Command-line interface with one subcommand per job. Run ``python -m logflow --help`` to list them."""

import inspect
import json
import logging
import pkgutil
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logflow.errors import ConfigError
from logflow.functions.full_templates import FullTemplate
from logflow.functions.selection import DEFAULT_SCOPES, Selection
from logflow.functions.templates import DEFAULT_TEMPLATE, render
from logflow.functions.text import empty_to_null
from logflow.jobs import (
    classifying,
    collecting,
    parsing,
    publishing,
    scripts,
    sending,
    shaping,
    upserts,
)
from logflow.jobs.result import JobResult
from logflow.operators.bulk import BulkSettings
from logflow.operators.feed import Feed
from logflow.operators.history import HistoryFormat
from logflow.operators.records import Hinted, OnError
from logflow.operators.routing import Destination, load_destinations
from logflow.operators.topics import Topic
from logflow.patterns.library import read_pattern_folder
from logflow.patterns.parser import Parser
from logflow.plans.catalog import all_queries
from logflow.scripting.destination import ScriptDestination
from logflow.scripting.sender import Sender
from logflow.session import get_session
from logflow.sinks.files import output_folder, write_table
from logflow.sinks.queue import Producer
from logflow.sources.documents import DATE_MEMBER
from logflow.sources.tables import read_with_schema, read_stream_with_schema
from logflow.storage.workspace import temporary_tables
from logflow.streaming import forwarding, ordered, summaries, timers
from logflow.streaming.job import StreamJob

Option = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Namespace], JobResult | None]

_COMMANDS: list[tuple[Command, Sequence[Option]]] = []


def _register_command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"required": True, "help": help_text, **kwargs}


def _optional_option(
    flag: str, help_text: str, default: Any = None, **kwargs: Any
) -> Option:
    return flag, {
        "default": default,
        "help": help_text if default is None else f"{help_text} (default: %(default)s)",
        **kwargs,
    }


def _key_value_option(flag: str, metavar: str, help_text: str) -> Option:
    def parse_key_value(argument: str) -> tuple[str, str]:
        name, separator, value = argument.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected {metavar}")
        return name, value

    return flag, {
        "action": "append",
        "default": [],
        "type": parse_key_value,
        "metavar": metavar,
        "help": f"{help_text}; may be repeated",
    }


_OUTPUT_OPTION = _required_option("--output", "folder for the job's outputs")
_INTERVAL_OPTION = _optional_option(
    "--every", "keep running, with a batch this often, such as '10 seconds'"
)
_BATCH_OPTIONS = (_required_option("--input", "Parquet table to read"), _OUTPUT_OPTION)
_STREAM_OPTIONS = (
    _required_option("--input", "folder in which Parquet files arrive"),
    _OUTPUT_OPTION,
    _INTERVAL_OPTION,
    _optional_option("--max-files", "most files to take in per batch", type=int),
    _optional_option("--max-bytes", "most bytes to take in per batch", type=int),
)
_LOAD_ID_OPTION = _required_option("--load-id", "names the load, which is applied once")
_FULL_TEMPLATES_OPTION = _optional_option(
    "--full-templates",
    "read templates in the full language, with $NAME and calls",
    action="store_true",
)
_ON_ERROR_OPTION = _optional_option(
    "--on-error",
    "what a failed cast does",
    OnError.DROP_PROPERTY,
    type=OnError,
    choices=[*OnError],
)
_DESTINATION_OPTIONS = (
    _required_option("--destinations", "Parquet table of destinations"),
    _FULL_TEMPLATES_OPTION,
)
_TIMER_OPTIONS = (
    _required_option("--timers", "Parquet table of timers"),
    _OUTPUT_OPTION,
    _optional_option("--every", "batch interval", "1 second"),
    _optional_option(
        "--keep-batches",
        "remove all but so many of the batches that this run stores",
        type=int,
    ),
)
_TOPIC_OPTIONS = (
    _required_option("--topic", "the topic that the records are for"),
    _optional_option("--key", "template of the record key", "${HOST}"),
    _optional_option("--template", "template of the record value", DEFAULT_TEMPLATE),
    _optional_option("--width", "the topic's partitions", 8, type=int),
    _FULL_TEMPLATES_OPTION,
)
_RULE_OPTIONS = (
    _required_option("--rules", "Parquet table of rules"),
    _optional_option("--ruleset", "the ruleset to use", "main"),
    _optional_option("--patterns", "folder of pattern files"),
    _key_value_option(
        "--define",
        "NAME=EXPRESSION",
        "a custom pattern, which beats those of the files",
    ),
)
_BULK_OPTIONS = (
    _optional_option(
        "--batch-size", "documents per request", BulkSettings.batch_size, type=int
    ),
    _optional_option("--index", "the index to fill", BulkSettings.index),
    _optional_option("--type", "the documents' type", BulkSettings.document_type),
)
_FEED_OPTIONS = (
    _required_option("--title", "the feed's title"),
    _required_option("--entry-title", "template of an entry's title"),
    _required_option("--entry-description", "template of an entry's description"),
    _optional_option("--link", "the feed's link", ""),
    _FULL_TEMPLATES_OPTION,
)
_PRODUCER_OPTIONS = (
    _optional_option("--brokers", "Kafka brokers to send the records to"),
    _key_value_option(
        "--property",
        "[TOPIC:]NAME=VALUE",
        "a producer property, for all topics or for one",
    ),
    _optional_option(
        "--sync", "wait until all replicas have acknowledged", action="store_true"
    ),
)
_SCRIPT_OPTIONS = (
    _required_option("--script", "a Script object, as module:name"),
    _optional_option(
        "--mode",
        "what the handler gets",
        "formatted",
        choices=["formatted", "raw", "pairs"],
    ),
    _optional_option("--template", "the text for formatted mode", DEFAULT_TEMPLATE),
    _key_value_option(
        "--param",
        "NAME[:HINT]=TEMPLATE",
        "a parameter that is rendered for each record",
    ),
    _key_value_option(
        "--constant",
        "NAME[:HINT]=VALUE",
        "a constant, which overrides the script's default",
    ),
    _optional_option(
        "--scope", "a scope of pairs, for pairs mode; may be repeated", action="append"
    ),
    _optional_option(
        "--include",
        "a glob of further fields, for pairs mode; may be repeated",
        action="append",
    ),
    _optional_option(
        "--exclude",
        "a glob of names to leave out, for pairs mode; may be repeated",
        action="append",
    ),
    _ON_ERROR_OPTION,
    _FULL_TEMPLATES_OPTION,
)


def _messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_with_schema(spark, args.input, "log_messages")


def _destinations(spark: SparkSession, args: Namespace) -> list[Destination]:
    return load_destinations(
        read_with_schema(spark, args.destinations, "destinations"),
        full_templates=args.full_templates,
    )


def _parser(spark: SparkSession, args: Namespace) -> Parser:
    pattern_lines = read_pattern_folder(spark, args.patterns, dict(args.define))
    return Parser.from_tables(
        read_with_schema(spark, args.rules, "match_rules"), pattern_lines, args.ruleset
    )


def _build_bulk_settings(args: Namespace) -> BulkSettings:
    return BulkSettings(args.batch_size, args.index, args.type)


def _build_template(args: Namespace, text: str) -> str:
    return FullTemplate(text) if args.full_templates else text


def _feed(args: Namespace) -> Feed:
    return Feed(
        args.title,
        _build_template(args, args.entry_title),
        _build_template(args, args.entry_description),
        args.link,
    )


def _topic(args: Namespace) -> Topic:
    return Topic(
        args.topic,
        args.width,
        _build_template(args, args.key),
        _build_template(args, args.template),
    )


def _producer(args: Namespace) -> Producer:
    return Producer.of_scoped(args.brokers, args.property, bool(args.sync))


def _parse_type_hints(assignments: list[tuple[str, str]]) -> dict[str, Hinted]:
    return {
        name.partition(":")[0]: Hinted(text, name.partition(":")[2] or "string")
        for name, text in assignments
    }


def _build_script_destination(args: Namespace) -> ScriptDestination:
    scopes = args.scope or (() if args.include or args.param else DEFAULT_SCOPES)
    return ScriptDestination(
        pkgutil.resolve_name(args.script),
        args.mode,
        _build_template(args, args.template),
        _parse_type_hints(args.param),
        _parse_type_hints(args.constant),
        args.on_error,
        selection=Selection(scopes, args.include or (), args.exclude or ()),
    )


def _run_streaming_job(
    job: StreamJob, args: Namespace, table: str = "log_messages"
) -> None:
    stream_df = read_stream_with_schema(
        job.spark, args.input, table, max_files=args.max_files, max_bytes=args.max_bytes
    )
    job.start(stream_df, args.every).awaitTermination()


@_register_command(*_BATCH_OPTIONS, *_RULE_OPTIONS)
def parse(spark: SparkSession, args: Namespace) -> JobResult:
    """Parse messages and write them with their fields and tags."""
    return parsing.write_parsed_messages(
        _messages(spark, args), _parser(spark, args), args.output
    )


@_register_command(
    _OUTPUT_OPTION,
    *_RULE_OPTIONS,
    _LOAD_ID_OPTION,
    _optional_option(
        "--input", "new messages to add, instead of parsing the stored again"
    ),
)
def reparse(spark: SparkSession, args: Namespace) -> None:
    """Reparse stored messages with updated rules, or add new messages to the parsed table."""
    table = parsing.ParsedTable(spark, args.output)
    if args.input:
        table.add(_messages(spark, args), _parser(spark, args), args.load_id)
    else:
        table.reparse(_parser(spark, args), args.load_id).groupBy(
            "change"
        ).count().show()


@_register_command(*_BATCH_OPTIONS, *_RULE_OPTIONS)
def mine(spark: SparkSession, args: Namespace) -> JobResult:
    """Mine log templates from messages that match no rule."""
    return parsing.write_learned_templates(
        _messages(spark, args), _parser(spark, args), args.output
    )


@_register_command(
    *_BATCH_OPTIONS, _required_option("--topic", "the topic that the records are for")
)
def events(spark: SparkSession, args: Namespace) -> JobResult:
    """Write messages as versioned JSON events."""
    return publishing.write_events(_messages(spark, args), args.topic, args.output)


@_register_command(
    *_BATCH_OPTIONS,
    _key_value_option(
        "--destination",
        "NAME=TEMPLATE",
        "an output, with a template in the full language",
    ),
)
def payloads(spark: SparkSession, args: Namespace) -> JobResult:
    """Render every message for each named destination."""
    return shaping.write_rendered(
        _messages(spark, args), dict(args.destination), args.output
    )


@_register_command(
    *_BATCH_OPTIONS,
    _key_value_option("--pair", "NAME[:HINT]=TEMPLATE", "a member of the payloads"),
    _ON_ERROR_OPTION,
)
def typed_json(spark: SparkSession, args: Namespace) -> JobResult:
    """Write JSON payloads, serializing values with the int type hint as numbers."""
    return shaping.write_typed_json(
        _messages(spark, args),
        _parse_type_hints(args.pair),
        [args.on_error],
        args.output,
    )


@_register_command(*_BATCH_OPTIONS, *_BULK_OPTIONS)
def bulk_index(spark: SparkSession, args: Namespace) -> JobResult:
    """Batch messages into bulk index requests."""
    return publishing.write_bulk_requests(
        _messages(spark, args), args.output, _build_bulk_settings(args)
    )


@_register_command(*_BATCH_OPTIONS, *_FEED_OPTIONS)
def feed(spark: SparkSession, args: Namespace) -> JobResult:
    """Publish the latest messages as an Atom feed."""
    return publishing.publish_feed(_messages(spark, args), _feed(args), args.output)


@_register_command(
    *_BATCH_OPTIONS,
    _optional_option("--sort-member", "the member to order by", DATE_MEMBER),
    _optional_option("--time", "template of a line's time", HistoryFormat.time),
    _optional_option("--user", "template of a line's user", HistoryFormat.user),
    _optional_option("--file", "template of a line's file", HistoryFormat.file),
    _optional_option("--color-key", "template of the key that lines are coloured by"),
    _optional_option(
        "--start-hue", "where the palette starts, from 0 to 1", 0.0, type=float
    ),
)
def history(spark: SparkSession, args: Namespace) -> JobResult:
    """Export stored documents as a history for a log visualiser."""
    return publishing.export_history(
        read_with_schema(spark, args.input, "stored_docs"),
        args.output,
        sort_member=args.sort_member,
        line_format=HistoryFormat(args.time, args.user, args.file),
        color_key=args.color_key,
        start_hue=args.start_hue,
    )


@_register_command(*_BATCH_OPTIONS, *_DESTINATION_OPTIONS)
def route(spark: SparkSession, args: Namespace) -> JobResult:
    """Route messages and write the payloads for each destination."""
    return sending.route_to_destinations(
        _messages(spark, args), _destinations(spark, args), args.output
    )


@_register_command(*_BATCH_OPTIONS, *_DESTINATION_OPTIONS)
def sockets(spark: SparkSession, args: Namespace) -> JobResult:
    """Write per-peer output for the socket destinations."""
    return sending.send_to_sockets(
        _messages(spark, args), _destinations(spark, args), args.output
    )


@_register_command(*_BATCH_OPTIONS, *_DESTINATION_OPTIONS, *_PRODUCER_OPTIONS)
def topics(spark: SparkSession, args: Namespace) -> JobResult:
    """Spool records for topic destinations, and send them if brokers are configured."""
    producer = _producer(args) if args.brokers else None
    return sending.deliver_topics(
        _messages(spark, args), _destinations(spark, args), args.output, producer
    )


@_register_command(
    *_BATCH_OPTIONS,
    *_DESTINATION_OPTIONS,
    _required_option("--attempts", "Parquet table of delivery attempts"),
)
def requeue(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild the queues of undelivered messages."""
    attempts = read_with_schema(spark, args.attempts, "delivery_attempts")
    return sending.rebuild_queues(
        _messages(spark, args), attempts, _destinations(spark, args), args.output
    )


@_register_command(*_BATCH_OPTIONS)
def heartbeats(spark: SparkSession, args: Namespace) -> JobResult:
    """Write heartbeat records for completed timer runs."""
    return collecting.write_heartbeats(
        read_with_schema(spark, args.input, "timer_runs"), args.output
    )


@_register_command(*_BATCH_OPTIONS)
def probes(spark: SparkSession, args: Namespace) -> JobResult:
    """Convert probe results to records."""
    return collecting.write_probe_records(
        read_with_schema(spark, args.input, "probe_results"), args.output
    )


@_register_command(*_BATCH_OPTIONS)
def processes(spark: SparkSession, args: Namespace) -> JobResult:
    """Convert process listings to JSON records."""
    return collecting.write_process_records(
        read_with_schema(spark, args.input, "process_listings"), args.output
    )


@_register_command(*_BATCH_OPTIONS, *_SCRIPT_OPTIONS)
def script(spark: SparkSession, args: Namespace) -> JobResult:
    """Send messages to a user-defined script destination."""
    return scripts.run_script(
        _messages(spark, args), _build_script_destination(args), args.output
    )


@_register_command(*_BATCH_OPTIONS)
def severity(spark: SparkSession, args: Namespace) -> JobResult:
    """Train, save and evaluate the severity model."""
    return classifying.classify_severity(_messages(spark, args), args.output)


@_register_command(*_BATCH_OPTIONS, _LOAD_ID_OPTION)
def merge_documents(spark: SparkSession, args: Namespace) -> None:
    """Upsert a document dump into a typed table."""
    upserts.DocumentTable(spark, args.output).merge(
        read_with_schema(spark, args.input, "stored_docs"), args.load_id
    )


@_register_command(*_BATCH_OPTIONS, _LOAD_ID_OPTION)
def merge_state(spark: SparkSession, args: Namespace) -> None:
    """Upsert each host's latest field values into the state table."""
    upserts.FieldStateTable(spark, args.output).merge(
        _messages(spark, args), args.load_id
    )


@_register_command(*_STREAM_OPTIONS)
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest socket frames into a table of lines."""
    _run_streaming_job(ordered.SocketIngest(spark, args.output), args, "socket_frames")


@_register_command(*_STREAM_OPTIONS)
def stream_intake(spark: SparkSession, args: Namespace) -> None:
    """Record per-socket ingestion metrics for each micro-batch."""
    _run_streaming_job(
        summaries.SocketIntake(spark, args.output), args, "socket_frames"
    )


@_register_command(*_STREAM_OPTIONS, *_RULE_OPTIONS, *_TOPIC_OPTIONS)
def stream_parse(spark: SparkSession, args: Namespace) -> None:
    """Parse messages into keyed topic records."""
    _run_streaming_job(
        forwarding.ParseToTopic(spark, args.output, _parser(spark, args), _topic(args)),
        args,
    )


@_register_command(
    *_STREAM_OPTIONS,
    *_TOPIC_OPTIONS,
    _required_option("--sender", "the function that opens a sender, as module:name"),
    _required_option("--outages", "Parquet table of partition outages"),
    _key_value_option("--property", "NAME=VALUE", "a producer property"),
    _key_value_option("--topic-property", "NAME=VALUE", "a topic property"),
    _optional_option(
        "--sync", "wait for each record's acknowledgement", action="store_true"
    ),
    _optional_option(
        "--receipt-type",
        "the type of the sender's acknowledgements",
        Sender.receipt_type,
    ),
)
def stream_send(spark: SparkSession, args: Namespace) -> None:
    """Send messages through a user-defined sender, in arrival order within each partition."""
    properties = dict(args.property), dict(args.topic_property)
    sender = Sender(
        pkgutil.resolve_name(args.sender),
        *properties,
        bool(args.sync),
        args.receipt_type,
    )
    outages = read_with_schema(spark, args.outages, "partition_outages")
    _run_streaming_job(
        ordered.OrderedTopicSend(spark, args.output, _topic(args), sender, outages),
        args,
    )


@_register_command(*_STREAM_OPTIONS, *_RULE_OPTIONS)
def stream_coverage(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly message counts by the rule selected for each message."""
    _run_streaming_job(
        summaries.HourlyCoverage(spark, args.output, _parser(spark, args)), args
    )


@_register_command(
    *_STREAM_OPTIONS,
    _required_option("--name", "identifies the archive across restarts"),
)
def stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive messages as JSON lines."""
    _run_streaming_job(forwarding.JsonArchive(spark, args.output, args.name), args)


@_register_command(*_STREAM_OPTIONS)
def stream_history(spark: SparkSession, args: Namespace) -> None:
    """Append one log visualiser line per message."""
    _run_streaming_job(forwarding.LiveHistory(spark, args.output), args)


@_register_command(*_STREAM_OPTIONS, *_DESTINATION_OPTIONS)
def stream_fan_out(spark: SparkSession, args: Namespace) -> None:
    """Fan out messages to all subscribed destinations."""
    _run_streaming_job(
        forwarding.FanOut(spark, args.output, _destinations(spark, args)), args
    )


@_register_command(*_STREAM_OPTIONS, *_DESTINATION_OPTIONS, *_PRODUCER_OPTIONS)
def stream_topics(spark: SparkSession, args: Namespace) -> None:
    """Send incoming messages to the topic destinations."""
    _run_streaming_job(
        forwarding.TopicDelivery(
            spark, args.output, _destinations(spark, args), _producer(args)
        ),
        args,
    )


@_register_command(*_STREAM_OPTIONS, *_SCRIPT_OPTIONS)
def stream_script(spark: SparkSession, args: Namespace) -> None:
    """Send incoming messages to a user-defined script destination."""
    _run_streaming_job(
        forwarding.ScriptStream(spark, args.output, _build_script_destination(args)),
        args,
    )


@_register_command(*_STREAM_OPTIONS, *_BULK_OPTIONS)
def stream_bulk(spark: SparkSession, args: Namespace) -> None:
    """Batch incoming messages into bulk index requests."""
    _run_streaming_job(
        ordered.BulkPacker(spark, args.output, _build_bulk_settings(args)), args
    )


@_register_command(*_STREAM_OPTIONS, *_FEED_OPTIONS)
def stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Keep an Atom feed up to date."""
    _run_streaming_job(
        summaries.FeedBacklog(spark, args.output, feed=_feed(args)), args
    )


@_register_command(
    *_STREAM_OPTIONS,
    _required_option("--key", "template of the key"),
    _required_option("--value", "template of the value to store"),
)
def stream_state(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-key state across messages. Empty keys and values are treated as unset."""
    key, value = (
        empty_to_null(render(template)) for template in (args.key, args.value)
    )
    _run_streaming_job(ordered.KeyedState(spark, args.output, key, value), args)


@_register_command(
    *_STREAM_OPTIONS, _optional_option("--key", "template of the key", "${HOST}")
)
def stream_count(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running count per key."""
    _run_streaming_job(ordered.KeyedCounter(spark, args.output, render(args.key)), args)


@_register_command(*_STREAM_OPTIONS)
def stream_gauges(spark: SparkSession, args: Namespace) -> None:
    """Track the latest value of each probe metric."""
    _run_streaming_job(summaries.ProbeGauges(spark, args.output), args, "probe_results")


@_register_command(*_STREAM_OPTIONS)
def stream_status(spark: SparkSession, args: Namespace) -> None:
    """Track the delivery status of each message."""
    _run_streaming_job(
        summaries.DeliveryStatus(spark, args.output), args, "delivery_attempts"
    )


@_register_command(
    *_TIMER_OPTIONS,
    _optional_option("--probe", "a function to call on each tick, as module:name"),
)
def stream_timers(spark: SparkSession, args: Namespace) -> None:
    """Run wall-clock timers that emit heartbeats or call a probe."""
    timers_df = read_with_schema(spark, args.timers, "timer_runs")
    if args.probe:
        job = timers.Monitor(
            spark,
            args.output,
            timers_df,
            pkgutil.resolve_name(args.probe),
            args.keep_batches,
        )
    else:
        job = timers.Heartbeats(spark, args.output, timers_df, args.keep_batches)
    job.start(timers.wall_clock(spark), args.every).awaitTermination()


@_register_command(
    (
        "name",
        {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
    ),
    _required_option("--data-dir", "folder that holds the tables"),
    _optional_option(
        "--output", "folder to write the result to, instead of showing its first rows"
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, output_folder(spark, args.output) / args.name)
    else:
        result.show(truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="logflow",
        description="Parse, shape, route and audit log records with Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its batch job report, if any, as a single line of JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with temporary_tables():
            result = args.run(get_session(), args)
    except ConfigError as error:
        print(f"logflow: {error}", file=sys.stderr)
        return 2
    if result is not None:
        print(json.dumps(result.report))
    return 0
