"""Route messages to the destinations subscribed to their source.

The configuration is inherently small, and its size is checked on load. It is embedded in the query
plan, so routing is a single projection over the messages in both batch and streaming queries.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline, lit, sequence

from logflow.functions.columns import case_when, literal
from logflow.functions.full_templates import FullTemplate
from logflow.functions.templates import DEFAULT_TEMPLATE, render
from logflow.operators.ordering import row_index, with_running_aggregates
from logflow.operators.template_calls import with_rendered_templates
from logflow.sources.tables import collect_settings

log = logging.getLogger(__name__)

SOCKET_TYPES = ("push", "request", "publish")
# Destination drivers that require a target, mapped to a description of that target.
TARGET_KINDS = {"topic": "topic name", "file": "folder", "script": "script"}


@dataclass(frozen=True)
class Destination:
    """A configured output, corresponding to one row of the ``destinations`` table."""

    dest_id: int
    dest_name: str
    driver: str
    sources: Sequence[str | None] | None = None
    target: str | None = None
    template: str | None = None
    key_template: str | None = None
    width: int | None = None
    socket_type: str | None = None
    acked: bool = False

    @property
    def fault(self) -> str | None:
        """The validation error that prevents the destination from starting, or ``None`` if it is valid."""
        if self.driver == "socket":
            return (
                None
                if self.socket_type in (None, *SOCKET_TYPES)
                else f"unknown socket type {self.socket_type!r}"
            )
        if self.driver in TARGET_KINDS:
            return None if self.target else f"no {TARGET_KINDS[self.driver]} given"
        return f"unknown kind of destination {self.driver!r}"

    @property
    def payload_template(self) -> str:
        return DEFAULT_TEMPLATE if self.template is None else self.template

    @property
    def has_outlets(self) -> bool:
        """Whether there is at least one partition or peer to send to."""
        return (self.width or 0) >= 1


def load_destinations(
    destinations: DataFrame, *, full_templates: bool = False
) -> list[Destination]:
    """Load a ``destinations`` table. Templates are plain unless ``full_templates`` enables the full language."""
    rows = [row.asDict() for row in collect_settings(destinations, "destinations")]
    template_cols = ("template", "key_template") if full_templates else ()
    return [
        Destination(
            **row
            | {name: FullTemplate(row[name]) for name in template_cols if row[name]}
        )
        for row in rows
    ]


def validate_destinations(
    destinations: Iterable[Destination],
) -> tuple[list[Destination], dict[int, str]]:
    """Return the valid destinations and the validation errors by destination ID. Errors are also logged."""
    valid, errors = [], {}
    for destination in destinations:
        if destination.fault:
            log.warning(
                "destination %s (%s) is skipped: %s",
                destination.dest_id,
                destination.dest_name,
                destination.fault,
            )
            errors[destination.dest_id] = destination.fault
        else:
            valid.append(destination)
    return valid, errors


def route(messages: DataFrame, destinations: Iterable[Destination]) -> DataFrame:
    """Fan out each message into one row per destination subscribed to its source.

    Adds the destination's ``dest_id``, ``driver``, ``target`` and ``width``.
    """
    subscribers = defaultdict(list)
    for dest in destinations:
        for source in sorted(set(dest.sources or ()) - {None}):
            subscribers[source].append(
                {
                    name: getattr(dest, name)
                    for name in ("dest_id", "driver", "target", "width")
                }
            )
    routes = literal(
        subscribers,
        "map<string,array<struct<dest_id:bigint,driver:string,target:string,width:int>>>",
    )
    return messages.filter(col("source").isin(list(subscribers))).select(
        "*", inline(routes[col("source")])
    )


def route_payloads(
    messages: DataFrame, destinations: Sequence[Destination]
) -> DataFrame:
    """Apply :func:`route` and add each destination's rendered ``payload`` and ``key_text``.

    ``key_text`` is null without a key template. Full templates may share state, so they are rendered
    before the fan-out. Each is evaluated only on the messages routed to its own destination.
    """
    full_templates, source_filters = {}, {}

    def render_by_destination(
        get_template: Callable[[Destination], str | None],
    ) -> Column:
        branches, ids_by_template = [], defaultdict(list)
        for dest in destinations:
            template, name = get_template(dest), f"_rendered_{len(full_templates)}"
            if isinstance(template, FullTemplate):
                full_templates[name], source_filters[name] = template, col(
                    "source"
                ).isin(list(dest.sources or ()))
                branches.append((col("dest_id") == dest.dest_id, col(name)))
            elif template is not None:
                ids_by_template[template].append(dest.dest_id)
        branches += [
            (col("dest_id").isin(ids), render(template))
            for template, ids in ids_by_template.items()
        ]
        return case_when(branches, "string")

    rendered_cols = {
        "payload": render_by_destination(lambda dest: dest.payload_template),
        "key_text": render_by_destination(lambda dest: dest.key_template),
    }
    return (
        route(
            with_rendered_templates(
                messages, full_templates, only_where=source_filters
            ),
            destinations,
        )
        .withColumns(rendered_cols)
        .drop(*full_templates)
    )


def route_to_peers(messages: DataFrame, sockets: Sequence[Destination]) -> DataFrame:
    """Return the ``payload`` rows to send to each ``peer`` of the given valid socket destinations.

    Publish sockets fan out to every peer. Push and request sockets use round-robin, in arrival order.
    """
    sockets = [socket for socket in sockets if socket.has_outlets]
    publish_payloads = route_payloads(
        messages, [socket for socket in sockets if socket.socket_type == "publish"]
    )
    round_robin_payloads = route_payloads(
        messages, [socket for socket in sockets if socket.socket_type != "publish"]
    )
    columns = ("dest_id", "msg_id", "recvd", "peer", "payload")
    publish_deliveries = publish_payloads.withColumn(
        "peer", explode(sequence(lit(0), col("width") - 1))
    )
    round_robin_deliveries = with_running_aggregates(
        round_robin_payloads, ["dest_id"], turn=row_index()
    ).withColumn("peer", (col("turn") % col("width")).cast("int"))
    return round_robin_deliveries.select(*columns).unionByName(
        publish_deliveries.select(*columns)
    )
