"""Example scripts that demonstrate the API and serve as starting points for custom scripts."""

import logging
from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from itertools import count
from typing import Any

from logflow.scripting.api import Message, Script, Template, Worker
from logflow.scripting.sender import Channel, Record, Send
from logflow.scripting.shipping import register_modules_by_value

log = logging.getLogger(__name__)
register_modules_by_value(__name__, Script.__module__)


def _log_start(worker: Worker) -> None:
    log.debug("script started with %s", worker.constants)


def _log_stop(worker: Worker) -> None:
    log.debug("script stopped")


def _print_text(worker: Worker, text: str, params: dict[str, Any]) -> None:
    worker.emit(f"{text} {params['counter']}")


def _print_message(worker: Worker, message: Message, params: dict[str, Any]) -> None:
    _print_text(worker, message["MESSAGE"], params)


def _check_size(worker: Worker, message: Message) -> int:
    size = message["bytes"]
    if size and not (size.isascii() and size.isdigit()):
        raise ValueError(f"bytes is no count: {size}")
    return 0


def _read_threshold(worker: Worker) -> None:
    worker.threshold = worker.constants["threshold"]


def _compare_size(worker: Worker, text: str, params: dict[str, Any]) -> None:
    size = params["size"]
    worker.emit(
        (
            params["who"],
            size,
            worker.threshold,
            size is not None and size > worker.threshold,
        )
    )


def _compile_summary(worker: Worker) -> None:
    worker.summary = Template("${seen} ${who}@${origin}${MESSAGE}")


def _summarize(worker: Worker, message: Message) -> None:
    summary = Message()
    summary["origin"] = message["HOST"]
    summary["seen"] = message.timestamp
    summary["who"] = message["user"]
    worker.emit(worker.summary.format(summary))


def _list_pairs(worker: Worker, pairs: dict[str, int | str]) -> int:
    worker.emit(
        [
            (name, "int" if isinstance(value, int) else "string", str(value))
            for name, value in sorted(pairs.items())
        ]
    )
    if "HOST" not in pairs:
        raise LookupError("the message has no host")
    return int("MESSAGE" in pairs)


def _echo_pairs(worker: Worker, pairs: dict[str, str]) -> bool:
    worker.emit(sorted(pairs.items()))
    return True


def _check_one_line(worker: Worker, payload: str) -> None:
    worker.emit(payload)
    if "\n" in payload:
        raise ValueError("the payload has more than one line")


TEXT_PRINTER = Script(_print_text, start=_log_start, stop=_log_stop)
"""Formatted mode: emits the text and the ``counter`` parameter."""

MESSAGE_PRINTER = Script(_print_message, start=_log_start, stop=_log_stop)
"""Raw mode: emits the record's MESSAGE and the ``counter`` parameter."""

SIZE_CHECKER = Script(_check_size, start=_log_start, stop=_log_stop)
"""Raw mode: rejects records whose ``bytes`` field contains anything other than ASCII digits."""

SIZE_WATCHER = Script(
    _compare_size, start=_read_threshold, stop=_log_stop, defaults={"threshold": 1000}
)
"""Emits whether the ``size`` parameter exceeds the ``threshold`` constant."""
SIZE_WATCHER_OUTPUT = "struct<who:string,size:int,threshold:int,is_over:boolean>"

SUMMARIZER = Script(_summarize, start=_compile_summary, stop=_log_stop)
"""Raw mode: builds a summary message from each record, renders it with a template and emits the result."""

PAIR_LISTER = Script(_list_pairs, start=_log_start, stop=_log_stop)
"""Pairs mode: emits the pairs with their types. Raises if HOST is missing and rejects records without MESSAGE."""
PAIR_LISTER_OUTPUT = "array<struct<name:string,kind:string,value:string>>"

PAIR_ECHO = Script(_echo_pairs, start=_log_start, stop=_log_stop)
"""Pairs mode: accepts every record and emits its pairs sorted by name."""

LINE_CHECKER = Script(_check_one_line, start=_log_start, stop=_log_stop)
"""Formatted mode: emits the payload and rejects it if it has a newline, as a line-based receiver would split it."""


def uptime_probe(tick: dict[str, Any]) -> dict[str, Any]:
    """Report the timer's uptime in seconds. Raises ``LookupError`` if the tick has no host."""
    if not tick["host"]:
        raise LookupError("the timer has no host")
    return {
        "MESSAGE": f"{tick['host']} is up",
        "uptime_s": int((tick["polled"] - tick["started"]).total_seconds()),
    }


@contextmanager
def recording_sender(channel: Channel) -> Iterator[Send]:
    """Yield a dry-run sender that acknowledges each record with a copy of it and its sequence number."""
    sequence_numbers = count(channel.acknowledged)

    def send(record: Record) -> Future:
        future = Future()
        future.set_result((*record, next(sequence_numbers)))
        return future

    yield send


RECORDED_TYPE = "struct<msg_id:bigint,topic:string,partition_no:int,key:binary,value:string,send_no:bigint>"
