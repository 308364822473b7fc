"""Scripting API: script definitions and the objects passed to their handlers.

This module is serialized to the workers with the script, so it uses only the standard library.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

_MACRO = re.compile(r"\$\{([^}]+)\}")


class Message:
    """A log record with string values keyed by field name. Unset fields return an empty string.

    HOST, SOURCE, PROGRAM, PID and MESSAGE are accessed like any other field. ``timestamp`` is the
    receive time in epoch seconds. ``Message()`` creates an empty message.
    """

    def __init__(
        self, values: dict[str, str | None] | None = None, timestamp: int | None = None
    ):
        self._values = values or {}
        self.timestamp = timestamp

    def __getitem__(self, name: str) -> str:
        return self._values.get(name) or ""

    def __setitem__(self, name: str, value: object) -> None:
        self._values[name] = None if value is None else str(value)

    def __contains__(self, name: str) -> bool:
        return bool(self._values.get(name))


class Template:
    """A ``${NAME}`` template for use inside a script."""

    def __init__(self, text: str):
        self._pieces = _MACRO.split(text)

    def format(self, message: Message) -> str:
        return "".join(
            message[token] if i % 2 else token for i, token in enumerate(self._pieces)
        )


class Worker:
    """A per-task script instance. Handlers may store state on it as custom attributes."""

    def __init__(self, constants: Mapping[str, Any]):
        self.constants = constants
        self.output = None

    def emit(self, output: object) -> None:
        """Set the current record's ``output``, which is retained even if the handler later fails."""
        self.output = output


class StartError(RuntimeError):
    """A script's start handler failed, which stops the job."""


class Script:
    """A user-defined destination.

    Each task calls ``start(worker)``, then ``handle(worker, record)`` for each record, and finally
    ``stop(worker)``. If parameters are configured, ``handle`` receives them as a third argument.
    ``defaults`` holds default values for constants, which the configuration may override.
    Task retries call the handlers again, so their side effects should be idempotent.
    """

    def __init__(
        self,
        handle: Callable[..., Any] | None = None,
        *,
        start: Callable[[Worker], None] | None = None,
        stop: Callable[[Worker], None] | None = None,
        defaults: Mapping[str, Any] | None = None,
    ):
        self.handle = handle
        self.start = start
        self.stop = stop
        self.defaults = dict(defaults or {})

    @contextmanager
    def running(self, constants: Mapping[str, Any]) -> Iterator[Worker]:
        worker = Worker({**self.defaults, **constants})
        try:
            if self.start:
                self.start(worker)
        except Exception as error:
            raise StartError(
                f"the start handler failed: {describe_error(error)}"
            ) from error
        try:
            yield worker
        finally:
            if self.stop:
                self.stop(worker)


def describe_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".encode(errors="replace").decode()
