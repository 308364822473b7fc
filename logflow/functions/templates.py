"""Text templates: ``${NAME}`` macros are substituted, and all other text is literal."""

import re
from collections.abc import Callable
from functools import singledispatch

from pyspark.sql import Column
from pyspark.sql.functions import array_join, array_remove, col, concat_ws, lit

from logflow.functions.fields import get_last_value, merge_tags
from logflow.functions.times import (
    format_syslog_date,
    to_epoch_seconds,
    format_iso_date,
    sent_time,
)

DEFAULT_TEMPLATE = "${MESSAGE}"
MACRO_PATTERN = re.compile(r"\$\{([^}]+)\}")

MacroResolver = Callable[[str], Column]

# Macros that resolve to message columns rather than dynamic fields.
COLUMN_MACROS = {
    "HOST": "host",
    "SOURCE": "source",
    "PROGRAM": "program",
    "PID": "pid",
    "MESSAGE": "message",
}

# Timestamp macros. Those prefixed with "R_" use the receive time; the others use the sent time.
TIME_MACROS: dict[str, Callable[[], Column]] = {
    "DATE": lambda: format_syslog_date(sent_time()),
    "ISODATE": lambda: format_iso_date(sent_time()),
    "UNIXTIME": lambda: to_epoch_seconds(sent_time()),
    "R_DATE": lambda: format_syslog_date("recvd"),
    "R_ISODATE": lambda: format_iso_date("recvd"),
    "R_UNIXTIME": lambda: to_epoch_seconds("recvd"),
}

# Additional header macros and aliases supported by full templates and scopes.
HEADER_MACROS: dict[str, Callable[[], Column]] = {
    "FACILITY": lambda: col("facility"),
    "PRIORITY": lambda: col("severity"),
    "TAGS": lambda: array_join(array_remove(merge_tags("tags"), ""), ","),
}
ALIASES = {"MSG": "MESSAGE"}


def message_value(name: str) -> Column:
    """Resolve a macro name to a message column, falling back to a dynamic field."""
    return col(COLUMN_MACROS[name]) if name in COLUMN_MACROS else get_last_value(name)


def message_or_time_value(name: str) -> Column:
    """Like :func:`message_value`, but also resolve time macros, which shadow fields of the same name."""
    return (
        TIME_MACROS[name]().cast("string")
        if name in TIME_MACROS
        else message_value(name)
    )


def resolve_macro(name: str) -> Column:
    """Like :func:`message_or_time_value`, but also resolve header macros and aliases."""
    return (
        HEADER_MACROS[name]()
        if name in HEADER_MACROS
        else message_or_time_value(ALIASES.get(name, name))
    )


def extract_macro_names(*templates: str) -> list[str]:
    """Return the distinct macro names used in the given plain templates."""
    return list(
        dict.fromkeys(
            name for template in templates for name in MACRO_PATTERN.findall(template)
        )
    )


@singledispatch
def render(template: str, value_of: MacroResolver = message_value) -> Column:
    """Render the template as a single concatenation. Unset macros are empty, and expansion is not recursive."""
    parts = MACRO_PATTERN.split(template)
    return concat_ws(
        "",
        *(
            value_of(part) if i % 2 else lit(part)
            for i, part in enumerate(parts)
            if part
        )
    )
