"""Select a message's name-value pairs by scope and name pattern."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substr, transform, when

from logflow.errors import ConfigError
from logflow.functions.columns import let
from logflow.functions.fields import merge_pairs, pair, to_pairs, set_fields
from logflow.functions.templates import (
    COLUMN_MACROS,
    HEADER_MACROS,
    resolve_macro,
    message_or_time_value,
    render,
)


@dataclass(frozen=True)
class _Scope:
    headers: Sequence[str] = ()
    fields: Sequence[str] = ()
    but_not: Sequence[str] = ()


_BASE_NAMES = ("HOST", "PROGRAM", "PID", "MESSAGE", "FACILITY", "PRIORITY", "DATE")
HEADER_NAMES = (*COLUMN_MACROS, *HEADER_MACROS, "DATE")

# The headers and field globs included in each scope.
SCOPES = {
    "base": _Scope(_BASE_NAMES),
    "selected-macros": _Scope((*_BASE_NAMES, "TAGS")),
    "nv-pairs": _Scope(tuple(COLUMN_MACROS), ["*"], but_not=[".*"]),
    "dot-nv-pairs": _Scope(fields=[".*"]),
    "sdata": _Scope(fields=[".SDATA.*"]),
    "syslog-proto": _Scope(_BASE_NAMES, [".SDATA.*"]),
}
DEFAULT_SCOPES = ("selected-macros", "nv-pairs", "sdata")


@dataclass(frozen=True)
class Selection:
    """Selects the pairs that are in ``scopes`` or match a glob in ``keys``, except those matching ``exclude``.

    A key that exactly matches a header name, such as ``PROGRAM``, selects that header. Scopes skip
    fields named after a header. Names matching ``rekey`` have their first ``shift`` characters removed;
    if two names then collide, the last pair wins. ``add`` maps additional names to templates and
    overrides existing pairs with those names.
    """

    scopes: Sequence[str] = ()
    keys: Sequence[str] = ()
    exclude: Sequence[str] = ()
    rekey: str = "*"
    shift: int = 0
    add: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := [
            name for name in self.scopes if name.replace("_", "-") not in SCOPES
        ]:
            raise ConfigError(
                f"unknown scope {unknown[0]!r}; there are {', '.join(SCOPES)}"
            )

    def pairs(self, *overrides: Column) -> Column:
        """Return the selected non-empty pairs in order, deduplicated by name. ``overrides`` take precedence."""
        return let(merge_pairs(self.candidates(), *overrides), set_fields)

    def candidates(self) -> Column:
        """Return the selected pairs, including duplicate names and empty values."""
        scopes = [SCOPES[name.replace("_", "-")] for name in self.scopes]
        requested_names = {
            *self.keys,
            *(name for scope in scopes for name in scope.headers),
        }
        headers = to_pairs(
            {
                name: resolve_macro(name)
                for name in HEADER_NAMES
                if name in requested_names
            }
        )
        globs = [key for key in self.keys if key not in HEADER_NAMES]

        def is_selected(name: Column) -> Column:
            in_scopes = (
                matches_any(name, scope.fields) & ~matches_any(name, scope.but_not)
                for scope in scopes
            )
            return matches_any(name, globs) | (
                _any_of(in_scopes) & ~name.isin(*HEADER_NAMES)
            )

        def apply_rekey(name: Column) -> Column:
            return when(
                matches_any(name, [self.rekey]), substr(name, lit(self.shift + 1))
            ).otherwise(name)

        selected = headers
        if globs or any(scope.fields for scope in scopes):
            selected = merge_pairs(
                (
                    "pairs"
                    if "*" in globs
                    else F.filter("pairs", lambda p: is_selected(p["name"]))
                ),
                headers,
            )
        if self.exclude:
            selected = F.filter(
                selected, lambda p: ~matches_any(p["name"], self.exclude)
            )
        if self.shift:
            selected = transform(
                selected, lambda p: pair(apply_rekey(p["name"]), p["value"])
            )
        return merge_pairs(selected, render_pairs(self.add))


def render_pairs(templates: Mapping[str, str]) -> Column:
    return to_pairs(
        {
            name: render(template, message_or_time_value)
            for name, template in templates.items()
        }
    )


def matches_any(name: Column, globs: Sequence[str]) -> Column:
    """Return whether the name matches any glob. Only ``*`` and ``?`` are wildcards."""
    # Translate to LIKE patterns, which Spark optimizes into prefix or suffix checks where possible.
    patterns = (
        re.sub(r"[\\%_]", r"\\\g<0>", glob).replace("*", "%").replace("?", "_")
        for glob in globs
    )
    return _any_of(name.like(pattern) for pattern in patterns)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, lit(False))
