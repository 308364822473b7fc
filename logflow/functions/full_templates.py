"""The full template language. Wrap a string in :class:`FullTemplate` to use it wherever a template is accepted.

``$NAME`` or ``${NAME}``
    Expands a column, time macro or field. MSG aliases MESSAGE; FACILITY, PRIORITY and TAGS are also supported.
``$(// A B)``
    Divides A by B to six decimal places. Returns NaN unless given exactly two valid numbers.
``$(format-json OPTION ...)``
    Returns a flat JSON object of the pairs selected by ``--scope``, ``--key``, ``--exclude``,
    ``--pair NAME=TEMPLATE``, ``--rekey`` and ``--shift``. Uses the default scopes if no scope, key or pair is given.
``$(state KEY VALUE)`` and ``$(state KEY)``
    The first form stores VALUE under KEY and returns it. The second returns the value last stored by an
    earlier message or an earlier call in the template. Any other argument count yields an empty string.

Arguments are separated by unquoted whitespace. They are templates themselves and are evaluated first.
Calls can be nested, except for one ``state`` call inside another. ``$$`` is a literal dollar sign.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit

from logflow.errors import ConfigError
from logflow.functions.fields import pairs_to_json, to_pairs
from logflow.functions.numbers import NOT_A_NUMBER, float_div
from logflow.functions.selection import DEFAULT_SCOPES, Selection
from logflow.functions.templates import resolve_macro, render

StateAccess = Callable[[Column, Column | None], Column]
"""Callback that renders a ``state`` call, given its key and an optional value to store."""

_TOKEN_PATTERN = re.compile(
    r"(?s)\$\{(?P<braced>[^}]+)\}|\$(?P<bare>[A-Za-z_][A-Za-z0-9_]*)|\$[$(]|."
)
_JSON_OPTIONS = ("--scope", "--key", "--exclude", "--pair", "--rekey", "--shift")


@dataclass(frozen=True)
class _NameNode:
    name: str


@dataclass(frozen=True)
class _CallNode:
    function: str
    arguments: list["_Parts"]


@dataclass(frozen=True)
class _JsonNode:
    selection: Selection
    added: dict[str, "_Parts"]


_TemplateParts = list[str | _NameNode | _CallNode | _JsonNode]


def _reject_state_call(key: Column, value: Column | None) -> Column:
    raise ConfigError(
        "this template is rendered for each message alone, so it cannot call state"
    )


def _reject_nested_state_call(key: Column, value: Column | None) -> Column:
    raise ConfigError("a state call cannot stand in the arguments of another")


class FullTemplate(str):
    """A template string in the full language. Unknown functions and unclosed calls are rejected on construction."""

    def __init__(self, text: str):
        self._parts: _TemplateParts = []
        tokens = _TOKEN_PATTERN.finditer(text)
        for token in tokens:
            _append_token(self._parts, token, tokens)

    def column(self, state: StateAccess = _reject_state_call) -> Column:
        """Return a column expression that renders the template for each message."""
        return _evaluate(self._parts, state)


@render.register
def _render_full(template: FullTemplate, value_of: object = None) -> Column:
    return template.column()


def _append_token(
    parts: _TemplateParts, token: re.Match, remaining_tokens: Iterator[re.Match]
) -> None:
    if token[0] == "$(":
        parts.append(_parse_call(_parse_call_words(remaining_tokens)))
    elif name := token["braced"] or token["bare"]:
        parts.append(_NameNode(name))
    elif parts and isinstance(parts[-1], str):
        parts[-1] += token[0][0]
    else:
        parts.append(token[0][0])


def _parse_call_words(tokens: Iterator[re.Match]) -> list[_TemplateParts]:
    """Parse a call's function name and arguments, consuming tokens through its closing parenthesis."""
    words, quote, depth = [[]], None, 0
    for token in tokens:
        if token[0] == quote or (not quote and token[0] in "\"'"):
            quote = None if quote else token[0]
            words[-1] = words[-1] or [""]
        elif not quote and not depth and token[0] == ")":
            return [word for word in words if word]
        elif not quote and not depth and token[0].isspace():
            words.append([])
        else:
            depth += 0 if quote else (token[0] == "(") - (token[0] == ")")
            _append_token(words[-1], token, tokens)
    raise ConfigError("a template call is not closed")


def _parse_call(words: list[_TemplateParts]) -> _CallNode | _JsonNode:
    function_name = _require_literal(words[0]) if words else ""
    if function_name in ("format-json", "format_json"):
        return _parse_json_call(words[1:])
    if function_name not in ("//", "state"):
        raise ConfigError(f"unknown template function {function_name!r}")
    return _CallNode(function_name, words[1:])


def _parse_json_call(words: list[_TemplateParts]) -> _JsonNode:
    if len(words) % 2 or not {_require_literal(word) for word in words[::2]} <= set(
        _JSON_OPTIONS
    ):
        raise ConfigError(
            f"format-json takes the options {', '.join(_JSON_OPTIONS)}, each with a value"
        )

    def get_option_values(option: str) -> list[_TemplateParts]:
        return [
            value for name, value in zip(words[::2], words[1::2]) if name == [option]
        ]

    pair_templates = {}
    for first, *rest in get_option_values("--pair"):
        name, separator, value_prefix = _require_literal([first]).partition("=")
        if not separator:
            raise ConfigError("--pair takes NAME=TEMPLATE")
        pair_templates[name] = [value_prefix, *rest]
    scopes, keys, exclude, rekey, shift = (
        [_require_literal(value) for value in get_option_values(option)]
        for option in _JSON_OPTIONS
        if option != "--pair"
    )
    if len(rekey) > 1 or not re.fullmatch("[0-9]*", " ".join(shift)):
        raise ConfigError(
            "format-json takes one --rekey at most, and one --shift with a number"
        )
    scopes = scopes if scopes or keys or pair_templates else DEFAULT_SCOPES
    return _JsonNode(
        Selection(scopes, keys, exclude, *rekey, shift=int(*shift)), pair_templates
    )


def _require_literal(word: _TemplateParts) -> str:
    if len(word) != 1 or not isinstance(word[0], str):
        raise ConfigError(
            "the names and options of template functions must be plain text"
        )
    return word[0]


def _evaluate(parts: _TemplateParts, state: StateAccess) -> Column:
    return concat_ws("", *(_evaluate_part(part, state) for part in parts))


def _evaluate_part(
    part: str | _NameNode | _CallNode | _JsonNode, state: StateAccess
) -> Column:
    match part:
        case str():
            return lit(part)
        case _NameNode(name):
            return resolve_macro(name)
        case _JsonNode(selection, pair_templates):
            extra_pairs = to_pairs(
                {
                    name: _evaluate(value, state)
                    for name, value in pair_templates.items()
                }
            )
            return pairs_to_json(selection.pairs(extra_pairs))
        case _CallNode("//", [dividend, divisor]):
            return float_div(_evaluate(dividend, state), _evaluate(divisor, state))
        case _CallNode("//"):
            return lit(NOT_A_NUMBER)
        case _CallNode("state", [key]):
            return state(_evaluate(key, _reject_nested_state_call), None)
        case _CallNode("state", [key, value]):
            return state(
                _evaluate(key, _reject_nested_state_call),
                _evaluate(value, _reject_nested_state_call),
            )
        case _:
            return lit("")
