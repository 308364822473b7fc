"""Translate Perl-style regex syntax that Java does not support or interprets differently."""

import re

# POSIX character classes mapped to their Java equivalents.
POSIX_CLASSES = {
    "[:alnum:]": r"\p{Alnum}",
    "[:alpha:]": r"\p{Alpha}",
    "[:ascii:]": r"\p{ASCII}",
    "[:blank:]": r"\p{Blank}",
    "[:cntrl:]": r"\p{Cntrl}",
    "[:digit:]": r"\p{Digit}",
    "[:graph:]": r"\p{Graph}",
    "[:lower:]": r"\p{Lower}",
    "[:print:]": r"\p{Print}",
    "[:punct:]": r"\p{Punct}",
    "[:space:]": r"\p{Space}",
    "[:upper:]": r"\p{Upper}",
    "[:word:]": r"\w",
    "[:xdigit:]": r"\p{XDigit}",
}

_TOKEN = re.compile(
    r"""
      \\Q.*?(?:\\E|\Z)
    | \\(?P<numbered>[1-9][0-9]?)
    | (?:\\k<|\(\?P=)(?P<named>\w+)[>)]
    | \\[pPxN]\{[^}]*\}
    | \\.
    | (?P<brace>\{(?![0-9]+,?[0-9]*\}))
    | (?P<class_start>\[\^?+)(?P<members>\]?+(?:\\.|\[:[a-z]+:\]|[^\]\\])*)\]
    | (?P<reference>\(\?<ref[0-9]+>)
    | (?P<group>\((?!\?)|\(\?P?<(?P<name>\w+)>)
    """,
    re.VERBOSE | re.DOTALL,
)
_CHAR_CLASS_TOKEN = re.compile(r"(?s)\\.|\[:[a-z]+:\]|[][&]")


def to_java_regex(regex: str) -> str:
    """Convert a regex to Java syntax. Its pattern references must already be expanded into ``ref<n>`` groups.

    Backreferences count only user-defined groups, so they are renumbered. User-defined named groups
    become unnamed capture groups, since Java's naming rules are stricter. ``[`` and ``&&`` are escaped
    inside character classes, where Java treats them as operators. Any ``{`` that does not start a
    quantifier is also escaped.
    """
    groups = [
        token
        for token in _TOKEN.finditer(regex)
        if token["group"] or token["reference"]
    ]
    user_groups = [
        (index, token["name"])
        for index, token in enumerate(groups, start=1)
        if token["group"]
    ]
    group_indexes = {
        str(number): index for number, (index, _) in enumerate(user_groups, start=1)
    }
    group_indexes |= {name: index for index, name in user_groups if name}

    def translate_class_token(match: re.Match) -> str:
        return (
            "\\" + match[0]
            if len(match[0]) == 1
            else POSIX_CLASSES.get(match[0], match[0])
        )

    def translate_token(token: re.Match) -> str:
        if target := token["numbered"] or token["named"]:
            # Java only rejects a backreference to a missing group if it is a named backreference.
            return (
                f"(?:\\{group_indexes[target]})"
                if target in group_indexes
                else r"\k<missing>"
            )
        if token["class_start"]:
            return f"{token['class_start']}{_CHAR_CLASS_TOKEN.sub(translate_class_token, token['members'])}]"
        if token["brace"]:
            return r"\{"
        return "(" if token["group"] else token[0]

    return _TOKEN.sub(translate_token, regex)
