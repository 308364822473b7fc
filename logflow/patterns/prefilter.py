"""Regex optimisations that reject non-matching text early without changing the results.

Most rules do not match most messages, so failed matches dominate parsing time. A regex that uses
unsupported syntax is left unoptimised.
"""

import re

_GAP = "\0"
_MARK = "\1"
PLAIN_CLASS = r"\[\^?+(?:\\[\WdDwWsSnrt]|[^][\\])+\]"
# Single-character and boundary escapes, non-nested character classes, and . ^ $
_NON_LITERAL_ATOM = re.compile(rf"\\[\WdDwWsSbBnrtAzZ]|{PLAIN_CLASS}|[.^$]")
# Remaining syntax that could change the meaning of the surrounding text: other escapes, flags, lookarounds.
_UNSUPPORTED_SYNTAX = re.compile(r"[\\[]|\(\?(?!:|<\w+>)")
_INNERMOST_GROUP = re.compile(r"\((?:\?:|\?<\w+>)?+([^()]*)\)(?=([?*+{]?))")
_QUANTIFIED_ATOM = re.compile(r"(?s).?(?:[?*+]|\{[^}]*\})+")
_LEADING_RUN = re.compile(rf"((?:\((?:\?:|\?<\w+>)?)*)({PLAIN_CLASS}|\\[dDwWsS])\+")


def extract_required_literals(regex: str) -> tuple[str, str]:
    """Return the literal prefix and longest literal substring that matching text must have. Either may be empty.

    These can be checked on the raw bytes, which avoids decoding the text and creating a matcher.
    """
    simplified = _NON_LITERAL_ATOM.sub(_GAP, regex.removeprefix("^"))
    if _UNSUPPORTED_SYNTAX.search(simplified):
        return "", ""
    num_replaced = 1
    while num_replaced:
        simplified, num_replaced = _INNERMOST_GROUP.subn(
            lambda m: _GAP if "|" in m[1] or m[2] else m[1], simplified
        )
    if "|" in simplified:
        return "", ""
    literals = _QUANTIFIED_ATOM.sub(_GAP, simplified).split(_GAP)
    return literals[0] if regex.startswith("^") else "", max(literals, key=len)


def anchor_leading_repeat(regex: str) -> str:
    """Add a negative lookbehind so that a leading repeat like ``[a-z]+`` is not retried mid-run.

    If the regex matched from inside a run of those characters, it would already have matched from
    the start of the run. The retries alone make the search quadratic in word length.
    """
    if not (match := _LEADING_RUN.match(regex)):
        return regex
    group_openers = match[1]
    char_class = match[2]
    rest = regex[match.end() :]
    prefix, _ = extract_required_literals(f"^{group_openers}{_MARK}{rest}")
    return f"(?<!{char_class}){regex}" if prefix.startswith(_MARK) else regex
