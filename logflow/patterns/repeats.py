"""Rewrite repeated groups to prevent stack overflows on long messages.

Java matches a group like ``(?:[^"\\\\]|\\\\.)*`` by recursing once per repetition so that it can backtrack.
A possessive quantifier runs as a loop instead. The two are equivalent when one character of lookahead
determines every choice in the group, including when to exit, because backtracking cannot help.
A group of single characters, like ``(.|\\n)*``, becomes a loop by moving the alternation into a lookahead.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

from logflow.patterns.prefilter import PLAIN_CLASS

# Character sets store ASCII characters directly and use this sentinel for all others.
_NON_ASCII_SENTINEL = "\x80"
_ASCII = "".join(map(chr, range(128)))
_ALL_CHARACTERS = frozenset(_ASCII + _NON_ASCII_SENTINEL)
_MAX_SAFE_REPEATS = 100

_TOKEN = re.compile(
    r"""
      (?P<opening>\((?:\?(?:<?[=!]|>|<\w+>|[a-zA-Z-]*:))?+(?!\?))
    | (?P<bar>\|)
    | (?P<atom>\(\?[a-zA-Z-]*\) | \\Q.*?(?:\\E|\Z) | \\[pPxN]\{[^}]*\} | \\c?. | \[\^?+(?:\\.|[^\]\\])*\] | .)
      (?:(?P<repeat>[?*+]|\{[0-9]+,?[0-9]*\})(?P<manner>[?+]?))?
    """,
    re.VERBOSE | re.DOTALL,
)
_ONE_CHARACTER = re.compile(rf"\\[\WdDwWsSnrt]|{PLAIN_CLASS}|[^\\^$]", re.DOTALL)
_FLAGS = re.compile(r"\(\?([a-zA-Z-]+)[:)]")


@dataclass
class _Item:
    """An atom or a group, with its quantifier."""

    text: str
    branches: list[list["_Item"]] = field(default_factory=list)
    least: int = 1
    most: float = 1
    manner: str = ""
    opened_at: int = 0
    closed_at: int = 0
    end: int = 0

    @property
    def is_plain_group(self) -> bool:
        return bool(self.branches) and self.text[-1] not in "=!"


def eliminate_recursion(regex: str) -> tuple[str, bool]:
    """Rewrite the repeated groups of a valid Java regex as loops wherever that is provably equivalent.

    Return the rewritten regex and whether any remaining group can still recurse deeply.
    """
    flags = "".join(_FLAGS.findall(regex))
    analyzer = _LookaheadAnalyzer(has_flags=bool(flags))
    is_supported = set(flags) <= set("ism-") and not re.search(r"\\[1-9k]", regex)
    insertions, recurses = [], False
    for group, follow in analyzer.repeated_groups(
        _parse_branches(_TOKEN.finditer(regex)), frozenset()
    ):
        if is_supported and analyzer.never_takes_back(group, follow):
            insertions.append((group.end, "+"))
        elif is_supported and _is_one_character(group):
            insertions += [(group.opened_at, "(?="), (group.closed_at, ")(?s:.)")]
        else:
            recurses = True
    for offset, text in sorted(insertions, reverse=True):
        regex = regex[:offset] + text + regex[offset:]
    return regex, recurses


def _parse_branches(tokens: Iterator[re.Match]) -> list[list[_Item]]:
    group_stack = [_Item("(", [[]])]
    for token in tokens:
        if token["opening"]:
            group_stack.append(_Item(token[0], [[]], opened_at=token.end()))
        elif token["bar"]:
            group_stack[-1].branches.append([])
        else:
            item = (
                group_stack.pop()
                if token["atom"] == ")" and group_stack[1:]
                else _Item(token["atom"])
            )
            if token["repeat"]:
                bounds = (
                    {"?": "0,1", "*": "0,", "+": "1,"}
                    .get(token["repeat"], token["repeat"][1:-1])
                    .split(",")
                )
                item.least, item.most = int(bounds[0]), float(bounds[-1] or "inf")
                item.manner, (item.closed_at, item.end) = token["manner"], token.span()
            group_stack[-1].branches[-1].append(item)
    return group_stack[0].branches


def _can_backtrack(group: _Item) -> bool:
    children = (item for branch in group.branches for item in branch)
    return len(group.branches) > 1 or any(
        item.least != item.most or _can_backtrack(item) for item in children
    )


def _is_greedy_char_repeat(branch: list[_Item]) -> bool:
    """Return whether the branch is a single character or class, matched greedily one or more times."""
    if len(branch) != 1 or branch[0].branches:
        return False
    return (
        branch[0].least == 1
        and branch[0].manner != "?"
        and bool(_ONE_CHARACTER.fullmatch(branch[0].text))
    )


def _is_one_character(group: _Item) -> bool:
    return group.is_plain_group and all(
        _is_greedy_char_repeat(branch) and branch[0].most == 1
        for branch in group.branches
    )


@dataclass(frozen=True)
class _LookaheadAnalyzer:
    """Detects backtracking using FIRST and FOLLOW sets. Unsupported syntax may start with any character."""

    has_flags: bool

    def repeated_groups(
        self, branches: list[list[_Item]], follow: frozenset
    ) -> Iterator[tuple[_Item, frozenset]]:
        """Yield each group that Java could recurse deeply on, with its FOLLOW set."""
        for item, item_follow in self._with_followers(branches, follow):
            if (
                item.most > _MAX_SAFE_REPEATS
                and item.manner != "+"
                and _can_backtrack(item)
            ):
                yield item, item_follow
            yield from self.repeated_groups(
                item.branches, self._after_one_repeat(item, item_follow)
            )

    def never_takes_back(self, item: _Item, follow: frozenset) -> bool:
        if item.manner == "?" or (
            item.least != item.most and self._first_of(item, _ALL_CHARACTERS) & follow
        ):
            return False
        if not item.branches:
            return bool(_ONE_CHARACTER.fullmatch(item.text))
        # Java does not reset the captures of a possessive group when the enclosing match fails.
        if not item.is_plain_group or item.text.startswith("(?<"):
            return False
        first_sets = [self._first(branch, _ALL_CHARACTERS) for branch in item.branches]
        if sum(map(len, first_sets)) > len(frozenset().union(*first_sets)):
            return False
        # In an unbounded group, a branch that is just a character repeat matches the same text however it is split.
        is_unbounded = item.least <= 1 and item.most == float("inf")
        branches = [
            branch
            for branch in item.branches
            if not (is_unbounded and _is_greedy_char_repeat(branch))
        ]
        children_with_follow = self._with_followers(
            branches, self._after_one_repeat(item, follow)
        )
        return all(self.never_takes_back(*pair) for pair in children_with_follow)

    def _with_followers(
        self, branches: list[list[_Item]], follow: frozenset
    ) -> Iterator[tuple[_Item, frozenset]]:
        for branch in branches:
            item_follow = follow
            for item in reversed(branch):
                yield item, item_follow
                item_follow = self._first([item], item_follow)

    def _after_one_repeat(self, item: _Item, follow: frozenset) -> frozenset:
        if not item.is_plain_group:
            return _ALL_CHARACTERS
        return follow | self._first_of(item, follow) if item.most > 1 else follow

    def _first(self, items: list[_Item], follow: frozenset) -> frozenset:
        """Return the FIRST set (possible first characters) of ``items`` followed by a character in ``follow``."""
        for item in reversed(items):
            follow = self._first_of(item, follow) | (
                frozenset() if item.least else follow
            )
        return follow

    def _first_of(self, item: _Item, follow: frozenset) -> frozenset:
        if item.is_plain_group:
            return frozenset().union(
                *(self._first(branch, follow) for branch in item.branches)
            )
        return (
            _ALL_CHARACTERS
            if item.branches
            else _matching_characters(item.text, self.has_flags)
        )


@cache
def _matching_characters(atom: str, has_flags: bool) -> frozenset:
    if atom in ("$", r"\Z", r"\z"):
        return frozenset("\n")
    if not _ONE_CHARACTER.fullmatch(atom):
        return _ALL_CHARACTERS
    matched_chars = re.findall(
        f"(?a){atom}|(?is:{atom})" if has_flags else f"(?a){atom}",
        _ASCII + _NON_ASCII_SENTINEL,
    )
    return frozenset(
        matched_chars if atom.isascii() else [*matched_chars, _NON_ASCII_SENTINEL]
    )
