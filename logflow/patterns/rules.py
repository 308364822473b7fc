"""Compile rules by expanding their pattern references once into regex literals for the Spark plan."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logflow.errors import ConfigError
from logflow.patterns.dialect import to_java_regex
from logflow.patterns.library import REFERENCE
from logflow.patterns.prefilter import extract_required_literals, anchor_leading_repeat
from logflow.patterns.repeats import eliminate_recursion
from logflow.session import THREAD_STACK_OPTION
from logflow.sources.tables import collect_settings

log = logging.getLogger(__name__)

# As in Perl, treat only LF as a line terminator for "." and "$". By default Java also accepts CR and others.
_PERL_LINES = "(?d)"

# With these constructs, whether a subpattern can match the empty string depends on the surrounding text.
_CONTEXT_DEPENDENT = re.compile(r"\(\?[^:>]|\\[bBGk1-9]")


class PatternError(ConfigError):
    """A pattern reaches an undefined name or a cycle, or is no valid regular expression."""


@dataclass(frozen=True)
class Rule:
    """A single parser rule. Rules are evaluated in ascending ``rule_id`` order."""

    rule_id: int
    pattern_text: str
    tags: Sequence[str] = ()


@dataclass(frozen=True)
class Capture:
    """A pattern reference, with the field it sets and the regex group that captures the value."""

    field: str
    group: str
    may_be_empty: bool


@dataclass(frozen=True)
class Pattern:
    """An expanded regex with a named group for each reference, ordered by opening parenthesis."""

    body: str
    captures: tuple[Capture, ...]
    recurses: bool
    """Whether stack usage grows with text length, by a few hundred bytes per group repetition."""

    def matches(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in the text."""
        regex_matches = text.rlike(_PERL_LINES + self.body)
        prefix, substring = extract_required_literals(self.body)
        if prefix:
            return text.startswith(prefix) & regex_matches
        return text.contains(substring) & regex_matches if substring else regex_matches

    @property
    def exact_regex(self) -> str:
        """The regex anchored to match the entire text."""
        return rf"{_PERL_LINES}\A(?:{self.body})\z"

    @property
    def consuming_regex(self) -> str:
        """A regex that consumes the leftmost match and its surrounding text, so the entire input gets replaced."""
        return rf"{_PERL_LINES}\A(?s:.*?)(?:{self.body})(?s:.*)"

    def took_part_regex(self, capture: Capture) -> str:
        """Return a regex that tests whether an empty capture participated in the leftmost match.

        Spark also returns an empty string for a non-participating group, but a backreference to one always fails.
        """
        return rf"{_PERL_LINES}\A(?>(?s:.*?)(?:{self.body}))\k<{capture.group}>"


class PatternCompiler:
    """Expands library references and validates the resulting regex on the JVM that will run it."""

    def __init__(self, spark: SparkSession, library: Mapping[str, str]):
        self._library = library
        self._jvm_matches = getattr(spark._jvm, "java.util.regex.Pattern").matches

    def compile(self, pattern_text: str) -> Pattern:
        subpatterns: list[tuple[str, str]] = []
        body = to_java_regex(self._expand(pattern_text, (), subpatterns))
        self._matches_empty(body)
        is_context_independent = not _CONTEXT_DEPENDENT.search(
            re.sub(r"\(\?<ref\d+>", "(", body)
        )
        captures = tuple(
            Capture(
                field,
                f"ref{index}",
                not is_context_independent
                or self._matches_empty(to_java_regex(subpattern)),
            )
            for index, (field, subpattern) in enumerate(subpatterns)
        )
        rewritten_body, recurses = eliminate_recursion(body)
        pattern = Pattern(anchor_leading_repeat(rewritten_body), captures, recurses)
        # Check that every group exists: a reference inside e.g. [...] or \Q...\E does not create one.
        self._matches_empty(
            pattern.consuming_regex
            + "".join(rf"\k<{capture.group}>" for capture in captures)
        )
        if recurses:
            log.warning(
                "%r recurses per repeat of a group; long messages need %s",
                pattern_text,
                THREAD_STACK_OPTION,
            )
        return pattern

    def _expand(
        self, text: str, ancestors: tuple[str, ...], subpatterns: list[tuple[str, str]]
    ) -> str:
        def expand_reference(match: re.Match) -> str:
            name, field = match.groups()
            if name in ancestors:
                raise PatternError(f"cycle: {' -> '.join((*ancestors, name))}")
            if name not in self._library:
                raise PatternError(f"undefined name: {name}")
            index = len(subpatterns)
            subpatterns.append(("", ""))
            expanded = self._expand(
                self._library[name], (*ancestors, name), subpatterns
            )
            subpatterns[index] = (name if field is None else field, expanded)
            return f"(?<ref{index}>{expanded})"

        return re.sub(REFERENCE, expand_reference, text)

    def _matches_empty(self, regex: str) -> bool:
        try:
            return self._jvm_matches(regex, "")
        except IllegalArgumentException as error:
            raise PatternError(
                f"invalid expression: {str(error).splitlines()[0]}"
            ) from None


def compile_rules(
    spark: SparkSession, rules: Iterable[Rule], library: Mapping[str, str]
) -> tuple[list[tuple[Rule, Pattern]], dict[int, str]]:
    """Return the compiled rules in ID order and the error for each rule that failed. Errors are also logged."""
    compiler = PatternCompiler(spark, library)
    compiled_rules, errors = [], {}
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        try:
            compiled_rules.append((rule, compiler.compile(rule.pattern_text)))
        except PatternError as error:
            log.warning(
                "rule %s is unusable and will never match: %s", rule.rule_id, error
            )
            errors[rule.rule_id] = str(error)
    return compiled_rules, errors


def load_rules(match_rules: DataFrame, ruleset: str) -> list[Rule]:
    """Load one ruleset from the ``match_rules`` table."""
    selected_rules = match_rules.filter(col("ruleset") == ruleset).select(
        "rule_id", "pattern_text", "tags"
    )
    return [
        Rule(rule_id, text, tuple(tags or ()))
        for rule_id, text, tags in collect_settings(selected_rules, "rules")
    ]
