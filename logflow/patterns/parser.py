"""Apply patterns to messages using only projections, with no shuffles or Python UDFs."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
)

from logflow.errors import ConfigError
from logflow.functions.columns import case_when, split_codegen, literal
from logflow.functions.fields import merge_pairs, merge_tags
from logflow.functions.text import null_to_empty
from logflow.patterns.library import load_reachable_definitions
from logflow.patterns.rules import (
    Capture,
    Pattern,
    PatternCompiler,
    Rule,
    compile_rules,
    load_rules,
)

MAX_NAME_BYTES = 1023

_SEPARATOR = "\x1f"
# Approximate rule limits that keep a stage's generated method small enough to be JIT-compiled.
_MAX_INLINE_TESTS = 20
_MAX_INLINE_EXTRACTIONS = 4
_RULE_TABLE_TYPE = (
    "array<struct<rule_id:bigint,text:string,tags:array<string>,names:array<string>>>"
)


class Parser:
    """Applies rules in order; the first matching rule sets a message's fields and tags.

    Unmatched messages pass through unchanged. Rules that fail to compile are listed in
    ``unusable`` and never match. ``prefix`` is prepended to every captured field name.
    """

    def __init__(
        self,
        spark: SparkSession,
        rules: Iterable[Rule],
        library: Mapping[str, str],
        *,
        prefix: str = "",
        text_column: str = "message",
    ):
        self.rules = list(rules)
        self._usable, self.unusable = compile_rules(spark, self.rules, library)
        self._prefix = prefix
        self._text = null_to_empty(text_column)
        self._matches = [pattern.matches(self._text) for _, pattern in self._usable]

    @classmethod
    def from_tables(
        cls, match_rules: DataFrame, pattern_lines: DataFrame, ruleset: str = "main"
    ) -> "Parser":
        rules = load_rules(match_rules, ruleset)
        return cls(
            match_rules.sparkSession,
            rules,
            load_reachable_definitions(
                pattern_lines, [rule.pattern_text for rule in rules]
            ),
        )

    @property
    def complaints(self) -> dict[str, object]:
        """Diagnostics for the job report: unusable rules with their errors, and rules that need a large stack."""
        recursive_rule_ids = [
            rule.rule_id for rule, pattern in self._usable if pattern.recurses
        ]
        return {"unusable_rules": self.unusable, "recursing_rules": recursive_rule_ids}

    def winning_rule(self) -> Column:
        """Return the ID of the first matching rule, or null. Later rules are not evaluated."""
        return self._of_first_match(self._rule_ids, "bigint")

    def matching_rules(self) -> Column:
        """Return the IDs of all matching rules in ascending order."""
        candidates = array(
            *(
                when(matches, rule_id)
                for matches, rule_id in zip(self._matches, self._rule_ids)
            )
        )
        return array_compact(candidates.cast("array<bigint>"))

    def unmatched(self, messages: DataFrame) -> DataFrame:
        return messages.filter(self.winning_rule().isNull())

    def match(
        self, messages: DataFrame, only: Collection[str] | None = None
    ) -> DataFrame:
        """Add ``rule_id``, ``pattern_text``, ``rule_tags`` and ``captures`` from the first matching rule.

        All four are null if no rule matches. ``captures`` holds a name-value pair for each reference
        that participated in the match, in group order. ``only`` limits it to the fields the caller needs.
        """
        captures_by_rule = [
            [
                capture
                for capture in pattern.captures
                if only is None or self._name_of(capture) in only
            ]
            for _, pattern in self._usable
        ]
        rule_table = [
            {
                "rule_id": rule.rule_id,
                "text": rule.pattern_text,
                "tags": rule.tags,
                "names": [*map(self._name_of, rule_captures)],
            }
            for (rule, _), rule_captures in zip(self._usable, captures_by_rule)
        ]
        matched_index = col("_winner")
        matched_rule = get(literal(rule_table, _RULE_TABLE_TYPE), matched_index)
        branches = [
            (matched_index == i, pattern, rule_captures)
            for i, ((_, pattern), rule_captures) in enumerate(
                zip(self._usable, captures_by_rule)
            )
        ]

        def participated_in_match(pair: Column, index: Column) -> Column:
            empty_capture_checks = (
                (
                    is_first_match & (index == capture_index),
                    self._text.rlike(pattern.took_part_regex(capture)),
                )
                for is_first_match, pattern, rule_captures in branches
                for capture_index, capture in enumerate(rule_captures)
                if capture.may_be_empty
            )
            return (pair["value"] != "") | case_when(empty_capture_checks, "boolean")

        captures = when(
            array_contains("_values", ""), F.filter("_all", participated_in_match)
        ).otherwise(col("_all"))
        return (
            messages.withColumn(
                "_winner", self._of_first_match(range(len(rule_table)), "int")
            )
            .transform(_with_captured_values, self._text, branches)
            .withColumn(
                "_all",
                arrays_zip(
                    matched_rule["names"].alias("name"), col("_values").alias("value")
                ),
            )
            .withColumns(
                {
                    "rule_id": matched_rule["rule_id"],
                    "pattern_text": matched_rule["text"],
                    "rule_tags": matched_rule["tags"],
                    "captures": captures,
                }
            )
            .drop("_winner", "_values", "_all")
        )

    def parse(
        self, messages: DataFrame, only: Collection[str] | None = None
    ) -> DataFrame:
        """Add ``rule_id``, and merge the captured fields into ``pairs`` and the rule's tags into ``tags``."""
        return (
            self.match(messages, only)
            .withColumns(
                {
                    "pairs": merge_pairs("pairs", "captures"),
                    "tags": merge_tags("tags", "rule_tags"),
                }
            )
            .drop("pattern_text", "rule_tags", "captures")
        )

    def _of_first_match(self, values: Sequence[int], data_type: str) -> Column:
        case_expr = case_when(zip(self._matches, values), data_type)
        return (
            split_codegen(case_expr) if len(values) > _MAX_INLINE_TESTS else case_expr
        )

    def _name_of(self, capture: Capture) -> str:
        """Return the capture's prefixed field name, truncated to 1023 bytes at a character boundary."""
        return (
            (self._prefix + capture.field)
            .encode()[:MAX_NAME_BYTES]
            .decode(errors="ignore")
        )

    @property
    def _rule_ids(self) -> list[int]:
        return [rule.rule_id for rule, _ in self._usable]


def extract_fields(
    messages: DataFrame,
    pattern_text: str,
    library: Mapping[str, str],
    *,
    types: Mapping[str, str] | None = None,
    matched_only: bool = False,
    text_column: str = "message",
) -> DataFrame:
    """Add ``is_matched`` and one column for each field captured by a single pattern.

    A column is null if its reference did not participate in the match, and empty if it matched the empty string.
    ``types`` casts columns; values that fail the cast become null. An invalid pattern raises ``PatternError``.
    """
    pattern = PatternCompiler(messages.sparkSession, library).compile(pattern_text)
    types = types or {}
    if unknown_fields := set(types) - {capture.field for capture in pattern.captures}:
        raise ConfigError(
            f"the pattern captures no {', '.join(sorted(unknown_fields))}"
        )

    text = null_to_empty(text_column)
    matches = pattern.matches(text)
    if matched_only:
        messages = messages.filter(matches)
        matches = lit(True)

    columns = {}
    for capture_index, capture in enumerate(pattern.captures):
        value = col("_values")[capture_index]
        participated = value != ""
        if capture.may_be_empty:
            participated |= value.isNotNull() & text.rlike(
                pattern.took_part_regex(capture)
            )
        columns[capture.field] = when(participated, value).otherwise(
            columns.get(capture.field)
        )
    return (
        messages.withColumn("is_matched", matches)
        .transform(
            _with_captured_values,
            text,
            [(col("is_matched"), pattern, pattern.captures)],
        )
        .withColumns(
            {
                name: column.try_cast(types.get(name, "string"))
                for name, column in columns.items()
            }
        )
        .drop("_values")
    )


def _with_captured_values(
    messages: DataFrame,
    text: Column,
    branches: Sequence[tuple[Column, Pattern, Sequence[Capture]]],
) -> DataFrame:
    """Add ``_values`` with the captures of the first branch whose condition is true. Its pattern must match.

    ``regexp_extract`` would run the regex once per capture. A single ``regexp_replace`` extracts them
    all, joined by a separator that does not occur in the text: a control character, suffixed with the
    text's SHA-256 if the text contains that character.
    """
    default_separator = lit(_SEPARATOR)
    separator = col("_separator")
    safe_separator = when(
        text.contains(default_separator), concat(default_separator, sha2(text, 256))
    ).otherwise(default_separator)

    def concat_captures(pattern: Pattern, captures: Sequence[Capture]) -> Column:
        group_refs = lit(
            _SEPARATOR.join(f"${{{capture.group}}}" for capture in captures)
        )
        return regexp_replace(
            text,
            pattern.consuming_regex,
            replace(group_refs, default_separator, separator),
        )

    values = case_when(
        (
            (condition, concat_captures(pattern, captures))
            for condition, pattern, captures in branches
            if captures
        ),
        "string",
    )
    if len(branches) > _MAX_INLINE_EXTRACTIONS:
        values = split_codegen(values)
    with_separator = messages.withColumn("_separator", safe_separator)
    return with_separator.withColumn("_values", split(values, separator)).drop(
        "_separator"
    )
