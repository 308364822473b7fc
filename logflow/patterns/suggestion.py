"""Suggest rules for messages that no existing rule matches."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    count_if,
    desc,
    element_at,
    posexplode,
    regexp_extract,
    split,
    when,
)

from logflow.errors import require_positive
from logflow.functions.columns import literal
from logflow.functions.text import WILDCARD, split_on_whitespace
from logflow.operators.ordering import row_count
from logflow.patterns.mining import assign_templates, count_by_template
from logflow.patterns.parser import Parser
from logflow.patterns.rules import Pattern, PatternCompiler, PatternError, Rule
from logflow.storage.workspace import materialize

# Splits a token such as "id=4f2a," or "(15%)" into a label or leading punctuation, a value, and trailing punctuation.
_TOKEN_PARTS = r"(?s)\A([A-Za-z_]++=|[(\[<\"']*+)(.*[^)\]>\"'%,;:]|)(.*)"
_ANY_TOKEN = r"\S+"


def suggest_rules(
    unmatched: DataFrame, library: Mapping[str, str], count: int = 20
) -> DataFrame:
    """Draft a rule for each of the ``count`` most frequent templates and measure its coverage.

    Each wildcard position gets the most specific library pattern that matches all of its values,
    meaning the one with the fewest matches across all positions. The drafts are then run in order
    as a parser over all of ``unmatched`` to compute ``messages`` and ``share``.
    """
    require_positive(count=count)
    spark = unmatched.sparkSession
    unmatched = materialize(unmatched.select("msg_id", "message"))
    templated = assign_templates(unmatched, keep=unmatched.columns)
    top_templates = (
        count_by_template(templated).orderBy(desc("messages"), "template").limit(count)
    )
    templates = [row.template for row in top_templates.collect()]

    candidates = _compile_candidate_patterns(spark, library)
    slots = _profile_slots(templated, templates, list(candidates.values()))
    match_counts = {
        name: sum(slot.accepted[i] for slot in slots.values())
        for i, name in enumerate(candidates)
    }
    drafts = [
        _draft_pattern(i, template, slots, match_counts)
        for i, template in enumerate(templates)
    ]

    draft_parser = Parser(
        spark, [Rule(rank, text) for rank, text in enumerate(drafts, start=1)], library
    )
    return (
        unmatched.groupBy(draft_parser.winning_rule().cast("int").alias("place"))
        .agg(F.count("*").alias("messages"), F.min("msg_id").alias("first_msg_id"))
        .filter(col("place").isNotNull())
        .select(
            "place",
            element_at(literal(drafts, "array<string>"), col("place")).alias(
                "pattern_text"
            ),
            element_at(literal(templates, "array<string>"), col("place")).alias(
                "template"
            ),
            "messages",
            (col("messages") / row_count(unmatched)).alias("share"),
            "first_msg_id",
        )
    )


def _compile_candidate_patterns(
    spark: SparkSession, library: Mapping[str, str]
) -> dict[str, Pattern]:
    """Compile a reference to each library pattern, skipping invalid ones."""
    compiler = PatternCompiler(spark, library)
    candidates = {}
    for name in sorted(library):
        try:
            candidates[name] = compiler.compile(f"%{{{name}}}")
        except PatternError:
            continue
    return candidates


def _profile_slots(
    templated: DataFrame, templates: list[str], patterns: list[Pattern]
) -> dict[tuple[int, int], Row]:
    """Return the token affixes and per-pattern match counts for each (template index, wildcard position)."""
    template_index = (
        array_position(literal(templates, "array<string>"), col("template")) - 1
    )
    aligned_tokens = arrays_zip(
        split("template", " ").alias("slot"),
        split_on_whitespace("message").alias("token"),
    )
    prefix, value, suffix = (
        regexp_extract("at.token", _TOKEN_PARTS, group) for group in (1, 2, 3)
    )
    profile = (
        templated.filter(col("template").isin(templates))
        .select(
            template_index.alias("number"),
            posexplode(aligned_tokens).alias("pos", "at"),
        )
        .filter(col("at.slot") == WILDCARD)
        .select(
            "number",
            "pos",
            array(prefix, suffix).alias("affixes"),
            value.alias("value"),
        )
        .groupBy("number", "pos")
        .agg(
            F.count("*").alias("seen"),
            when(F.min("affixes") == F.max("affixes"), F.min("affixes")).alias(
                "affixes"
            ),
            array(
                *(count_if(col("value").rlike(p.exact_regex)) for p in patterns)
            ).alias("accepted"),
        )
    )
    return {(slot.number, slot.pos): slot for slot in profile.collect()}


def _draft_pattern(
    template_index: int,
    template: str,
    slots: Mapping[tuple[int, int], Row],
    match_counts: Mapping[str, int],
) -> str:
    tokens = template.split(" ")
    pattern_parts, used_fields = [], set()
    for pos, token in enumerate(tokens):
        if token != WILDCARD:
            pattern_parts.append(re.escape(token))
            continue
        slot = slots[template_index, pos]
        candidates = [
            name
            for name, match_count in zip(match_counts, slot.accepted)
            if match_count == slot.seen
        ]
        if not candidates or slot.affixes is None:
            pattern_parts.append(_ANY_TOKEN)
            continue
        prefix, suffix = slot.affixes
        # Name the field after its label, falling back to the preceding token.
        field = (
            re.sub(r"\W", "", prefix)
            or re.sub(r"\W", "", tokens[pos - 1] if pos else "")
            or "value"
        )
        if field in used_fields:
            field = f"{field}_{pos}"
        used_fields.add(field)
        pattern_parts.append(
            f"{re.escape(prefix)}%{{{min(candidates, key=match_counts.get)}:{field}}}{re.escape(suffix)}"
        )
    return r"^\s*" + r"\s+".join(pattern_parts) + r"\s*$"
