"""Tests for the pattern library, rule compilation and parsing."""

import re
import warnings

import pytest
from hypothesis import HealthCheck, given, reject, settings
from hypothesis import strategies as st

from logflow import ConfigError
from logflow.jobs.parsing import write_parsed_messages
from logflow.patterns.coverage import sample_per_program
from logflow.patterns.library import (
    expand_library,
    load_library,
    load_reachable_definitions,
    read_pattern_folder,
)
from logflow.patterns.mining import assign_templates
from logflow.patterns.parser import Parser, extract_fields
from logflow.patterns.prefilter import extract_required_literals, anchor_leading_repeat
from logflow.patterns.repeats import eliminate_recursion
from logflow.patterns.rules import PatternError, Rule
from logflow.patterns.suggestion import suggest_rules
from logflow.sources.tables import MAX_SETTINGS_ROWS
from logflow.storage.workspace import materialize
from tests.support import as_dict, create_df, create_messages_df, records, values

LIBRARY = {
    "STRING": "[a-zA-Z]+",
    "NUMBER": "[0-9]+",
    "ANY": "[^ ]*",
    "PAIR": "(%{NUMBER:left})-%{NUMBER:right}",
}
NAMES = "ann bob cid dan eve fay gus hal ida joe".split()


def extract_captures(spark, patterns, texts, **options):
    parser = Parser(
        spark,
        [Rule(rule_id, pattern) for rule_id, pattern in enumerate(patterns)],
        LIBRARY,
        **options,
    )
    return [
        as_dict(pairs)
        for pairs in values(parser.parse(create_messages_df(spark, texts)), "pairs")
    ]


def test_named_reference_sets_field(spark):
    assert extract_captures(spark, ["%{STRING:field}"], ["value"]) == [
        {"field": "value"}
    ]


def test_first_matching_rule_applies_and_unmatched_messages_pass_through(spark):
    patterns = ["%{STRING:field}", "%{NUMBER:field2}"]
    assert extract_captures(spark, patterns, ["123", "12 ab", "---", None]) == [
        {"field2": "123"},
        {"field": "ab"},
        {},
        {},
    ]


def test_parser_is_reusable_across_inputs(spark):
    parser = Parser(spark, [Rule(7, "%{STRING:field}", ["word"])], LIBRARY)
    for text in ("value", "other"):
        [row] = records(
            parser.parse(
                create_messages_df(spark, [{"message": text, "tags": ["own"]}])
            )
        )
        assert (row["rule_id"], row["tags"], as_dict(row["pairs"])) == (
            7,
            ["own", "word"],
            {"field": text},
        )


def test_capture_names(spark):
    assert extract_captures(
        spark, ["%{STRING} %{NUMBER:n:int} %{PAIR:range}"], ["a 7 1-2"], prefix=".p."
    ) == [
        {
            ".p.STRING": "a",
            ".p.n:int": "7",
            ".p.range": "1-2",
            ".p.left": "1",
            ".p.right": "2",
        }
    ]


def test_names_are_truncated_to_1023_bytes_at_character_boundary(spark):
    assert extract_captures(
        spark, ["%{NUMBER:" + "é" * 600 + "}"], ["7"], prefix="ab"
    ) == [{"ab" + "é" * 510: "7"}]


def test_empty_capture_differs_from_unmatched_group(spark):
    pattern = "a(?:=%{ANY:x})?"
    texts = ["a=1", "a=", "a", "a a=", "b"]
    assert extract_captures(spark, [pattern], texts) == [
        {"x": "1"},
        {"x": ""},
        {},
        {},
        {},
    ]
    assert values(
        extract_fields(create_messages_df(spark, texts), pattern, LIBRARY), "x"
    ) == ["1", "", None, None, None]


def test_captured_values_can_contain_any_character(spark):
    for value in ("\x1f", "a\x1f\x1fb$1\\", "\x00\U0001f600"):
        assert extract_captures(spark, ["%{ANY:a} %{ANY:b}"], [f"{value} {value}"]) == [
            {"a": value, "b": value}
        ]


def test_line_feed_is_the_only_line_terminator(spark):
    assert extract_captures(
        spark, ["^%{NUMBER:n}.$"], ["1\r", "2x\n", "3x\r", "x\n4x"]
    ) == [{"n": "1"}, {"n": "2"}, {}, {}]


@pytest.mark.parametrize(
    "pattern, matching, other",
    [
        (r"%{NUMBER:n} (['|])%{STRING}\1", "7 |a|", "7 |a'"),
        (
            r"%{NUMBER:n} (?P<the_quote>['|])%{STRING}(?P=the_quote)1",
            "7 'a'1",
            "7 'a|1",
        ),
        (r"%{NUMBER:n} (?<q>[(])\(\k<q>", "7 (((", "7 ((7"),
        ("%{NUMBER:n} [[:upper:]_]$", "7 Z", "7 u"),
        ("%{NUMBER:n} [^][]$", "7 a", "7 ["),
        ('payload {"id":%{NUMBER:n}}', 'payload {"id":7}', "payload 7"),
        (r"%{NUMBER:n}{,} \p{Lu}{2}\x{21}{", "7{,} AB!{", "7 AB!{"),
        ("%{NUMBER:n} [a&&b]", "7 &", "7 c"),
        (r"%{NUMBER:n} \Q(\1[\E", r"7 (\1[", "7 7"),
    ],
)
def test_perl_style_syntax(spark, pattern, matching, other):
    assert [
        fields.get("n")
        for fields in extract_captures(spark, [pattern], [matching, other])
    ] == ["7", None]


def test_finds_match_at_end_of_long_message(spark):
    assert extract_captures(
        spark, ["code %{NUMBER:n}"], ["line\n" * 50_000 + "code 9"]
    ) == [{"n": "9"}]


@pytest.mark.parametrize(
    "quoted, recursing",
    [
        (r'"(?:[^"\\]|\\.)*"', []),
        (r'"(?>\\.|[^\\"]+)+"', []),
        (r'"(.|\r|\n)*"', []),
        (r'"(?:\\.|[^"])*"', [1]),
    ],
)
def test_captures_63_kilobyte_quoted_value(spark, output, quoted, recursing):
    value = '"' + r"a \"b\" c" * 7000 + '"'
    parser = Parser(spark, [Rule(1, "msg=%{QS:text}")], {"QS": quoted})
    job = write_parsed_messages(
        materialize(create_messages_df(spark, [f"msg={value} end", "msg=none"])),
        parser,
        output,
    )
    assert [as_dict(fields) for fields in values(job.records, "fields")] == [
        {"text": value},
        {},
    ]
    assert job.report["recursing_rules"] == recursing


@pytest.mark.parametrize(
    "regex, expected",
    [
        (r"(a|bc)*d(?:\.[a-z]+){2,}$", (r"(a|bc)*+d(?:\.[a-z]+){2,}+$", False)),
        ("(?:ab)*a(?:a|b){3}", ("(?:ab)*a(?:a|b){3}", False)),
        ("(a|b)*?b", ("((?=a|b)(?s:.))*?b", False)),
        *(
            (regex, (regex, True))
            for regex in (
                "(a|bc)*b",
                "(?i)(a|bc)*B",
                "(a|ab)*c",
                r"(a|bc)*\b",
                "(?<ref0>a|bc)*",
            )
        ),
    ],
)
def test_eliminates_recursion_only_when_provably_safe(regex, expected):
    assert eliminate_recursion(regex) == expected


def test_very_long_word_is_scanned_once(spark):
    text = "a" * 1_000_000 + " took 5 ms"
    assert extract_captures(spark, ["%{STRING:w} %{NUMBER:n} ms"], [text]) == [
        {"w": "took", "n": "5"}
    ]


def test_invalid_rules_are_reported_and_skipped(spark, caplog):
    library = {**LIBRARY, "PING": "%{PONG}", "PONG": "%{PING}"}
    patterns = [
        "%{NOWHERE}",
        "%{PING}",
        "(a",
        "a)(b",
        "[%{STRING}]",
        r"%{STRING}\1",
        "[a",
        "a",
    ]
    parser = Parser(
        spark,
        [Rule(rule_id, pattern) for rule_id, pattern in enumerate(patterns)],
        library,
    )

    reasons = [reason.partition(":")[0] for reason in parser.unusable.values()]
    assert reasons == ["undefined name", "cycle", *["invalid expression"] * 5]
    assert "PING -> PONG -> PING" in caplog.text
    assert values(parser.parse(create_messages_df(spark, ["a"])), "rule_id") == [7]


def test_parser_without_rules_passes_all_messages_through(spark):
    parser = Parser(spark, [], {})
    messages_df = create_messages_df(spark, ["a"])
    assert values(parser.parse(messages_df), "rule_id") == [None]
    assert values(messages_df, parser.matching_rules()) == [[]]


def test_supports_hundreds_of_rules(spark):
    patterns = [f"^event{i} %{{STRING:who}} %{{PAIR}}" for i in range(300)]
    captures = extract_captures(
        spark, patterns, ["event0 a 1-2", "event299 b 1-2", "x"]
    )
    assert [fields.get("who") for fields in captures] == ["a", "b", None]


def test_extract_fields_casts_types_and_validates_config(spark):
    messages_df = create_messages_df(spark, ["1-99999999999"])
    [row] = records(
        extract_fields(
            messages_df, "%{PAIR:a.b}", LIBRARY, types={"left": "int", "right": "int"}
        )
    )
    assert (row["a.b"], row["left"], row["right"]) == ("1-99999999999", 1, None)
    with pytest.raises(PatternError):
        extract_fields(messages_df, "%{NOWHERE}", LIBRARY)
    with pytest.raises(ConfigError, match="middle"):
        extract_fields(messages_df, "%{PAIR}", LIBRARY, types={"middle": "int"})


def test_pattern_files_load_in_name_order_and_custom_definitions_take_precedence(
    spark, tmp_path
):
    (tmp_path / "20 site").write_bytes(b"B site\r\n# C comment\r\nD last line ")
    (tmp_path / "10-base").write_text("A base\nB base\nC first\n\nC second\n")
    (tmp_path / "empty").touch()
    (tmp_path / "_base").write_text("E underscore")
    (tmp_path / ".local").write_text("F dot")
    library = load_library(read_pattern_folder(spark, str(tmp_path), {"A": "custom"}))
    assert library == {
        "A": "custom",
        "B": "site",
        "C": "second",
        "D": "last line ",
        "E": "underscore",
        "F": "dot",
    }


def test_loads_only_patterns_reachable_from_rules(spark):
    line_expr = "format_string('P%d %s', id, if(id = 0, '%{P0}%{NOWHERE}', format_string('%%{P%d}', id div 10)))"
    lines_df = spark.range(3 * MAX_SETTINGS_ROWS).selectExpr(
        "id AS line_id", "'custom' AS origin", f"{line_expr} AS line_text"
    )
    assert set(load_reachable_definitions(lines_df, ["%{P23456:x}", "%{P7}"])) == {
        "P23456",
        "P2345",
        "P234",
        "P23",
        "P2",
        "P7",
        "P0",
    }


def test_library_expansion_supports_arbitrary_depth(spark):
    definitions = [
        {"name": f"P{i}", "expression": f"%{{P{i - 1}:x}}!" if i else "a"}
        for i in range(8)
    ]
    expanded = records(
        expand_library(create_df(spark, "name string, expression string", definitions)),
        "name",
    )
    assert (expanded[-1]["depth"], expanded[-1]["expanded"]) == (
        7,
        "(?:" * 7 + "a" + ")!" * 7,
    )


@pytest.mark.parametrize(
    "regex, expected",
    [
        ("^login ok for (?<a>[a-z]+) from", ("login ok for ", "login ok for ")),
        (r"^(a|b) HTTP/1\.[01]", ("", " HTTP/1")),
        ("failed (for )?users?", ("", "failed ")),
        ("^a|b", ("", "")),
        ("(?i)abc", ("", "")),
        (r"\x41bc", ("", "")),
    ],
)
def test_extracts_required_literals(regex, expected):
    assert extract_required_literals(regex) == expected


_ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "ab",
        "c",
        ".",
        "^",
        "$",
        "[ab]",
        "[^a]",
        "[(|]",
        r"[\]a]",
        r"\(",
        r"\|",
        r"\w",
        "}",
        "]",
        "",
    ]
)
_REGEXES = st.recursive(
    _ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("{}|{}".format, inner, inner),
        st.builds("({}{})".format, st.sampled_from(["", "?:", "?!", "?i:"]), inner),
        st.builds(
            "{}{}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{0}", "{2}", "{0,1}?"]),
        ),
    ),
    max_leaves=8,
)
_TEXTS = st.lists(st.text("aaabbcA(|]}", max_size=6), min_size=20, max_size=20)


def assume_valid(regex):
    try:
        with warnings.catch_warnings(action="ignore"):
            return re.compile(regex)
    except re.error:
        reject()


@given(st.sampled_from(["", "^"]), _REGEXES, _TEXTS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_literal_prefilter_has_no_false_negatives(anchor, regex, texts):
    compiled = assume_valid(anchor + regex)
    prefix, substring = extract_required_literals(anchor + regex)
    assert all(
        text.startswith(prefix) and substring in text
        for text in texts
        if compiled.search(text)
    )


@given(
    st.sampled_from(
        ["[ab]+{}", "([ab]+){}", "([ab]+{})?b", "([ab]+){{2}}{}", r"(?:\w+|b){}"]
    ),
    _REGEXES,
    _TEXTS,
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_anchoring_leading_repeat_preserves_matches(template, fragment, texts):
    original = assume_valid(template.format(fragment))
    optimized = assume_valid(anchor_leading_repeat(original.pattern))
    for text in texts:
        assert getattr(optimized.search(text), "regs", None) == getattr(
            original.search(text), "regs", None
        )


@given(
    st.lists(_REGEXES, min_size=3, max_size=3),
    st.sampled_from(["*", "+", "{2,}"]),
    _TEXTS,
)
@settings(
    max_examples=1000,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_eliminating_recursion_preserves_matches(parts, quantifier, texts):
    original = assume_valid(f"(?:{parts[0]}|{parts[1]}){quantifier}(?:{parts[2]})")
    optimized = assume_valid(eliminate_recursion(original.pattern)[0])
    for text in texts:
        assert optimized.sub("<>", text, count=1) == original.sub("<>", text, count=1)


def test_token_becomes_wildcard_at_ten_variants_in_four_token_messages(spark):
    texts = [f"moved {name} to pool7" for name in NAMES] + [
        f"saw {name} at home" for name in NAMES[:9]
    ]
    texts += [f"bye {name} now" for name in NAMES]
    templates = values(
        assign_templates(
            create_messages_df(spark, [*texts, " ", None]), keep=["msg_id"]
        ),
        "template",
    )
    assert templates == ["moved <*> to <*>"] * 10 + texts[10:]


def test_suggestions_use_most_specific_pattern_and_preserve_labels(spark):
    texts = [f"moved {name} id={i}, range ({i}-9)" for i, name in enumerate(NAMES)]
    [suggestion] = records(suggest_rules(create_messages_df(spark, texts), LIBRARY))
    expected = r"^\s*moved\s+%{STRING:moved}\s+id=%{NUMBER:id},\s+range\s+\(%{PAIR:range}\)\s*$"
    assert suggestion["pattern_text"] == expected
    assert (suggestion["messages"], suggestion["share"]) == (10, 1.0)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    messages_df = create_messages_df(spark, ["same"] * 200)
    baseline, repartitioned, reseeded = (
        values(sample_per_program(df, 5, seed), "msg_id")
        for df, seed in (
            (messages_df, 1),
            (messages_df.repartition(7), 1),
            (messages_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded
