"""Tests for column functions against known values and Python reference calculations."""

import colorsys
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from logflow.functions import text, times
from logflow.functions.colors import hsv_to_hex, palette_color
from logflow.functions.fields import (
    field,
    pairs_to_map,
    deduplicate_pairs,
    get_last_value,
    set_fields,
    merge_tags,
)
from logflow.functions.numbers import float_div, parse_int32, parse_suffixed
from logflow.functions.templates import message_or_time_value, render
from logflow.operators.topics import checksum_key, key_bytes
from logflow.scripting.api import Message, Template
from tests.support import as_dict, create_df, create_messages_df, values


def evaluate(spark, data_type, inputs, column):
    """Evaluate a column expression for each input value, supplied as column ``x``."""
    rows = [{"msg_id": msg_id, "x": value} for msg_id, value in enumerate(inputs)]
    return values(create_df(spark, f"msg_id int, x {data_type}", rows), column)


def assert_maps(spark, column, expected, data_type="string"):
    assert dict(zip(expected, evaluate(spark, data_type, expected, column))) == expected


def test_parses_suffixed_numbers(spark):
    valid_cases = {
        "2K": 2000,
        "2Ki": 2048,
        "-3MB": -3_000_000,
        "+12gIb": 12 << 30,
        "7b": 7,
        "0" * 30 + "1": 1,
    }
    boundary_cases = {"-8589934592Gi": -(2**63), "8589934592Gi": None, str(2**63): None}
    invalid_cases = dict.fromkeys(
        ["1.5G", "4i", "5x", "K", " 1", "1\n", "1\N{KELVIN SIGN}", "", None]
    )
    assert_maps(
        spark, parse_suffixed("x"), valid_cases | boundary_cases | invalid_cases
    )


def test_parses_32_bit_integers(spark):
    valid_cases = {"007": 7, "+1": 1, "-2147483648": -(2**31)}
    assert_maps(
        spark,
        parse_int32("x"),
        valid_cases | dict.fromkeys(["2147483648", "3.5", "-", " 1", "1\n", "", None]),
    )


def test_division_returns_six_decimals_or_nan(spark):
    expected = {
        ("10", "3"): "3.333333",
        ("1", "128"): "0.007812",
        ("3", "128"): "0.023438",
        ("0", "-5"): "-0.000000",
        ("-1", "3G"): "-0.000000",
        ("19999999", "20M"): "1.000000",
        (str(-(2**63)), "-1"): "9223372036854775808.000000",
        **dict.fromkeys([("1", "0"), ("x", "2"), ("3.5", "1"), ("1", None)], "NaN"),
    }
    assert_maps(spark, float_div("x.a", "x.b"), expected, "struct<a:string,b:string>")


def test_division_rounding_matches_python_float_formatting(spark):
    rng = random.Random(1)
    operands = [
        (rng.randrange(-(2**a), 2**a), rng.randrange(1, 2**b))
        for a in range(1, 64)
        for b in range(1, 64)
    ]
    near_ties = [
        (rng.randrange(10**digits) * 2 + 1, 2_000_000)
        for digits in range(14)
        for _ in range(300)
    ]
    expected = {
        (str(a), str(b)): f"{float(a) / float(b):f}" for a, b in operands + near_ties
    }
    assert_maps(spark, float_div("x.a", "x.b"), expected, "struct<a:string,b:string>")


def test_xml_escaping(spark):
    assert_maps(
        spark,
        text.xml_escape("x"),
        {"a<b>&\"c'": "a&lt;b&gt;&amp;&quot;c&#39;", "&lt;": "&amp;lt;", None: ""},
    )


def test_lines_split_on_line_feeds_only(spark):
    assert_maps(
        spark,
        text.lines("x"),
        {
            "": [],
            "\n": [""],
            "a\r\n\nb": ["a\r", "", "b"],
            "a\n\n": ["a", ""],
            None: None,
        },
    )


def test_shape_masks_whole_tokens_of_any_length(spark):
    long_word = "x" * 200_000
    expected = {
        " a1b\t c\x0b2 ": "<*> c <*>",
        "a\xa0b ٣": "a\xa0b ٣",
        None: "",
        f"{long_word} {long_word}1": f"{long_word} <*>",
    }
    assert_maps(spark, text.shape("x"), expected)


def test_time_functions_ignore_session_timezone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 5, 999_999)
    timestamps = [
        dst_gap_timestamp,
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2024, 11, 3, 1, 30),
        datetime(9999, 12, 31),
    ]
    conversions = struct(
        times.to_epoch_seconds("x"),
        times.format_iso_date("x"),
        times.format_syslog_date("x"),
        times.period_start("x", times.HOUR),
    )
    assert [
        tuple(row.values())
        for row in evaluate(spark, "timestamp_ntz", timestamps, conversions)
    ] == [
        (
            ts.replace(tzinfo=UTC, microsecond=0).timestamp(),
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f"{ts:%b} {ts.day:2} {ts:%H:%M:%S}",
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in timestamps
    ]


def test_palette(spark):
    assert_maps(
        spark,
        palette_color(col("x")),
        {1: "0C4FF2", 2: "92F20C", 3: "F20CD5", 4: "0CF2CB", 5: "F2880C"},
        "int",
    )


@pytest.mark.parametrize("saturation", [0.0, 0.95])
def test_hsv_to_hex_matches_colorsys(spark, saturation):
    hues = [step / 997 for step in range(997)]
    expected = {
        hue: "".join(
            f"{int(c * 255):02X}" for c in colorsys.hsv_to_rgb(hue, saturation, 0.95)
        )
        for hue in hues
    }
    assert_maps(spark, hsv_to_hex(col("x"), saturation, 0.95), expected, "double")


def test_record_keys_are_little_endian_checksums(spark):
    expected = {
        key: zlib.crc32(key.encode()).to_bytes(4, "little")
        for key in ("", "host7", "é")
    }
    assert_maps(
        spark,
        key_bytes(checksum_key("x")),
        expected | {"hello": bytes.fromhex("86a61036")},
    )


def test_duplicate_field_names_resolve_to_last_value(spark):
    pair_lists = [
        [("a", "1"), ("A", "2"), ("a", "3"), None],
        [("a", "1"), ("a", "")],
        [("a", "1"), ("a", None)],
        [],
        None,
    ]
    df = create_messages_df(spark, [{"pairs": pairs} for pairs in pair_lists])
    assert values(df, get_last_value("a")) == ["3", "", None, None, None]
    assert values(df, pairs_to_map()) == [[("A", "2"), ("a", "3")], [], [], [], []]
    assert values(df, field("a")) == ["3", None, None, None, None]


def test_pair_deduplication_matches_python_dict(spark):
    rng = random.Random(2)
    texts = ["a", "b", "c", "B", "é", "\U0001f600", "\uffee"] * 3 + ["", None]
    candidate_pairs = [
        {"name": name, "value": value} for name in texts for value in texts
    ] + [None] * 20
    pair_lists = [
        None,
        [None],
        *(rng.choices(candidate_pairs, k=rng.randrange(6)) for _ in range(2000)),
    ]
    df = create_messages_df(spark, [{"pairs": pairs} for pairs in pair_lists])

    def build_expected_pairs(pairs, predicate):
        return [
            {"name": n, "value": v}
            for n, v in sorted(
                item for item in as_dict(pairs).items() if predicate(item)
            )
        ]

    assert values(df, set_fields()) == [
        build_expected_pairs(pairs, all) for pairs in pair_lists
    ]
    assert values(df, deduplicate_pairs("pairs")) == [
        build_expected_pairs(pairs, lambda item: None not in item)
        for pairs in pair_lists
    ]


def test_merge_tags_returns_sorted_distinct_non_null_tags(spark):
    df = create_messages_df(
        spark, [{"tags": tags} for tags in (None, [None], ["b", "", None, "b"])]
    )
    assert values(df, merge_tags("tags")) == [[], [], ["", "b"]]
    assert values(df, merge_tags("tags", lit(["a"]))) == [["a"], ["a"], ["", "a", "b"]]


@pytest.mark.parametrize(
    "template, expected",
    [
        ("${HOST}/${NOPE}/m", "h//m"),
        ("${host}${a.b}", "${HOST}"),
        ("$5 ${} $HOST ${HOST", "$5 ${} $HOST ${HOST"),
        ("$${HOST}}", "$h}"),
        ("", ""),
    ],
)
def test_templates_render_identically_in_spark_and_scripts(spark, template, expected):
    assert values(
        create_messages_df(spark, [{"host": "h", "pairs": [("a.b", "${HOST}")]}]),
        render(template),
    ) == [expected]
    assert (
        Template(template).format(Message({"HOST": "h", "a.b": "${HOST}"})) == expected
    )


def test_time_macros_fall_back_to_receive_time(spark):
    df = create_messages_df(spark, [{"stamp": datetime(1970, 1, 1, 0, 1)}, {}])
    assert values(df, render("${UNIXTIME} ${R_DATE}", message_or_time_value)) == [
        "60 Mar  1 07:00:01",
        "1740812402 Mar  1 07:00:02",
    ]
