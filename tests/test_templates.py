"""Tests for full templates and scope-based key-value selection in the jobs and operators that accept them."""

import json

import pytest

from logflow import ConfigError
from logflow.functions.fields import field
from logflow.functions.full_templates import FullTemplate
from logflow.functions.selection import Selection
from logflow.jobs.publishing import publish_feed
from logflow.jobs.sending import route_to_destinations, write_topics
from logflow.jobs.shaping import write_rendered, write_typed_json
from logflow.operators.feed import Feed
from logflow.operators.records import Hinted, OnError, SetField, rewrite
from logflow.operators.routing import load_destinations
from logflow.operators.template_calls import with_rendered_templates
from logflow.scripting import examples
from logflow.scripting.destination import ScriptDestination
from logflow.sources.tables import read_stream_with_schema
from tests.support import (
    create_df,
    create_messages_df,
    read_parquet_rows,
    records,
    values,
)

PREVIOUS_VALUE_TEMPLATE = "$(state k)>$(state k $MSG)"
MESSAGE = {
    "host": "h",
    "program": "p",
    "severity": "err",
    "message": 'say "hi"',
    "tags": ["b", "", "a", "b"],
    "pairs": [
        ("user", "old"),
        ("user", "ann"),
        ("PID", "fake"),
        (".SDATA.x", "1"),
        (".e.k", "v"),
        ("gone", ""),
    ],
}


@pytest.mark.parametrize(
    "template, expected",
    [
        (
            "$(// ${MESSAGE} 4) $(// 1) $(// 1 2 3)",
            ["500.000000 NaN NaN", "NaN NaN NaN", "0.250000 NaN NaN"],
        ),
        (
            "<$(state k)|$(state k ${MESSAGE})|$(state k)>",
            ["<|2K|2K>", "<2K||>", "<|1|1>"],
        ),
        ("[$(state)$(state k v w)$(state k)]", ["[]"] * 3),
        (
            "$MESSAGE@$HOST $5 $$MSG (${MSG})",
            ["2K@ $5 $MSG (2K)", "@ $5 $MSG ()", "1@ $5 $MSG (1)"],
        ),
        ("$(state k $(// 1 2))|$(state k)", ["0.500000|0.500000"] * 3),
        ("$(// $(state k) 8) $(state k $MSG)", ["NaN 2K", "250.000000 ", "NaN 1"]),
        (
            "$(state 'a b' \"x ) $MSG\")$(state e '')$(state f (y z))",
            ["x ) 2K(y z)", "x ) (y z)", "x ) 1(y z)"],
        ),
    ],
)
def test_template_functions(spark, template, expected):
    rendered_df = with_rendered_templates(
        create_messages_df(spark, ["2K", None, "1"]), {"line": FullTemplate(template)}
    )
    assert values(rendered_df, "line") == expected


@pytest.mark.parametrize(
    "template, reason",
    [
        ("$(nope 1)", "nope"),
        ("$(state k $(// 1 2)", "not closed"),
        ("$(state k 'v)", "not closed"),
        ("$(state a $(// $(state b) 2))", "arguments of another"),
        ("$(format-json --scope galaxy)", "galaxy"),
        ("$(format-json --key)", "options"),
        ("$(format-json --shift many)", "number"),
    ],
)
def test_rejects_invalid_templates_before_writing_output(
    spark, output, template, reason
):
    with pytest.raises(ConfigError, match=reason):
        write_rendered(create_messages_df(spark, ["a"]), {"out": template}, output)


@pytest.mark.parametrize(
    "options, expected",
    [
        ("--key .e.* --rekey .e.* --shift 3", {"k": "v"}),
        (
            "--key .e.* --key user --key PRIORITY --rekey .e.* --shift 3",
            {"k": "v", "user": "ann", "PRIORITY": "err"},
        ),
        ("--scope nv_pairs --exclude MESS* --exclude P*", {"HOST": "h", "user": "ann"}),
        (
            '--pair @t="${R_ISODATE} $(// 1 4)" --pair m=$MSG',
            {"@t": "2025-03-01T07:00:01Z 0.250000", "m": 'say "hi"'},
        ),
        (
            "--exclude *O* --exclude M*",
            {"DATE": "Mar  1 07:00:01", "TAGS": "a,b", "user": "ann", ".SDATA.x": "1"},
        ),
    ],
)
def test_json_formatting(spark, options, expected):
    [text] = values(
        create_messages_df(spark, [MESSAGE]),
        FullTemplate(f"$(format-json {options})").column(),
    )
    assert json.loads(text) == expected


def test_destinations_share_template_state_and_receive_only_routed_messages(
    spark, output
):
    rows = [
        {
            "dest_id": 1,
            "driver": "file",
            "sources": ["s", "t"],
            "target": "f",
            "template": "$(state k)",
        },
        {
            "dest_id": 2,
            "driver": "socket",
            "sources": ["s"],
            "template": "$(state k $MSG)!",
        },
        {
            "dest_id": 3,
            "driver": "topic",
            "sources": ["t"],
            "target": "t",
            "key_template": "$MSG",
            "width": 8,
        },
    ]
    messages_df = create_messages_df(
        spark,
        [
            {"source": source, "message": text}
            for source, text in zip("sts", ["a", "hello", "c"])
        ],
    )
    destinations = load_destinations(
        create_df(spark, "destinations", rows), full_templates=True
    )
    routed_rows = records(
        route_to_destinations(messages_df, destinations, output).records,
        "dest_id",
        "msg_id",
    )
    assert [row["payload"] for row in routed_rows] == [
        "",
        "a",
        "a",
        "a!",
        "c!",
        "hello",
    ]
    assert values(write_topics(messages_df, destinations, output).records, "key") == [
        bytes.fromhex("86a61036")
    ]


def test_feeds_scripts_and_rewrites_accept_full_templates(spark, output):
    messages_df = create_messages_df(spark, list("abc"))
    template = FullTemplate(PREVIOUS_VALUE_TEMPLATE)
    expected = [">a", "a>b", "b>c"]
    assert (
        values(rewrite(messages_df, [SetField("seen", template)]), field("seen"))
        == expected
    )
    assert (
        values(
            ScriptDestination(examples.LINE_CHECKER, template=template).run(
                messages_df
            ),
            "output",
        )
        == expected
    )
    feed = (
        publish_feed(
            messages_df, Feed("t", FullTemplate("$MSG"), template), output, size=1
        )
        .records.first()
        .feed
    )
    assert "<title>c</title>\n <description>b&gt;c</description>" in feed


def test_rejects_template_state_reads_on_streaming_input(spark, tmp_path):
    with pytest.raises(ConfigError, match="stream"):
        with_rendered_templates(
            read_stream_with_schema(spark, str(tmp_path), "log_messages"),
            {"line": FullTemplate(PREVIOUS_VALUE_TEMPLATE)},
        )


def test_rerun_overwrites_each_destination_partition(spark, output):
    for text in ("old", "new"):
        write_rendered(
            create_messages_df(spark, [text]),
            {"plain": "$MSG", "loud": "$MSG!"},
            output,
        )
    partition_rows = [
        read_parquet_rows(f"{output}/payloads/destination={name}")
        for name in ("plain", "loud")
    ]
    assert partition_rows == [
        [{"msg_id": 1, "payload": "new"}],
        [{"msg_id": 1, "payload": "new!"}],
    ]


def test_rejects_unknown_scope():
    with pytest.raises(ConfigError, match="everywhere"):
        Selection(["base", "everywhere"])


def test_type_hints_produce_json_numbers_under_each_error_policy(spark, output):
    messages_df = create_messages_df(
        spark, [{"pid": "+007", "message": "12"}, {"pid": "x"}]
    )
    job = write_typed_json(
        messages_df,
        {"n": Hinted("${PID}", "int"), "m": Hinted("${MESSAGE}")},
        list(OnError),
        output,
    )
    assert [
        (row["policy"], row["payload"])
        for row in records(job.records, "msg_id", "policy")
    ] == [
        *((policy, '{"m":"12","n":7}') for policy in OnError),
        ("drop-property", "{}"),
        ("fallback-to-string", '{"n":"x"}'),
    ]
    assert job.report["drop-message"] == {"failed_casts": 1, "dropped_messages": 1}
