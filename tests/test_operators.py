"""Operator tests using small handwritten inputs and settings not covered by the built-in queries."""

import json
import random
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, spark_partition_id

from logflow.functions.fields import field, set_fields
from logflow.functions.selection import Selection
from logflow.jobs.shaping import write_casts
from logflow.operators.bulk import BulkSettings, build_bulk_requests
from logflow.operators.chains import resolve_chains
from logflow.operators.failover import MAX_TIMELINE_ENTRIES, assign_failover_partitions
from logflow.operators.feed import (
    Feed,
    render_atom_feed,
    build_backlog,
    with_entry_texts,
)
from logflow.operators.history import build_color_legend
from logflow.operators.records import (
    OnError,
    SetField,
    override_source,
    rewrite,
    select_pairs,
)
from logflow.operators.severity import SeverityModel
from logflow.operators.state import track_state
from logflow.sources.sockets import assemble_lines, line_rates
from logflow.sources.tables import read_table
from logflow.sources.timers import TICKS_PER_CHUNK, generate_ticks
from tests.support import (
    as_dict,
    assert_same_rows,
    timestamp_at,
    create_df,
    create_messages_df,
    records,
    values,
)


def with_fields(**fields):
    return {"pairs": list(fields.items())}


def test_state_is_read_and_updated_in_arrival_order(spark):
    df = create_messages_df(spark, [{}, with_fields(v="1"), {}, with_fields(v="2"), {}])
    assert values(track_state(df, lit("key"), field("v")), "state_value") == [
        "",
        "1",
        "1",
        "2",
        "2",
    ]


def test_resolves_deep_chains_and_high_fan_out(spark):
    child_rows = [
        with_fields(job="deep", parent="deep"),
        with_fields(job="leaf", parent="root"),
    ] * 1500
    df = create_messages_df(
        spark,
        [
            with_fields(job="root", user="ann"),
            with_fields(job="deep", parent="root"),
            *child_rows,
        ],
    )
    rows = records(
        resolve_chains(df, field("job"), field("user"), field("parent")), "msg_id"
    )
    assert {row["value"] for row in rows} == {"ann"}
    assert [row["hops"] for row in rows if row["key"] == "deep"] == list(range(1, 1502))
    assert {row["hops"] for row in rows if row["key"] == "leaf"} == {1}


def test_rewrite_can_set_columns(spark):
    rules = [
        SetField("HOST", "${a}", only_if_unset=True),
        SetField("a", ""),
        SetField("b", "${HOST}!"),
    ]
    rewritten_df = rewrite(
        create_messages_df(spark, [with_fields(a="x"), {"host": "h"}]), rules
    )
    assert values(rewritten_df, "host") == ["x", "h"]
    assert [as_dict(pairs) for pairs in values(rewritten_df, set_fields())] == [
        {"b": "x!"},
        {"b": "h!"},
    ]


def test_globs_support_only_star_and_question_mark_wildcards(spark):
    df = create_messages_df(
        spark,
        [
            {
                "pairs": [
                    (name, "v") for name in ("a_1", "ab1", "a%", "a\\x", "a_12", "b\n1")
                ]
            }
        ],
    )
    [selected] = values(
        select_pairs(df, Selection(keys=["a_?", "a%", "a\\*", "b*"])), "selected"
    )
    assert list(as_dict(selected)) == ["a%", "a\\x", "a_1", "b\n1"]


def test_override_source_is_idempotent(spark):
    df = create_messages_df(
        spark,
        [{"source": "s", "host": "h", "program": "p"}, {"source": "t", "host": "h"}],
    )
    overridden_df = override_source(df, "s", host="")
    assert [
        (row["host"], row["program"]) for row in records(overridden_df, "msg_id")
    ] == [("", "p"), ("h", None)]
    assert_same_rows(
        records(override_source(overridden_df, "s", host="")), records(overridden_df)
    )


def test_failed_casts_are_counted_per_policy(spark, output):
    df = create_messages_df(
        spark, [with_fields(n="42"), with_fields(n="x"), with_fields(n="")]
    )
    counts = {
        policy: tuple(metrics.values())
        for policy, metrics in write_casts(df, "n", [*OnError], output).report.items()
    }
    assert counts == {
        "drop-message": (1, 1),
        "drop-property": (1, 0),
        "fallback-to-string": (1, 0),
    }


def test_backlog_ids_account_for_evicted_messages(spark):
    assert values(
        build_backlog(create_messages_df(spark, ["m"] * 250)), "entry_id"
    ) == list(range(150, 250))


def test_feed_is_well_formed_xml(spark):
    feed = Feed("Q&A 100%", "<${HOST}>", "${MESSAGE}", link="x?a&b")
    [row] = records(
        render_atom_feed(
            build_backlog(
                with_entry_texts(create_messages_df(spark, ["]]> & %d", None]), feed)
            ),
            feed,
        )
    )
    title, link, *entries = ElementTree.fromstring(row["feed"])
    assert (title.text, link.text) == ("Q&A 100%", "x?a&b")
    assert [[element.text for element in entry] for entry in entries] == [
        ["<>", "]]> & %d", "0"],
        ["<>", None, "1"],
    ]


def test_feed_entries_escape_control_characters(spark):
    feed = Feed("t", "t", "${MESSAGE}")
    entries_df = build_backlog(
        with_entry_texts(
            create_messages_df(spark, ["\x1b[1m\t\x85\x7f\x9f\x01&"]), feed
        )
    )
    assert (
        "<description>&#x1b;[1m\t\x85&#x7f;&#x9f;&#x1;&amp;<"
        in render_atom_feed(entries_df, feed).first().feed
    )


@pytest.mark.parametrize(
    "count, size, expected",
    [
        (250, 100, [(99, True), (100, True), (51, False)]),
        (5, 3, [(2, True), (3, True)]),
        (2, 1, [(1, True), (1, True)]),
    ],
)
def test_bulk_request_sizes(spark, count, size, expected):
    requests = records(
        build_bulk_requests(
            create_messages_df(spark, [f"line\n{i}" for i in range(count)]),
            BulkSettings(size),
        ),
        "batch_no",
    )
    assert [
        (len(request["msg_ids"]), request["is_full"]) for request in requests
    ] == expected
    documents = [
        json.loads(line)
        for request in requests
        for line in request["body"].split("\n")[2::2]
    ]
    assert [document["@message"] for document in documents] == [
        f"line\n{i}" for i in range(count)
    ]


def test_start_hue_offsets_palette(spark):
    legend_df = build_color_legend(
        create_messages_df(spark, ["b", "a", "b"]),
        col("message"),
        start_hue=0.618033988749895,
    )
    assert values(legend_df, "color", "key_no") == ["92F20C", "F20CD5"]


@pytest.mark.parametrize("limit", [MAX_TIMELINE_ENTRIES, 0])
def test_failover_selects_next_available_partition(spark, limit):
    intervals = [(1, 10, None), (2, 10, 40), (0, 20, 30), (3, 20, 30)]
    outages = [
        {
            "topic": "t",
            "partition_no": partition,
            "down_from": timestamp_at(start),
            "down_until": end and timestamp_at(end),
        }
        for partition, start, end in intervals
    ]
    messages_df = create_messages_df(
        spark, [{"recvd": timestamp_at(second)} for second in (9, 10, 20, 30, 40)]
    ).withColumn("wanted", lit(1))
    routed_rows = records(
        assign_failover_partitions(
            messages_df, create_df(spark, "partition_outages", outages), "t", 4, limit
        ),
        "msg_id",
    )
    assert [(row["partition_no"], row["is_available"]) for row in routed_rows] == [
        (1, True),
        (3, True),
        (0, False),
        (3, True),
        (2, True),
    ]


def test_failover_strategies_return_same_rows(spark, any_dir):
    messages_df = read_table(spark, any_dir, "log_messages").select(
        "msg_id", "recvd", pmod(F.hash("host"), 8).alias("wanted")
    )
    outages_df = read_table(spark, any_dir, "partition_outages")
    search_rows, scan_rows = (
        records(assign_failover_partitions(messages_df, outages_df, "events", 8, limit))
        for limit in (MAX_TIMELINE_ENTRIES, 0)
    )
    assert_same_rows(scan_rows, search_rows)


def test_line_assembly_is_independent_of_frame_and_batch_boundaries(spark):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices("ab\ré", k=rng.choice([0, 3, 200]))) for _ in range(60)
    ]
    text = "".join(line + "\r\n" for line in lines) + "unfinished"
    boundaries = [0, *sorted(rng.choices(range(len(text)), k=400)), len(text)]
    frames = [
        {
            "frame_id": i,
            "recvd": timestamp_at(i // 7),
            "socket": "s",
            "payload": text[start:end],
        }
        for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]

    received, carryover_df = [], None
    for batch in (frames[:150], frames[150:151], [], frames[151:]):
        complete_lines_df, carryover_df = assemble_lines(
            create_df(spark, "socket_frames", batch), carryover_df
        )
        received += records(complete_lines_df, "line_no")
    assert [(row["line_no"], row["message"]) for row in received] == list(
        enumerate(lines, start=1)
    )
    assert (
        "".join(
            values(carryover_df.filter("payload is not null"), "payload", "frame_id")
        )
        == "unfinished"
    )


@pytest.mark.parametrize("seconds, expected", [(7, 142), (0.9, 1000)])
def test_line_rate_uses_whole_seconds(spark, seconds, expected):
    frames = [
        {
            "frame_id": i,
            "recvd": timestamp_at(i * seconds),
            "socket": "s",
            "payload": "x\n" * 500,
        }
        for i in (0, 1)
    ]
    assert values(
        line_rates(create_df(spark, "socket_frames", frames)), "per_second", "socket"
    ) == [expected]


def test_first_tick_is_one_period_after_start(spark):
    runs_df = create_df(
        spark,
        "timer_runs",
        [{"run_id": 1, "started": timestamp_at(0), "stopped": timestamp_at(60)}],
    )
    assert values(generate_ticks(runs_df), "tick_at", "tick_no") == [
        timestamp_at(second) for second in range(10, 61, 10)
    ]


def test_long_timer_run_is_distributed_across_partitions(spark):
    count = 40 * TICKS_PER_CHUNK + 1
    ticks_df = generate_ticks(
        create_df(
            spark,
            "timer_runs",
            [
                {
                    "run_id": 1,
                    "started": timestamp_at(0),
                    "stopped": timestamp_at(count),
                    "freq_s": 1,
                }
            ],
        )
    )
    assert (
        tuple(
            ticks_df.agg(
                F.count("*"), count_distinct("tick_no"), F.max("tick_no")
            ).first()
        )
        == (count,) * 3
    )
    assert (
        ticks_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < count / 3
    )


@pytest.mark.parametrize(
    "severities, expected",
    [
        ([None, None], [None, None]),
        (["err", None], ["err", "err"]),
        (["err", "info"], ["err", "info"]),
    ],
)
def test_reloaded_severity_model_predicts_training_labels(
    spark, output, severities, expected
):
    training_rows = [
        {"message": text, "severity": severity}
        for text, severity in zip(["job j1x rc=1", "job j2y rc=0"], severities)
    ]
    SeverityModel.train(create_messages_df(spark, training_rows)).save(output)
    unseen_df = create_messages_df(spark, ["job j77z rc=1", "job j78z rc=0"])
    assert (
        values(SeverityModel.load(spark, output).predict(unseen_df), "predicted")
        == expected
    )
