"""Tests for reporting queries using small datasets and hand-calculated expected results."""

import zlib

import pyarrow.parquet as pq
import pytest

from logflow.plans import collecting, insight, parsing, sending, state
from tests.support import (
    START_TIME,
    create_arrow_table,
    timestamp_at,
    build_message_rows,
    records,
)

HOUR = 3600


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that writes the input tables, runs a query and returns its rows as sorted tuples."""

    def run_query(query, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            pq.write_table(create_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return sorted(
            tuple(row.values()) for row in records(query(spark, str(tmp_path)))
        )

    return run_query


def build_poll_rows(*row_overrides: dict) -> list[dict]:
    return [
        {"poll_id": poll_id, "monitor_id": 1, "probe": "p", **overrides}
        for poll_id, overrides in enumerate(row_overrides)
    ]


def attempts(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("dest_id", "msg_id", "attempt", "outcome", "attempted"), row))
        for row in rows
    ]


def test_login_alerts_fire_on_every_fifth_failure_since_last_success(answer):
    failure = "login failed for stranger eve from a port 1"
    success = "login ok for ann from a port 22"
    texts = (
        [failure] * 4
        + [success]
        + [failure] * 3
        + ["login ok for bob from b port 1", "noise"]
        + [failure] * 8
    )
    assert answer(
        parsing.login_failure_alerts, log_messages=build_message_rows(texts)
    ) == [
        (12, "a", "eve", 5, timestamp_at(6), timestamp_at(12)),
        (17, "a", "eve", 10, timestamp_at(6), timestamp_at(17)),
    ]


def test_traffic_is_attributed_to_session_user_as_of_each_message(answer):
    message_fields = [
        {"session": "s", "bytes": "1"},
        {"session": "s", "user": "ann"},
        {"session": "s", "bytes": "20"},
        {"session": "t", "user": "ann", "bytes": "-3"},
        {"session": "s", "user": "bob", "bytes": "300"},
        {"user": "cid", "bytes": "4000"},
    ]
    messages = build_message_rows(
        [{"pairs": list(fields.items())} for fields in message_fields]
    )
    day = START_TIME.date()
    assert answer(state.user_traffic, log_messages=messages) == [
        (day, "", 2, 1, 4001, 0),
        (day, "ann", 2, 2, 20, 1),
        (day, "bob", 1, 1, 300, 0),
    ]


def test_silent_hosts_reports_closed_and_ongoing_gaps_of_three_full_hours(answer):
    arrivals = [("a", 0.9), ("a", 3), ("a", 7.5), ("b", 6), ("", 9), (None, 0)]
    messages = build_message_rows(
        [
            {"host": host, "recvd": timestamp_at(hours * HOUR)}
            for host, hours in arrivals
        ]
    )
    gaps = answer(insight.silent_hosts, log_messages=messages)
    assert gaps == [
        ("a", timestamp_at(4 * HOUR), 3, False),
        ("b", timestamp_at(7 * HOUR), 3, True),
    ]


def test_probe_gaps_round_half_up_and_count_failed_polls_as_missed(answer):
    polls = build_poll_rows(
        {"polled": timestamp_at(0)},
        {"polled": timestamp_at(14.9), "freq_s": 0},
        {"polled": timestamp_at(29.9)},
        {"polled": timestamp_at(35), "error_text": ""},
        {"polled": timestamp_at(50), "freq_s": 5},
    )
    assert answer(collecting.probe_gaps, probe_results=polls * 2) == [
        (2, 1, timestamp_at(14.9), timestamp_at(29.9), 1),
        (4, 1, timestamp_at(29.9), timestamp_at(50), 3),
    ]


def test_counter_rates_skip_invalid_readings_and_detect_resets(answer):
    readings = [(0, "100"), (1, "many"), (2.5, "150"), (2.5, "160"), (10, "7")]
    polls = build_poll_rows(
        *(
            {
                "polled": timestamp_at(s),
                "kind": "table",
                "entries": [("rx_bytes", "number", v)],
            }
            for s, v in readings
        )
    )
    assert answer(collecting.probe_counter_rates, probe_results=polls * 2) == [
        (2, "rx_bytes", 1, 50, 2.5, 20.0),
        (3, "rx_bytes", 1, 10, 0.0, None),
        (4, "rx_bytes", 1, None, 7.5, None),
    ]


def test_top_processes_sum_memory_per_listing_and_break_ties_by_name(answer):
    first_sample = [
        ("web", 5),
        ("web", 6),
        ("db", 9),
        ("b", 2),
        ("a", 2),
        ("c", 2),
        ("d", 1),
        ("huge", "1.2g"),
    ]
    bodies = [
        "".join(f"\n1 0 {rss} 0 {name} -x" for name, rss in sample)
        for sample in (first_sample, [("web", 7)])
    ]
    listings = [f"1 1 999 1 header{body}" for body in bodies]
    listing_rows = [
        {"sample_id": sample_id, "polled": timestamp_at(sample_id), "listing": text}
        for sample_id, text in enumerate(listings)
    ]
    assert [
        row[2:]
        for row in answer(
            collecting.process_usage_top, process_listings=listing_rows * 2
        )
    ] == [
        (1, "web", 11, 2, 2),
        (2, "db", 9, 1, 1),
        (3, "a", 2, 1, 1),
        (4, "b", 2, 1, 1),
        (5, "c", 2, 1, 1),
    ]


def test_delivery_stats_prefer_success_over_drop_and_zero_fill_idle_destinations(
    answer,
):
    attempt_rows = attempts(
        (1, 1, 1, "drop"), (1, 1, 2, "success"), (1, 2, 1, "drop"), (1, 3, 4, "error")
    )
    attempt_rows += attempts((9, 1, 1, "drop"))
    destinations = [
        {"dest_id": 1, "dest_name": "busy"},
        {"dest_id": 2, "dest_name": "idle"},
    ]
    assert answer(
        sending.delivery_stats,
        delivery_attempts=attempt_rows * 2,
        destinations=destinations,
    ) == [
        (1, "busy", 4, 3, 1, 1, 1),
        (2, "idle", 0, 0, 0, 0, 0),
    ]


def test_partition_balance_includes_empty_partitions(answer):
    messages = build_message_rows(
        [{"host": "hello", "message": "é"}] * 3 + [{"host": None}]
    )
    rows = answer(insight.partition_balance, log_messages=messages)
    assert len(rows) == 120
    assert [row[2:] for row in rows if row[:2] == ("host", 8) and row[3]] == [
        (0, 1, 1, 0, 2.0),
        (6, 3, 1, 6, 6.0),
    ]


def test_queue_depth_reports_backlog_in_hours_without_activity(answer):
    arrivals = [("s", 1), ("s", 2), ("s", 3), ("t", 2 * HOUR)]
    messages = build_message_rows(
        [
            {"source": source, "recvd": timestamp_at(second)}
            for source, second in arrivals
        ]
    )
    attempt_rows = attempts(
        (1, 1, 1, "success", timestamp_at(9)),
        (1, 2, 1, "error", timestamp_at(HOUR)),
        (1, 2, 2, "drop", timestamp_at(3 * HOUR)),
    )
    destinations = [
        {"dest_id": dest_id, "sources": [source], "acked": True}
        for dest_id, source in enumerate("st", 1)
    ]
    hourly_depths = answer(
        sending.delivery_queue_depth,
        log_messages=messages,
        delivery_attempts=attempt_rows,
        destinations=destinations,
    )
    assert hourly_depths == [
        (1, timestamp_at(0), 3, 1, 3, 2),
        (1, timestamp_at(HOUR), 0, 0, 2, 2),
        (1, timestamp_at(2 * HOUR), 0, 0, 2, 2),
        (1, timestamp_at(3 * HOUR), 0, 1, 2, 1),
        (2, timestamp_at(2 * HOUR), 1, 0, 1, 1),
        (2, timestamp_at(3 * HOUR), 0, 0, 1, 1),
    ]


def test_line_split_across_frames_is_reassembled_with_topic_and_crc32_key(answer):
    payloads = enumerate(["from 1", "0\nx"])
    frames = [
        {
            "frame_id": frame_id,
            "recvd": timestamp_at(frame_id),
            "socket": "s",
            "payload": text,
        }
        for frame_id, text in payloads
    ]
    rules = [
        {
            "rule_id": 4,
            "ruleset": "main",
            "pattern_text": "from %{N:client}",
            "tags": ["seen"],
        }
    ]
    pattern_lines = [{"line_id": 1, "origin": "custom", "line_text": "N [0-9]+"}]
    checksum = zlib.crc32(b"s/10")
    value = '{"MESSAGE":"from 10","client":"10"}'
    assert answer(
        parsing.socket_log_path,
        socket_frames=frames,
        match_rules=rules,
        pattern_lines=pattern_lines,
    ) == [
        (
            "s",
            1,
            4,
            ["seen"],
            "logs",
            checksum.to_bytes(4, "little"),
            checksum % 8,
            value,
        )
    ]
