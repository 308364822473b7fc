"""Tests for built-in queries with no SQL equivalent, checked against brute-force results or accuracy guarantees."""

import json
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from math import sqrt

import pyarrow.parquet as pq
import pytest

from logflow.patterns.library import load_library
from logflow.plans import insight, live, parsing, sending, sql, state
from logflow.sources.tables import read_table
from tests import brute_force
from tests.support import (
    create_arrow_table,
    as_dict,
    assert_same_rows,
    get_fields,
    records,
    run_sql,
    read_table_rows,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_parse_job_matches_brute_force(spark, data_dir):
    columns = ("msg_id", "rule_id", "tags", "fields")
    expected = [
        {name: message[name] for name in columns}
        for message in brute_force.parse_messages(data_dir)
    ]
    assert_same_rows(records(parsing.grok_parse_job(spark, data_dir)), expected)


def test_socket_log_path_matches_brute_force(spark, data_dir):
    lines = [
        {**line, "tags": [], "pairs": []}
        for line in run_sql(sql.SOCKET_LINES, data_dir).to_pylist()
    ]
    expected = []
    for line in brute_force.parse_messages(data_dir, messages=lines):
        fields = as_dict(line["fields"]) | (
            {"MESSAGE": line["message"]} if line["message"] else {}
        )
        checksum = zlib.crc32(f"{line['socket']}/{fields.get('client', '')}".encode())
        passthrough = {
            name: line[name] for name in ("socket", "line_no", "rule_id", "tags")
        }
        record = {
            "topic": "logs",
            "key": checksum.to_bytes(4, "little"),
            "partition_no": checksum % 8,
            "value": fields,
        }
        expected.append(passthrough | record)
    rows = records(parsing.socket_log_path(spark, data_dir))
    assert_same_rows(
        [{**row, "value": json.loads(row["value"])} for row in rows], expected
    )


@pytest.mark.parametrize("query", [live.stream_ticks, live.stream_probe])
def test_timers_use_wall_clock_time(spark, small_dir, query):
    timers = {
        timer["run_id"]: timer for timer in read_table_rows(small_dir, "timer_runs")
    }
    periods = {
        run_id: max(timer["freq_s"] or 0, 0) or 10 for run_id, timer in timers.items()
    }
    test_start = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    rows = records(query(spark, small_dir))

    [stream_start] = {
        row["tick_at"] - timedelta(seconds=row["tick_no"] * periods[row["run_id"]])
        for row in rows
    }
    assert test_start <= stream_start and max(
        row["tick_at"] for row in rows
    ) <= datetime.now(UTC).replace(tzinfo=None)
    due_run_ids = {
        run_id
        for run_id, timer in timers.items()
        if periods[run_id] <= 10 and timer["host_override"] != ""
    }
    assert due_run_ids and due_run_ids <= {row["run_id"] for row in rows}


def test_job_chains_match_brute_force(spark, data_dir):
    expected = brute_force.resolve_job_owners(read_table_rows(data_dir, "log_messages"))
    assert_same_rows(records(state.state_chain_resolve(spark, data_dir)), expected)


def test_mined_templates_match_brute_force(spark, data_dir):
    expected = brute_force.mine_templates(brute_force.get_unmatched_messages(data_dir))
    assert_same_rows(records(parsing.pattern_mining(spark, data_dir)), expected)


def test_suggested_rules_achieve_reported_coverage(spark, data_dir):
    suggestions = records(parsing.rule_suggestion(spark, data_dir), "place")
    library = load_library(read_table(spark, data_dir, "pattern_lines"))
    texts = [
        message["message"] or ""
        for message in brute_force.get_unmatched_messages(data_dir)
    ]

    unmatched = texts
    for suggestion in suggestions:
        regex, _ = brute_force.compile_pattern(suggestion["pattern_text"], library)
        still_unmatched = [text for text in unmatched if not regex.search(text)]
        assert suggestion["messages"] == len(unmatched) - len(still_unmatched)
        assert suggestion["share"] == pytest.approx(suggestion["messages"] / len(texts))
        unmatched = still_unmatched
    assert len(unmatched) < 0.7 * len(texts)


def test_unmatched_sample_covers_every_program_and_is_unbiased(spark, data_dir):
    population = defaultdict(dict)
    sampled_ids = defaultdict(list)
    for message in brute_force.get_unmatched_messages(data_dir):
        population[message["program"]][message["msg_id"]] = message["message"]
    for row in records(parsing.unmatched_sample(spark, data_dir)):
        group = population[row["program"]]
        assert (row["message"], row["unmatched"]) == (group[row["msg_id"]], len(group))
        sampled_ids[row["program"]].append(row["msg_id"])

    in_lower_half = []
    for program, group in population.items():
        assert (
            len(sampled_ids[program])
            == len(set(sampled_ids[program]))
            == min(20, len(group))
        )
        if len(group) > 20:
            in_lower_half += [
                sorted(group).index(msg_id) < len(group) / 2
                for msg_id in sampled_ids[program]
            ]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) <= 2 * sqrt(
        len(in_lower_half)
    )


def test_random_partitions_are_balanced_for_every_host(spark, data_dir):
    messages = {
        message["msg_id"]: message
        for message in read_table_rows(data_dir, "log_messages")
    }
    rows = records(sending.partition_random(spark, data_dir))
    assert sorted(row["msg_id"] for row in rows) == sorted(messages)

    counts_by_group = defaultdict(Counter)
    for row in rows:
        message = messages[row["msg_id"]]
        assert 0 <= row["record_key"] < 2**31
        assert (row["partition_no"], row["value"]) == (
            row["record_key"] % 8,
            message["message"] or "",
        )
        for group in ("all hosts", message["host"]):
            counts_by_group[group][row["partition_no"]] += 1
    for counts in counts_by_group.values():
        expected_count = counts.total() / 8
        assert all(
            abs(counts[partition] - expected_count) <= 5 * sqrt(expected_count) + 3
            for partition in range(8)
        )


def test_topic_receipts_account_for_every_record(spark, data_dir):
    source_counts = Counter(
        message["source"] for message in read_table_rows(data_dir, "log_messages")
    )
    expected, received = Counter(), Counter()
    for destination in read_table_rows(data_dir, "destinations"):
        if (
            destination["driver"] == "topic"
            and destination["target"]
            and destination["width"]
        ):
            expected[destination["target"]] += sum(
                source_counts[source] for source in set(destination["sources"]) - {None}
            )
    for receipt in records(sending.topic_sync_delivery_job(spark, data_dir)):
        assert receipt["is_sent"] is False
        received[receipt["topic"]] += receipt["records"]
    assert received == expected


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    received_at = {
        message["msg_id"]: message["recvd"]
        for message in read_table_rows(data_dir, "log_messages")
    }
    latencies = defaultdict(dict)
    for attempt in sorted(
        read_table_rows(data_dir, "delivery_attempts"),
        key=lambda attempt: attempt["attempted"],
    ):
        if attempt["outcome"] == "success" and attempt["msg_id"] in received_at:
            latency = attempt["attempted"] - received_at[attempt["msg_id"]]
            latencies[attempt["dest_id"]].setdefault(
                attempt["msg_id"], latency // latency.resolution
            )

    rows = records(sending.delivery_latency_quantiles(spark, data_dir))
    assert sorted(row["dest_id"] for row in rows) == sorted(latencies)
    for row in rows:
        sorted_latencies = sorted(latencies[row["dest_id"]].values())
        assert (row["delivered"], row["max_us"]) == (
            len(sorted_latencies),
            sorted_latencies[-1],
        )
        tolerance = 0.001 * len(sorted_latencies) + 1
        for name, quantile in {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}.items():
            min_rank = bisect_left(sorted_latencies, row[name]) + 1
            max_rank = bisect_right(sorted_latencies, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_latencies)
                <= max_rank + tolerance
            )


def test_field_profile_has_exact_counts_and_cardinality_within_tolerance(
    spark, data_dir
):
    values_by_field = defaultdict(list)
    for message in read_table_rows(data_dir, "log_messages"):
        for name, value in get_fields(message).items():
            values_by_field[name].append(value)

    def is_int32(text: str) -> bool:
        unsigned = text[1:] if text[0] in "+-" else text
        return (
            unsigned.isascii() and unsigned.isdigit() and -(2**31) <= int(text) < 2**31
        )

    rows = records(insight.field_cardinality(spark, data_dir))
    assert sorted(row["name"] for row in rows) == sorted(values_by_field)
    for row in rows:
        field_values = values_by_field[row["name"]]
        assert (row["messages"], row["int_values"]) == (
            len(field_values),
            sum(map(is_int32, field_values)),
        )
        assert row["distinct_values"] == pytest.approx(
            len(set(field_values)), rel=0.03, abs=1
        )


@pytest.mark.parametrize("odd_severities", [0, 1000])
def test_severity_model_halves_baseline_error_on_holdout_day(
    spark, medium_dir, tmp_path, odd_severities
):
    messages = read_table_rows(medium_dir, "log_messages")
    last_day = max(message["recvd"] for message in messages).date()
    training_rows = [
        message
        for message in messages
        if message["severity"] is not None and message["recvd"].date() < last_day
    ]
    # Inject unique invalid severity labels to simulate a faulty sender.
    for i, message in enumerate(training_rows[::7][:odd_severities]):
        message["severity"] = f"level {i}"
    pq.write_table(
        create_arrow_table("log_messages", messages), tmp_path / "log_messages.parquet"
    )
    assert len({message["severity"] for message in training_rows}) > odd_severities
    majority_class = Counter(
        message["severity"] for message in training_rows
    ).most_common(1)[0][0]

    rows = records(insight.severity_classifier(spark, str(tmp_path)))
    assert sorted(row["msg_id"] for row in rows + training_rows) == sorted(
        message["msg_id"] for message in messages
    )
    labeled_rows = [row for row in rows if row["severity"] is not None]
    error_count = sum(row["predicted"] != row["severity"] for row in labeled_rows)
    assert (
        error_count
        <= sum(row["severity"] != majority_class for row in labeled_rows) / 2
    )


def test_predicted_severity_depends_only_on_message_text(spark, awkward_dir):
    text_by_id = {
        message["msg_id"]: message["message"] or ""
        for message in read_table_rows(awkward_dir, "log_messages")
    }
    predictions = {
        (text_by_id[row["msg_id"]], row["predicted"])
        for row in records(insight.severity_classifier(spark, awkward_dir))
    }
    assert len(predictions) == len({text for text, _ in predictions})
