"""Tests for streaming jobs, including failure recovery and restarts."""

import time
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from logflow import ConfigError
from logflow.functions.fields import field
from logflow.operators.bulk import BulkSettings
from logflow.operators.feed import Feed
from logflow.operators.records import SetField, rewrite, to_events
from logflow.operators.routing import Destination, route_payloads
from logflow.operators.topics import Topic
from logflow.patterns.parser import Parser
from logflow.patterns.rules import Rule
from logflow.scripting import examples
from logflow.scripting.api import Script, StartError
from logflow.scripting.destination import ScriptDestination
from logflow.scripting.sender import Sender
from logflow.sources.tables import read_with_schema, read_stream_with_schema
from logflow.storage.folders import Folder
from logflow.streaming.forwarding import FanOut, JsonArchive, LiveHistory, ScriptStream
from logflow.streaming.ordered import (
    BulkPacker,
    KeyedCounter,
    KeyedState,
    OrderedTopicSend,
    SocketIngest,
)
from logflow.streaming.summaries import (
    DeliveryStatus,
    FeedBacklog,
    HourlyCoverage,
    ProbeGauges,
    SocketIntake,
)
from logflow.streaming.timers import Heartbeats, Monitor, wall_clock
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    create_df,
    build_message_rows,
    records,
    read_text_lines,
    values,
)

DESTINATIONS = [
    Destination(dest_id, "output", "file", ["s"], "folder") for dest_id in (1, 2, 3)
]
MESSAGES = build_message_rows(
    [
        {
            "source": "s",
            "host": "ab"[i % 2],
            "message": f"m{i}",
            "pairs": [("user", f"u{i}")] * (i % 5 == 0),
        }
        for i in range(14)
    ]
)
FRAMES = [
    {"frame_id": i, "recvd": timestamp_at(i), "socket": "s", "payload": payload}
    for i, payload in enumerate(["a\nb", "c\r", "\nd", "e\n", "f\ng"] * 2)
]
POLLS = [
    {
        "poll_id": i,
        "monitor_id": i % 3,
        "polled": timestamp_at(-i),
        "kind": "number",
        "scalar_text": str(i),
    }
    for i in range(14)
]
ATTEMPTS = [
    {"msg_id": i % 2, "dest_id": 1, "attempt": 30 * (i % 5), "outcome": "error"}
    for i in range(14)
]


class Inbox:
    def __init__(self, spark, folder: Path, table: str = "log_messages"):
        self.spark = spark
        self.folder = folder
        self.table = table
        self._numbers = count()
        folder.mkdir()

    def receive(self, rows: list[dict]) -> None:
        pq.write_table(
            create_arrow_table(self.table, rows),
            self.folder / f"{next(self._numbers)}.parquet",
        )

    def feed(self, job, **read_limits):
        query = job.start(
            read_stream_with_schema(
                self.spark, str(self.folder), self.table, **read_limits
            )
        )
        query.awaitTermination()
        return query.lastProgress


JOBS = {
    "state": lambda spark, output: KeyedState(
        spark, output, col("host"), field("user")
    ),
    "counter": lambda spark, output: KeyedCounter(spark, output, col("host")),
    "bulk": lambda spark, output: BulkPacker(spark, output, BulkSettings(3)),
    "backlog": lambda spark, output: FeedBacklog(spark, output, size=3),
    "coverage": lambda spark, output: HourlyCoverage(
        spark, output, Parser(spark, [Rule(1, "1")], {})
    ),
    "fan out": lambda spark, output: FanOut(spark, output, DESTINATIONS),
    "history": LiveHistory,
    "socket ingest": SocketIngest,
    "socket intake": SocketIntake,
    "gauges": ProbeGauges,
    "status": DeliveryStatus,
    "ordered send": lambda spark, output: OrderedTopicSend(
        spark,
        output,
        Topic("t", 2, "${HOST}"),
        Sender(examples.recording_sender, receipt_type=examples.RECORDED_TYPE),
        create_df(spark, "partition_outages", []),
        slice_records=4,
    ),
}
INPUTS = {
    "socket ingest": ("socket_frames", FRAMES),
    "socket intake": ("socket_frames", FRAMES),
    "gauges": ("probe_results", POLLS),
    "status": ("delivery_attempts", ATTEMPTS),
}


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_output_with_failure_after_every_commit(
    spark, tmp_path, monkeypatch, name
):
    table, rows = INPUTS.get(name, ("log_messages", MESSAGES))
    inbox = Inbox(spark, tmp_path / "inbox", table)
    commit = Folder.move_to

    def commit_then_fail(staging_dir, target):
        commit(staging_dir, target)
        raise InterruptedError("stopped by the test")

    failure_count = 0
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_to", commit_then_fail)
        for batch in (rows[:7], rows[7:]):
            inbox.receive(batch)
            while True:
                try:
                    inbox.feed(JOBS[name](spark, str(tmp_path / "stopped")))
                    break
                except StreamingQueryException as error:
                    failure_count += 1
                    assert "stopped by the test" in str(error) and failure_count < 12
    baseline_job = JOBS[name](spark, str(tmp_path / "undisturbed"))
    inbox.feed(baseline_job)

    assert failure_count >= 2
    assert not baseline_job.read().isEmpty()
    assert_same_rows(
        records(JOBS[name](spark, str(tmp_path / "stopped")).read()),
        records(baseline_job.read()),
    )


@pytest.mark.parametrize(
    "name, column, expected",
    [("state", "state_value", "u7"), ("counter", "counter", 2)],
)
def test_hot_key_is_split_and_small_batch_accesses_state_only_for_its_keys(
    spark, tmp_path, output, configure, name, column, expected
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    inbox = Inbox(spark, tmp_path / "inbox")
    job = JOBS[name](spark, output)
    skewed_rows = [
        {"host": f"h{i}", "pairs": [("user", f"u{i}")]} for i in range(1000)
    ] + [{"host": "h0"}] * 5000
    inbox.receive(build_message_rows(skewed_rows))
    inbox.feed(job)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(output, "records").rglob("part-*")
        )
        < 2400
    )

    inbox.receive(
        build_message_rows(
            [{"host": "h7"}, {"host": "new", "pairs": [("user", "ann")]}], first_id=9000
        )
    )
    [state_metrics] = inbox.feed(job).stateOperators
    assert state_metrics.numRowsTotal == 1001 and state_metrics.numRowsUpdated <= 2
    assert state_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert values(job.read().filter("msg_id = 9000"), column) == [expected]


def test_bulk_requests_span_empty_partial_and_full_micro_batches(
    spark, tmp_path, output
):
    inbox = Inbox(spark, tmp_path / "inbox")
    job = BulkPacker(spark, output, BulkSettings(4))
    for batch in (MESSAGES[:3], [], MESSAGES[3:4], MESSAGES[4:5], MESSAGES[5:9]):
        inbox.receive(batch)
        inbox.feed(job)
    assert values(job.read(), "msg_ids", "batch_no") == [[1, 2, 3], [4, 5, 6, 7]]


def test_bulk_packer_scans_batch_at_most_twice_and_leaves_nothing_cached(
    spark, tmp_path, output, configure
):
    # The empty-batch check reads up to this many extra rows.
    configure({"spark.sql.parquet.columnarReaderBatchSize": 10})
    inbox = Inbox(spark, tmp_path / "inbox")
    job = BulkPacker(spark, output)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    for first_id in (1, 451):
        inbox.receive(build_message_rows(["m", None, ""] * 150, first_id))
        assert 450 <= inbox.feed(job).numInputRows <= 2 * 450 + 10
    assert sum(values(job.read(), "msg_ids", "batch_no"), []) == list(range(1, 900))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_archive_is_preserved_across_config_reload_and_idle_restart(
    spark, tmp_path, output
):
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.receive(MESSAGES[:1])
    inbox.feed(JsonArchive(spark, output, "all", ["msg_id"]))
    inbox.receive(MESSAGES[1:2])
    reloaded_job = JsonArchive(spark, output, "all", ["msg_id", "host"])
    inbox.feed(reloaded_job)
    inbox.feed(reloaded_job)

    assert values(reloaded_job.read(), "host") == [None, "b"]
    assert sorted(read_text_lines(output)) == [
        '{"msg_id":1}',
        '{"msg_id":2,"host":"b"}',
    ]


def test_rejects_existing_output_without_checkpoint(spark, tmp_path, output):
    job = LiveHistory(spark, output)
    job.process(
        create_df(
            spark,
            "msg_id bigint, line string",
            [{"msg_id": 1, "line": "from another run"}],
        ),
        0,
    )
    with pytest.raises(ConfigError, match="no checkpoint"):
        Inbox(spark, tmp_path / "inbox").feed(job)


def test_socket_intake_respects_max_files_per_trigger(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path / "inbox", "socket_frames")
    job = SocketIntake(spark, output)
    for offset in range(0, 10, 2):
        inbox.receive(FRAMES[offset : offset + 2])
    inbox.feed(job, max_files=2)
    assert values(job.read(by="batch_id"), "frames", "batch_id") == [4, 4, 2]


def test_feed_is_published_per_batch_and_late_messages_increase_entry_ids(
    spark, tmp_path, output
):
    inbox = Inbox(spark, tmp_path / "inbox")
    job = FeedBacklog(spark, output, 1, Feed("t", "t", "${MESSAGE}"))
    for batch, entry_id in ((MESSAGES[5:7], 1), (MESSAGES[:5], 6)):
        inbox.receive(batch)
        inbox.feed(job)
        assert (
            f"<description>m6</description>\n <id>{entry_id}</id>"
            in Path(output, "feed/feed.xml").read_text()
        )


def test_start_handler_failure_aborts_stream(spark, tmp_path, output):
    job = ScriptStream(
        spark, output, ScriptDestination(Script(print, start=lambda worker: 1 / 0))
    )
    with pytest.raises(StartError):
        Inbox(spark, tmp_path / "inbox").feed(job)


def test_stateless_operators_match_in_batch_and_streaming(spark, tmp_path):
    def apply_pipeline(source_df):
        parsed_df = Parser(
            spark, [Rule(1, "m%{N:n}", ["seen"])], {"N": "[0-9]+"}
        ).parse(source_df)
        return route_payloads(
            to_events(rewrite(parsed_df, [SetField(".eventv1.type", "${n}")])),
            DESTINATIONS,
        )

    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.receive(MESSAGES)
    writer = apply_pipeline(
        read_stream_with_schema(spark, str(inbox.folder), "log_messages")
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    expected = records(
        apply_pipeline(read_with_schema(spark, str(inbox.folder), "log_messages"))
    )
    assert_same_rows(records(spark.read.parquet(str(tmp_path / "out"))), expected)


def test_running_timer_ticks_on_wall_clock(spark, output):
    def utc_now():
        return datetime.now(UTC).replace(tzinfo=None)

    start_time = utc_now()
    job = Heartbeats(
        spark,
        output,
        create_df(
            spark, "timer_runs", [{"run_id": 1, "started": start_time, "freq_s": 1}]
        ),
    )
    query = job.start(wall_clock(spark), every="1 second")
    try:
        while job.read().count() < 3 and utc_now() < start_time + timedelta(seconds=90):
            time.sleep(0.5)
    finally:
        query.stop()

    tick_times = values(job.read(), "tick_at", "tick_no")
    assert len(tick_times) >= 3 and tick_times[-1] <= utc_now()
    assert tick_times == [
        start_time + timedelta(seconds=i + 1) for i in range(len(tick_times))
    ]


def process_clock_batch(job, batch_id: int, *seconds: int) -> None:
    job.process(
        create_df(
            job.spark,
            "now timestamp_ntz",
            [{"now": timestamp_at(second)} for second in seconds],
        ),
        batch_id,
    )


def test_no_duplicate_ticks_on_batch_replay_or_clock_rollback(spark, output):
    timers_df = create_df(
        spark,
        "timer_runs",
        [
            {"run_id": 1, "started": timestamp_at(0), "host": "h"},
            {"run_id": 2, "started": timestamp_at(15)},
        ],
    )
    job = Monitor(spark, output, timers_df, examples.uptime_probe)
    for batch_id, seconds in (
        (0, []),
        (1, [10]),
        (2, [20]),
        (2, [20]),
        (3, [5]),
        (4, [31]),
    ):
        process_clock_batch(job, batch_id, *seconds)
    assert values(job.read(), "tick_at", "tick_no") == [
        timestamp_at(10),
        timestamp_at(20),
        timestamp_at(30),
    ]
    assert values(job.failures(), "error_text", "run_id") == [
        "LookupError: the timer has no host"
    ]
    assert job.missed().isEmpty() and len(Folder(spark, f"{output}/clock").names()) == 2


def test_probe_runs_once_without_backdating_after_one_hour_pause(spark, tmp_path):
    rows = [
        {"run_id": 1, "started": timestamp_at(0)},
        {"run_id": 2, "started": timestamp_at(-900), "stopped": timestamp_at(-800)},
    ]
    timers_df = create_df(spark, "timer_runs", rows)
    call_count = spark.sparkContext.accumulator(0)
    monitor = Monitor(
        spark, str(tmp_path / "monitor"), timers_df, lambda tick: call_count.add(1)
    )
    heartbeats = Heartbeats(spark, str(tmp_path / "heartbeats"), timers_df)
    for job in (monitor, heartbeats):
        process_clock_batch(job, 0, 5)
        process_clock_batch(job, 1, 3605)

    assert call_count.value == 1
    assert [(row["tick_at"], row["polled"]) for row in records(monitor.read())] == [
        (timestamp_at(3600), timestamp_at(3605))
    ]
    assert [tuple(row.values()) for row in records(monitor.missed(), "run_id")] == [
        (1, 1, 359),
        (2, 1, 10),
    ]
    assert values(heartbeats.read(), "tick_at", "tick_no") == [
        timestamp_at(second) for second in (3570, 3580, 3590, 3600)
    ]
