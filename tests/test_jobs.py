"""Tests for batch job output files and reports."""

import json
from pathlib import Path

import pytest

from logflow import ConfigError
from logflow.jobs import collecting, parsing, publishing, sending
from logflow.jobs.upserts import DocumentTable, FieldStateTable
from logflow.operators.bulk import BulkSettings
from logflow.operators.feed import Feed
from logflow.operators.history import HistoryFormat
from logflow.operators.routing import Destination
from logflow.plans.parsing import configured_parser
from logflow.plans.sending import configured_destinations
from logflow.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    create_messages_df,
    read_parquet_rows,
    records,
    read_text_lines,
    values,
)


@pytest.fixture
def many_files(configure):
    """Disable AQE partition coalescing so that small inputs also exercise ordering across output files."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def documents(spark, **docs):
    return create_df(
        spark,
        "stored_docs",
        [{"object_id": object_id, "doc": doc} for object_id, doc in docs.items()],
    )


def test_jobs_reject_missing_or_invalid_config(spark, output):
    with pytest.raises(ConfigError, match="topic"):
        publishing.write_events(create_messages_df(spark, ["a"]), "", output)
    with pytest.raises(ConfigError, match="output"):
        publishing.export_history(documents(spark), None)
    with pytest.raises(ConfigError, match="entry_title, entry_description"):
        Feed("title", None, "")
    with pytest.raises(ConfigError, match="batch_size"):
        BulkSettings(batch_size=0)
    assert not Path(output).exists()


def test_feed_is_single_file_overwritten_on_rerun(spark, output):
    for text in ("old", "new"):
        job = publishing.publish_feed(
            create_messages_df(spark, [text]),
            Feed("t", "${HOST}", "${MESSAGE}"),
            output,
        )
    [feed_path] = Path(output, "feed").glob("[!._]*")
    assert feed_path.read_text() == job.records.first().feed
    assert "<description>new</description>" in feed_path.read_text()


def test_outbox_contains_only_full_requests_after_rerun(spark, output):
    for _ in range(2):
        job = publishing.write_bulk_requests(
            create_messages_df(spark, list("abcdefg")),
            output,
            BulkSettings(3, "audit", "line"),
        )
    outbox = read_parquet_rows(f"{output}/requests/box=outbox")
    assert sorted((row["path"], row["msg_ids"]) for row in outbox) == [
        ("/audit/line/_bulk", ids) for ids in ([1, 2], [3, 4, 5])
    ]
    assert [
        row["msg_ids"] for row in read_parquet_rows(f"{output}/requests/box=unfinished")
    ] == [[6, 7]]
    assert job.report == {"requests": 3, "full": 2}
    assert [
        json.loads(path.read_text()) for path in Path(output, "_reports").glob("*.json")
    ] == [job.report] * 2


@pytest.mark.parametrize("color_key", [None, "${HOST}"])
def test_history_is_sorted_across_part_files(
    spark, small_dir, output, many_files, color_key
):
    job = publishing.export_history(
        read_table(spark, small_dir, "stored_docs"), output, color_key=color_key
    )
    assert len(list(Path(output, "history").glob("part-*"))) > 1
    assert read_text_lines(f"{output}/history") == [
        row["line"] for row in records(job.records, "sort_value", "object_id")
    ]


def test_history_supports_custom_sort_key_and_templates(spark, output):
    docs_df = documents(
        spark, a='{"n": "2", "w.x": "A"}', b='{"n": "1", "w.x": "B"}', c='{"n": '
    )
    job = publishing.export_history(
        docs_df,
        output,
        sort_member="n",
        line_format=HistoryFormat("${n}", "${w.x}", "f"),
    )
    assert read_text_lines(f"{output}/history") == ["1|B|M|f", "2|A|M|f"]
    assert read_parquet_rows(f"{output}/unreadable") == [{"object_id": "c"}]
    assert job.report == {"lines": 2, "unreadable": 1}


def test_routing_reports_results_and_creates_output_per_valid_destination(
    spark, output
):
    destinations = [
        Destination(1, "busy", "file", ["s", "s"], "folder"),
        Destination(2, "idle", "socket", ["other"]),
        Destination(3, "nameless", "topic", ["s"]),
        Destination(4, "misspelt", "socket", ["s"], socket_type="Push"),
    ]
    for _ in range(2):
        job = sending.route_to_destinations(
            create_messages_df(spark, [{"source": "s", "message": "m"}] * 2),
            destinations,
            output,
        )
    assert job.report["sent"] == {1: 2, 2: 0}
    assert job.report["invalid_destinations"] == {
        3: "no topic name given",
        4: "unknown socket type 'Push'",
    }
    assert sorted(path.name for path in Path(output, "routed").glob("dest_id=*")) == [
        "dest_id=1",
        "dest_id=2",
    ]
    assert [
        row["payload"] for row in read_parquet_rows(f"{output}/routed/dest_id=1")
    ] == ["m", "m"]


def test_topic_partitions_and_queues_are_stored_in_order(
    spark, medium_dir, output, many_files
):
    messages_df = read_table(spark, medium_dir, "log_messages")
    destinations = configured_destinations(spark, medium_dir)
    topics_job = sending.write_topics(messages_df, destinations, output)
    sending.rebuild_queues(
        messages_df,
        read_table(spark, medium_dir, "delivery_attempts"),
        destinations,
        output,
    )

    assert set(topics_job.report["invalid_destinations"].values()) == {
        "no topic name given"
    }
    for pattern, sort_cols in (
        ("topics/*/partition_no=*", ("recvd", "msg_id")),
        ("queues/dest_id=*", ("queue_no",)),
    ):
        partition_dirs = list(Path(output).glob(pattern))
        assert any(
            len(list(partition_dir.glob("part-*"))) > 1
            for partition_dir in partition_dirs
        )
        for partition_dir in partition_dirs:
            sort_keys = [
                [row[name] for name in sort_cols]
                for row in read_parquet_rows(partition_dir)
            ]
            assert sort_keys == sorted(sort_keys)


def test_socket_output_is_partitioned_by_peer(spark, output):
    sockets = [Destination(1, "in turn", "socket", ["s"], width=2)]
    sending.send_to_sockets(
        create_messages_df(spark, [{"source": "s", "message": text} for text in "abc"]),
        sockets,
        output,
    )
    payloads_by_peer = [
        sorted(
            row["payload"]
            for row in read_parquet_rows(f"{output}/sockets/dest_id=1/peer={peer}")
        )
        for peer in (0, 1)
    ]
    assert payloads_by_peer == [["a", "c"], ["b"]]


def test_json_lines_output_matches_returned_records(spark, awkward_dir, tmp_path):
    heartbeat_job = collecting.write_heartbeats(
        read_table(spark, awkward_dir, "timer_runs"), str(tmp_path / "beats")
    )
    process_job = collecting.write_process_records(
        read_table(spark, awkward_dir, "process_listings"), str(tmp_path / "polls")
    )

    assert sorted(read_text_lines(tmp_path / "beats/lines")) == values(
        heartbeat_job.records, "json", "json"
    )
    assert sorted(read_text_lines(tmp_path / "polls/lines")) == values(
        process_job.records, "json", "json"
    )
    failed_ids = [
        row["sample_id"] for row in read_parquet_rows(tmp_path / "polls/failed")
    ]
    assert sorted(
        failed_ids + values(process_job.records, "sample_id", "sample_id")
    ) == list(range(process_job.report["polls"]))
    assert len(failed_ids) == process_job.report["failed"] > 0


def test_failed_polls_are_deduplicated_and_quarantined(spark, output):
    polls = [{"poll_id": 1, "error_text": "timed out"}] * 2 + [
        {"poll_id": 2, "kind": "nil"}
    ]
    job = collecting.write_probe_records(
        create_df(spark, "probe_results", polls), output
    )
    assert [
        (row["poll_id"], row["error_text"])
        for row in read_parquet_rows(f"{output}/failed")
    ] == [(1, "timed out")]
    assert (job.report, job.records.count()) == ({"failed": 1}, 1)


def test_reparse_replaces_stale_results_and_is_idempotent(spark, any_dir, output):
    table = parsing.ParsedTable(spark, output)
    table.add(
        read_table(spark, any_dir, "log_messages"),
        configured_parser(spark, any_dir),
        "first",
    )
    trial_parser = configured_parser(spark, any_dir, "trial")

    assert table.reparse(trial_parser, "revision").count() > 0
    assert table.reparse(trial_parser, "revision again").count() == 0
    columns = ["msg_id", "message", "rule_id", "tags", "fields"]
    expected = [
        {name: row[name] for name in columns}
        for row in brute_force.parse_messages(any_dir, "trial")
    ]
    assert_same_rows(records(table.read().select(columns)), expected)


def test_mined_templates_are_stored_with_their_counts(spark, small_dir, output):
    job = parsing.write_learned_templates(
        create_messages_df(spark, ["zz 1", "zz 2", "yy"]),
        configured_parser(spark, small_dir),
        output,
    )
    assert {
        row["template"]: row["messages"]
        for row in read_parquet_rows(f"{output}/templates")
    } == {"zz <*>": 2, "yy": 1}
    assert job.report == {"templates": 2}


def test_overlapping_dumps_are_merged_by_object_id(spark, output):
    table = DocumentTable(spark, output)
    initial_df = documents(
        spark, a='{"DATE": "1740812400", "PRIORITY": "err"}', b='{"DATE": 5}'
    )
    for dump_df, load_id in (
        (initial_df, "1"),
        (documents(spark, b='{"DATE": 5}', c="[]"), "2"),
        (initial_df, "1"),
        (initial_df, "3"),
    ):
        table.merge(dump_df, load_id)
    merged = [
        (row["object_id"], row["stamp"], row["severity"])
        for row in records(table.read(), "object_id")
    ]
    assert merged == [("a", timestamp_at(0), "err"), ("b", None, None)]
    assert read_parquet_rows(f"{output}/unreadable/load=2") == [{"object_id": "c"}]


def test_late_or_empty_values_do_not_overwrite_state(spark, output):
    table = FieldStateTable(spark, output)
    for second, value in ((5, "new"), (1, "late"), (9, "")):
        table.merge(
            create_messages_df(
                spark, [{"recvd": timestamp_at(second), "pairs": [("release", value)]}]
            ),
            str(second),
        )
    assert values(table.read(), "value") == ["new"]
