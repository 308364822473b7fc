"""End-to-end tests for every CLI command, from argument parsing to output files."""

import json
import shlex
import shutil
from pathlib import Path

import pytest

from logflow.cli import main
from logflow.plans.parsing import grok_parse_job
from logflow.scripting.examples import RECORDED_TYPE
from tests.support import assert_same_rows, records, read_table_rows

FEED_ARGS = "--title t --entry-title ${HOST} --entry-description ${MESSAGE}"
RULE_ARGS = "--rules DATA/match_rules.parquet --define DIGITS=[0-9]+"
DESTINATION_ARGS = "--destinations DATA/destinations.parquet"
SCRIPT_ARGS = "--script logflow.scripting.examples:TEXT_PRINTER --param counter:int=${PID} --constant unused=1"
SENDER_ARGS = (
    f"--sender logflow.scripting.examples:recording_sender --receipt-type {RECORDED_TYPE}"
    " --outages DATA/partition_outages.parquet"
)

# Each case is (command, input table, output directory expected to contain data).
COMMANDS = [
    (f"mine {RULE_ARGS}", "log_messages", "templates"),
    (f"reparse {RULE_ARGS} --load-id 1", "log_messages", "loads"),
    ("events --topic logs", "log_messages", "records"),
    (
        "payloads --destination 'json=$(format-json --scope nv-pairs)'",
        "log_messages",
        "payloads/destination=json",
    ),
    (
        "typed-json --pair pid:int=${PID} --on-error drop-message",
        "log_messages",
        "payloads",
    ),
    (
        "bulk-index --batch-size 7 --index audit --type line",
        "log_messages",
        "requests/box=outbox",
    ),
    (f"feed {FEED_ARGS}", "log_messages", "feed"),
    (
        "history --sort-member HOST --color-key ${PROGRAM} --start-hue 0.5",
        "stored_docs",
        "history",
    ),
    (f"route {DESTINATION_ARGS}", "log_messages", "routed"),
    (f"sockets {DESTINATION_ARGS}", "log_messages", "sockets"),
    (
        f"topics {DESTINATION_ARGS} --property events:linger.ms=5",
        "log_messages",
        "topics",
    ),
    (
        f"requeue {DESTINATION_ARGS} --attempts DATA/delivery_attempts.parquet",
        "log_messages",
        "queues",
    ),
    ("heartbeats", "timer_runs", "lines"),
    ("probes", "probe_results", "records"),
    ("processes", "process_listings", "lines"),
    (f"script {SCRIPT_ARGS} --on-error drop-message", "log_messages", "dead_letters"),
    ("severity", "log_messages", "model"),
    ("merge-documents --load-id 1", "stored_docs", "messages"),
    ("merge-state --load-id 1", "log_messages", "state"),
    ("stream-ingest", "socket_frames", "messages"),
    ("stream-intake --max-bytes 1000", "socket_frames", "intake"),
    (f"stream-parse {RULE_ARGS} --topic logs", "log_messages", "records"),
    (
        f"stream-send --topic events --key $HOST --full-templates --sync {SENDER_ARGS}",
        "log_messages",
        "outcomes",
    ),
    (f"stream-coverage {RULE_ARGS}", "log_messages", "counts"),
    ("stream-archive --name all", "log_messages", "all/lines"),
    ("stream-history --max-files 1", "log_messages", "lines"),
    (f"stream-fan-out {DESTINATION_ARGS}", "log_messages", "outputs"),
    (f"stream-script {SCRIPT_ARGS}", "log_messages", "outcomes"),
    ("stream-bulk", "log_messages", "requests"),
    (f"stream-feed {FEED_ARGS}", "log_messages", "feed"),
    ("stream-state --key ${session} --value ${user}", "log_messages", "records"),
    ("stream-count", "log_messages", "records"),
    ("stream-gauges", "probe_results", "gauges"),
    ("stream-status", "delivery_attempts", "status"),
]


@pytest.mark.parametrize(
    "command, table, folder",
    COMMANDS,
    ids=[command.split()[0] for command, *_ in COMMANDS],
)
def test_command_writes_non_empty_output(
    spark, small_dir, tmp_path, output, command, table, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{small_dir}/{table}.parquet", input_dir)
    args = [arg.replace("DATA/", f"{small_dir}/") for arg in shlex.split(command)]

    assert main([*args, "--input", str(input_dir), "--output", output]) == 0
    assert any(
        path.is_file() and path.stat().st_size
        for path in Path(output, folder).rglob("[!._]*.*")
    )


def test_parse_with_pattern_directory_matches_pattern_table(
    spark, small_dir, tmp_path, output, capsys
):
    patterns_dir = tmp_path / "patterns"
    patterns_dir.mkdir()
    args = [
        "--rules",
        f"{small_dir}/match_rules.parquet",
        "--patterns",
        str(patterns_dir),
    ]
    for line in sorted(
        read_table_rows(small_dir, "pattern_lines"), key=lambda line: line["line_id"]
    ):
        if line["origin"] == "custom":
            args += ["--define", line["line_text"].replace(" ", "=", 1)]
        else:
            with (patterns_dir / line["file_name"]).open("a") as file:
                print(line["line_text"], file=file)

    assert (
        main(
            [
                "parse",
                *args,
                "--input",
                f"{small_dir}/log_messages.parquet",
                "--output",
                output,
            ]
        )
        == 0
    )
    expected_df = grok_parse_job(spark, small_dir)
    assert_same_rows(
        records(spark.read.parquet(f"{output}/parsed").select(expected_df.columns)),
        records(expected_df),
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["messages"], len(report["unusable_rules"])) == (
        expected_df.count(),
        3,
    )


def test_reparse_prints_changes(spark, small_dir, output, capsys):
    common_args = [
        "reparse",
        "--rules",
        f"{small_dir}/match_rules.parquet",
        "--output",
        output,
    ]
    initial_load_args = [
        "--load-id",
        "1",
        "--input",
        f"{small_dir}/log_messages.parquet",
    ]
    assert (
        main([*common_args, *initial_load_args])
        == main([*common_args, "--load-id", "2", "--define", "DIGITS=[0-9]+"])
        == 0
    )
    assert "|gained|" in capsys.readouterr().out


def test_query_command_prints_results(spark, small_dir, capsys):
    assert main(["query", "delivery_stats", "--data-dir", small_dir]) == 0
    assert "|delivered|" in capsys.readouterr().out


def test_invalid_config_exits_with_error_message(spark, small_dir, output, capsys):
    assert (
        main(
            [
                "events",
                "--topic",
                "",
                "--input",
                f"{small_dir}/log_messages.parquet",
                "--output",
                output,
            ]
        )
        == 2
    )
    assert "missing mandatory setting: topic" in capsys.readouterr().err
