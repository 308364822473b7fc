"""Tests for user-defined script destinations and probes."""

import os
import sys
import uuid
from pathlib import Path

import pytest

from logflow import ConfigError
from logflow.jobs.scripts import run_counting_scripts, run_script, run_scripts
from logflow.operators.records import Hinted, OnError
from logflow.scripting import examples
from logflow.scripting.api import Script, StartError
from logflow.scripting.destination import ScriptDestination
from logflow.scripting.probe import call_probe
from logflow.sources.probes import to_records
from tests.support import (
    as_dict,
    create_messages_df,
    read_parquet_rows,
    records,
    read_text_lines,
    values,
)


def test_script_requires_per_record_handler():
    with pytest.raises(ConfigError, match="per-record"):
        ScriptDestination(Script(start=print))


def test_missing_start_and_stop_handlers_only_warn(spark, caplog):
    destination = ScriptDestination(Script(lambda worker, text: None))
    assert "no start handler" in caplog.text and "no stop handler" in caplog.text
    assert values(destination.run(create_messages_df(spark, ["a"])), "status") == [
        "delivered"
    ]


def test_start_handler_failure_aborts_job_before_writing_output(spark, output):
    destination = ScriptDestination(Script(print, start=lambda worker: 1 / 0))
    with pytest.raises(StartError):
        run_script(create_messages_df(spark, ["a"]), destination, output)
    assert not Path(output).exists()
    with pytest.raises(Exception, match="the start handler failed"):
        destination.run(create_messages_df(spark, ["a"])).collect()


def test_start_and_stop_handlers_run_once_per_partition(spark, tmp_path):
    def start(worker):
        worker.seen = []

    def stop(worker):
        (tmp_path / uuid.uuid4().hex).write_text(" ".join(worker.seen))

    destination = ScriptDestination(
        Script(lambda worker, text: worker.seen.append(text), start=start, stop=stop)
    )
    destination.run(
        create_messages_df(spark, list("abcdef")).repartitionByRange(3, "msg_id")
    ).collect()
    assert sorted(path.read_text() for path in tmp_path.iterdir()) == [
        "a b",
        "c d",
        "e f",
    ]


def test_handler_error_sends_only_failed_record_to_dead_letters(spark, output):
    destination = ScriptDestination(Script(lambda worker, text: {"good": 0}[text]))
    job = run_script(
        create_messages_df(spark, ["good", {"message": "bad", "tags": ["t"]}, "good"]),
        destination,
        output,
    )

    assert values(job.records, "status") == ["delivered", "dropped", "delivered"]
    assert job.report == {
        "processed": 3,
        "delivered": 2,
        "dropped": 1,
        "failed_casts": 0,
    }
    [dead_letter] = read_parquet_rows(f"{output}/dead_letters")
    assert (
        dead_letter["msg_id"],
        dead_letter["message"],
        dead_letter["tags"],
        dead_letter["error_text"],
    ) == (2, "bad", ["t"], "KeyError: 'bad'")


def test_configured_constants_are_available_in_start_handler(spark):
    script = Script(
        lambda worker, text: worker.emit(worker.at_start),
        start=lambda worker: setattr(worker, "at_start", repr(worker.constants)),
        defaults={"size": 1, "own": 2},
    )
    destination = ScriptDestination(
        script,
        constants={"size": Hinted("100", "int"), "ratio": Hinted("1.5", "float")},
    )
    assert values(destination.run(create_messages_df(spark, ["a"])), "output") == [
        "{'size': 100, 'own': 2, 'ratio': '1.5'}"
    ]
    with pytest.raises(ConfigError):
        ScriptDestination(script, constants={"size": Hinted("many", "int")}).try_start()


@pytest.mark.parametrize(
    "policy, status, seen",
    [
        (OnError.DROP_MESSAGE, "dropped", None),
        (OnError.DROP_PROPERTY, "delivered", "{}"),
        (OnError.FALLBACK_TO_STRING, "delivered", "{'n': 'x'}"),
    ],
)
def test_cast_policies(spark, policy, status, seen):
    script = Script(lambda worker, pairs: worker.emit(repr(pairs)) or 1)
    destination = ScriptDestination(
        script, "pairs", params={"n": Hinted("${MESSAGE}", "int")}, on_error=policy
    )
    rows = records(
        destination.run(create_messages_df(spark, ["0", "x", None])), "msg_id"
    )
    assert [(row["status"], row["output"], row["failed_casts"]) for row in rows] == [
        ("delivered", "{'n': 0}", []),
        (status, seen, ["n"]),
        ("delivered", "{}", []),
    ]


def test_output_type_mismatch_drops_only_affected_record(spark):
    destination = ScriptDestination(
        Script(lambda worker, text: worker.emit(len(text) or "none")), output_type="int"
    )
    rows = records(
        destination.run(create_messages_df(spark, ["ab", "", "c"]).coalesce(1)),
        "msg_id",
    )
    assert [(row["status"], row["output"]) for row in rows] == [
        ("delivered", 2),
        ("dropped", None),
        ("delivered", 1),
    ]


def test_counting_script_output_is_partitioned_by_destination(spark, output):
    printers = {
        "text": ScriptDestination(examples.TEXT_PRINTER),
        "whole": ScriptDestination(examples.MESSAGE_PRINTER, "raw"),
    }
    run_counting_scripts(create_messages_df(spark, ["a", None, "c"]), printers, output)
    for name in printers:
        assert sorted(read_text_lines(f"{output}/lines/destination={name}")) == [
            " 2",
            "a 1",
            "c 3",
        ]


def test_scripts_in_same_task_share_process_but_not_worker_state(
    spark, output, tmp_path
):
    def handle_record(worker, text):
        worker.seen += text
        worker.emit((os.getpid(), worker.seen))

    script = Script(
        handle_record,
        start=lambda worker: setattr(worker, "seen", worker.constants["name"]),
        stop=lambda worker: (tmp_path / f"{worker.seen}.stopped").touch(),
    )
    destinations = {
        name: ScriptDestination(
            script,
            constants={"name": Hinted(name)},
            output_type="struct<pid:int,seen:string>",
        )
        for name in "xyz"
    }
    outputs = values(
        run_scripts(
            create_messages_df(spark, ["a", "b"]).coalesce(1), destinations, output
        ).records,
        "output",
    )
    assert len({row["pid"] for row in outputs}) == 1
    assert sorted(row["seen"] for row in outputs) == [
        "xa",
        "xab",
        "ya",
        "yab",
        "za",
        "zab",
    ]
    assert sorted(path.stem for path in tmp_path.glob("*ab.stopped")) == [
        "xab",
        "yab",
        "zab",
    ]


def test_batch_is_not_fully_materialized_as_python_objects(spark):
    script = Script(lambda worker, text: worker.emit((text, sys.getallocatedblocks())))
    destination = ScriptDestination(
        script, output_type="struct<text:string,objects:bigint>"
    )
    texts = [f"message {i}" for i in range(9500)]
    outputs = values(
        destination.run(create_messages_df(spark, texts).coalesce(1)), "output"
    )
    assert [row["text"] for row in outputs] == texts
    assert outputs[-1]["objects"] - outputs[2500]["objects"] < 5000


def test_partitioned_outcomes_are_written_without_sorting(spark, output, work_of):
    destinations = {name: ScriptDestination(examples.LINE_CHECKER) for name in "xyz"}
    metrics = work_of(
        lambda: run_scripts(
            create_messages_df(spark, ["a", "b"]), destinations, output
        ).records
    )
    assert metrics.sorted_rows == []
    assert [
        len(read_parquet_rows(f"{output}/outcomes/destination={name}"))
        for name in destinations
    ] == [2, 2, 2]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_probe_results_are_converted_to_records(spark):
    results = [
        "up",
        0.5,
        {"MESSAGE": "m", "n": 1, 2: "two", "flag": True, "nested": {}},
        None,
        True,
        ["list"],
    ]
    polls_df = call_probe(
        spark.range(len(results) + 1), lambda tick: results[tick["id"]]
    )

    assert values(polls_df, "error_text", "id") == [None] * len(results) + [
        "IndexError: list index out of range"
    ]
    assert [
        (row["message"], as_dict(row["fields"]))
        for row in records(to_records(polls_df, keep=["id"]), "id")
    ] == [
        ("up", {}),
        ("0.5", {}),
        ("m", {"2": "two", "n": "1"}),
        *[("", {})] * 3,
    ]
