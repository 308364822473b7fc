"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, spark_partition_id

from logflow.functions.fields import field
from logflow.jobs import publishing as publishing_jobs
from logflow.jobs.parsing import ParsedTable
from logflow.jobs.scripts import run_counting_scripts
from logflow.jobs.shaping import write_typed_json
from logflow.operators import chains
from logflow.operators.records import Hinted, OnError
from logflow.operators.skew import salted_join
from logflow.patterns import mining
from logflow.patterns.parser import Parser
from logflow.patterns.rules import Rule
from logflow.plans import (
    collecting,
    parsing,
    publishing,
    scripts,
    sending,
    shaping,
    state,
)
from logflow.scripting import examples
from logflow.scripting.api import Script
from logflow.scripting.destination import ScriptDestination
from logflow.sources.tables import read_table
from tests.support import create_df, create_messages_df, read_text_lines

PROJECTIONS = [
    parsing.grok_extract,
    parsing.grok_capture_names,
    shaping.fan_in,
    shaping.filter_records,
    shaping.float_div,
    shaping.format_json,
    shaping.format_template,
    shaping.rewrite_fields,
    shaping.value_pairs,
    sending.partition_failover,
    sending.partition_random,
    collecting.ingest_lines,
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def many_row_groups(tmp_path_factory, medium_dir) -> str:
    data_dir = tmp_path_factory.mktemp("row-groups")
    for table in ("log_messages", "stored_docs"):
        pq.write_table(
            pq.read_table(f"{medium_dir}/{table}.parquet"),
            data_dir / f"{table}.parquet",
            row_group_size=200,
        )
    return str(data_dir)


@pytest.fixture
def largest_shares(configure, monkeypatch):
    """Return a function that spies on a module's salted joins, recording the fraction of rows in each one's largest partition."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    shares = []

    def spy_salted_join(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    return (
        lambda module: monkeypatch.setattr(module, "salted_join", spy_salted_join)
        or shares
    )


@pytest.mark.parametrize("query", PROJECTIONS)
def test_per_message_queries_avoid_shuffles_and_python_udfs(spark, data_root, query):
    for scale in ("sf0.001", "sf0.1"):
        assert not re.search(
            "Exchange|Python|Arrow",
            get_executed_plan(query(spark, str(data_root / scale))),
        )


@pytest.mark.parametrize(
    "query, columns",
    [
        (parsing.grok_coverage, {"message"}),
        (parsing.web_traffic_hourly, {"recvd", "host", "message"}),
        (state.running_counter, {"msg_id", "recvd", "host", "program"}),
        (state.state_track, {"msg_id", "recvd", "host", "pairs"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, query, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(query(spark, small_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


@pytest.mark.parametrize(
    "query",
    [parsing.grok_extract, parsing.grok_capture_names, parsing.web_traffic_hourly],
)
def test_regex_is_evaluated_once_for_all_captures(spark, small_dir, query):
    assert get_executed_plan(query(spark, small_dir)).count("regexp_replace") == 1


def test_per_host_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(publishing.latest_n_per_host(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query, passes, large_shuffles",
    [
        (publishing.atom_feed_job, 2, 0),
        (shaping.cast_pairs, 1, 0),
        (scripts.script_scopes_job, 1, 0),
        (scripts.script_counter_job, 4, 1),
        (state.running_counter, 4, 1),
        (publishing.latest_n_per_host, 3, 1),
        (publishing.bulk_index_job, 2, 1),
        (publishing.history_export_job, 1, 2),
    ],
)
def test_scans_and_full_row_shuffles_stay_within_limits(
    spark, many_row_groups, work_of, query, passes, large_shuffles
):
    """The scan limit includes counts and scans of a few narrow columns. Documents are also shuffled for deduplication."""
    metrics = work_of(lambda: query(spark, many_row_groups))
    [(table, rows_read)] = metrics.rows_read.items()
    row_count = pq.read_metadata(f"{many_row_groups}/{table}.parquet").num_rows
    assert rows_read <= passes * row_count
    assert (
        sum(
            size > max(10 * row_count, 0.6 * metrics.shuffled_bytes[0])
            for size in metrics.shuffled_bytes
        )
        <= large_shuffles
    )


def test_only_handler_arguments_are_passed_to_python_udf(spark, small_dir):
    messages_df = read_table(spark, small_dir, "log_messages")
    outcomes_df = ScriptDestination(examples.LINE_CHECKER).run(
        messages_df, keep=messages_df.columns
    )
    [udf_call] = re.findall(
        r"ArrowEvalPython \[(.*?)\], \[", get_executed_plan(outcomes_df)
    )
    assert not re.search("tags|pairs|host", udf_call)


def test_joins_on_skewed_context_and_shape_keys_are_balanced(spark, largest_shares):
    shares = largest_shares(mining)
    names = [
        str(i).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(3000)
    ]
    mining.assign_templates(
        create_messages_df(
            spark, [f"one word is {name}" for name in names + ["a"] * 6000]
        ),
        keep=["msg_id"],
    )
    assert len(shares) == 2 and max(shares) < 0.4


def test_join_on_skewed_color_key_is_balanced(spark, output, largest_shares):
    shares = largest_shares(publishing_jobs)
    docs_df = create_df(
        spark,
        "stored_docs",
        [{"object_id": str(i), "doc": '{"HOST": "hot"}'} for i in range(6000)],
    )
    publishing_jobs.export_history(docs_df, output, color_key="${HOST}")
    assert max(shares) < 0.4


def test_join_on_skewed_parent_key_is_balanced(spark, largest_shares):
    shares = largest_shares(chains)
    child_jobs = [
        {"pairs": [("job", f"child{i}"), ("parent", "root")]} for i in range(6000)
    ]
    messages_df = create_messages_df(
        spark, [{"pairs": [("job", "root"), ("user", "ann")]}, *child_jobs]
    )
    chains.resolve_chains(messages_df, field("job"), field("user"), field("parent"))
    assert max(shares) < 0.4


def test_single_partition_input_is_written_by_multiple_tasks(
    spark, output, work_of, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    messages_df = (
        create_messages_df(spark, [None] * 20_000)
        .coalesce(1)
        .withColumn("message", expr("sha2(uuid(), 512)"))
    )
    table = ParsedTable(spark, output)
    parser = Parser(spark, [Rule(1, "%{NUMBER:n}")], {"NUMBER": "[0-9]+"})
    rows_per_task = work_of(
        lambda: table.add(messages_df, parser, "first") or table.read()
    ).sorted_rows
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 14_000


@pytest.mark.parametrize("copies", [0, 2])
def test_typed_payloads_are_partitioned_by_policy_without_sorting(
    spark, output, work_of, copies
):
    rows = [
        {"msg_id": 1, "pid": "007"},
        {"msg_id": 2, "pid": "x"},
        {"msg_id": 3, "pid": ""},
        {},
    ]
    messages_df = create_df(spark, "log_messages", rows * copies)
    pairs = {"n": Hinted("${PID}", "int")}
    assert not work_of(
        lambda: write_typed_json(
            messages_df.coalesce(1), pairs, list(OnError), output
        ).records
    ).sorted_rows

    expected = [
        (*row, policy)
        for row in [(1, '{"n":7}'), (3, "{}"), (None, "{}")]
        for policy in OnError
    ]
    expected += [
        (2, "{}", OnError.DROP_PROPERTY),
        (2, '{"n":"x"}', OnError.FALLBACK_TO_STRING),
    ]
    payloads_df = spark.read.schema(
        "msg_id bigint, payload string, policy string"
    ).parquet(f"{output}/payloads")
    assert Counter(payloads_df.collect()) == Counter(expected * copies)


def test_task_retries_do_not_drop_or_duplicate_records(spark, output):
    def fail_first_attempt(worker):
        if (task := TaskContext.get()) and task.attemptNumber() == 0:
            raise ConnectionError("executor lost")

    script = Script(
        lambda worker, text, params: worker.emit(str(params["counter"])),
        stop=fail_first_attempt,
    )
    job = run_counting_scripts(
        create_messages_df(spark, ["m"] * 500),
        {"flaky": ScriptDestination(script)},
        output,
    )
    assert sorted(map(int, read_text_lines(f"{output}/lines"))) == list(range(1, 501))
    assert job.report["processed"] == 500
