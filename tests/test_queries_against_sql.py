"""Tests that every built-in query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import pytest

from logflow.plans.catalog import all_queries, get_query_sql
from tests.support import assert_same_rows, records, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    result_df = QUERIES_WITH_SQL[name](spark, any_dir)
    expected = run_sql(get_query_sql(QUERIES_WITH_SQL[name]), any_dir)

    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(records(result_df), expected.to_pylist())


@pytest.mark.parametrize(
    "name",
    [
        "atom_feed_job",
        "bulk_index_job",
        "delivery_stats",
        "grok_coverage",
        "heartbeat_job",
        "log_path_routing_job",
        "partition_balance",
        "resample_to_ticks",
        "cast_pairs",
        "delivery_queue_depth",
        "history_color_export_job",
        "latest_n_per_host",
        "running_counter",
        "script_scopes_job",
        "template_outputs_job",
        "typed_json_payload",
    ],
)
def test_query_matches_reference_sql_on_empty_input(spark, idle_dir, name):
    assert_same_rows(
        records(QUERIES_WITH_SQL[name](spark, idle_dir)),
        run_sql(get_query_sql(QUERIES_WITH_SQL[name]), idle_dir).to_pylist(),
    )
