"""Test each built-in job that has exact results against its reference SQL statement."""

from pathlib import Path

import pytest

from footfall.operators import skew
from footfall.operators.ordering import BLOCK_ROWS_SETTING, TASK_ROWS_SETTING
from footfall.queries import get_catalog
from footfall.queries.sql import load_statements
from footfall.runtime import session_settings
from tests.comparison import assert_matches_statement


@pytest.mark.parametrize("name", load_statements())
def test_job_matches_reference_sql(spark, small_tables, name):
    assert_matches_statement(
        get_catalog()[name](spark, small_tables), name, small_tables
    )


@pytest.mark.parametrize(
    "name", ["client_timeline", "session_hits", "top_session_paths", "checkout_funnel"]
)
def test_job_matches_sql_when_long_sessions_are_split_into_blocks(
    spark, small_tables, name
):
    with session_settings(spark, {BLOCK_ROWS_SETTING: 8}):
        assert_matches_statement(
            get_catalog()[name](spark, small_tables), name, small_tables
        )


@pytest.mark.parametrize(
    "name, block_rows",
    [("item_covisits", 8), ("client_timeline", 10**6), ("checkout_funnel", 10**6)],
)
def test_job_matches_sql_when_hits_span_many_partitions(
    spark, small_tables, name, block_rows
):
    with session_settings(
        spark, {TASK_ROWS_SETTING: 200, BLOCK_ROWS_SETTING: block_rows}
    ):
        assert_matches_statement(
            get_catalog()[name](spark, small_tables), name, small_tables
        )


@pytest.mark.parametrize(
    "name",
    [
        "session_report",
        "avg_time_per_session",
        "repeated_hit_impact",
        "hit_table_merge",
    ],
)
def test_job_handles_empty_tables(spark, empty_tables, name):
    assert_matches_statement(
        get_catalog()[name](spark, empty_tables), name, empty_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "window_sweep",
        "event_sessions",
        "daily_session_rollover",
        "client_burst_rates",
        "session_hits",
        "campaign_attribution",
    ],
)
def test_job_matches_sql_when_busy_clients_are_hot_keys(
    spark, small_tables, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_ROWS", 0)
    assert_matches_statement(
        get_catalog()[name](spark, small_tables), name, small_tables
    )


@pytest.mark.parametrize("name", ["session_report", "stream_log_ingest"])
def test_job_requires_only_access_log_table(spark, small_tables, tmp_path, name):
    (tmp_path / "access_log.parquet").symlink_to(
        Path(small_tables, "access_log.parquet")
    )
    assert_matches_statement(
        get_catalog()[name](spark, str(tmp_path)), name, small_tables
    )
