"""Test the CLI commands other than ``report``, using the smallest sample tables."""

import shutil

import pytest

from footfall.cli import main


@pytest.fixture
def tables(spark, sample_data):
    return str(sample_data / "sf0.001")


def test_lists_and_runs_builtin_jobs(spark, tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_engaged_clients" in capsys.readouterr().out
    assert (
        main(["run", "top_engaged_clients", tables, "--output", f"{tmp_path}/top"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 20


def test_rejects_unknown_jobs_missing_tables_and_invalid_options(tables, tmp_path):
    assert main(["run", "no_such_job", tables]) == 2
    assert main(["run", "parse_hits", str(tmp_path)]) == 2
    assert main(["run", "parse_hits", tables, "--folder", str(tmp_path)]) == 2
    assert main(["run", "parse_hits", tables, "--output", str(tmp_path)]) == 2
    assert main(["stream", "log-ingest", tables, str(tmp_path), "--window", "60"]) == 2


@pytest.mark.parametrize(
    "command",
    [
        "load {tables} {store}",
        "merge inactivity-sessions {tables} new_hits {store} --window 60",
        "roll-over {tables} {store} --until 2024-02-28",
    ],
)
def test_incremental_job_is_idempotent_and_its_store_rejects_other_jobs(
    tables, tmp_path, capsys, command
):
    argv = [arg.format(tables=tables, store=tmp_path) for arg in command.split()]
    assert [main(argv), main(argv)] == [0, 0]
    assert capsys.readouterr().out == "committed\nnothing to do\n"
    assert main(["merge", "distinct-hits", tables, "page_hits", str(tmp_path)]) == 2


def test_stream_processes_available_files_and_prints_result(tables, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{tables}/new_hits.parquet", tmp_path / "inbox")
    assert (
        main(["stream", "distinct-hits", f"{tmp_path}/inbox", f"{tmp_path}/job"]) == 0
    )
    assert "shop.example.com" in capsys.readouterr().out


def test_commands_preserve_user_spark_config(spark, tables):
    assert main(["run", "parse_hits", tables]) == 0
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
