"""Test the query plan properties that determine scalability on a cluster."""

import gzip
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall import (
    INACTIVITY,
    SessionRule,
    read_log,
    runtime,
    sessionize,
    tag_sessions,
)
from footfall.incremental import log_load
from footfall.operators import sessions as session_operators
from footfall.operators import skew
from footfall.operators.ordering import BLOCK_ROWS_SETTING, TASK_ROWS_SETTING, Ordering
from footfall.plans import navigation, tuning
from footfall.queries import analyses, logs, sessions
from footfall.sources import files
from footfall.sources.tables import read_hits, read_table
from tests.builders import collect_sorted, table


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def task_rows(spark):
    """Yield a function that counts rows per partition, with AQE and auto-broadcast disabled."""

    def count_partition_rows(df):
        return [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with runtime.session_settings(spark, settings):
        yield count_partition_rows


def make_burst_hits(spark, size, span_us):
    """Generate hits for one client, spread over ``span_us`` possible microsecond timestamps."""
    time = F.timestamp_micros(F.pmod(F.xxhash64("id"), F.lit(span_us)))
    ids_df = spark.range(size, numPartitions=32)
    return ids_df.select(F.lit("gateway").alias("client"), time.alias("ts"))


def make_browsing_hits(spark, size):
    """Generate item page hits, ten per session."""
    return spark.range(size, numPartitions=4).select(
        F.floor(F.col("id") / 10).cast("string").alias("client"),
        F.timestamp_seconds("id").alias("ts"),
        F.format_string("/item/%d", F.pmod(F.xxhash64("id"), F.lit(30))).alias("uri"),
    )


def fixed_shuffle_partition_counts(plan_text):
    """Return the partition counts of the plan's shuffles that AQE cannot coalesce."""
    return [
        int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_text)
    ]


def test_ranking_prunes_uri_before_shuffle_and_uses_top_n_sort(
    spark, small_tables, plan
):
    plan_text = plan(sessions.top_engaged_clients(spark, small_tables))
    assert "IsNotNull(client), IsNotNull(ts), IsNotNull(uri)" in plan_text
    assert "received_at" not in plan_text
    assert "TakeOrderedAndProject" in plan_text and "Join" not in plan_text
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert shuffle_inputs and not any("uri" in columns for columns in shuffle_inputs)


def test_parsing_splits_each_line_once_without_python_udfs_or_shuffle(
    spark, small_tables, plan
):
    plan_text = plan(logs.parse_hits(spark, small_tables))
    assert plan_text.count(r"\s+") == 1
    assert not re.search("Exchange|Python|Arrow", plan_text)


def test_inactivity_sessionization_uses_no_python_udfs(spark, small_tables, plan):
    plan_text = plan(
        sessionize(read_hits(spark, small_tables), SessionRule(INACTIVITY))
    )
    assert not re.search("Python|Arrow", plan_text)


def test_item_covisits_applies_partial_group_limit_before_shuffle(
    spark, small_tables, plan
):
    assert "row_number(), 5, Partial" in plan(
        analyses.item_covisits(spark, small_tables)
    )


@pytest.mark.parametrize("size", [10_000, 30_000])
def test_partition_size_stays_bounded_as_session_count_grows(spark, size):
    with runtime.session_settings(spark, {TASK_ROWS_SETTING: 500}):
        transitions_df = navigation.hits_with_next_page(make_browsing_hits(spark, size))
    partition_counts_df = transitions_df.groupBy(F.spark_partition_id()).agg(
        F.count("to_page")
    )
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert sum(partition_sizes) == size * 9 // 10 and max(partition_sizes) < 1_000


def test_item_covisits_scales_shuffle_partitions_with_hit_count(spark, plan):
    hits_df = make_browsing_hits(spark, 20_000)
    with runtime.session_settings(spark, {TASK_ROWS_SETTING: 200}):
        result_df = navigation.item_covisits(hits_df)
    assert fixed_shuffle_partition_counts(plan(result_df)) == [100, 100]
    assert collect_sorted(result_df) == collect_sorted(
        navigation.item_covisits(hits_df)
    )


def test_top_paths_scales_shuffle_partitions_with_hit_count(spark, plan):
    hits_df = make_browsing_hits(spark, 20_000)
    with runtime.session_settings(spark, {TASK_ROWS_SETTING: 200}):
        result_df = navigation.top_paths(hits_df)
    assert fixed_shuffle_partition_counts(plan(result_df)) == [100, 100]
    assert collect_sorted(result_df) == collect_sorted(navigation.top_paths(hits_df))


@pytest.mark.parametrize("instants", [1, 10**10])
def test_session_scan_input_stays_bounded_for_single_hot_client(
    spark, monkeypatch, instants
):
    size, max_group_sizes = 300_000, []
    original_scan = session_operators._scan

    def spy_scan(spans, rule, reducers, partial):
        group_counts_df = spans.groupBy("client", *["_band"] * partial).count()
        max_group_sizes.append(group_counts_df.agg(F.max("count")).first()[0])
        return original_scan(spans, rule, reducers, partial)

    monkeypatch.setattr(session_operators, "_scan", spy_scan)
    hits_df = make_burst_hits(spark, size, instants)
    assert sessionize(hits_df, splits=16).agg(F.sum("hit_count")).first()[0] == size
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < size / 10


@pytest.mark.parametrize("instants", [1, 10**6])
def test_session_join_distributes_burst_across_partitions(spark, task_rows, instants):
    partition_sizes = task_rows(
        tag_sessions(make_burst_hits(spark, 300_000, instants), SessionRule(INACTIVITY))
    )
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 300_000 / 2


def test_group_column_join_distributes_oversized_group_across_partitions(
    spark, task_rows
):
    groups_df = table(spark, "client string, size long", [("gateway", 300_000)])
    with runtime.session_settings(spark, {BLOCK_ROWS_SETTING: 1_000}):
        ordering = Ordering(groups_df, ["client"], ["ts"], "size")
    partition_sizes = task_rows(
        ordering.with_group_columns(make_burst_hits(spark, 300_000, 10**6))
    )
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 300_000 / 2


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    fake_spark = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (runtime.scratch_folder(fake_spark, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/footfall/job-") and first != second
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(make_cluster_session({}), "job")


def test_sessionize_without_skew_uses_one_shuffle_and_one_scan(
    spark, small_tables, plan
):
    plan_text = plan(sessionize(read_hits(spark, small_tables)))
    assert re.findall(r"\) (Exchange|MapInArrow)", plan_text) == [
        "Exchange",
        "MapInArrow",
    ]


def test_window_sweep_sessionizes_each_window_once(
    spark, small_tables, plan, monkeypatch
):
    plans = []

    def spy_staged(df):
        plans.append(plan(df))
        return runtime.staged(df)

    monkeypatch.setattr(tuning, "staged", spy_staged)
    plans.append(plan(analyses.window_sweep(spark, small_tables)))
    # The zero-length window does not need a scan.
    assert [plan_text.count(") MapInArrow") for plan_text in plans] == [0, 6, 0]


def test_sweep_scan_count_is_independent_of_window_count_with_hot_clients(
    spark, plan, monkeypatch
):
    hits_df = make_browsing_hits(spark, 1_000).union(
        make_burst_hits(spark, 500, 10**10).withColumn("uri", F.lit("/"))
    )
    scan_counts = []

    def record_scans(df):
        df.collect()
        final_plan = plan(df).split("== Initial Plan ==")[0]
        scan_counts[-1] += len(set(re.findall(r"Scan parquet +\(\d+\)", final_plan)))
        return df

    monkeypatch.setattr(skew, "HOT_ROWS", 0)
    monkeypatch.setattr(tuning, "staged", lambda df: runtime.staged(record_scans(df)))
    original_checkpoint = type(hits_df).checkpoint
    monkeypatch.setattr(
        type(hits_df), "checkpoint", lambda df: original_checkpoint(record_scans(df))
    )
    for windows_s in ([0, 60], [0, 5, 60, 900]):
        scan_counts.append(0)
        record_scans(tuning.window_sweep(hits_df, windows_s))
    assert 0 < scan_counts[0] == scan_counts[1]


def test_read_log_shuffles_only_oversized_gzip_files(spark, tmp_path, plan):
    (tmp_path / "plain.log").write_text("plain\n" * 10)
    (tmp_path / "small.log.gz").write_bytes(gzip.compress(b"small\n"))
    assert "Exchange" not in plan(read_log(spark, str(tmp_path)))

    large_log = "".join(f"{number}\n" for number in range(5_000))
    (tmp_path / "large.log.gz").write_bytes(gzip.compress(large_log.encode()))
    lines_df = read_log(spark, str(tmp_path), task_bytes=10_000)
    unshuffled, shuffled = plan(lines_df).split("\n\n")[0].split("Scan text")[:2]
    assert "Exchange" not in unshuffled and "Exchange" in shuffled
    assert lines_df.count() == 5_011


def test_incremental_load_pushes_down_file_id_filter(spark, small_tables, plan):
    new_deliveries_df = table(spark, "file_id long", [(3,), (5,)]).coalesce(1)
    assert "In(file_id, [3,5])" in plan(
        log_load.filter_lines_by_delivery(
            new_deliveries_df, read_table(spark, small_tables, "access_log")
        )
    )


def test_release_staged_deletes_only_staged_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    source_df = spark.read.parquet(f"{tmp_path}/own")
    staged_df = runtime.staged(source_df)
    runtime.release_staged(source_df, staged_df)
    assert source_df.count() == 3 and not files.exists(spark, staged_df.inputFiles()[0])


def test_staging_leaves_no_shuffle_files(spark):
    folders = spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()

    def list_shuffle_files():
        return {
            file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    assert runtime.staged(spark.range(1_000).repartition(3)).inputFiles()
    assert list_shuffle_files() <= files_before
