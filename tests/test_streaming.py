"""Tests for the streaming jobs' micro-batch output and failure recovery."""

import os
import random
import time

import pytest

from footfall.operators.skew import hot_key_splits
from footfall.runtime import session_settings
from footfall.streaming import anchored, logs, watermarked
from footfall.streaming.hit_queue import FILE_ROWS_SETTING
from tests.builders import (
    DAY,
    timestamp_at,
    date_at,
    make_feed,
    make_log_line,
    collect_sorted,
)
from tests.faults import stopped_after_commit, stopped_before_commit

WATERMARK_ADVANCE_ROW = ("other", DAY, "/", DAY)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Append collector rows to the inbox, then run a job on all available input."""

    def run(job, *rows):
        if rows:
            make_feed(spark, list(rows)).write.mode("append").parquet(
                f"{tmp_path}/inbox"
            )
        return job.catch_up(job.read_inbox(f"{tmp_path}/inbox"))

    return run


@pytest.fixture
def deliver_lines(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(job, *lines):
        if lines:
            (inbox / f"{len(list(inbox.iterdir()))}.log").write_text("\n".join(lines))
        job.catch_up(job.read_inbox(str(inbox)))

    return run


def test_anchored_session_is_emitted_only_once_late_hits_cannot_change_it(
    spark, tmp_path, deliver
):
    job = anchored.AnchoredSessions(spark, f"{tmp_path}/job")
    deliver(job, ("a", 600, "/x", 600), ("a", 1_200, "/y", 1_200))
    deliver(
        job, ("a", 0, "/x", 3_600), ("a", 5, "/late", 3_606), ("b", 4_500, "/", 4_500)
    )
    assert collect_sorted(job.finished()) == []
    deliver(
        job, ("a", 900, "/z", 4_500), ("b", 4_501, "/", 4_501), ("a", 10, "/behind", 10)
    )
    assert collect_sorted(job.finished()) == [("a", 0, 900, 3, 1)]
    assert collect_sorted(job.result()) == [
        ("a", 0, 900, 3, 1),
        ("a", 1_200, 1_200, 1, 1),
        ("b", 4_500, 4_501, 2, 0),
    ]
    reasons = dict(collect_sorted(job.set_aside(), "uri", "reason"))
    assert reasons == {"/behind": "out_of_order", "/late": "late"}


def test_engaged_client_ranking_is_overwritten_after_each_batch(
    spark, tmp_path, deliver
):
    job = anchored.EngagedClients(spark, f"{tmp_path}/job")
    deliver(
        job, ("a", 0, "/", 0), ("a", 50, "/", 50), ("b", 0, "/", 60), ("b", 60, "/", 60)
    )
    assert collect_sorted(job.result()) == [(1, "b", 1, 60), (2, "a", 1, 50)]
    deliver(job, ("a", 70, "/", 70), WATERMARK_ADVANCE_ROW)
    assert collect_sorted(job.result()) == [(1, "a", 1, 70), (2, "b", 1, 60)]


def test_hit_at_max_allowed_lateness_merges_inactivity_sessions(
    spark, tmp_path, deliver
):
    job = watermarked.InactivitySessions(spark, f"{tmp_path}/job")
    assert collect_sorted(job.result()) == []
    deliver(
        job, ("a", 0, "/", 0), ("a", 1_800, "/", 1_800), ("early", 8_100, "/", 4_500)
    )
    assert collect_sorted(job.finished()) == []
    deliver(job, ("a", 900, "/", 4_500), WATERMARK_ADVANCE_ROW)
    assert collect_sorted(job.finished()) == [
        ("a", 0, 1_800, 3),
        ("early", 8_100, 8_100, 1),
    ]
    assert collect_sorted(job.unfinished()) == [("other", DAY, DAY, 1)]


def test_deduplicates_across_restarts_and_evicts_expired_state(
    spark, tmp_path, deliver
):
    job = watermarked.DistinctHits(spark, f"{tmp_path}/job")
    deliver(
        job,
        ("a", 0, "/", 0),
        ("a", 0, "/", 1),
        ("a", 0, "/ ", 1),
        ("b", 7_200, "/", 3_600),
    )
    deliver(
        job,
        ("a", 0, "/", 3_600),
        ("a", 0, "/", 3_601),
        (None, 0, "/", 3_602),
        WATERMARK_ADVANCE_ROW,
    )
    assert collect_sorted(job.result()) == [
        ("a", 0, "/"),
        ("a", 0, "/ "),
        ("b", 7_200, "/"),
        WATERMARK_ADVANCE_ROW[:3],
    ]
    assert collect_sorted(job.set_aside(), "reason") == [("incomplete",), ("late",)]
    assert spark.read.format("statestore").load(job.progress("output")).count() == 1


def test_admission_scans_batch_twice_and_only_last_hour_is_stored_in_state(
    spark, tmp_path, deliver
):
    job = watermarked.DistinctHits(spark, f"{tmp_path}/job")
    backlog = [("a", second, "/", second) for second in range(0, DAY + 1, 600)]
    admission_query, output_query = deliver(job, *backlog, *backlog)
    assert collect_sorted(job.result()) == [hit[:3] for hit in backlog]
    rows_read = sum(
        progress.numInputRows for progress in admission_query.recentProgress
    )
    state_updates = sum(
        progress.stateOperators[0].numRowsUpdated
        for progress in output_query.recentProgress
    )
    assert (rows_read, state_updates) == (2 * len(2 * backlog), 7)


def test_deduplicates_across_batches_at_event_time_boundaries(spark, tmp_path, deliver):
    job = watermarked.DistinctHits(spark, f"{tmp_path}/job")
    boundary_rows = [("", DAY - 3_600, "", DAY), ("", DAY + 3_600, "", DAY)]
    deliver(job, ("a", 0, "/", 0), *boundary_rows)
    deliver(job, *boundary_rows, ("a", 0, "/", 0), ("a", 2 * DAY, "/", 2 * DAY))
    assert collect_sorted(job.result(), "ts") == [
        (0,),
        (DAY - 3_600,),
        (DAY + 3_600,),
        (2 * DAY,),
    ]
    assert collect_sorted(job.set_aside(), "ts", "reason") == [(0, "out_of_order")]


def test_hits_queued_without_marker_are_still_deduplicated(
    spark, tmp_path, deliver, monkeypatch
):
    job = watermarked.DistinctHits(spark, f"{tmp_path}/job")
    with monkeypatch.context() as patch:
        patch.delattr(watermarked.DistinctHits, "marks")
        deliver(job, ("a", 0, "/", 0), ("b", 0, "/", 0))
    deliver(job, ("a", 0, "/", 1), WATERMARK_ADVANCE_ROW)
    assert collect_sorted(job.result(), "client") == [("a",), ("b",), ("other",)]


def test_empty_batch_is_a_noop(spark, tmp_path, deliver):
    job = watermarked.DistinctHits(spark, f"{tmp_path}/job")
    for _ in range(2):
        make_feed(spark, []).write.mode("append").parquet(f"{tmp_path}/inbox")
        deliver(job)
        deliver(job, ("a", 0, "/", 0))
        assert collect_sorted(job.result()) == [("a", 0, "/")]


def test_only_valid_rows_advance_the_admission_horizon(spark, tmp_path):
    job = watermarked.DistinctHits(spark, f"{tmp_path}/job")
    store, horizons = job.store(), []
    invalid_rows = [
        (None, DAY, "/", DAY),
        ("a", None, "/", DAY),
        ("a", DAY, None, DAY),
        ("a", 0, "/", DAY),
    ]
    for batch in (
        [],
        invalid_rows,
        [("a", 9, "/", 9)],
        [],
        [("a", 5, "/", 5), *invalid_rows],
    ):
        job.admit(store, make_feed(spark, batch))
        horizons.append(store.notes["horizon_us"])
    assert horizons == [None, None, *[timestamp_at(9 - 3_600).timestamp() * 10**6] * 3]


def test_basket_alert_is_emitted_when_any_client_advances_the_watermark(
    spark, tmp_path, deliver
):
    job = watermarked.AbandonedBaskets(spark, f"{tmp_path}/job")
    deliver(job, *((client, 0, "/basket", 0) for client in ("buys", "leaves", "ties")))
    deliver(
        job,
        ("ties", 0, "/order/done", 9),
        ("buys", 900, "/order/done?n=1", 900),
        WATERMARK_ADVANCE_ROW,
    )
    assert collect_sorted(job.finished()) == [("leaves", 0), ("ties", 0)]


def test_traffic_windows_are_written_while_the_stream_runs(spark, tmp_path, deliver):
    job = watermarked.TrafficWindows(spark, f"{tmp_path}/job")
    deliver(job, ("a", 0, "/", 0), ("a", 299, "/", 299))
    deliver(job, ("b", 300, "/", 3_900), WATERMARK_ADVANCE_ROW)
    assert collect_sorted(job.finished()) == [
        (-600, 2, 1),
        (-300, 3, 2),
        (0, 3, 2),
        (300, 1, 1),
    ]
    assert collect_sorted(job.unfinished(), "window_start") == [
        (DAY - 600,),
        (DAY - 300,),
        (DAY,),
    ]


def test_ingest_is_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, deliver_lines
):
    job = logs.LogIngest(spark, f"{tmp_path}/job")
    deliver_lines(job, make_log_line("a", 0), "damaged")
    with stopped_before_commit():
        deliver_lines(job, make_log_line("b", DAY), make_log_line("b", DAY))
    assert collect_sorted(job.result(), "client") == [("a",)]
    with stopped_after_commit():
        deliver_lines(job)
    deliver_lines(job, make_log_line("c", -DAY))
    assert collect_sorted(job.result(), "client", "hit_date") == [
        ("a", date_at(0)),
        ("b", date_at(1)),
        ("b", date_at(1)),
        ("c", date_at(-1)),
    ]
    assert collect_sorted(job.quarantine()) == [("damaged", "too_few_tokens")]


def test_live_metrics_are_updated_when_a_line_arrives_days_late(
    spark, tmp_path, deliver_lines
):
    job = logs.LiveReport(spark, f"{tmp_path}/job")
    assert collect_sorted(job.result()) == [(0, 0, 0, 0, None)]
    deliver_lines(
        job,
        make_log_line("a", 600, "/x"),
        make_log_line("a", 1_400, "/y"),
        make_log_line("b", 3 * DAY),
    )
    assert collect_sorted(job.result()) == [(3, 2, 1, 3, 400)]
    deliver_lines(job, make_log_line("a", 0, "/x"))
    assert collect_sorted(job.result()) == [(4, 3, 1, 2, 300)]


def backdate(paths):
    for path in paths:
        os.utime(path, (time.time() - 30 * DAY,) * 2)


def test_log_file_with_month_old_mtime_is_ingested_exactly_once(
    spark, tmp_path, deliver_lines
):
    job = logs.LogIngest(spark, f"{tmp_path}/job")
    deliver_lines(job, make_log_line("new"))
    (tmp_path / "inbox/old.log").write_text(make_log_line("old"))
    backdate([tmp_path / "inbox/old.log"])
    for _ in range(2):
        deliver_lines(job)
        assert collect_sorted(job.result(), "client") == [("new",), ("old",)]


def test_feed_file_with_month_old_mtime_is_ingested_exactly_once(
    spark, tmp_path, deliver
):
    job = watermarked.InactivitySessions(spark, f"{tmp_path}/job")
    deliver(job, ("a", 0, "/", 0))
    existing_files = set(tmp_path.glob("inbox/*.parquet"))
    make_feed(spark, [("a", 5, "/", 5)]).write.mode("append").parquet(
        f"{tmp_path}/inbox"
    )
    backdate(set(tmp_path.glob("inbox/*.parquet")) - existing_files)
    for inject_failure in (stopped_before_commit, stopped_after_commit):
        with inject_failure():
            deliver(job)
    for _ in range(2):
        deliver(job)
        assert collect_sorted(job.result()) == [("a", 0, 5, 2)]


def test_stale_hits_from_out_of_order_file_are_quarantined(spark, tmp_path):
    job = watermarked.DistinctHits(spark, f"{tmp_path}/job")
    inbox = f"{tmp_path}/inbox"
    os.mkdir(inbox)
    queries = job.start(job.read_inbox(inbox), processingTime="100 milliseconds")
    try:
        for rows in (
            [WATERMARK_ADVANCE_ROW],
            [("a", 0, "/", 0), ("b", DAY - 3_600, "/", DAY - 3_600)],
        ):
            make_feed(spark, rows).write.mode("append").parquet(inbox)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted(job.result(), "client") == [("b",), ("other",)]
    assert collect_sorted(job.set_aside(), "client", "reason") == [
        ("a", "out_of_order")
    ]


def test_state_size_stays_bounded_when_backlog_quadruples(spark, tmp_path):
    peak_state_rows = []
    for days in (2, 8):
        backlog = [("a", second, "/", second) for second in range(0, days * DAY, 180)]
        random.Random(days).shuffle(backlog)
        job = watermarked.DistinctHits(spark, f"{tmp_path}/{days}")
        make_feed(spark, backlog).write.parquet(f"{job.folder}/inbox")
        with session_settings(spark, {FILE_ROWS_SETTING: 960 // hot_key_splits(spark)}):
            _, stateful_query = job.catch_up(job.read_inbox(f"{job.folder}/inbox"))
        state_metrics = [
            progress.stateOperators[0] for progress in stateful_query.recentProgress
        ]
        assert not any(metrics.numRowsDroppedByWatermark for metrics in state_metrics)
        assert {metrics.numShufflePartitions for metrics in state_metrics} == {2}
        assert job.result().count() == len(backlog)
        peak_state_rows.append(max(metrics.numRowsTotal for metrics in state_metrics))
    assert peak_state_rows[1] < 1.1 * peak_state_rows[0]


def test_state_store_uses_rocksdb_and_configured_shuffle_partitions(
    spark, tmp_path, deliver
):
    num_partitions = hot_key_splits(spark) + 1
    with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        _, stateful_query = deliver(
            watermarked.DistinctHits(spark, f"{tmp_path}/job"), WATERMARK_ADVANCE_ROW
        )
    metrics = stateful_query.lastProgress.stateOperators[0]
    assert (
        metrics.numShufflePartitions == num_partitions
        and "rocksdbPutCount" in metrics.customMetrics
    )
