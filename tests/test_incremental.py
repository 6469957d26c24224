"""Test incremental tables with late, duplicate and superseded deliveries, and interrupted runs."""

import random

import pytest

from footfall.incremental import (
    anchored_sessions,
    distinct_hits,
    engaged_clients,
    inactivity_sessions,
    log_load,
    rollover,
)
from footfall.incremental.anchored_sessions import SessionTable
from footfall.plans import quality, sketches
from footfall.sources import store as store_module
from footfall.sources.store import Store, Table
from tests import brute_force
from tests.builders import (
    DAY,
    timestamp_at,
    date_at,
    make_feed,
    hits,
    make_log_line,
    make_lines_df,
    collect_sorted,
    table,
)
from tests.faults import stopped_before_commit

SESSION_COLUMNS = ("client", "session_start", "session_end", "hit_count")
NUMBERS_TABLE = Table("numbers", "number int, date date", divided_by="date")


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same store, as each scheduled run would."""
    return lambda: Store(spark, str(tmp_path))


def test_aborted_transaction_rolls_back_and_orphaned_folders_are_reported(
    spark, reopen
):
    store = reopen()
    with store.transaction("first"):
        store.append(
            NUMBERS_TABLE,
            table(spark, NUMBERS_TABLE.schema, [(1, date_at(0)), (2, date_at(1))]),
        )
    with stopped_before_commit(), store.transaction("second"):
        store.replace_parts(
            NUMBERS_TABLE,
            ["2024-03-02"],
            table(spark, NUMBERS_TABLE.schema, [(3, date_at(1))]),
        )
        assert collect_sorted(store.read(NUMBERS_TABLE), "number") == [(1,), (3,)]
    for reader in (store, reopen()):
        assert collect_sorted(reader.read(NUMBERS_TABLE), "number") == [(1,), (2,)]
        assert reader.deliveries == ["first"]
    assert [folder[-15:] for folder in store.unused_folders(NUMBERS_TABLE)] == [
        "date=2024-03-02"
    ]


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, reopen
):
    store = reopen()
    with store.transaction():
        store.append(
            NUMBERS_TABLE,
            table(spark, NUMBERS_TABLE.schema, [(1, date_at(0)), (2, date_at(1))]),
        )
        store.append(
            NUMBERS_TABLE, table(spark, NUMBERS_TABLE.schema, [(3, date_at(1))])
        )
    first_partition = store.folders(NUMBERS_TABLE)[0]
    with store.transaction():
        store.compact(NUMBERS_TABLE)
    assert collect_sorted(reopen().read(NUMBERS_TABLE)) == [
        (1, date_at(0)),
        (2, date_at(1)),
        (3, date_at(1)),
    ]
    assert store.folders(NUMBERS_TABLE)[:-1] == [first_partition]
    assert len(store.unused_folders(NUMBERS_TABLE)) == 2


def test_rejects_commit_from_stale_writer(reopen):
    writer, stale_writer = reopen(), reopen()
    with writer.transaction("a"):
        pass
    with pytest.raises(FileExistsError), stale_writer.transaction("b"):
        pass
    assert reopen().deliveries == ["a"]


def test_log_load_keeps_latest_file_version_regardless_of_load_order(spark, reopen):
    lines_df = (
        make_lines_df(
            spark,
            [make_log_line("cut", 0), make_log_line("cut", DAY), "damaged"],
            file_id=1,
        )
        .union(
            make_lines_df(
                spark, [make_log_line("whole", 0), make_log_line("whole", 1)], file_id=2
            )
        )
        .union(
            make_lines_df(
                spark,
                [make_log_line("kept", DAY), make_log_line("kept", 5 * DAY)],
                file_id=3,
            )
        )
        .union(make_lines_df(spark, [make_log_line("outdated", 0)], file_id=4))
    )

    def load(*deliveries):
        schema = "file_id long, file_name string, delivered_at timestamp"
        return log_load.load_deliveries(
            reopen(), table(spark, schema, list(deliveries)), lines_df
        )

    def read_clients():
        return [
            client
            for (client,) in collect_sorted(reopen().read(log_load.HITS), "client")
        ]

    assert load((1, "a.log", timestamp_at(10)), (3, "b.log", timestamp_at(10)))
    unaffected_folders = [
        folder
        for folder in reopen().folders(log_load.HITS)
        if folder.endswith(str(date_at(5)))
    ]
    redeliveries = [
        (2, "a.log", timestamp_at(20)),
        (4, "b.log", timestamp_at(5)),
        (1, "a.log", timestamp_at(10)),
    ]
    with stopped_before_commit():
        load(*redeliveries)
    assert read_clients() == ["cut", "cut", "kept", "kept"]
    assert load(*redeliveries)
    assert not load(*redeliveries)
    assert read_clients() == ["kept", "kept", "whole", "whole"]
    assert load((5, "a.log", timestamp_at(20)))
    assert read_clients() == ["kept", "kept"]
    assert unaffected_folders and set(unaffected_folders) <= set(
        reopen().folders(log_load.HITS)
    )
    assert collect_sorted(reopen().read(log_load.QUARANTINE), "raw_line") == [
        ("damaged",)
    ]


def test_hit_merge_deduplicates_and_preserves_unaffected_partitions(spark, reopen):
    first_df = make_feed(
        spark, [("a", 0, "/", 1), ("a", DAY, "/", DAY + 5), ("a", DAY, "/", DAY + 5)]
    )
    second_df = make_feed(
        spark, [("a", DAY, "/", DAY + 9), ("a", DAY, "/ ", DAY + 9), (None, 0, "/", 3)]
    )
    distinct_hits.merge_delivery(reopen(), "first", first_df)
    first_partition = reopen().folders(distinct_hits.HITS)[0]
    assert distinct_hits.merge_delivery(reopen(), "second", second_df)
    assert not distinct_hits.merge_delivery(reopen(), "second", second_df)
    assert collect_sorted(reopen().read(distinct_hits.HITS).drop("hit_date")) == [
        ("a", 0, "/", 1, 1, 1),
        ("a", DAY, "/", 3, DAY + 5, DAY + 9),
        ("a", DAY, "/ ", 1, DAY + 9, DAY + 9),
    ]
    assert first_partition in reopen().folders(distinct_hits.HITS)
    assert collect_sorted(reopen().read(distinct_hits.QUARANTINE)) == [
        (None, 0, "/", 3, "second")
    ]


def test_late_hit_reanchors_later_sessions_and_aborted_merge_rolls_back(spark, reopen):
    initial_hits = [("a", DAY + time) for time in (100, 700, 1_300, 1_900)]
    initial_hits += [("a", -5 * DAY), ("b", DAY - 300), ("c", DAY)]
    late_hits = [("a", DAY - 500), ("b", DAY + 600)]
    anchored_sessions.merge_delivery(reopen(), "stored", hits(spark, initial_hits))
    with stopped_before_commit():
        anchored_sessions.merge_delivery(reopen(), "late", hits(spark, late_hits))
    session_table = SessionTable(reopen())
    assert collect_sorted(
        session_table.read(), *SESSION_COLUMNS
    ) == brute_force.sessions(initial_hits)
    oldest_partition = session_table.store.folders(session_table.sessions)[0]

    assert anchored_sessions.merge_delivery(
        session_table.store, "late", hits(spark, late_hits)
    )
    assert not anchored_sessions.merge_delivery(
        session_table.store, "late", hits(spark, late_hits)
    )
    assert anchored_sessions.merge_delivery(
        session_table.store, "nothing", hits(spark, [])
    )
    assert collect_sorted(
        session_table.read(), *SESSION_COLUMNS
    ) == brute_force.sessions(initial_hits + late_hits)
    changes_df = anchored_sessions.read_changes(reopen(), "late")
    assert collect_sorted(changes_df, "client", "session_start", "change_type") == [
        ("a", DAY - 500, "insert"),
        ("a", DAY + 100, "delete"),
        ("a", DAY + 700, "insert"),
        ("a", DAY + 1_300, "delete"),
        ("a", DAY + 1_900, "insert"),
        ("b", DAY - 300, "update"),
    ]
    assert oldest_partition in session_table.store.folders(session_table.sessions)
    with pytest.raises(ValueError, match="window_s=900"):
        SessionTable(reopen(), window_s=60)


def test_engagement_upsert_updates_only_affected_clients(spark, reopen):
    initial_hits = [("a", 500), ("a", 1_300), ("b", 0), ("b", 10), ("c", 0)]
    engaged_clients.merge_delivery(reopen(), "stored", hits(spark, initial_hits))
    for _ in range(2):
        engaged_clients.merge_delivery(
            reopen(), "new", hits(spark, [("a", 0), ("c", 4), ("d", 0)])
        )
    assert collect_sorted(
        engaged_clients.read_clients(reopen()).drop("total_duration_us")
    ) == [
        ("a", 1, 500, 800, True),
        ("b", 1, 10, 10, False),
        ("c", 1, 4, None, True),
    ]


def test_late_hit_merges_inactivity_sessions_across_midnight(spark, reopen):
    initial_hits = [
        ("a", DAY - 900),
        ("a", DAY + 900),
        ("a", -5 * DAY),
        ("b", DAY),
        ("b", DAY + 800),
    ]
    inactivity_sessions.merge_delivery(reopen(), "stored", hits(spark, initial_hits))
    late_df = hits(spark, [("a", DAY), ("b", DAY + 1), ("b", DAY + 1_700.000001)])
    for _ in range(2):
        inactivity_sessions.merge_delivery(reopen(), "late", late_df)
    assert collect_sorted(inactivity_sessions.read_sessions(reopen())) == [
        ("a", -5 * DAY, -5 * DAY, 1, 0, 1),
        ("a", DAY - 900, DAY + 900, 3, 1, 2),
        ("b", DAY, DAY + 800, 3, 1, 1),
        ("b", DAY + 1_700.000001, DAY + 1_700.000001, 1, 1, 0),
    ]


@pytest.mark.parametrize("kind", ["anchored", "inactivity"])
def test_out_of_order_deliveries_match_full_recompute(spark, reopen, kind):
    rng, all_hits = random.Random(8), []
    job = anchored_sessions if kind == "anchored" else inactivity_sessions
    for delivery_id, day_offsets in enumerate([(1, 2, 3), (3,), (2, 3), (1,)]):
        delivery = [
            (f"c{rng.randrange(25)}", rng.choice(day_offsets) * DAY + 300 * step)
            for step in rng.choices(range(-9, 10), k=150)
        ]
        job.merge_delivery(reopen(), str(delivery_id), hits(spark, delivery))
        all_hits += delivery
    sessions_df = (
        SessionTable(reopen()).read()
        if kind == "anchored"
        else job.read_sessions(reopen())
    )
    assert collect_sorted(sessions_df, *SESSION_COLUMNS) == brute_force.sessions(
        all_hits, kind=kind
    )


def test_rollover_carries_over_open_sessions_and_is_idempotent(spark, reopen):
    times = [DAY - 900, DAY, DAY + 1, 2 * DAY - 5, 2 * DAY + 1, 2 * DAY + 2]
    hits_df = hits(spark, [("a", time) for time in times] + [("b", DAY - 900.000001)])
    assert rollover.sessionize_new_days(reopen(), hits_df, date_at(1))
    assert collect_sorted(reopen().read(rollover.OPEN_SESSIONS), "client") == [("a",)]
    assert collect_sorted(reopen().read(rollover.CLOSED_SESSIONS), "client") == [("b",)]
    with stopped_before_commit():
        rollover.sessionize_new_days(reopen(), hits_df, date_at(2))
    assert rollover.sessionize_new_days(reopen(), hits_df, date_at(2))
    assert not rollover.sessionize_new_days(reopen(), hits_df, date_at(2))
    assert rollover.sessionize_new_days(reopen(), hits_df, None)
    assert collect_sorted(
        reopen().read(rollover.CLOSED_SESSIONS).drop("session_end")
    ) == [
        ("a", DAY - 900, date_at(0), 2, 1),
        ("a", DAY + 1, date_at(1), 1, 0),
        ("a", 2 * DAY - 5, date_at(1), 3, 2),
        ("b", DAY - 900.000001, date_at(0), 1, 0),
    ]


@pytest.mark.parametrize("kind", ["anchored", "inactivity"])
def test_late_hit_merge_does_not_read_or_rewrite_later_partitions(
    spark, tmp_path, reopen, kind
):
    job = anchored_sessions if kind == "anchored" else inactivity_sessions
    initial_hits = [
        ("a", day * DAY + time) for day in range(6) for time in (5_000, 5_800)
    ]
    late_hits = [("a", 4_500), ("unknown", 9_000)]
    job.merge_delivery(reopen(), "stored", hits(spark, initial_hits))
    session_table = (
        SessionTable(reopen()).sessions if kind == "anchored" else job.SESSIONS
    )
    later_partitions = reopen().folders(session_table)[1:]

    # Corrupt these files for the duration of the merge so any attempt to read them fails.
    patterns = ("hits/*/*-0[2-6]/*.parquet", "sessions/*/*-0[3-6]/*.parquet")
    backups = {
        file: file.read_bytes()
        for pattern in patterns
        for file in tmp_path.glob(pattern)
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    job.merge_delivery(reopen(), "late", hits(spark, late_hits))
    for file, content in backups.items():
        file.write_bytes(content)

    assert backups and reopen().folders(session_table)[:-1] == later_partitions
    assert collect_sorted(
        reopen().read(session_table), *SESSION_COLUMNS
    ) == brute_force.sessions(initial_hits + late_hits, kind=kind)


@pytest.mark.parametrize("kind", ["anchored", "inactivity"])
def test_late_hit_updates_sessions_across_days_of_continuous_activity(
    spark, reopen, kind
):
    job = anchored_sessions if kind == "anchored" else inactivity_sessions
    initial_hits = [("gateway", time) for time in (*range(900, 4 * DAY, 900), 6 * DAY)]
    for delivery_id, delivery in {
        "stored": initial_hits,
        "late": [("gateway", 0)],
    }.items():
        job.merge_delivery(reopen(), delivery_id, hits(spark, delivery))
    sessions_df = (
        SessionTable(reopen()).read()
        if kind == "anchored"
        else job.read_sessions(reopen())
    )
    assert collect_sorted(sessions_df, *SESSION_COLUMNS) == brute_force.sessions(
        [("gateway", 0), *initial_hits], kind=kind
    )


def test_single_client_delivery_rewrites_one_bucket(spark, reopen):
    initial_hits = [(f"c{i}", time) for i in range(60) for time in (0, 10)]
    engaged_clients.merge_delivery(reopen(), "stored", hits(spark, initial_hits))
    folders_before = set(reopen().folders(engaged_clients.CLIENTS))
    engaged_clients.merge_delivery(reopen(), "new", hits(spark, [("c7", 30)]))
    assert (
        len(folders_before) > 10
        and len(folders_before - set(reopen().folders(engaged_clients.CLIENTS))) == 1
    )
    avg_durations = collect_sorted(
        engaged_clients.read_clients(reopen()), "touched", "avg_duration_s"
    )
    assert avg_durations == [(False, 10)] * 59 + [(True, 30)]


@pytest.mark.parametrize("divided_by", ["date", None])
def test_repeated_appends_trigger_auto_compaction(
    spark, reopen, monkeypatch, divided_by
):
    monkeypatch.setattr(store_module, "MERGE_FOLDERS", 3)
    store = reopen()
    numbers_table = Table("numbers", NUMBERS_TABLE.schema, divided_by)
    for number in range(10):
        with store.transaction():
            store.append(
                numbers_table,
                table(spark, numbers_table.schema, [(number, date_at(0))]),
            )
    assert len(reopen().folders(numbers_table)) == 2
    assert collect_sorted(reopen().read(numbers_table), "number") == [
        (number,) for number in range(10)
    ]


def test_validation_and_sketches_support_reruns_to_same_output_path(spark, tmp_path):
    for lines in (["damaged", "too"], [make_log_line(), "damaged"]):
        quality.validate_lines(make_lines_df(spark, lines), str(tmp_path))
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/quarantine"), "raw_line") == [
        ("damaged",)
    ]

    for rows in ([("a", 0), ("b", DAY)], [("b", DAY), ("c", DAY), ("a", 2 * DAY)]):
        sketches_df = sketches.update_sketches(
            hits(spark, rows), f"{tmp_path}/sketches"
        )
    assert collect_sorted(
        sketches.active_clients(sketches_df), "hit_date", "hits", "est_clients_7d"
    ) == [
        (date_at(0), 1, 1),
        (date_at(1), 2, 3),
        (date_at(2), 1, 3),
    ]
