"""Incrementally maintained inactivity sessions, which new hits extend and late hits may merge.

Adding hits never splits an inactivity session, so updates need only its start and end times and
no hits are stored. The table is partitioned by session end date, and the store's metadata records
each partition's time bounds. A merge reads only the partitions whose bounds are within one window
of the delivery's time ranges, and rewrites only those in which a session changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import add_seconds, utc_date
from footfall.operators.sessions import (
    DEFAULT_WINDOW_S,
    INACTIVITY,
    SessionRule,
    sessionize,
)
from footfall.runtime import checkpoint
from footfall.sources.store import Store, Table, get_partition_values

SESSIONS = Table(
    "sessions",
    "client string, session_start timestamp, session_end timestamp, hit_count long,"
    " added_hits long, stored_sessions long, delivery string, end_date date",
    divided_by="end_date",
)


def merge_delivery(
    store: Store, name: str, hits: DataFrame, window_s: int = DEFAULT_WINDOW_S
) -> bool:
    """Merge a delivery of hits, skipping it if ``name`` was already merged."""
    rule = SessionRule(INACTIVITY, window_s)
    store.pin(job="inactivity sessions", window_s=window_s)
    if name in store.deliveries:
        return False
    affected_ranges = checkpoint(
        hits.groupBy("client", utc_date("ts").alias("date")).agg(
            add_seconds(F.min("ts"), -window_s).alias("first"),
            add_seconds(F.max("ts"), window_s).alias("last"),
        )
    )
    existing = store.read_parts(
        SESSIONS, _find_overlapping_dates(store, affected_ranges)
    )
    overlaps = (existing.session_end >= affected_ranges["first"]) & (
        existing.session_start <= affected_ranges["last"]
    )
    affected = existing.join(
        affected_ranges, (existing.client == affected_ranges.client) & overlaps, "semi"
    )
    merged = checkpoint(
        sessionize(
            hits,
            rule,
            sums={"added_hits": F.lit(1), "stored_sessions": F.lit(0)},
            extending=affected.withColumns(
                {"added_hits": F.lit(0), "stored_sessions": F.lit(1)}
            ),
        ).withColumns({"delivery": F.lit(name), "end_date": utc_date("session_end")})
    )
    dates = get_partition_values(
        merged.select("end_date").union(affected.select("end_date")), "end_date"
    )
    unchanged = store.read_parts(SESSIONS, dates).join(
        affected, [*rule.session_key], "anti"
    )
    with store.transaction(name):
        written = store.replace_parts(
            SESSIONS, dates, unchanged.union(merged.select(*unchanged.columns))
        )
        partition_bounds = _collect_time_bounds(
            written, "end_date", "session_start", "session_end"
        )
        store.notes["spans"] = {**store.notes.get("spans", {}), **partition_bounds}
    return True


def read_sessions(store: Store) -> DataFrame:
    """Read the stored sessions with merge statistics for the latest delivery.

    ``added_hits`` counts the hits from that delivery. ``stored_sessions`` counts the existing
    sessions merged into the row: 0 for a new session, 2 or more if late hits bridged a gap.
    """
    in_latest_delivery = F.col("delivery").isin(store.deliveries[-1:])
    return store.read(SESSIONS).select(
        "client",
        "session_start",
        "session_end",
        "hit_count",
        F.when(in_latest_delivery, F.col("added_hits"))
        .otherwise(0)
        .alias("added_hits"),
        F.when(in_latest_delivery, F.col("stored_sessions"))
        .otherwise(1)
        .alias("stored_sessions"),
    )


def _find_overlapping_dates(store: Store, affected_ranges: DataFrame) -> list[str]:
    """Return the partition dates whose bounds are unknown or overlap any day's affected range."""
    daily_bounds = _collect_time_bounds(
        affected_ranges, "date", "first", "last"
    ).values()
    partition_bounds = store.notes.get("spans", {})
    return [
        date
        for date in store.parts(SESSIONS)
        if date not in partition_bounds
        or any(
            start <= partition_bounds[date][1] and partition_bounds[date][0] <= end
            for start, end in daily_bounds
        )
    ]


def _collect_time_bounds(
    df: DataFrame, date_col: str, first: str, last: str
) -> dict[str, list[int]]:
    """Collect the minimum ``first`` and maximum ``last`` for each date, in epoch microseconds."""
    bounds = F.array(F.unix_micros(F.min(first)), F.unix_micros(F.max(last)))
    return dict(
        df.dropna(subset=date_col)
        .groupBy(F.col(date_col).cast("string"))
        .agg(bounds)
        .collect()
    )
