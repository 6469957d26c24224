"""Incrementally sessionize whole UTC days, carrying open sessions across midnight."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import (
    SECONDS_PER_DAY,
    period_index,
    add_seconds,
    utc_date,
    utc_midnight,
)
from footfall.operators.sessions import DEFAULT_WINDOW_S, SessionRule, sessionize
from footfall.runtime import checkpoint
from footfall.sources.store import Store, Table

CLOSED_SESSIONS = Table(
    "sessions",
    "client string, session_start timestamp, session_date date, session_end timestamp,"
    " hit_count long, hits_after_midnight long",
    divided_by="session_date",
)
OPEN_SESSIONS = Table(
    "open_sessions",
    "client string, session_start timestamp, session_end timestamp, hit_count long,"
    " odd_day_hits long",
)


def sessionize_new_days(
    store: Store,
    hits: DataFrame,
    until: dt.date | None,
    window_s: int = DEFAULT_WINDOW_S,
) -> bool:
    """Sessionize hits from the previous run's watermark up to ``until`` (exclusive).

    A session whose window extends into ``until`` is stored as one open row for the next run to
    extend. With ``until=None``, all remaining hits are processed and every session is closed.
    Returns False without making changes if those days have already been processed.
    """
    rule = SessionRule(window_s=window_s)
    if window_s > SECONDS_PER_DAY:
        raise ValueError("daily runs need a window of at most one day")
    store.pin(job="rollover", window_s=window_s)
    watermark = dt.date.fromisoformat(store.notes.get("until", dt.date.min.isoformat()))
    if (until or dt.date.max) <= watermark:
        return False

    is_open = F.lit(False)
    if watermark > dt.date.min:
        hits = hits.filter(F.col("ts") >= utc_midnight(watermark))
    if until is not None:
        hits = hits.filter(F.col("ts") < utc_midnight(until))
        is_open = add_seconds("session_start", window_s) >= utc_midnight(until)

    # A session spans at most two consecutive days, one odd and one even. The odd-day hit count
    # is additive across runs and is enough to derive the number of hits on the second day.
    odd_day_hits = F.col("odd_day_hits")
    hits_after_midnight = F.when(
        _day_parity("session_start") == 0, odd_day_hits
    ).otherwise(F.col("hit_count") - odd_day_hits)
    open_sessions = store.read(OPEN_SESSIONS)
    sessions = checkpoint(
        sessionize(
            hits,
            rule,
            sums={"odd_day_hits": _day_parity("ts")},
            extending=open_sessions,
        )
        .withColumn("session_date", utc_date("session_start"))
        .withColumn("hits_after_midnight", hits_after_midnight)
    )
    with store.transaction():
        store.append(CLOSED_SESSIONS, sessions.filter(~is_open))
        store.overwrite(OPEN_SESSIONS, sessions.filter(is_open).hint("rebalance"))
        store.notes["until"] = (until or dt.date.max).isoformat()
    return True


def _day_parity(timestamp_col: str) -> Column:
    return F.pmod(period_index(timestamp_col, SECONDS_PER_DAY), F.lit(2))
