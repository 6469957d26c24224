"""Anchored sessionization of the hit feed, where delayed hits can shift session start times."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.incremental.client_table import define_client_table, upsert
from footfall.operators.measures import merge_client_totals, client_tally, count_urls
from footfall.operators.sessions import (
    DEFAULT_WINDOW_S,
    SessionRule,
    join_sessions,
    sessionize,
)
from footfall.operators.skew import HotKeys, broadcast_if_small
from footfall.plans.engagement import top_clients
from footfall.runtime import checkpoint
from footfall.sources.store import Store, Table
from footfall.streaming.feed import DEFAULT_TOLERANCE_S
from footfall.streaming.jobs import FeedJob

PENDING_HITS = Table(
    "pending_hits",
    "client string, ts timestamp, uri string, session_start timestamp, session_end timestamp,"
    " duration_us long, hit_count long",
)
SESSIONS = Table(
    "sessions",
    "client string, session_start timestamp, session_end timestamp, hit_count long,"
    " once_only_urls long",
)
CLIENT_TOTALS = define_client_table(
    "finished_tally",
    "session_count long, total_duration_us long, avg_duration_s double",
)
LEADERBOARD = Table(
    "leaders", "place long, client string, session_count long, avg_duration_s double"
)


class AnchoredJob(FeedJob):
    """Base class for jobs that buffer hits until their session is final.

    A session is final once its window ends before the horizon. Hits in open sessions stay pending
    and are sessionized again with the next batch, so the state covers a few hours at most.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance_s: int = DEFAULT_TOLERANCE_S,
        window_s: int = DEFAULT_WINDOW_S,
    ) -> None:
        super().__init__(spark, folder, tolerance_s)
        self.rule = SessionRule(window_s=window_s)

    @abstractmethod
    def publish(
        self,
        store: Store,
        hits: DataFrame,
        closed_sessions: DataFrame,
        open_sessions: DataFrame,
    ) -> None:
        """Update the output from the batch's newly closed and still open sessions of ``hits``."""

    def apply(self, store: Store, batch: DataFrame) -> None:
        store.pin(window_s=self.rule.window_s)
        new_hits = self.admit(store, batch)
        horizon_us = F.lit(store.notes["horizon_us"]).cast("long")
        open_cutoff = F.timestamp_micros(horizon_us - self.rule.window_us)
        hits = store.read(PENDING_HITS).select(*new_hits.columns).union(new_hits)
        hot_keys = HotKeys.measure(hits, self.rule.keys)
        sessions = checkpoint(sessionize(hits, self.rule, hot=hot_keys))
        is_open = F.col("session_start") >= open_cutoff
        recent_hits = hits.filter(F.col("ts") >= open_cutoff)
        store.overwrite(
            PENDING_HITS,
            join_sessions(recent_hits, sessions.filter(is_open), self.rule, hot_keys),
        )
        self.publish(store, hits, sessions.filter(~is_open), sessions.filter(is_open))


class AnchoredSessions(AnchoredJob):
    """Appends each anchored session exactly once, when it is final."""

    def publish(
        self,
        store: Store,
        hits: DataFrame,
        closed_sessions: DataFrame,
        open_sessions: DataFrame,
    ) -> None:
        store.append(
            SESSIONS,
            count_urls(join_sessions(hits, closed_sessions, self.rule), self.rule),
        )

    def finished(self) -> DataFrame:
        """Return the closed sessions written so far."""
        return self.store().read(SESSIONS)

    def result(self) -> DataFrame:
        store = self.store()
        closed_sessions = store.read(SESSIONS)
        return closed_sessions.union(
            count_urls(store.read(PENDING_HITS), self.rule).select(
                *closed_sessions.columns
            )
        )


class EngagedClients(AnchoredJob):
    """Overwrites the client engagement leaderboard after each batch, including open sessions."""

    def publish(
        self,
        store: Store,
        hits: DataFrame,
        closed_sessions: DataFrame,
        open_sessions: DataFrame,
    ) -> None:
        deltas = client_tally(closed_sessions)
        upsert(
            store,
            CLIENT_TOTALS,
            deltas,
            lambda existing: merge_client_totals(existing.union(deltas)),
        )
        # Re-aggregate only clients with an open session; the rest are just scanned for the top N.
        closed_totals = store.read(CLIENT_TOTALS).drop("bucket")
        open_totals = client_tally(open_sessions)
        active_clients = broadcast_if_small(open_totals.select("client"))
        active_totals = merge_client_totals(
            closed_totals.join(active_clients, "client", "semi").union(open_totals)
        )
        store.overwrite(
            LEADERBOARD,
            top_clients(
                closed_totals.join(active_clients, "client", "anti").union(
                    active_totals
                )
            ),
        )

    def result(self) -> DataFrame:
        return self.store().read(LEADERBOARD)
