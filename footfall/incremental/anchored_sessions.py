"""Incrementally maintained anchored sessions that stay exact however late hits arrive.

A late hit can shift its client's subsequent session starts, up to the next inactivity gap longer
than the window, so hits are stored alongside sessions. The stored sessions locate those gaps. Only
the activity intervals up to them are re-sessionized, and only their date partitions are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import SECONDS_PER_DAY, add_seconds, utc_date
from footfall.operators.measures import sessions_with_urls
from footfall.operators.sessions import (
    DEFAULT_WINDOW_S,
    INACTIVITY,
    SessionRule,
    join_sessions,
    sessionize,
)
from footfall.operators.skew import HotKeys, broadcast_if_small, lookup
from footfall.runtime import cached, checkpoint
from footfall.sources.store import Store, Table, get_covered_dates, get_partition_values

CHANGES = Table(
    "changes",
    "client string, session_start timestamp, change_type string, old_hit_count long,"
    " old_session_end timestamp, hit_count long, session_end timestamp, delivery string",
)


@dataclass(frozen=True)
class SessionChangeSet:
    """Before and after snapshots of the sessions that a delivery could affect."""

    before: DataFrame
    after: DataFrame

    def changes(self) -> DataFrame:
        """Return one row per inserted, deleted or updated session."""
        join_keys = ["client", "session_start"]
        old_sessions = self.before.select(
            *join_keys,
            F.col("hit_count").alias("old_hit_count"),
            F.col("session_end").alias("old_session_end"),
        )
        change_type = (
            F.when(F.col("old_hit_count").isNull(), "insert")
            .when(F.col("hit_count").isNull(), "delete")
            .when(F.col("hit_count") != F.col("old_hit_count"), "update")
            .when(F.col("session_end") != F.col("old_session_end"), "update")
        )
        return (
            old_sessions.join(
                self.after.select(*join_keys, "hit_count", "session_end"),
                join_keys,
                "full",
            )
            .withColumn("change_type", change_type)
            .filter(F.col("change_type").isNotNull())
        )


class SessionTable:
    """A stored table of anchored sessions. ``count_urls`` adds a ``once_only_urls`` column."""

    def __init__(
        self, store: Store, window_s: int = DEFAULT_WINDOW_S, count_urls: bool = False
    ) -> None:
        self.store = store
        self.rule = SessionRule(window_s=window_s)
        store.pin(window_s=window_s, count_urls=count_urls)
        self._sessionize = sessions_with_urls if count_urls else sessionize
        uri_ddl, url_count_ddl = (
            ("uri string, ", "once_only_urls long, ") if count_urls else ("", "")
        )
        self.hits = Table(
            "hits", f"client string, ts timestamp, {uri_ddl}hit_date date", "hit_date"
        )
        self.sessions = Table(
            "sessions",
            "client string, session_start timestamp, session_end timestamp, duration_us long,"
            f" hit_count long, {url_count_ddl}session_date date",
            divided_by="session_date",
        )

    def read(self) -> DataFrame:
        """Read all stored sessions."""
        return self.store.read(self.sessions)

    def add_hits(self, hits: DataFrame) -> SessionChangeSet:
        """Append hits and recompute the affected sessions within the caller's transaction."""
        store = self.store
        is_initial_load = not store.folders(self.hits)
        new_hits = store.append(self.hits, hits.withColumn("hit_date", utc_date("ts")))
        if is_initial_load:
            return SessionChangeSet(
                self.read(), store.append(self.sessions, self._dated_sessions(new_hits))
            )

        affected_clients = broadcast_if_small(new_hits.select("client").distinct())
        candidates, intervals = self._stretches(new_hits, affected_clients)
        # A session can change only if its window ends at or after its interval's first new hit.
        affected_ranges = intervals.withColumn(
            "session_start", self._window_before("first_new")
        )
        session_starts = candidates.select(
            "client", "session_start", F.struct("*")
        ).toDF("client", "ts", "old")
        # Each client starts at most one session per time slot, so there are no hot keys.
        stale_sessions = checkpoint(
            join_sessions(
                session_starts, affected_ranges, self.rule, HotKeys(self.rule.keys)
            )
        )
        recompute_ranges = checkpoint(
            intervals.select("client", "session_end", "first_new")
            .union(stale_sessions.select("client", "session_end", "ts"))
            .groupBy("client", "session_end")
            .agg(F.min("first_new").alias("session_start"))
        )

        dates = get_covered_dates(
            recompute_ranges, F.col("session_start"), F.col("session_end")
        )
        stored_hits = store.read_parts(self.hits, dates)
        client_hits = lookup(
            stored_hits, affected_clients, "client", salt=["ts"], how="inner"
        )
        affected_hits = join_sessions(client_hits, recompute_ranges, self.rule).select(
            *client_hits.columns
        )
        with cached(affected_hits):
            before = stale_sessions.select("old.*")
            after = checkpoint(self._dated_sessions(affected_hits))

        dates = get_partition_values(before.unionByName(after), "session_date")
        unchanged = store.read_parts(self.sessions, dates).join(
            before, [*self.rule.session_key], "anti"
        )
        store.replace_parts(self.sessions, dates, unchanged.unionByName(after))
        return SessionChangeSet(before, after)

    def _stretches(
        self, new_hits: DataFrame, touched: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidate stored sessions and the activity intervals they form with new hits.

        An interval has no gap longer than the window. Sessions are read up to a day past the new
        hits; later partitions are read only if a client's interval extends beyond that.
        """
        window_s = self.rule.window_s
        stored_dates = self.store.parts(self.sessions)

        def build_intervals(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
            client_sessions = sessions.join(touched, "client", "semi")
            merged = sessionize(
                new_hits,
                SessionRule(INACTIVITY, window_s),
                minima={"first_new": F.col("ts")},
                extending=client_sessions.withColumn("first_new", F.lit(None)),
            )
            return client_sessions, checkpoint(
                merged.dropna().drop("duration_us", "hit_count")
            )

        initial_dates = get_covered_dates(
            new_hits,
            self._window_before("ts"),
            add_seconds("ts", window_s + SECONDS_PER_DAY),
        )
        candidates, intervals = build_intervals(
            self.store.read_parts(self.sessions, initial_dates)
        )
        if unread_dates := stored_dates.difference(initial_dates):
            upper_bound = add_seconds("session_end", window_s)
            if missed_dates := unread_dates.intersection(
                get_covered_dates(intervals, F.col("first_new"), upper_bound)
            ):
                min_date = F.array_min(F.lit(sorted(missed_dates)).cast("array<date>"))
                unread_sessions = self.store.read_parts(self.sessions, unread_dates)
                return build_intervals(
                    candidates.union(
                        unread_sessions.filter(F.col("session_date") >= min_date)
                    )
                )
        return candidates, intervals

    def _window_before(self, ts_col: str) -> Column:
        return add_seconds(ts_col, -self.rule.window_s)

    def _dated_sessions(self, hits: DataFrame) -> DataFrame:
        sessions = self._sessionize(hits, self.rule).drop("distinct_urls")
        return sessions.withColumn("session_date", utc_date("session_start"))


def merge_delivery(
    store: Store, name: str, hits: DataFrame, window_s: int = DEFAULT_WINDOW_S
) -> bool:
    """Merge a delivery of hits and log its changes, skipping it if ``name`` was already merged."""
    store.pin(job="anchored sessions")
    session_table = SessionTable(store, window_s)
    if name in store.deliveries:
        return False
    with store.transaction(name):
        changes = session_table.add_hits(hits).changes()
        store.append(CHANGES, changes.withColumn("delivery", F.lit(name)))
    return True


def read_changes(store: Store, name: str) -> DataFrame:
    """Read the inserts, updates and deletes logged for a merged delivery."""
    return store.read(CHANGES).filter(F.col("delivery") == name).drop("delivery")
