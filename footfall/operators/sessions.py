"""Sessionize events with exact results, even under heavy key skew.

Both rules divide time into *slots* one microsecond longer than the window, and merge *spans*:
rows that represent one or more events guaranteed to share a session.

**Inactivity.** Events in one slot always share a session, so a regular aggregation reduces each
key to one span per slot. A window function over those few spans then merges adjacent ones.

**Anchored.** Each session's start depends on the previous one's, so a key's events can be neither
randomly salted nor partitioned by date. They can be partitioned by *phase*, the offset within a
slot: after an anchor at phase p, the next anchor is the first event at or after phase p of the
next slot. A *band* is the same range of phases in every slot. An anchor in a band either follows
an anchor in the same band, or is the band's first event in its slot. One task can therefore find
all candidate anchors of a band independently, and merge the remaining events into them. Anchor
chains converge quickly, so few spans remain, and their number is bounded by the log's time range
rather than its volume. A final scan over each key's remaining spans selects the true anchors.

Only keys detected as hot are split into bands. All other keys need just the final scan.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.functions.numbers import floor_div, trunc_div
from footfall.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from footfall.operators.anchor_scan import FIRST_TIME_COL, merge_into_anchors
from footfall.operators.skew import HotKeys, hot_key_splits

ANCHORED = "anchored"
INACTIVITY = "inactivity"
DEFAULT_WINDOW_S = 900
MAX_WINDOW_S = 2**31 - 1

_LAST = "_last_us"
_BANDS_MERGED_PER_PASS = 128
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class SessionRule:
    """Configuration for grouping events into sessions.

    Attributes:
        kind: ``anchored``: a key's earliest unassigned event starts a session that includes its
            events up to ``window_s`` later, inclusive. ``inactivity``: a session ends at a gap
            of more than ``window_s``.
        window_s: The window in whole seconds. With 0, only simultaneous events share a session.
        keys: The columns that identify a visitor.
        time: The timestamp column, with or without a time zone.
    """

    kind: str = ANCHORED
    window_s: int = DEFAULT_WINDOW_S
    keys: tuple[str, ...] = ("client",)
    time: str = "ts"

    def __post_init__(self) -> None:
        if self.kind not in (ANCHORED, INACTIVITY):
            raise ValueError(
                f"the rule must be {ANCHORED} or {INACTIVITY}, got {self.kind!r}"
            )
        if type(self.window_s) is not int or not 0 <= self.window_s <= MAX_WINDOW_S:
            raise ValueError(
                f"the window must be whole seconds from 0 to {MAX_WINDOW_S}, got {self.window_s!r}"
            )
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError(f"keys must be a tuple of column names, got {self.keys!r}")

    @property
    def window_us(self) -> int:
        """The window in microseconds."""
        return self.window_s * MICROS_PER_SECOND

    @property
    def slot_us(self) -> int:
        """The minimum time between two session starts for the same key, in microseconds."""
        return self.window_us + 1

    @property
    def session_key(self) -> tuple[str, ...]:
        """The columns that identify a session."""
        return (*self.keys, "session_start")


DEFAULT_RULE = SessionRule()


def sessionize(
    events: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    *,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    extending: DataFrame | None = None,
    splits: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per session, with its keys, ``duration_us`` and ``hit_count``.

    ``session_start`` and ``session_end`` are the timestamps of its first and last event. Events
    with a null key or timestamp are ignored; duplicate events are all counted.

    Args:
        sums: Additional output columns, each the sum of an expression over the session's events.
        minima: Like ``sums``, but taking the minimum.
        maxima: Like ``sums``, but taking the maximum.
        extending: Sessions from an earlier call with the same metrics, which ``events`` may
            extend or, under the inactivity rule, merge. Under the anchored rule no event may
            precede the start of an existing session for its key.
        splits: Number of tasks to spread a hot key across. Defaults to the whole cluster.
        hot: Hot keys to spread under the anchored rule; the choice does not affect the result. By
            default they are detected eagerly, so cache ``events`` if it is expensive to compute.
    """
    agg_specs = {
        "sum": {"hit_count": F.lit(1), **(sums or {})},
        "min": minima,
        "max": maxima,
    }
    metrics, reducers = {}, {_LAST: "max"}
    for reducer, columns in agg_specs.items():
        for name, expr in (columns or {}).items():
            metrics[name], reducers[name] = expr, reducer

    time_type = events.schema[rule.time].dataType
    time_us = to_micros(F.col(rule.time), time_type)
    spans = events.dropna(subset=[*rule.keys, rule.time]).select(
        *rule.keys,
        time_us.alias(FIRST_TIME_COL),
        time_us.alias(_LAST),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    if extending is not None:
        start, end = (
            to_micros(F.col(col), time_type) for col in ("session_start", "session_end")
        )
        spans = spans.union(extending.select(*rule.keys, start, end, *metrics))

    if rule.window_s == 0:
        merged = _merge_simultaneous(spans, rule, reducers)
    elif rule.kind == INACTIVITY:
        merged = _merge_by_inactivity_gap(spans, rule, reducers)
    else:
        # Widen the sum columns to the types that Spark's own aggregation would produce.
        spans = spans.to(_merge_simultaneous(spans, rule, reducers).schema)
        num_bands = splits or hot_key_splits(events.sparkSession)
        hot = HotKeys.measure(spans, rule.keys, num_bands) if hot is None else hot
        if hot:
            hot_spans, regular_spans = hot.split(spans)
            spans = regular_spans.unionByName(
                _merge_in_bands(hot_spans, rule, reducers, num_bands)
            )
        merged = _scan(spans, rule, reducers, partial=False)
    return merged.select(
        *rule.keys,
        from_micros(F.col(FIRST_TIME_COL), time_type).alias("session_start"),
        from_micros(F.col(_LAST), time_type).alias("session_end"),
        (F.col(_LAST) - F.col(FIRST_TIME_COL)).alias("duration_us"),
        *metrics,
    )


def join_sessions(
    events: DataFrame,
    sessions: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each event to the session that contains it, dropping unmatched events.

    The join is on key and slot, and at most two sessions overlap one slot. A burst or a long window
    can put most of a key's events in one slot, so the ``hot`` keys are also salted. By default they
    are detected eagerly.
    """
    time_type = events.schema[rule.time].dataType
    hot = HotKeys.measure(events, rule.keys) if hot is None else hot

    def slot_id(column: str) -> Column:
        return floor_div(to_micros(F.col(column), time_type), rule.slot_us)

    session_slots = F.explode(
        F.sequence(slot_id("session_start"), slot_id("session_end"))
    )
    events = events.withColumn("_slot", slot_id(rule.time))
    sessions = sessions.withColumn("_slot", session_slots)
    return (
        hot.join(events, sessions, ["_slot", *rule.keys], salt=rule.time)
        .filter(F.col(rule.time).between(F.col("session_start"), F.col("session_end")))
        .drop("_slot")
    )


def tag_sessions(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Sessionize ``events`` and add the session columns to each event.

    ``events`` is read several times, so cache it first if it is expensive to compute.
    """
    hot = HotKeys.measure(events, rule.keys)
    return join_sessions(events, sessionize(events, rule, hot=hot), rule, hot)


def _build_agg_exprs(reducers: Mapping[str, str]) -> list[Column]:
    return [
        _AGGREGATES[reducer](name).alias(name) for name, reducer in reducers.items()
    ]


def _merge_simultaneous(
    spans: DataFrame, rule: SessionRule, reducers: Mapping[str, str]
) -> DataFrame:
    return spans.groupBy(*rule.keys, FIRST_TIME_COL).agg(*_build_agg_exprs(reducers))


def _merge_by_inactivity_gap(
    spans: DataFrame, rule: SessionRule, reducers: Mapping[str, str]
) -> DataFrame:
    aggs = [F.min(FIRST_TIME_COL).alias(FIRST_TIME_COL), *_build_agg_exprs(reducers)]
    slots = spans.groupBy(
        *rule.keys, floor_div(F.col(FIRST_TIME_COL), rule.slot_us)
    ).agg(*aggs)

    key_window = Window.partitionBy(*rule.keys).orderBy(FIRST_TIME_COL)
    previous_end = F.max(_LAST).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn(
            "_paused", F.col(FIRST_TIME_COL) - previous_end > rule.window_us
        )
        .withColumn("_pauses", F.count_if("_paused").over(key_window))
        .groupBy(*rule.keys, "_pauses")
        .agg(*aggs)
    )


def _merge_in_bands(
    spans: DataFrame, rule: SessionRule, reducers: Mapping[str, str], num_bands: int
) -> DataFrame:
    # Duplicate events all fall in the same band, so pre-aggregate them on the map side.
    spans = _merge_simultaneous(spans, rule, reducers)
    phase = F.pmod(F.col(FIRST_TIME_COL), F.lit(rule.slot_us))
    while num_bands > 1:
        banded = spans.withColumn(
            "_band", trunc_div(phase, rule.slot_us // num_bands + 1)
        )
        spans = _scan(banded, rule, reducers, partial=True).drop("_band")
        num_bands //= _BANDS_MERGED_PER_PASS
    return spans


def _scan(
    spans: DataFrame, rule: SessionRule, reducers: Mapping[str, str], partial: bool
) -> DataFrame:
    group = [*rule.keys, "_band"] if partial else list(rule.keys)
    scan = functools.partial(
        merge_into_anchors,
        group=group,
        reducers=reducers,
        slot_us=rule.slot_us,
        partial=partial,
    )
    schema = StructType(
        [StructField(field.name, field.dataType) for field in spans.schema]
    )
    return (
        spans.repartition(*group)
        .sortWithinPartitions(FIRST_TIME_COL)
        .mapInArrow(scan, schema)
    )
