"""Predict session duration from the information available at session start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import shop
from footfall.functions.times import MICROS_PER_SECOND, micros_between, utc_midnight
from footfall.functions.urls import extract_section
from footfall.models.linear import fit_regression
from footfall.operators.sessions import DEFAULT_WINDOW_S, SessionRule, sessionize
from footfall.runtime import checkpoint


def forecast_durations(
    hits: DataFrame, first_day: dt.date, window_s: int = DEFAULT_WINDOW_S
) -> DataFrame:
    """Return actual and predicted seconds for anchored sessions starting on or after ``first_day``.

    The model is trained on earlier sessions. Features come from a session's first hit and the
    client's previous sessions, all of which have ended by then.
    """
    rule = SessionRule(window_s=window_s)
    history_features = _build_history_features(window_s)
    first_hit_features = _build_first_hit_features()
    sessions = (
        sessionize(hits, rule)
        .withColumn("actual_s", F.col("duration_us") / MICROS_PER_SECOND)
        .withColumns(history_features)
        .fillna(0, subset=list(history_features))
    )
    first_uris = hits.groupBy("client", "ts").agg(F.min("uri").alias("uri"))
    sessions = checkpoint(
        sessions.join(
            first_uris.withColumnRenamed("ts", "session_start"), list(rule.session_key)
        )
        .withColumn("section", extract_section("uri"))
        .withColumns(first_hit_features)
        .select(*rule.session_key, "actual_s", *history_features, *first_hit_features)
    )
    is_train = F.col("session_start") < utc_midnight(first_day)
    prediction = fit_regression(
        sessions.filter(is_train),
        [*history_features, *first_hit_features],
        F.col("actual_s"),
    )
    clipped = F.least(F.greatest(prediction, F.lit(0.0)), F.lit(float(window_s)))
    return sessions.filter(~is_train).select(
        "client", "session_start", "actual_s", clipped.alias("predicted_s")
    )


def _build_history_features(window_s: int) -> dict[str, Column]:
    client_window = Window.partitionBy("client").orderBy("session_start")
    history_window = client_window.rowsBetween(Window.unboundedPreceding, -1)
    num_previous = F.count("*").over(history_window)
    gap_s = (
        micros_between(F.lag("session_end").over(client_window), "session_start")
        / MICROS_PER_SECOND
    )
    # Together, the first two features shrink the client's mean towards the global mean.
    return {
        "own_mean": F.sum("actual_s").over(history_window) / (num_previous + 2),
        "unfamiliar": 2 / (num_previous + 2),
        "recent_mean": F.avg("actual_s").over(client_window.rowsBetween(-3, -1)),
        "is_first": (num_previous == 0).cast("int"),
        "last_size": F.log(F.lag("hit_count").over(client_window)),
        "usual_size": F.avg(F.log("hit_count")).over(history_window),
        "time_away": F.log1p(gap_s),
        "continues": (gap_s <= window_s).cast("int"),
    }


def _build_first_hit_features() -> dict[str, Column]:
    flags = {
        f"opens_on_{name or 'home'}": F.col("section") == name for name in shop.SECTIONS
    }
    return {**flags, "from_campaign": shop.extract_campaign_source("uri").isNotNull()}
