"""Predict each known client's unique URL visits over a forecast horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero
from footfall.functions.times import utc_date, utc_midnight
from footfall.models.linear import fit_regression
from footfall.operators.measures import count_urls
from footfall.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    join_sessions,
    sessionize,
)
from footfall.operators.skew import HotKeys
from footfall.runtime import checkpoint

_LOOKBACK_DAYS = (3, 7)
# Cap the log-scale model output so that the exponentiated prediction stays finite.
_MAX_LOG = 43.0


def forecast_unique_urls(
    hits: DataFrame, start_date: dt.date, days: int, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return actual and predicted once-only URL counts for ``days`` days from ``start_date``.

    Counts cover the sessions that start in that period, with one row per client seen before
    ``start_date``. Training uses only hits before that date: the model is fitted on the same
    horizon shifted back by ``days``.
    """
    hot = HotKeys.measure(hits, rule.keys)
    # Later hits never change a session's start, so both periods can share one sessionization.
    sessions = checkpoint(sessionize(hits, rule, hot=hot))
    is_past = F.col("ts") < utc_midnight(start_date)
    past = checkpoint(
        _aggregate_client_days(
            join_sessions(hits.filter(is_past), sessions, rule, hot), rule
        )
    )
    future = _aggregate_client_days(
        join_sessions(hits.filter(~is_past), sessions, rule, hot), rule
    )

    train_cutoff = start_date - dt.timedelta(days)
    features_df = _build_history_features(past, train_cutoff)
    train_df = checkpoint(_with_actual_urls(features_df, past, train_cutoff, days))
    log_urls = fit_regression(
        train_df, features_df.drop("client").columns, F.log1p("actual_urls")
    )
    prediction = F.expm1(F.least(F.greatest(log_urls, F.lit(0.0)), F.lit(_MAX_LOG)))
    test_df = _with_actual_urls(
        _build_history_features(past, start_date), future, start_date, days
    )
    return test_df.select("client", "actual_urls", prediction.alias("predicted_urls"))


def _aggregate_client_days(tagged_hits: DataFrame, rule: SessionRule) -> DataFrame:
    """Count the sessions and once-only URLs in ``tagged_hits`` by client and session start date."""
    return (
        count_urls(tagged_hits, rule)
        .groupBy("client", utc_date("session_start").alias("date"))
        .agg(F.count("*").alias("sessions"), F.sum("once_only_urls").alias("urls"))
    )


def _build_history_features(client_days: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Build features over fixed lookback windows for every client seen before ``as_of_date``."""
    days_ago = F.datediff(F.lit(as_of_date), "date")
    features = []
    for days in _LOOKBACK_DAYS:
        in_window = days_ago <= days
        features += [
            F.count_if(in_window).alias(f"active_days_{days}"),
            F.log1p(sum_or_zero(F.when(in_window, F.col("sessions")))).alias(
                f"sessions_{days}"
            ),
            F.log1p(sum_or_zero(F.when(in_window, F.col("urls")))).alias(
                f"urls_{days}"
            ),
            sum_or_zero(F.when(in_window, F.log1p("urls"))).alias(f"daily_urls_{days}"),
        ]
    return client_days.filter(days_ago > 0).groupBy("client").agg(*features)


def _with_actual_urls(
    clients: DataFrame, client_days: DataFrame, start_date: dt.date, days: int
) -> DataFrame:
    horizon_df = client_days.filter(
        F.datediff("date", F.lit(start_date)).between(0, days - 1)
    )
    actuals_df = horizon_df.groupBy("client").agg(F.sum("urls").alias("actual_urls"))
    return clients.join(actuals_df, "client", "left").fillna({"actual_urls": 0})
