"""Forecast the next minute's hit count from historical traffic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.functions.times import SECONDS_PER_MINUTE, period_index, utc_midnight
from footfall.models.linear import fit_regression
from footfall.runtime import checkpoint

_DAY = 1_440

# Each feature is the mean hit count over a range of minutes before the predicted minute.
_LOOKBACKS = {
    "last_minute": (-1, -1),
    "last_3_minutes": (-3, -1),
    "last_10_minutes": (-10, -1),
    "last_hour": (-60, -1),
    "around_now_yesterday": (-_DAY - 20, -_DAY + 20),
    "last_hour_yesterday": (-_DAY - 60, -_DAY - 1),
}


def forecast_load(hits: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """Return actual and predicted hits per UTC minute for ``days`` days from ``first_day``.

    An autoregressive model is trained on the minutes before ``first_day``. Each prediction uses
    only the minutes that precede it.
    """
    start = int(utc_midnight(first_day).timestamp()) // SECONDS_PER_MINUTE
    minutes = checkpoint(
        _with_lookback_features(
            _count_hits_per_minute(hits, start, start + days * _DAY)
        )
    )
    prediction = fit_regression(
        minutes.filter(F.col("minute") < start), _LOOKBACKS, F.col("hits")
    )
    return minutes.filter(F.col("minute") >= start).select(
        F.timestamp_seconds(F.col("minute") * SECONDS_PER_MINUTE).alias("minute_start"),
        F.col("hits").alias("actual_hits"),
        F.greatest(prediction, F.lit(0.0)).alias("predicted_hits"),
    )


def _count_hits_per_minute(hits: DataFrame, start: int, end: int) -> DataFrame:
    """Count hits per minute, zero-filled, for the forecast days and earlier days with traffic."""
    counts = checkpoint(
        hits.groupBy(period_index("ts", SECONDS_PER_MINUTE).alias("minute"))
        .agg(F.count("*").alias("hits"))
        .filter(F.col("minute") < end)
    )
    forecast_days = hits.sparkSession.range(start // _DAY, end // _DAY, numPartitions=1)
    days = counts.select(floor_div(F.col("minute"), _DAY).alias("day")).union(
        forecast_days
    )
    day_start = F.col("day") * _DAY
    time_spine = days.distinct().select(
        F.explode(F.sequence(day_start, day_start + _DAY - 1))
    )
    return time_spine.toDF("minute").join(counts, "minute", "left").fillna(0)


def _with_lookback_features(minutes: DataFrame) -> DataFrame:
    """Add the lookback features using a window partitioned by day.

    Each row is replicated into the next two days' partitions so lookbacks can cross midnight.
    """
    source_day = floor_div(F.col("minute"), _DAY)
    day_window = Window.partitionBy("day").orderBy("minute")
    rolling_means = {
        name: F.avg("hits").over(day_window.rangeBetween(*span))
        for name, span in _LOOKBACKS.items()
    }
    # Fall back to the last hour's mean when the previous day has no data.
    imputed = {name: F.coalesce(name, "last_hour", F.lit(0.0)) for name in _LOOKBACKS}
    return (
        minutes.withColumn("day", F.explode(F.sequence(source_day, source_day + 2)))
        .withColumns(rolling_means)
        .filter(F.col("day") == source_day)
        .withColumns(imputed)
    )
