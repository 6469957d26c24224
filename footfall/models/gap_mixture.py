"""Fit a mixture model to the gaps within and between visits, to tune the session window."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MICROS_PER_SECOND
from footfall.operators.sessions import DEFAULT_WINDOW_S
from footfall.operators.timeline import compute_hit_gaps
from footfall.runtime import cached, empty_table

_SCHEMA = "component string, weight double, mean_log double, sd_log double, beyond_window double"
_MIN_SD = 0.01


@dataclass(frozen=True)
class Component:
    """A weighted normal distribution of ln(gap in seconds)."""

    name: str
    weight: float
    mean: float
    sd: float

    def log_density(self, x: Column) -> Column:
        """Return the log of the weighted density, up to a constant shared by all components."""
        log_scale = math.log(self.weight / self.sd) if self.weight else -math.inf
        z_score = (x - self.mean) / self.sd
        return log_scale - z_score * z_score / 2

    def moments(self, x: Column, responsibility: Column) -> Column:
        """Aggregate the weighted moments about the current mean, as input to :meth:`refit`."""
        offset = x - self.mean
        return F.array(
            F.avg(responsibility),
            F.avg(responsibility * offset),
            F.avg(responsibility * offset * offset),
        )

    def refit(
        self, weight: float, first_moment: float, second_moment: float
    ) -> Component:
        """Return the component re-estimated from its weighted moments (the M-step)."""
        if not weight:
            return replace(self, weight=0.0)
        shift = first_moment / weight
        variance = max(second_moment / weight - shift**2, _MIN_SD**2)
        return Component(self.name, weight, self.mean + shift, math.sqrt(variance))


INITIAL_COMPONENTS = (
    Component("within", 0.5, math.log(30), 1.0),
    Component("between", 0.5, math.log(30_000), 1.0),
)


def fit_gap_mixture(
    hits: DataFrame, iterations: int = 20, window_s: int = DEFAULT_WINDOW_S
) -> DataFrame:
    """Fit a two-component log-normal mixture to all gaps of at least one second.

    Returns one row per component, or no rows if there are no such gaps. ``beyond_window`` is the
    fraction of a component's gaps that exceed ``window_s``; a good window makes it near 0 for
    ``within`` and near 1 for ``between``. Each iteration of expectation-maximization is a single
    aggregation that returns six values.
    """
    gaps = compute_hit_gaps(hits).filter(F.col("gap_us") >= MICROS_PER_SECOND)
    components = INITIAL_COMPONENTS
    with cached(
        gaps.select(F.log(F.col("gap_us") / MICROS_PER_SECOND).alias("x"))
    ) as log_gaps:
        if not log_gaps.count():
            return empty_table(hits.sparkSession, _SCHEMA)
        for _ in range(iterations):
            components = _run_em_step(log_gaps, *components)

    def to_struct(component: Component) -> Column:
        tail_prob = 1 - NormalDist(component.mean, component.sd).cdf(math.log(window_s))
        values = (
            component.name,
            component.weight,
            component.mean,
            component.sd,
            tail_prob,
        )
        return F.struct(*map(F.lit, values)).cast(f"struct<{_SCHEMA}>")

    one_row = hits.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.inline(F.array(*map(to_struct, components))))


def _run_em_step(
    log_gaps: DataFrame, first: Component, second: Component
) -> tuple[Component, Component]:
    """Compute each component's responsibility for every gap, then refit both components."""
    x, responsibility = F.col("x"), F.col("share")
    weighted_gaps = log_gaps.withColumn(
        "share", 1 / (1 + F.exp(second.log_density(x) - first.log_density(x)))
    )
    first_stats, second_stats = weighted_gaps.agg(
        first.moments(x, responsibility), second.moments(x, 1 - responsibility)
    ).first()
    return first.refit(*first_stats), second.refit(*second_stats)
