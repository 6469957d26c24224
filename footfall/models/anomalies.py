"""Rank sessions by unsupervised anomaly scores for request rate, pages and errors.

Each signal is scored by its empirical upper tail, as in Li et al., "ECOD: Unsupervised Outlier
Detection Using Empirical Cumulative Distribution Functions" (2022): a value with tail probability
1/n scores ln n. The scores are additive and interpretable, and need no tuning.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.log_fields import FieldIndex, has_status_class
from footfall.functions.times import (
    SECONDS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
)
from footfall.functions.urls import strip_query_and_fragment, extract_section
from footfall.operators.ordering import SessionOrdering
from footfall.operators.parsing import parse_hits
from footfall.operators.ranking import with_global_row_number
from footfall.operators.sessions import DEFAULT_RULE, SessionRule
from footfall.operators.skew import lookup
from footfall.runtime import checkpoint, staged

# Signals within a group are correlated, so each group takes only the maximum of their scores.
SIGNAL_GROUPS = {
    "pace_score": ("fast", "regular"),
    "pages_score": ("repetitive", "sweeping", "off_the_map"),
    "errors_score": ("client_errors", "server_errors"),
}
SIGNALS = tuple(signal for signals in SIGNAL_GROUPS.values() for signal in signals)

# Smooth ratios by adding this many normal hits to every session, so that three failed hits out
# of three do not outrank fifty out of sixty.
_PRIOR_HITS = 5
_BINS_PER_DOUBLING = 8
_SIGNAL_FLOOR = 0.001


def compute_session_signals(
    lines: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the ``SIGNALS`` per session. All are non-negative, and higher is more anomalous.

    ``fast`` is hits per second and ``regular`` is the uniformity of the gaps between hits.
    ``repetitive`` is the fraction of hits on previously visited pages, ``sweeping`` is the number
    of distinct pages after the first, and ``off_the_map`` measures how few clients visit the same
    site sections. The error rates exclude the first error, since any visitor may encounter one.
    """
    hits = staged(
        parse_hits(
            lines.select("raw_line"),
            section=extract_section("uri"),
            refused=has_status_class(FieldIndex.STATUS.of(), 4),
            failed=has_status_class(FieldIndex.STATUS.of(), 5),
        )
    )
    sections = checkpoint(
        hits.groupBy("section").agg(F.count_distinct("client").alias("audience"))
    )
    max_audience = sections.agg(F.max("audience")).first()[0]
    ordering = SessionOrdering(hits, rule)
    gap_s = micros_between("previous_ts", "ts") / MICROS_PER_SECOND
    enriched_hits = (
        ordering.with_position(ordering.hits, previous_ts=("ts", -1))
        .transform(lookup, sections, "section", salt=["client", "position"])
        .withColumn("pause_s", F.when(gap_s > 0, gap_s))
    )

    smoothed_count = F.count("*") + _PRIOR_HITS
    num_gaps = F.count("pause_s")
    num_pages = F.count_distinct(strip_query_and_fragment("uri"))
    regularity = 1 / (1 + F.stddev_samp(F.log("pause_s")))

    def smoothed_error_rate(error_col: str) -> Column:
        return F.greatest(F.count_if(error_col) - 1, F.lit(0)) / smoothed_count

    return enriched_hits.groupBy(*rule.session_key, "hit_count", "duration_us").agg(
        (
            num_gaps / (F.col("duration_us") / MICROS_PER_SECOND + SECONDS_PER_MINUTE)
        ).alias("fast"),
        F.coalesce(regularity * num_gaps / (num_gaps + _PRIOR_HITS), F.lit(0.0)).alias(
            "regular"
        ),
        ((F.count("*") - num_pages) / smoothed_count).alias("repetitive"),
        (num_pages - 1).alias("sweeping"),
        (F.sum(F.log(F.lit(max_audience) / F.col("audience"))) / smoothed_count).alias(
            "off_the_map"
        ),
        smoothed_error_rate("refused").alias("client_errors"),
        smoothed_error_rate("failed").alias("server_errors"),
    )


def rank_sessions(lines: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Rank all sessions by anomaly score, with ``place`` 1 being the most anomalous.

    ``anomaly_score`` is the sum of ``pace_score``, ``pages_score`` and ``errors_score``, and
    ``reason`` is the name of the highest-scoring signal.
    """
    sessions = checkpoint(compute_session_signals(lines, rule))
    scored = sessions.withColumns(_compute_tail_scores(sessions))
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("score"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored = scored.select(
        *rule.session_key,
        "hit_count",
        "duration_us",
        *(
            F.greatest(*signals).alias(group)
            for group, signals in SIGNAL_GROUPS.items()
        ),
        F.when(top_signal["score"] > 0, top_signal["name"]).alias("reason"),
    ).withColumn("anomaly_score", sum(map(F.col, SIGNAL_GROUPS)))
    ranked = with_global_row_number(
        scored, [F.desc("anomaly_score"), *rule.session_key]
    )
    return ranked.select("place", *scored.columns)


def _to_log_bin(signal: str) -> Column:
    """Bin a signal on a log scale, giving at most a few hundred distinct values."""
    return F.round(F.log2(1 + F.col(signal) / _SIGNAL_FLOOR) * _BINS_PER_DOUBLING).cast(
        "int"
    )


def _compute_tail_scores(sessions: DataFrame) -> dict[str, Column]:
    """Score each signal as the negative log of the fraction of sessions in its bin or above."""
    signal_bins = F.map_from_arrays(
        F.lit(list(SIGNALS)), F.array(*map(_to_log_bin, SIGNALS))
    )
    histogram = sessions.select(F.explode(signal_bins)).groupBy("key", "value").count()
    counts = defaultdict(dict)
    for signal, bin_index, count in histogram.collect():
        counts[signal][bin_index] = count

    def build_score_column(signal: str) -> Column:
        bin_counts = counts[signal]
        tail_counts = [
            sum(
                count
                for other_bin, count in bin_counts.items()
                if other_bin >= bin_index
            )
            for bin_index in range(max(bin_counts, default=-1) + 1)
        ]
        scores_json = json.dumps(
            [math.log(tail_counts[0] / tail) for tail in tail_counts]
        )
        return F.get(
            F.from_json(F.lit(scores_json), "array<double>"), _to_log_bin(signal)
        )

    return {signal: build_score_column(signal) for signal in SIGNALS}
