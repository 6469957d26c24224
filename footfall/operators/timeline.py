"""Time-ordered window operations that distribute each key across many tasks.

Each key's events are partitioned into short time chunks. Window functions run within a chunk,
and one summary row per chunk passes the required state across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.functions.times import MICROS_PER_SECOND, micros_between, period_index
from footfall.operators.ordering import Ordering
from footfall.operators.skew import HotKeys
from footfall.runtime import checkpoint

_CHUNK_S = 1_800
_SPANS_PER_CHUNK = 8
_CELLS_PER_SPAN = 1_000


def with_adjacent_timestamps(
    events: DataFrame, keys: Sequence[str] = ("client",), ties: Sequence[str] = ()
) -> DataFrame:
    """Add each event's 1-based ``position``, ``previous_ts`` and ``next_ts`` within its key.

    Events are ordered by ``ts``, then ``ties``. Duplicate events get consecutive positions.
    """
    chunk_key = ["_chunk", *keys]
    chunked = events.withColumn("_chunk", period_index("ts", _CHUNK_S))
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_summaries = checkpoint(
        chunked.groupBy(*chunk_key)
        .agg(
            F.count("*").alias("_size"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
        )
        .select(
            *chunk_key,
            "_size",
            (F.sum("_size").over(key_window) - F.col("_size")).alias("_earlier"),
            F.lag("_last").over(key_window).alias("_before"),
            F.lead("_first").over(key_window).alias("_after"),
        )
    )
    ordering = Ordering(chunk_summaries, chunk_key, ["ts", *ties], "_size")
    ranked_in_chunk = ordering.with_position(
        ordering.with_group_columns(chunked), previous_ts=("ts", -1), next_ts=("ts", 1)
    )
    return ranked_in_chunk.select(
        *events.columns,
        (F.col("_earlier") + F.col("position")).alias("position"),
        F.coalesce("previous_ts", "_before").alias("previous_ts"),
        F.coalesce("next_ts", "_after").alias("next_ts"),
    )


def compute_hit_gaps(hits: DataFrame) -> DataFrame:
    """Return one (``client``, ``gap_us``) row for each pair of consecutive hits by a client."""
    return (
        with_adjacent_timestamps(hits.select("client", "ts"))
        .filter(F.col("previous_ts").isNotNull())
        .select("client", micros_between("previous_ts", "ts").alias("gap_us"))
    )


def compute_sliding_counts(
    hits: DataFrame, span_s: int, hot: HotKeys | None = None
) -> DataFrame:
    """Count each client's ``hits`` at each distinct ``ts`` and ``span_hits`` in a sliding window.

    The window is ``[ts, ts + span_s)``. The cost stays linear even in dense traffic. The ``hot``
    clients, detected automatically by default, are counted in time cells of 1/1000 of the span.
    """
    span_us = span_s * MICROS_PER_SECOND
    hot = HotKeys.measure(hits, ["client"]) if hot is None else hot
    ts_counts = hits.groupBy("client", F.unix_micros("ts").alias("us"))
    ts_counts = ts_counts.agg(F.count("*").alias("hits"))
    if hot:
        hot_rows, other_rows = hot.split(ts_counts)
        counts = _count_in_chunks(other_rows, span_us).union(
            _count_in_cells(hot_rows, span_us)
        )
    else:
        counts = _count_in_chunks(ts_counts, span_us)
    return counts.select(
        "client", F.timestamp_micros("us").alias("ts"), "hits", "span_hits"
    )


def _count_in_chunks(ts_counts: DataFrame, span_us: int) -> DataFrame:
    """Compute sliding counts as the difference of two running sums within each chunk.

    Rows near the start of a chunk are replicated to the previous one to complete its windows.
    """
    chunk_us = _SPANS_PER_CHUNK * span_us
    primary_chunk = floor_div(F.col("us"), chunk_us)
    chunks = F.sequence(floor_div(F.col("us") - span_us, chunk_us), primary_chunk)
    chunk_window = Window.partitionBy("chunk", "client").orderBy("us")
    span_end_window = chunk_window.rangeBetween(Window.unboundedPreceding, span_us - 1)
    prior_hits = F.sum("hits").over(chunk_window) - F.col("hits")
    return (
        ts_counts.withColumn("chunk", F.explode(chunks))
        .withColumn("span_hits", F.sum("hits").over(span_end_window) - prior_hits)
        .filter(F.col("chunk") == primary_chunk)
        .select("client", "us", "hits", "span_hits")
    )


def _count_in_cells(ts_counts: DataFrame, span_us: int) -> DataFrame:
    """Compute sliding counts from an initial count per time cell plus a running sum of deltas.

    The count at each cell's start comes from the cell totals. As the window slides through a cell,
    it only loses hits from that cell and only gains hits from the cell one span later.
    """
    us, hits = F.col("us"), F.col("hits")
    cell_start = us - F.pmod(us, F.lit(span_us // _CELLS_PER_SPAN))
    cell_totals = ts_counts.groupBy("client", cell_start.alias("us")).agg(
        F.sum(hits).alias("hits")
    )

    def make_delta(time_us: Column, initial: Column, change: Column) -> Column:
        return F.struct(
            time_us.alias("us"), initial.alias("opening"), change.alias("change")
        )

    zero = F.lit(0).cast("long")
    deltas = F.array(make_delta(us, zero, -hits), make_delta(us - span_us, zero, hits))
    initial_rows = _count_in_chunks(cell_totals, span_us).select(
        "client", "us", "span_hits", zero
    )
    cell_window = Window.partitionBy("client", "cell").orderBy("us")
    net_change = F.sum("change").over(
        cell_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        ts_counts.select("client", F.inline(deltas))
        .union(initial_rows)
        .withColumn("cell", cell_start)
        .withColumn(
            "span_hits",
            F.sum("opening").over(cell_window) + F.coalesce(net_change, zero),
        )
        .filter(F.col("change") < 0)
        .select("client", "us", (-F.col("change")).alias("hits"), "span_hits")
    )
