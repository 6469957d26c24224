"""Page metrics computed on the graph of observed page transitions."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero
from footfall.functions.shop import HOME_PAGE, is_order
from footfall.operators.graphs import propagate
from footfall.operators.sessions import DEFAULT_RULE, SessionRule
from footfall.operators.skew import lookup
from footfall.plans.navigation import hits_with_next_page
from footfall.runtime import staged

# ID of the virtual node that holds the base PageRank score shared by all pages.
_ALL_PAGES = -1


class PageGraph:
    """Graph of page transitions within sessions, with numeric node IDs for efficient iteration.

    Attributes:
        pages: Each ``page`` with its ``node`` ID, ``hits`` and outgoing transitions (``leaving``).
        links: Edges from ``source`` to ``target``, with their transition count (``moves``) and
            the source page's metrics.
    """

    def __init__(self, hits: DataFrame, rule: SessionRule = DEFAULT_RULE) -> None:
        edges = hits_with_next_page(hits, rule).groupBy(
            F.col("from_page").alias("page"), "to_page"
        )
        edges = staged(edges.agg(F.count("*").alias("moves")))
        outgoing_count = sum_or_zero(
            F.when(F.col("to_page").isNotNull(), F.col("moves"))
        )
        self.pages = staged(
            edges.groupBy("page")
            .agg(F.sum("moves").alias("hits"), outgoing_count.alias("leaving"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        sources = self.pages.withColumnRenamed("node", "source")
        targets = self.pages.select("page", "node").toDF("to_page", "target")
        edges = lookup(edges, sources, "page", salt=["to_page"], how="inner")
        self.links = lookup(edges, targets, "to_page", salt=["page"], how="inner")

    def importance(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Compute PageRank weighted by transition count, starting from a uniform distribution.

        Dangling nodes distribute their score evenly. Each score has two parts: contributions from
        incoming edges, and a base score from teleportation and dangling nodes. The base score is
        stored on a virtual node, so each iteration is a single join and no total has to be
        collected between iterations.
        """
        teleport_prob = F.when(F.col("leaving") > 0, 1 - damping).otherwise(1.0)
        uniform_prob = 1 / max(self.pages.count(), 1)
        base_id = F.lit(_ALL_PAGES).cast("long")
        damped_edges = self.links.select(
            "source", "target", damping * self._share_of("leaving")
        )
        edges = (
            damped_edges.union(
                self.pages.select("node", base_id, teleport_prob * uniform_prob)
            )
            .toDF("source", "target", "weight")
            .withColumn("source", F.explode(F.array("source", base_id)))
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        base_node = self.pages.sparkSession.range(1, numPartitions=1).select(
            base_id.alias("node")
        )
        values = propagate(
            _init_node_values(base_node, uniform_prob), edges, iterations
        )
        base_score = (
            values.filter(F.col("node") == base_id).agg(sum_or_zero("value")).first()[0]
        )
        score = F.coalesce("value", F.lit(0.0)) + base_score
        return self.pages.join(values, "node", "left").select(
            "page", score.alias("score")
        )

    def click_depth(self, home: str = HOME_PAGE, max_depth: int = 10) -> DataFrame:
        """Return each page's shortest path length from ``home``, or null beyond ``max_depth``."""
        root = self.pages.filter(F.col("page") == home)
        unit_edges = self.links.select("source", "target", F.lit(1).alias("weight"))
        edges = unit_edges.union(_build_self_loops(root, 0))
        depths = propagate(
            _init_node_values(root, 0),
            edges,
            max_depth,
            send=operator.add,
            gather=F.min,
        )
        depth = F.col("value").alias("click_depth")
        return self.pages.join(depths, "node", "left").select("page", depth)

    def order_chance(self, iterations: int = 15) -> DataFrame:
        """Compute each page's probability of leading to an order within ``iterations`` more hits.

        Sessions are modelled as a Markov chain with orders and session ends as absorbing states.
        Probabilities propagate along reversed edges.
        """
        orders = self.pages.filter(is_order(F.col("page")))
        reversed_edges = (
            self.links.filter(~is_order(F.col("page")))
            .select("target", "source", self._share_of("hits"))
            .toDF("source", "target", "weight")
        )
        probs = propagate(
            _init_node_values(orders, 1.0),
            reversed_edges.union(_build_self_loops(orders, 1.0)),
            iterations,
        )
        # Cap at 1, since floating-point error can push a sum of probabilities above it.
        order_prob = F.least(F.coalesce("value", F.lit(0.0)), F.lit(1.0)).alias(
            "order_chance"
        )
        return self.pages.join(probs, "node", "left").select("page", "hits", order_prob)

    @staticmethod
    def _share_of(total_col: str) -> Column:
        return F.col("moves") / F.col(total_col)


def _build_self_loops(pages: DataFrame, weight: float) -> DataFrame:
    """Build self-loop edges so that ``pages`` retain their initial value during propagation."""
    return pages.select("node", "node", F.lit(weight))


def _init_node_values(pages: DataFrame, value: float) -> DataFrame:
    return pages.select("node", F.lit(value).alias("value"))
