"""Iterative graph algorithms built on joins and aggregations, salting high-degree nodes."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import lookup, with_group_aggregate
from footfall.runtime import release_staged, staged

HUB_DEGREE = 100_000
_STEPS_PER_TABLE = 10


def propagate(
    initial: DataFrame,
    edges: DataFrame,
    steps: int,
    send: Callable[[Column, Column], Column] = operator.mul,
    gather: Callable[[Column], Column] = F.sum,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Run ``steps`` rounds of synchronous message passing along weighted edges.

    ``initial`` is (``node``, ``value``) and ``edges`` is (``source``, ``target``, ``weight``). A
    node's next value is ``gather`` over ``send(value, weight)`` of its incoming edges. Nodes that
    receive no messages are omitted.

    A hub is a node with more than ``hub_degree`` outgoing edges. Its edges are salted into buckets
    of about that size, and only its value is replicated to each bucket. Each edge stores its
    target's bucket count, which avoids an extra join per step.
    """
    edges = staged(edges)
    num_salts = F.ceil(F.count("*") / hub_degree).alias("pieces")
    hubs = staged(
        edges.groupBy(F.col("source").alias("node")).agg(num_salts).filter("pieces > 1")
    )
    staged_dfs = [edges, hubs]
    values = initial
    join_keys = ["source"]
    salt_cols = []

    def with_salt_count(df: DataFrame, key: str, salt_col: str) -> DataFrame:
        return lookup(df, hubs.toDF(key, "pieces"), key, salt=[salt_col]).fillna(
            {"pieces": 1}
        )

    if not hubs.isEmpty():
        salt = F.pmod(F.hash("target"), "pieces").alias("piece")
        salted_edges = with_salt_count(edges, "source", "target").select(
            *edges.columns, salt
        )
        staged_dfs.append(
            edges := staged(with_salt_count(salted_edges, "target", "source"))
        )
        values = with_salt_count(initial, "node", "node")
        join_keys = ["source", "piece"]
        salt_cols = ["pieces"]

    last_checkpoint = initial
    for step in range(1, steps + 1):
        senders = values.withColumnRenamed("node", "source")
        if salt_cols:
            all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
            senders = senders.select("source", "value", all_salts.alias("piece"))
        values = (
            senders.join(edges, join_keys)
            .groupBy(F.col("target").alias("node"), *salt_cols)
            .agg(gather(send(F.col("value"), F.col("weight"))).alias("value"))
        )
        if step % _STEPS_PER_TABLE == 0 or step == steps:
            values = staged(values)
            if last_checkpoint is not initial:
                release_staged(last_checkpoint)
            last_checkpoint = values
    release_staged(*staged_dfs)
    return last_checkpoint.select("node", "value")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's smallest node, ``root``. Roots are omitted.

    ``input_edges`` holds undirected edges as two columns of the same type. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which need about log n iterations even for a chain of n nodes.
    """
    node_cols = input_edges.columns
    edges = staged(
        input_edges.select(
            F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
        )
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        large_star_edges = _large_star(edges)
        release_staged(edges)
        edges = staged(_small_star(large_star_edges))
        release_staged(large_star_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = staged(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    joined = lookup(edges, min_neighbours, "root", salt=["node"])
    new_edges = staged(
        joined.select("node", F.coalesce("smallest", "root").alias("root"))
    )
    release_staged(min_neighbours)
    return new_edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregate(
        edges, "smallest", F.min, "root", by=["node"], salt=["root"]
    )
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points at a root has no other edge."""
    endpoints = F.array(
        F.struct(F.col("node").alias("end"), F.lit(True).alias("points")),
        F.struct(F.col("root").alias("end"), F.lit(False).alias("points")),
    )
    non_star = (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    return (
        edges.select(F.inline(endpoints))
        .groupBy("end")
        .agg(non_star)
        .filter("tangled")
        .isEmpty()
    )
