"""Test ranking, timeline, percentile, skew and graph operators against plain Python results."""

import math
import operator
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.functions.numbers import ratio_sort_keys_desc, format_ratio
from footfall.operators import graphs, ranking, skew, timeline
from footfall.operators.ordering import BLOCK_ROWS_SETTING, Ordering
from footfall.operators.percentiles import compute_exact_percentiles
from footfall.runtime import session_settings
from tests.builders import hits, collect_sorted, collect_in_order, table


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable coalescing, which would run small inputs in one task and hide cross-partition bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def test_ratios_round_half_up_exactly(spark):
    cases = [
        (33, 32, "1.0313"),
        (1, 20_000, "0.0001"),
        (1, 20_001, "0.0000"),
        (5, 0, None),
    ]
    cases.append((10**18 + 5 * 10**13 - 1, 10**18, "1.0000"))
    input_df = table(spark, "top long, bottom long, text string", cases)
    formatted_df = input_df.withColumn(
        "text", format_ratio(F.col("top"), F.col("bottom"), 4)
    )
    assert collect_in_order(formatted_df) == cases


def test_ratios_sort_correctly_beyond_double_precision(spark):
    smaller = (900_000_000 * 30_001 + 1, 30_001)
    larger = (900_000_000 * 30_000 + 1, 30_000)
    assert operator.truediv(*smaller) == operator.truediv(*larger)
    input_df = table(spark, "top long, bottom long", [smaller, larger])
    sorted_df = input_df.orderBy(
        *ratio_sort_keys_desc(F.col("top"), F.col("bottom")), F.desc("top")
    )
    assert collect_in_order(sorted_df) == [larger, smaller]


def test_ranking_globally_per_group_and_with_ties(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("aaab"), rng.choice([0, 0, i % 50])) for i in range(400)]
    input_df = table(spark, "id int, team string, score int", rows)
    order = [F.desc("score"), "id"]
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected_global = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]
    expected_by_team = sorted(
        (*row, row_number)
        for team in "ab"
        for row_number, row in enumerate(
            [row for row in sorted_rows if row[1] == team], 1
        )
    )
    assert (
        collect_in_order(ranking.with_global_row_number(input_df, order))
        == expected_global
    )
    assert collect_in_order(ranking.top_n(input_df, order, 7)) == expected_global[:7]
    assert (
        collect_sorted(ranking.with_group_row_number(input_df, ["team"], order))
        == expected_by_team
    )
    assert collect_sorted(ranking.top_n_per_group(input_df, ["team"], order, 3)) == [
        r for r in expected_by_team if r[3] <= 3
    ]
    assert collect_sorted(ranking.with_global_rank(input_df, "score", ["id"])) == [
        (*row, 1 + sum(other[2] > row[2] for other in rows)) for row in rows
    ]
    assert (
        collect_sorted(ranking.with_global_row_number(input_df.filter("id < 0"), order))
        == []
    )


def test_adjacent_timestamps_and_sliding_counts_across_chunk_boundaries(spark):
    rng = random.Random(4)
    times = sorted(30 * rng.randint(-130, 130) for _ in range(300)) + [10**6]
    hits_df = hits(spark, [("a", time) for time in times] + [("b", 0)])
    is_client_a = F.col("client") == "a"

    adjacent_df = timeline.with_adjacent_timestamps(hits_df).filter(is_client_a)
    assert collect_sorted(
        adjacent_df, "position", "previous_ts", "ts", "next_ts"
    ) == list(zip(range(1, 302), [None, *times], times, [*times[1:], None]))
    assert collect_sorted(
        timeline.compute_sliding_counts(hits_df, 60).filter(is_client_a),
        "ts",
        "span_hits",
    ) == [
        (start, sum(start <= time < start + 60 for time in times))
        for start in sorted(set(times))
    ]


def test_sliding_counts_for_hot_client_across_cell_boundaries(spark):
    rng = random.Random(7)
    offsets_us = [0, 1, 500, 999, 1_000, 1_001, 77_000, 999_999]
    rows = [
        (rng.choice("aaab"), rng.randint(-12, 12) * 10**6 + rng.choice(offsets_us))
        for _ in range(400)
    ]
    hits_df = table(spark, "client string, us long", rows)
    hits_df = hits_df.select("client", F.timestamp_micros("us").alias("ts"))
    hot_keys = skew.HotKeys.measure(hits_df, ["client"], min_rows=200)
    assert len(hot_keys.hashes) == 1
    result_df = timeline.compute_sliding_counts(hits_df, 1, hot_keys).withColumn(
        "ts", F.unix_micros("ts")
    )
    assert collect_sorted(result_df) == [
        (
            client,
            start,
            count,
            sum(c == client and 0 <= us - start < 10**6 for c, us in rows),
        )
        for (client, start), count in sorted(Counter(rows).items())
    ]


def test_hot_key_join_keeps_all_matches_when_key_types_differ(spark):
    rows = [(1, row_id) for row_id in range(100)] + [(2, 100), (3, 101), (None, 102)]
    names = [(1, "one"), (1, "uno"), (2, "two"), (2**40, "large"), (None, "none")]
    input_df = table(spark, "key int, id int", rows)
    hot_keys = skew.HotKeys.measure(input_df, ["key"], min_rows=50)
    joined_df = hot_keys.join(
        input_df, table(spark, "key long, name string", names), ["key"], salt="id"
    )
    assert hot_keys and collect_sorted(joined_df) == [
        (key, row_id, name)
        for key, row_id in rows
        for right_key, name in names
        if key and key == right_key
    ]


@pytest.mark.parametrize("block_rows", [2, 7, 1_000])
def test_block_ordering_matches_single_window_results(spark, block_rows):
    groups = {"large": sorted([5] * 20 + list(range(30))), "small": [1, 2]}
    sizes_df = table(
        spark, "name string, size int", [(name, len(groups[name])) for name in groups]
    )
    rows = [(name, value) for name in groups for value in reversed(groups[name])]
    input_df = (
        table(spark, "name string, value int", rows)
        .repartition(5)
        .join(sizes_df, "name")
    )
    with session_settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        ordering = Ordering(sizes_df, ["name"], ["value"], "size")
    result_df = ordering.with_position(
        input_df, before=("value", -1), third=("value", 3)
    )
    result_df = ordering.with_minimum(result_df, "least", F.col("value"))
    assert collect_sorted(
        result_df, "name", "position", "before", "value", "third", "least"
    ) == [
        (name, position, *window_values, sorted_values[0])
        for name, sorted_values in groups.items()
        for position, window_values in enumerate(
            zip(
                [None, *sorted_values],
                sorted_values,
                [*sorted_values[3:], None, None, None],
            ),
            1,
        )
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1, 1]) * rng.lognormvariate(0, 9) for _ in range(500)
        ],
        "narrow": [900 - rng.randrange(100) / 1e6 for _ in range(300)],
        "single": [7.0],
    }
    counts = Counter(
        (name, value + 0.0) for name, values in groups.items() for value in values
    )
    histogram_df = table(
        spark,
        "name string, value double, frequency long",
        [(*key, n) for key, n in counts.items()],
    )
    percents = [1, 25, 50, 99, 100]
    assert collect_sorted(
        compute_exact_percentiles(histogram_df, ["name"], percents)
    ) == sorted(
        (name, pct, len(values), sorted(values)[math.ceil(pct * len(values) / 100) - 1])
        for name, values in groups.items()
        for pct in percents
    )


@pytest.mark.parametrize("max_bytes", [0, 1_000])
def test_broadcast_and_salted_lookups_return_same_rows(spark, max_bytes):
    rows = [("hot", row_id) for row_id in range(100)] + [
        ("cold", 100),
        ("unlisted", 101),
        (None, 102),
    ]
    names = {"hot": "H", "cold": "C", "unused": "U"}
    joined_df = skew.lookup(
        table(spark, "key string, id int", rows),
        table(spark, "key string, name string", list(names.items())),
        "key",
        salt=["id"],
        max_broadcast_bytes=max_bytes,
    )
    assert collect_sorted(joined_df, "id", "name") == [
        (row_id, names.get(key)) for key, row_id in rows
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(200), 200)
    edges = list(zip(chain, chain[1:]))
    edges += [(1_500, leaf) for leaf in range(1_000, 1_500)]
    edges += [
        (2_001, 2_000),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_000, 2_002),
        (3_000, 3_000),
    ]
    result_df = graphs.connected_components(table(spark, "one int, other int", edges))
    components = [range(200), range(1_000, 1_501), range(2_000, 2_003)]
    assert collect_sorted(result_df) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def test_values_propagate_through_split_hub_node(spark):
    edges = [("hub", f"leaf {i}", 0.5) for i in range(40)]
    edges += [(f"leaf {i}", "hub", 1.0) for i in range(10)]
    result_df = graphs.propagate(
        table(spark, "node string, value double", [("hub", 1.0)]),
        table(spark, "source string, target string, weight double", edges),
        steps=3,
        hub_degree=3,
    )
    assert dict(collect_sorted(result_df)) == {f"leaf {i}": 2.5 for i in range(40)}
