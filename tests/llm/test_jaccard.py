"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from footfall.llm import jaccard
from footfall.llm.jaccard import SimilarityJoinOptions
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    assign_random_ids,
    random_text,
)

SMALL_TASK_OPTIONS = SimilarityJoinOptions(tile_rows=8, bucket_entries=600)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    footer = random_text(rng, 60)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 2))
    # Sharing 12 of 16 shingles is exactly at the threshold; 12 of 17 is just below it.
    at_threshold, below_threshold = (
        [f"{prefix}{i}" for i in range(21)] for prefix in ("on", "below")
    )
    return assign_random_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *edit_chain,
            *map(
                " ".join,
                (
                    at_threshold[:16],
                    at_threshold[:20],
                    below_threshold[:16],
                    below_threshold,
                ),
            ),
            *(mutate_text(rng, base_text, rng.randrange(6)) for _ in range(90)),
            *(f"{random_text(rng, rng.randrange(40))} {footer}" for _ in range(60)),
            *(random_text(rng, 50) for _ in range(20)),
        ]
    )


@pytest.mark.parametrize(
    "options",
    [
        SimilarityJoinOptions(),
        SMALL_TASK_OPTIONS,
        SimilarityJoinOptions(2, 40, tile_rows=16),
    ],
)
def test_groups_match_brute_force_connected_components(spark, texts, options):
    shingles = brute_force.shingle_sets(texts, options.width)
    roots = brute_force.connected_components(
        shingles, brute_force.jaccard_pairs(shingles, options.percent)
    )
    groups = jaccard.group_near_duplicates(make_documents(spark, texts), options)
    assert collect_sorted(groups) == sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in texts
    )


def test_each_edge_between_distinct_sets_is_emitted_once(spark, texts):
    shingles = brute_force.shingle_sets(texts)
    canonical_ids = {}
    duplicate_edges = [
        (doc_id, canonical_id, 1.0)
        for doc_id in sorted(shingles)
        if shingles[doc_id]
        and (
            canonical_id := canonical_ids.setdefault(
                frozenset(shingles[doc_id]), doc_id
            )
        )
        != doc_id
    ]
    edges = brute_force.jaccard_pairs(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}
    )
    assert 0.75 in edges.values()
    expected = sorted(
        [*duplicate_edges, *((*pair, similarity) for pair, similarity in edges.items())]
    )
    assert (
        collect_sorted(
            jaccard.find_jaccard_edges(make_documents(spark, texts), SMALL_TASK_OPTIONS)
        )
        == expected
    )


def test_large_near_duplicate_group_skips_tile_pairing(spark, monkeypatch):
    rng = random.Random(2)
    original = random_text(rng, 300)
    docs = make_documents(
        spark, {doc_id: mutate_text(rng, original, 2) for doc_id in range(1_500)}
    )
    monkeypatch.delattr(jaccard, "_tile_pairs")
    groups = jaccard.group_near_duplicates(
        docs, SimilarityJoinOptions(tile_rows=64, bucket_entries=10_000)
    )
    assert collect_sorted(groups.groupBy("component_id").count()) == [(0, 1_500)]


def count_tile_pair_input_rows(
    spark, num_shingles: int, columns_expr: str, tails_expr: str
) -> int:
    """Count the rows assigned to tile pairs for one block of 400 rows split into 50 tiles."""
    block = spark.range(400).selectExpr(
        "id", f"{num_shingles}", columns_expr, "array(1)", tails_expr, "0", "1 / 8"
    )
    renamed = block.toDF(
        "doc_id", "n_shingles", "columns", "weights", "tails", "block", "room"
    )
    return jaccard._tile_pairs(renamed.selectExpr("*", "false AS settled"), 75).count()


def test_chain_rows_are_paired_only_with_tiles_of_their_two_neighbours(spark):
    assert (
        400
        < count_tile_pair_input_rows(spark, 50, "array(id, id + 1)", "array(50, 49)")
        <= 1_200
    )


def test_rows_sharing_only_a_long_passage_produce_no_tile_pairs(spark):
    assert count_tile_pair_input_rows(spark, 100, "array(7L)", "array(85)") == 0


def test_deduplication_keeps_first_document_per_group_with_all_columns(spark):
    long_text = random_text(random.Random(3), 200_000)
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (7, "a b"),
        (7, "z"),
        (8, None),
    ]
    docs = make_documents(
        spark, [*rows, (9, None), (11, long_text), (10, f"{long_text} more")]
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated, "doc_id", "root") == [
        (doc_id, "extra") for doc_id in (3, 7, 8, 9, 10)
    ]


def test_empty_table_has_no_groups(spark):
    assert (
        collect_sorted(jaccard.group_near_duplicates(make_documents(spark, {}))) == []
    )
