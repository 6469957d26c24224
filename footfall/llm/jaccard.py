"""An exact Jaccard similarity join on word shingles, using blocked sparse matrix multiplication.

Given the document-by-shingle incidence matrix ``A``, ``A @ A.T`` holds all pairwise overlaps.
Bounds derived from the set sizes prune the parts of that product that cannot contain a match:

1. Documents with identical shingle sets are deduplicated to the row with the smallest id.
2. A row is a candidate only if at least the threshold fraction of its shingles occurs elsewhere.
3. Prefix filtering: in two matching rows, the suffix starting at their rarest shared column holds
   at least that fraction of each row. Rows connected by such prefix columns form a block, and no
   match crosses blocks.

Each block is split into tiles of bounded size, and a tile pair compares only the rows that have a
prefix column in both tiles. A task multiplies the tiles, accumulating the overlap counts one panel
of columns at a time, and discards the pairs below their size-derived bound.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
yields one shingle. A text without words has an empty set and matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import corpus, tasks
from footfall.llm.arrays import lookup_sorted
from footfall.llm.incidence import BUCKET_ENTRIES, build_incidence_matrix
from footfall.operators.graphs import connected_components
from footfall.operators.skew import lookup, salted_join, with_group_aggregate
from footfall.runtime import release_staged, staged

Counts = TypeVar("Counts", Column, np.ndarray)

_SPARSE_ROW_COLUMNS = ["doc_id", "n_shingles", "columns", "weights"]
_PANEL_COLUMNS = 256
# A row with more columns than this counts as multiple rows toward the tile size.
_COLUMNS_PER_ROW = 512


@dataclass(frozen=True)
class SimilarityJoinOptions:
    """Match documents whose ``width``-word shingle sets are at least ``percent`` % similar.

    ``tile_rows`` and ``bucket_entries`` limit per-task memory and do not affect the result.
    """

    width: int = 5
    percent: int = 75
    tile_rows: int = 1024
    bucket_entries: int = BUCKET_ENTRIES

    def __post_init__(self) -> None:
        if (
            min(self.width, self.tile_rows, self.bucket_entries) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent between 1 and 100")


def find_jaccard_edges(
    docs: DataFrame, options: SimilarityJoinOptions = SimilarityJoinOptions()
) -> DataFrame:
    """Return the similarity graph's edges as ``doc_id``, a smaller ``other_id``, and ``jaccard``.

    Documents with identical sets get an edge only to the smallest id among them, which represents
    them in all other edges. The edge count is quadratic in the size of a near-duplicate group; to
    deduplicate, use :func:`group_near_duplicates`, which does not materialize every edge.
    """
    shingle_sets, rows = _build_candidate_blocks(docs, options)
    duplicate_edges = (
        _select_duplicate_sets(shingle_sets)
        .toDF("doc_id", "other_id")
        .withColumn("jaccard", F.lit(1.0))
    )
    pairs = _tile_pairs(rows.withColumn("settled", F.lit(False)), options.percent)
    find_edges = partial(_find_tile_edges, percent=options.percent)
    schema = "doc_id long, other_id long, jaccard double"
    return tasks.map_groups(pairs, ["block", "low", "high"], find_edges, schema).union(
        duplicate_edges
    )


def group_near_duplicates(
    docs: DataFrame, options: SimilarityJoinOptions = SimilarityJoinOptions()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's smallest id.

    Each tile is first compared with itself and a pivot, the block's most representative row. Rows
    connected to the pivot already share a component, so only the others need comparing against the
    remaining tiles. The work for a large near-duplicate group is therefore linear in its size.
    """
    shingle_sets, rows = _build_candidate_blocks(docs, options)
    find_components = partial(_find_tile_components, percent=options.percent)
    schema = "doc_id long, root long, settled boolean"
    tile_components = staged(
        tasks.map_groups(
            _assign_tiles_with_pivot(rows), ["block", "tile"], find_components, schema
        )
    )
    edges = tile_components.select("doc_id", "root").union(
        _select_duplicate_sets(shingle_sets)
    )

    unsettled_rows = tile_components.filter(~F.col("settled")).select(
        "doc_id", "settled"
    )
    if not unsettled_rows.isEmpty():
        flagged_rows = rows.join(unsettled_rows, "doc_id", "left").fillna(
            {"settled": True}
        )
        pairs = _tile_pairs(flagged_rows, options.percent)
        cross_tile_components = tasks.map_groups(
            pairs, ["block", "low", "high"], find_components, schema
        )
        edges = edges.union(cross_tile_components.select("doc_id", "root"))
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    release_staged(rows, tile_components)
    return shingle_sets.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, options: SimilarityJoinOptions = SimilarityJoinOptions()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    groups = group_near_duplicates(docs, options)
    duplicates = groups.filter(F.col("doc_id") != F.col("component_id"))
    return corpus.exclude_docs(corpus.deduplicate_by_id(docs), duplicates)


def _build_candidate_blocks(
    docs: DataFrame, options: SimilarityJoinOptions
) -> tuple[DataFrame, DataFrame]:
    """Return each shingle set with its smallest id, ``first``, and the candidate rows by block."""
    shingle_sets, rows = build_incidence_matrix(
        corpus.select_doc_texts(docs), options.width, options.bucket_entries
    )
    shingle_sets = with_group_aggregate(
        shingle_sets, "first", F.min, "doc_id", by=["digest"], salt=["doc_id"]
    )
    shingle_sets = staged(shingle_sets.drop("digest"))

    def meets_min_overlap(weight: Column) -> Column:
        return 100 * weight >= options.percent * F.col("n_shingles")

    candidates = staged(
        rows.join(shingle_sets.filter(F.col("doc_id") == F.col("first")), "doc_id")
        .select(
            *_SPARSE_ROW_COLUMNS, F.filter("tails", meets_min_overlap).alias("tails")
        )
        .filter(F.size("tails") > 0)
    )
    prefixes = candidates.select("doc_id", _explode_prefix_columns())
    prefixes = with_group_aggregate(
        prefixes, "first", F.min, "doc_id", by=["head"], salt=["doc_id"]
    )
    blocks = connected_components(prefixes.select("doc_id", "first"))
    tile_fraction = (
        F.greatest(F.lit(1), F.size("columns") / _COLUMNS_PER_ROW) / options.tile_rows
    )
    blocked_rows = staged(
        candidates.join(blocks, F.col("doc_id") == F.col("node"), "left").select(
            *_SPARSE_ROW_COLUMNS,
            "tails",
            F.coalesce("root", "doc_id").alias("block"),
            tile_fraction.alias("room"),
        )
    )
    release_staged(candidates, blocks)
    return shingle_sets, blocked_rows


def _explode_prefix_columns() -> Column:
    """Explode to one row per prefix column, ``head``, with its suffix weight, ``tail``."""
    prefix = F.slice("columns", 1, F.size("tails"))
    return F.inline(F.arrays_zip(prefix, "tails")).alias("head", "tail")


def _select_duplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    is_duplicate = (F.col("doc_id") != F.col("first")) & (F.col("n_shingles") > 0)
    return shingle_sets.filter(is_duplicate).select("doc_id", "first")


def _assign_tiles_with_pivot(rows: DataFrame) -> DataFrame:
    """Hash-partition blocks into tiles. Pivots and rows in single-tile blocks are ``settled``."""
    # The top byte of a column id encodes its frequency.
    weighted_frequencies = F.zip_with(
        "columns",
        "weights",
        lambda column_id, weight: F.shiftright(column_id, 56) * weight,
    )
    pivot_score = (
        F.aggregate(weighted_frequencies, F.lit(0.0), lambda acc, x: acc + x)
        / rows.n_shingles
    )
    blocks = staged(
        rows.groupBy("block")
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum("room")).alias("tiles"),
            F.max_by("doc_id", pivot_score).alias("pivot"),
        )
        .filter(F.col("members") > 1)
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    n_tiles = F.col("tiles")
    hashed_tile = F.array(F.pmod(F.xxhash64("doc_id"), n_tiles))
    tile = F.explode(
        F.when(is_pivot, F.sequence(F.lit(0), n_tiles - 1)).otherwise(hashed_tile)
    )
    return lookup(rows, blocks, "block", salt=["doc_id"], how="inner").select(
        *_SPARSE_ROW_COLUMNS,
        "block",
        tile.alias("tile"),
        (is_pivot | (n_tiles == 1)).alias("settled"),
    )


def _tile_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Replicate each row to the tile pairs (``low``, ``high``) in which it may have a match."""
    is_settled = F.col("settled")
    unsettled_tiles_agg = F.ceil(F.sum(F.when(is_settled, 0).otherwise(F.col("room"))))
    settled_tiles_agg = F.ceil(F.sum(F.when(is_settled, F.col("room")).otherwise(0)))
    blocks = staged(
        rows.groupBy("block")
        .agg(unsettled_tiles_agg.alias("loose"), settled_tiles_agg.alias("others"))
        .filter(F.col("loose") > 0)
    )
    n_unsettled_tiles = F.col("loose")
    n_settled_tiles = F.col("others")
    id_hash = F.xxhash64("doc_id")
    tile = F.when(
        is_settled, n_unsettled_tiles + F.pmod(id_hash, n_settled_tiles)
    ).otherwise(F.pmod(id_hash, n_unsettled_tiles))
    tiled_rows = staged(
        lookup(rows, blocks, "block", salt=["doc_id"], how="inner").withColumn(
            "tile", tile
        )
    )

    prefixes = tiled_rows.select(
        "doc_id", "n_shingles", "settled", "tile", _explode_prefix_columns()
    )
    prefixes = with_group_aggregate(
        prefixes, "least", F.min, "n_shingles", by=["head"], salt=["doc_id"]
    )
    # Prune a row's prefix column if even the smallest set containing it cannot meet the threshold.
    prefixes = staged(
        prefixes.filter(
            _meets_jaccard_threshold(
                F.col("tail"), prefixes.n_shingles + prefixes.least, percent
            )
        )
    )
    # Settled tiles only need to be compared with unsettled rows.
    settled_join_key = F.explode(F.array(F.lit(False), ~is_settled)).alias("settled")
    tiles_by_prefix = prefixes.select(
        "head", F.col("tile").alias("other"), settled_join_key
    ).distinct()
    candidates = salted_join(
        prefixes, tiles_by_prefix, ["head", "settled"], salt=["doc_id"], how="inner"
    )
    pair_columns = F.least("tile", "other").alias("low"), F.greatest(
        "tile", "other"
    ).alias("high")
    return tiled_rows.join(
        candidates.select("doc_id", "other").distinct(), "doc_id"
    ).select(*_SPARSE_ROW_COLUMNS, "block", "settled", "tile", *pair_columns)


def _meets_jaccard_threshold(overlap: Counts, size_sum: Counts, percent: int) -> Counts:
    """Return whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
    return (100 + percent) * overlap >= percent * size_sum


def _find_tile_edges(rows: pa.Table, percent: int) -> tasks.Columns:
    ids = rows["doc_id"].to_numpy()
    left, right, jaccard = _find_similar_pairs(rows, percent)
    return {
        "doc_id": np.maximum(ids[left], ids[right]),
        "other_id": np.minimum(ids[left], ids[right]),
        "jaccard": jaccard,
    }


def _find_tile_components(rows: pa.Table, percent: int) -> tasks.Columns:
    """Return the smallest id in each row's local component, and whether any member is settled."""
    rows = rows.sort_by("doc_id")
    left, right, _ = _find_similar_pairs(rows, percent)
    root = np.arange(len(rows))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    ids = rows["doc_id"].to_numpy()
    is_settled = rows["settled"].to_numpy()
    return {
        "doc_id": ids,
        "root": ids[root],
        "settled": np.isin(root, root[is_settled]),
    }


def _find_similar_pairs(
    rows: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of matching pairs within one tile or between two."""
    tiles = rows["tile"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    left = np.flatnonzero(tiles == tiles.min())
    right = np.flatnonzero(tiles == tiles.max())
    overlaps = _multiply_tiles(rows.take(left), rows.take(right))
    size_sums = sizes[left, None] + sizes[right]
    is_match = _meets_jaccard_threshold(overlaps, size_sums, percent)
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if tiles.min() == tiles.max() else is_match
    )
    match_overlaps = overlaps[left_idx, right_idx]
    return (
        left[left_idx],
        right[right_idx],
        match_overlaps / (size_sums[left_idx, right_idx] - match_overlaps),
    )


def _multiply_tiles(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute ``left @ right.T`` in panels of shared columns, densifying only non-empty rows."""
    columns = [pc.list_flatten(tile["columns"]).to_numpy() for tile in (left, right)]
    common = np.intersect1d(*columns)
    overlaps = np.zeros((len(left), len(right)))
    for (left_rows, left_panel), (right_rows, right_panel) in zip(
        _iter_dense_panels(left, common), _iter_dense_panels(right, common)
    ):
        overlaps[np.ix_(left_rows, right_rows)] += left_panel @ np.sign(right_panel).T
    return overlaps


def _iter_dense_panels(
    tile: pa.Table, common: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    entry_idx, columns = lookup_sorted(
        common, pc.list_flatten(tile["columns"]).to_numpy()
    )
    order = np.argsort(columns)
    entry_idx = entry_idx[order]
    columns = columns[order]
    rows = pc.list_parent_indices(tile["columns"]).to_numpy()[entry_idx]
    weights = pc.list_flatten(tile["weights"]).to_numpy()[entry_idx]
    for start in range(0, len(common), _PANEL_COLUMNS):
        panel_slice = slice(*np.searchsorted(columns, [start, start + _PANEL_COLUMNS]))
        panel_rows, row_idx = np.unique(rows[panel_slice], return_inverse=True)
        panel = np.zeros((len(panel_rows), min(_PANEL_COLUMNS, len(common) - start)))
        panel[row_idx, columns[panel_slice] - start] = weights[panel_slice]
        yield panel_rows, panel
