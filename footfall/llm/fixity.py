"""Audit replicas of a WARC collection with Merkle trees.

Each replica's records are hashed with SHA-256 and rolled up in offset order into 64 KiB and 4 MiB
ranges, then into files, file buckets and a single root. A node's path depends only on file names
and offsets, so a corrupt record affects one path and each replica can be hashed independently where
it is stored. The audit compares roots and reads only the children of nodes that differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import tasks, warc
from footfall.operators.skew import broadcast_if_small
from footfall.runtime import staged

NUM_FILE_BUCKETS = 4096
# A node at depth d is keyed by the first d columns: none for the root, all for a record.
TREE_PATH_COLUMNS = ("shelf", "file", "stretch", "range", "offset")

_STRETCH_BITS, _RANGE_BITS = 22, 16
_RECORD_SCHEMA = "replica string, file string, offset long, length long, record_id string, digest binary"


def build_merkle_trees(replicas: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return one materialized table of ``replica``, path and ``digest`` per level, roots first.

    Each replica has ``file`` and ``content`` columns; see :func:`footfall.llm.warc.read_archives`.
    Files with empty or null content are treated as absent, null file names become empty strings,
    and duplicate rows are counted once.
    """
    tagged_replicas = (
        df.select(F.lit(name).alias("replica"), "file", F.col("content").alias("text"))
        for name, df in replicas.items()
    )
    archives = reduce(DataFrame.union, tagged_replicas).fillna({"file": ""})
    records = tasks.map_text_blocks(archives, _hash_records, _RECORD_SCHEMA).distinct()
    path_columns = {
        "shelf": F.pmod(F.xxhash64("file"), NUM_FILE_BUCKETS),
        "stretch": F.shiftright("offset", _STRETCH_BITS),
        "range": F.shiftright("offset", _RANGE_BITS),
    }
    levels = [staged(records.withColumns(path_columns))]
    for depth in reversed(range(len(TREE_PATH_COLUMNS))):
        children = F.sort_array(
            F.collect_list(F.struct(TREE_PATH_COLUMNS[depth], "digest"))
        )
        digest = F.unhex(F.sha2(F.to_json(children), 256)).alias("digest")
        levels.insert(
            0,
            staged(
                levels[0].groupBy("replica", *TREE_PATH_COLUMNS[:depth]).agg(digest)
            ),
        )
    return levels


def audit_replicas(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Build Merkle trees for ``replicas`` and compare them with :func:`locate_corruption`."""
    return locate_corruption(build_merkle_trees(replicas), list(replicas))


def locate_corruption(trees: list[DataFrame], replicas: list[str]) -> DataFrame:
    """Return one row per ``replica``, ``file`` and ``offset`` that differs from the majority.

    ``finding`` is ``altered``, ``missing`` or ``unexpected``. If the majority has the record,
    ``length`` and ``record_id`` come from that version and ``repair_from`` names a healthy replica.
    If no version has a majority, every replica is ``disputed``. Healthy replicas produce no rows.
    """
    mismatches = None
    for depth, nodes in enumerate(trees):
        if mismatches is not None and mismatches.isEmpty():
            return _compare_to_majority(trees[-1].limit(0), replicas)
        if depth > 1:
            nodes = nodes.join(
                mismatches, list(TREE_PATH_COLUMNS[: depth - 1]), "left_semi"
            )
        if depth < len(TREE_PATH_COLUMNS):
            differs = (F.count("*") < len(replicas)) | (
                F.min("digest") != F.max("digest")
            )
            compared = nodes.groupBy(*TREE_PATH_COLUMNS[:depth]).agg(
                differs.alias("differs")
            )
            mismatches = broadcast_if_small(compared.filter("differs"))
    return _compare_to_majority(nodes, replicas)


def _compare_to_majority(records: DataFrame, replicas: list[str]) -> DataFrame:
    version = F.struct("digest", "length", "record_id", "replica")
    versions = F.array(
        *(F.max(F.when(F.col("replica") == name, version)) for name in replicas)
    )

    def has_majority(candidate: Column) -> Column:
        matching = F.filter(
            "versions", lambda other: other.digest.eqNullSafe(candidate.digest)
        )
        return 2 * F.size(matching) > len(replicas)

    actual = F.col("own")
    expected = F.get("majority", 0)
    no_majority = F.size("majority") == 0
    finding = (
        F.when(no_majority, "disputed")
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    return (
        records.groupBy("file", "offset")
        .agg(versions.alias("versions"))
        .withColumn("majority", F.filter("versions", has_majority))
        .select("*", F.posexplode("versions").alias("number", "own"))
        .filter(no_majority | ~actual.digest.eqNullSafe(expected.digest))
        .select(
            F.get(F.lit(replicas), "number").alias("replica"),
            "file",
            "offset",
            *(
                F.coalesce(expected, actual)[name].alias(name)
                for name in ("length", "record_id")
            ),
            finding.alias("finding"),
            expected.replica.alias("repair_from"),
        )
    )


def _hash_records(blocks: tasks.Blocks) -> Iterator[tasks.Columns]:
    column_names = ("replica", "file", *warc.Extent._fields, "digest")
    for rows, texts in blocks:
        archives = zip(
            rows["replica"].to_pylist(), rows["file"].to_pylist(), texts.texts
        )
        records = [
            (
                replica,
                file,
                offset,
                size,
                record_id,
                hashlib.sha256(content[offset : offset + size]).digest(),
            )
            for replica, file, content in archives
            for offset, size, record_id in warc.iter_extents(content)
        ]
        if records:
            yield dict(zip(column_names, map(list, zip(*records))))
