"""Shared corpus helpers: id deduplication, the holdout split, and applying per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.skew import broadcast_if_small

NUM_FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for rows excluded from training: one fifth of all ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Rows with a null id cannot be referenced and are dropped. Among duplicates, the row whose text
    sorts last is kept, with ties broken by the other columns. Uniqueness is checked first, so
    texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.agg(F.count("doc_id") == F.count_distinct("doc_id")).first()[0]:
        return docs
    wrapped_docs = _wrap_in_struct(docs)
    canonical_doc = F.max_by("doc", F.struct("doc.text", F.to_json("doc")))
    return (
        wrapped_docs.groupBy("doc_id").agg(canonical_doc.alias("doc")).select("doc.*")
    )


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id."""
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs``, nested in a ``doc`` struct to avoid name collisions.

    ``results`` must have at most one row per ``doc_id``.
    """
    return _wrap_in_struct(docs).join(results, "doc_id", "left")


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id").distinct())
    return (
        _wrap_in_struct(docs).join(rejected_ids, "doc_id", "left_anti").select("doc.*")
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.struct("*").alias("doc"))
