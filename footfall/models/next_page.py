"""Predict the next page to prefetch from page transition counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import utc_midnight
from footfall.functions.urls import extract_section
from footfall.operators.ranking import top_n_per_group
from footfall.operators.sessions import DEFAULT_RULE, SessionRule
from footfall.operators.skew import lookup
from footfall.plans.navigation import hits_with_next_page
from footfall.runtime import checkpoint

# Minimum transition count for a page-level prediction to override the section-level one.
_MIN_SUPPORT = 3


def predict_next_pages(pages: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_page`` to ``pages``, using the ``moves`` count per ``page`` and ``to_page``.

    Most pages have too little data for a page-level prediction. They fall back to the most frequent
    next page for their site section, or to the most frequent overall if the section is unseen.
    """
    frequency_order = [F.desc("moves"), "to_page"]
    top_by_page = top_n_per_group(
        training.filter(F.col("moves") >= _MIN_SUPPORT), ["page"], frequency_order, 1
    )
    section_counts = training.groupBy(
        extract_section("page").alias("section"), "to_page"
    ).agg(F.sum("moves").alias("moves"))
    top_by_section = top_n_per_group(section_counts, ["section"], frequency_order, 1)
    top_by_section = checkpoint(
        top_by_section.select("section", F.col("to_page").alias("usual"))
    )
    overall = training.groupBy("to_page").agg(F.sum("moves").alias("moves"))
    overall = overall.orderBy(*frequency_order).first()

    fallback = F.lit(overall["to_page"] if overall else None)
    return (
        lookup(
            pages.withColumn("section", extract_section("page")),
            top_by_section,
            "section",
            salt=["page"],
        )
        .join(top_by_page.select("page", F.col("to_page").alias("own")), "page", "left")
        .select(
            *pages.columns, F.coalesce("own", "usual", fallback).alias("predicted_page")
        )
    )


def evaluate_prefetch(
    hits: DataFrame, test_from: dt.date, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Train on sessions starting before ``test_from`` and count correct predictions on the rest.

    Returns one row per source page in the test set, with ``test_transitions``, ``predicted_page``
    and the number of ``correct`` predictions.
    """
    is_test = (F.col("session_start") >= utc_midnight(test_from)).alias("is_test")
    transitions = checkpoint(
        hits_with_next_page(hits, rule)
        .filter(F.col("to_page").isNotNull())
        .groupBy(is_test, F.col("from_page").alias("page"), "to_page")
        .agg(F.count("*").alias("moves"))
    )
    test = transitions.filter("is_test").drop("is_test")
    pages = test.groupBy("page").agg(F.sum("moves").alias("test_transitions"))
    return (
        predict_next_pages(pages, transitions.filter(~F.col("is_test")))
        .join(
            test.toDF("page", "predicted_page", "correct"),
            ["page", "predicted_page"],
            "left",
        )
        .select("page", "test_transitions", "predicted_page", "correct")
        .fillna({"correct": 0})
    )
