"""From raw documents to packed training tokens.

    spark-submit --py-files footfall.zip corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All stages but the last preserve their input columns.
See :mod:`footfall.llm` for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    corpus,
    decontamination,
    jaccard,
    language,
    packing,
    repeats,
    tasks,
)
from footfall.runtime import build_session, release_staged, staged

# Minimum length for a repeated span to count as a passage: in words, or in bytes for scripts
# without spaces. Shorter spans, such as licence lines, are kept.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 400


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``lang`` and drop documents with no letters or a low language score."""
    model = language.fit_languages(docs.filter(~corpus.is_held_out()))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and all empty texts."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each passage and drop documents left empty as a result."""

    def is_passage(span: Column) -> Column:
        word_count = F.regexp_count(span, F.lit(r"\S+"))
        return (F.octet_length(span) >= PASSAGE_BYTES) | (word_count >= PASSAGE_WORDS)

    # The match length is short enough to detect passages of three-letter words.
    return repeats.remove_repeats(
        docs, repeats.RepeatOptions(4 * PASSAGE_WORDS), only=is_passage
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.decontaminate(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document chunk with its assigned sequence and offset."""
    return packing.pack_chunks(packing.chunk_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging each result in the shared directory."""
    docs = corpus.read_table(spark, sf_dir)
    for _, stage in STAGES:
        result = staged(stage(spark, docs, sf_dir))
        release_staged(docs)
        docs = result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    arguments = parser.parse_args()
    pieces = run(build_session(defaults=tasks.TEXT_SPARK_CONF), arguments.tables)
    packing.assemble_sequences(pieces).write.parquet(arguments.output)
