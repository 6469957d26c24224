"""Predefined jobs over a directory with the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    decontamination,
    jaccard,
    language,
    packing,
    quality,
    repeats,
    sharding,
)
from footfall.llm import tokens, toxicity
from footfall.llm.corpus import is_held_out, read_table, select_doc_texts

NUM_SHARDS = 24
PASSAGE_WORDS = 50


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return jaccard.group_near_duplicates(read_table(spark, data_dir))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into 1,024-token sequences, with a checksum per chunk."""
    chunks = packing.chunk_documents(read_table(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and the amount of overlap."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a shard and a slot, balancing the 24 shards to within one row."""
    docs = select_doc_texts(read_table(spark, data_dir))
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + 8
    doc_metadata = docs.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    return doc_metadata.join(
        sharding.assign_shards(docs, sharding.HashRing(NUM_SHARDS)), "doc_id"
    ).select(
        *doc_metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir)
    prediction = language.fit_languages(docs.filter(~is_held_out())).predict()
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", is_held_out().alias("held_out"), "found.*"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every occurrence of any repeated 400-byte span.

    A 50-word passage is often shorter than 400 bytes, so ``n_passage_words`` also counts the words
    in repeated 50-word spans, whether or not they are removed. It excludes first occurrences, which
    distinguishes an original from the documents that copy it.
    """
    docs = read_table(spark, data_dir)
    passage_word_counts = (
        repeats.find_repeated_word_spans(docs, PASSAGE_WORDS)
        .groupBy("doc_id")
        .agg(F.sum(F.col("end") - F.col("start")).alias("words"))
    )
    removals = repeats.compute_repeat_removals(
        docs, repeats.RepeatOptions(keep_first=False)
    )
    return removals.join(passage_word_counts, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.coalesce("words", F.lit(0)).alias("n_passage_words"),
    )


def repetition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for every document and flag whether it passes the filter."""
    return quality.evaluate_repetition(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag the documents that exceed the sequence length."""
    counts = tokens.count_tokens(read_table(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)
