"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

A document is split only if it exceeds the sequence length. Spark builds a histogram of chunk
lengths, :mod:`footfall.llm.cutting_stock` turns it into packing patterns, and the chunks, ranked by
length, fill the patterns' slots in order. Chunks are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import corpus, tasks, tokens
from footfall.llm.arrays import sizes_to_segment_ids, concat_ranges, sizes_to_offsets
from footfall.llm.cutting_stock import plan_patterns
from footfall.operators.ranking import with_global_row_number
from footfall.runtime import staged

SEQUENCE_TOKENS = 1024
LENGTH_CLASSES = 256

_CHUNK_KEYS = ["doc_id", "start"]


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` and ``length`` in tokens, the document's ``doc_tokens``,
    and ``ids`` as little-endian 32-bit integers. An empty text yields one chunk of just ``end_id``.
    """
    tokenizer_broadcast = tokens.broadcast_tokenizer(docs.sparkSession, vocabulary)

    def tokenize_and_chunk(blocks: tasks.Blocks) -> Iterator[tasks.Columns]:
        for rows, texts in blocks:
            ids, counts = tokens.compiled(tokenizer_broadcast.value).encode(texts)
            ids, doc_tokens = (
                np.insert(ids, np.cumsum(counts), end_id).astype("<u4"),
                counts + 1,
            )
            n_chunks = counts // capacity + 1
            row_idx = sizes_to_segment_ids(n_chunks)
            starts = concat_ranges(0, n_chunks) * capacity
            lengths = np.minimum(doc_tokens[row_idx] - starts, capacity)
            yield {
                "doc_id": rows["doc_id"].to_numpy()[row_idx],
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_idx],
                "ids": [
                    chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }

    texts = corpus.select_doc_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return tasks.map_text_blocks(texts, tokenize_and_chunk, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each :func:`chunk_documents` row a contiguous, 0-based ``sequence_id`` and ``offset``.

    For planning, lengths are rounded up to at most ``length_classes`` values, which bounds the size
    of the linear program. With the defaults, this adds about 1.5 padding tokens per document.
    """
    tokens_per_unit = -(-capacity // length_classes)
    capacity_units = capacity // tokens_per_unit
    chunks = staged(chunks)
    units = F.least(
        F.ceil(F.col("length") / tokens_per_unit), F.lit(capacity_units)
    ).alias("units")
    chunk_sizes = chunks.select(*_CHUNK_KEYS, "length", units)

    histogram = (
        chunk_sizes.groupBy("units").agg(F.count("*"), F.max("length")).collect()
    )
    lengths, demand, max_lengths = (
        np.array(sorted(histogram), np.int64).reshape(-1, 3).T
    )
    if max_lengths.max(initial=1) > capacity or lengths.min(initial=1) < 1:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    slot_counts, first_sequence_ids, slots_per_sequence = _build_slot_ranges(
        plan_patterns(lengths, demand, capacity_units)
    )

    slot_range = tasks.range_lookup(
        F.col("place") - 1,
        sizes_to_offsets(slot_counts),
        first=first_sequence_ids,
        each=slots_per_sequence,
    )
    assignments = (
        with_global_row_number(
            chunk_sizes, ["units", F.xxhash64(*_CHUNK_KEYS), *_CHUNK_KEYS]
        )
        .select(*_CHUNK_KEYS, "length", slot_range.alias("run"))
        .withColumn("sequence_id", F.expr("run.first + run.within div run.each"))
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(*_CHUNK_KEYS)
    )
    offset = (cumulative_length - F.col("length")).alias("offset")
    chunk_positions = assignments.select(*_CHUNK_KEYS, "sequence_id", offset)
    return chunks.drop("sequence_id", "offset").join(chunk_positions, _CHUNK_KEYS)


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with padded ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    padding = F.repeat(
        F.lit(pad_id.to_bytes(4, "little").hex()), capacity - F.sum("length")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"), F.unhex(padding).alias("padding"))
        .select(
            "sequence_id",
            F.concat(ids, "padding").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_ranges(plan: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Return each range's slot count, first sequence id and slots per sequence, in length order."""
    slot_ranges, first_sequence_id = [], 0
    for pattern, n_sequences in plan:
        lengths = np.flatnonzero(pattern)
        slot_ranges += [
            (length, n_sequences * pattern[length], first_sequence_id, pattern[length])
            for length in lengths
        ]
        first_sequence_id += n_sequences
    return np.array(sorted(slot_ranges), np.int64).reshape(-1, 4).T[1:]
