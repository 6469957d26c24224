"""Exact substring deduplication using a distributed suffix array and longest previous factors.

A *window* is the first ``min_bytes`` bytes of a suffix. It duplicates an earlier window if its
longest previous factor (LPF) is that long. A global suffix array would be many times the size of
the corpus, so suffixes are sorted in independent partitions that co-locate identical windows:

1. Each window selects an *anchor*, a substring determined only by its content. Consecutive
   windows that share an anchor form a *segment*. A segment with a unique anchor has no repeats.
2. Segments with the same 128-bit digest are runs of identical suffixes. They are deduplicated, so
   only the first occurrence reaches the next step, regardless of the number of copies.
3. The suffixes of an anchor's distinct segments are sorted together, and each suffix's LPF is
   computed from the previous and next smaller positions in that order.
4. A skewed anchor with too many segments for one task, such as a footer surrounded by varying
   text, is split by repeating these steps on its segments with longer anchors. This terminates at
   the latest when the anchor is the whole window.

Texts are treated as UTF-8 bytes and ordered by ``doc_id``. Matches never cross document boundaries,
but may occur within one document and may overlap. All matching uses the original input, before any
removals.

A word count does not map to a fixed byte length. For word-level matching, each word is replaced by
its eight-byte hash, and only suffixes that start on a word boundary are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import corpus, tasks
from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    iter_batch_slices,
)
from footfall.llm.suffix_array import longest_previous_factors, build_suffix_array
from footfall.llm.texts import TextBlock
from footfall.operators.skew import salted_join, with_group_aggregate
from footfall.runtime import release_staged, staged

_SEGMENT_SCHEMA = (
    "anchor long, digest binary, doc_id long, start int, size int, origin int"
)
_SPAN_SCHEMA = "doc_id long, start long, end long"
_POSITION_KEYS = ["doc_id", "start"]
_STEP_BYTES = 1 << 16
_WORD_BYTES = 8


@dataclass(frozen=True)
class RepeatOptions:
    """Options for removing every ``min_bytes``-byte window that also occurs at an earlier position.

    If ``keep_first`` is false, the first occurrence is removed too. ``sort_suffixes`` limits the
    number of suffixes a task sorts at once and does not affect results.
    """

    min_bytes: int = 400
    keep_first: bool = True
    sort_suffixes: int = 1 << 17
    stride: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if self.min_bytes < 8 or self.sort_suffixes < 1:
            raise ValueError("min_bytes must be at least 8, and sort_suffixes positive")


class _WordOptions(RepeatOptions):
    stride = _WORD_BYTES


def find_repeated_spans(
    docs: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Return the maximal byte spans to remove as ``doc_id``, ``start`` and ``end`` (exclusive)."""
    return _merge_spans(_find_spans(corpus.select_doc_texts(docs), options))


def find_repeated_word_spans(
    docs: DataFrame,
    min_words: int,
    keep_first: bool = True,
    sort_suffixes: int = RepeatOptions.sort_suffixes,
) -> DataFrame:
    """Like :func:`find_repeated_spans`, but for windows of ``min_words`` words of any byte length.

    ``start`` and ``end`` are word offsets. Whitespace between words is ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    options = _WordOptions(_WORD_BYTES * min_words, keep_first, sort_suffixes)
    hashed = tasks.map_text_blocks(
        corpus.select_doc_texts(docs), _hash_words, "doc_id long, text binary"
    )
    word_spans = _find_spans(hashed, options).select(
        "doc_id",
        F.ceil(F.col("start") / _WORD_BYTES).alias("start"),
        F.floor(F.col("end") / _WORD_BYTES).alias("end"),
    )
    return _merge_spans(word_spans.filter(F.col("end") - F.col("start") >= min_words))


def compute_repeat_removals(
    docs: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Return ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each ``doc_id``."""
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    return _with_spans(corpus.select_doc_texts(docs), options).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(text, F.col("spans")).cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    options: RepeatOptions = RepeatOptions(),
    only: Callable[[Column], Column] = F.isnotnull,
) -> DataFrame:
    """Remove repeated spans from ``text`` and update ``n_chars`` if that column exists.

    ``only`` is a predicate that a maximal span's text must satisfy to be removed. Partially
    repeated characters are preserved. Documents left with only whitespace by a removal are dropped.
    """
    text = F.col("doc.text").cast("binary")

    def should_remove(span: Column) -> Column:
        span_text = F.substring(text, span.start + 1, span.end - span.start).cast(
            "string"
        )
        return (span.start < span.end) & only(span_text)

    aligned_spans = F.transform(
        "spans", lambda span: _align_to_utf8_boundaries(text, span)
    )
    df = _with_spans(corpus.deduplicate_by_id(docs), options)
    df = df.withColumn("spans", F.filter(aligned_spans, should_remove))
    df = df.select(
        "doc", F.when(F.size("spans") > 0, _remove_spans(text, df.spans)).alias("left")
    )
    updated = df.doc.withField("text", df.left)
    if "n_chars" in docs.columns:
        n_chars = F.length(df.left).cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", n_chars)
    rows = F.when(df.left.isNull(), F.array("doc")).when(
        df.left.rlike(r"\S"), F.array(updated)
    )
    return df.select(F.inline(rows))


def _find_spans(texts: DataFrame, options: RepeatOptions) -> DataFrame:
    """Find spans in which every window is a repeat. The spans may overlap."""
    fragments = texts.select(
        "doc_id", F.lit(0).alias("origin"), F.col("text").cast("binary")
    )
    span_dfs, staged_dfs = [], []
    slack = options.min_bytes - max(8, options.min_bytes // 4)
    while True:
        spans, segments = _match_segments(fragments, slack, options)
        span_dfs.append(spans)
        staged_dfs.append(segments)
        fragments = segments.filter("crowded").select(
            "doc_id", F.col("start").alias("origin"), "text"
        )
        if fragments.isEmpty():
            release_staged(*staged_dfs)
            return reduce(DataFrame.union, span_dfs)
        slack //= 20


def _match_segments(
    fragments: DataFrame, slack: int, options: RepeatOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the spans and loaded segments for anchors ``slack`` bytes shorter than a window."""
    split_func = partial(_split_into_segments, min_bytes=options.min_bytes, slack=slack)
    segments = staged(tasks.map_text_blocks(fragments, split_func, _SEGMENT_SCHEMA))
    counted = with_group_aggregate(
        segments, "holders", F.sum, F.lit(1), by=["anchor"], salt=_POSITION_KEYS
    )
    candidates = staged(counted.filter("holders > 1").drop("holders"))
    release_staged(segments)
    variants = staged(
        candidates.groupBy("anchor", "digest").agg(
            F.min(F.struct(*_POSITION_KEYS, "size", "origin")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    first_occurrences = _read_segments(fragments, variants, slack, options)
    spans = staged(
        _get_duplicate_segment_spans(candidates, variants, options.keep_first).union(
            _find_spans_by_suffix_sort(first_occurrences.filter("NOT crowded"), options)
        )
    )
    release_staged(candidates, variants)
    return spans, first_occurrences


def _get_duplicate_segment_spans(
    segments: DataFrame, variants: DataFrame, keep_first: bool
) -> DataFrame:
    repeated_digests = variants.filter("copies > 1").select(
        "digest", F.struct("first.doc_id", "first.start").alias("first")
    )
    duplicates = salted_join(
        segments, repeated_digests, "digest", salt=_POSITION_KEYS, how="inner"
    )
    if keep_first:
        duplicates = duplicates.filter(F.struct(*_POSITION_KEYS) != F.col("first"))
    return duplicates.select(
        *_POSITION_KEYS, (F.col("start") + F.col("size")).alias("end")
    )


def _read_segments(
    fragments: DataFrame, variants: DataFrame, slack: int, options: RepeatOptions
) -> DataFrame:
    """Load the ``text`` of each segment's first occurrence, for anchors with multiple variants."""
    n_suffixes = F.sum(F.col("first.size") - options.min_bytes + 1)
    is_skewed = (n_suffixes > options.sort_suffixes) & F.lit(slack > 0)
    multi_variant_anchors = (
        variants.groupBy("anchor")
        .agg(F.count("*").alias("variants"), is_skewed.alias("crowded"))
        .filter("variants > 1")
        .drop("variants")
    )
    segment_locations = (
        salted_join(
            variants, multi_variant_anchors, "anchor", salt=["digest"], how="inner"
        )
        .groupBy("first.doc_id", "first.origin")
        .agg(
            F.collect_list(
                F.struct("anchor", "crowded", "first.start", "first.size")
            ).alias("at")
        )
    )

    def with_text(segment: Column) -> Column:
        offset = segment.start - F.col("origin")
        return segment.withField("text", F.substring("text", offset + 1, segment.size))

    joined = fragments.join(segment_locations, ["doc_id", "origin"])
    return staged(joined.select("doc_id", F.inline(F.transform("at", with_text))))


def _find_spans_by_suffix_sort(
    segments: DataFrame, options: RepeatOptions
) -> DataFrame:
    n_suffixes = (
        segments.agg(F.sum(F.col("size") - options.min_bytes + 1)).first()[0] or 0
    )
    bucketed = segments.withColumn(
        "part", F.pmod("anchor", n_suffixes // options.sort_suffixes + 1)
    )
    return tasks.map_groups(
        bucketed, ["part"], partial(_match_suffixes, options=options), _SPAN_SCHEMA
    )


def _hash_words(blocks: tasks.Blocks) -> Iterator[tasks.Columns]:
    for batch, texts in blocks:
        words = texts.words()
        hashes_per_doc = np.split(words.hashes, np.cumsum(words.counts)[:-1])
        yield {
            "doc_id": batch["doc_id"],
            "text": [hashes.tobytes() for hashes in hashes_per_doc],
        }


def _split_into_segments(
    blocks: tasks.Blocks, min_bytes: int, slack: int
) -> Iterator[tasks.Columns]:
    for batch, texts in blocks:
        anchors = _select_anchors(texts, slack)
        # Also split after each text's last full window, and discard segments beyond that point.
        limits = texts.starts + np.maximum(texts.sizes - min_bytes + 1, 0)
        boundaries = np.union1d(
            find_runs(anchors)[0], np.concatenate([texts.starts, limits])
        )
        row_idx = np.searchsorted(texts.starts, boundaries, "right") - 1
        valid = np.flatnonzero(boundaries < limits[row_idx])
        row_idx, starts, ends = (
            row_idx[valid],
            boundaries[valid],
            boundaries[valid + 1] + min_bytes - 1,
        )

        raw, width = texts.raw, min_bytes - slack
        anchor_hashes = [
            xxhash.xxh3_64_intdigest(raw[pos : pos + width])
            for pos in anchors[starts].tolist()
        ]
        spans = zip(starts.tolist(), ends.tolist())
        origins = batch["origin"].to_numpy()[row_idx]
        yield {
            "anchor": np.array(anchor_hashes, np.uint64).view(np.int64),
            "digest": [xxhash.xxh3_128_digest(raw[start:end]) for start, end in spans],
            "doc_id": batch["doc_id"].to_numpy()[row_idx],
            "start": starts - texts.starts[row_idx] + origins,
            "size": ends - starts,
            "origin": origins,
        }


def _select_anchors(texts: TextBlock, slack: int) -> np.ndarray:
    """For each position, find the first minimum eight-byte hash at most ``slack`` bytes ahead."""
    anchors = np.zeros(max(len(texts.eights) - slack, 0), np.uint32)
    for start in range(0, len(anchors), _STEP_BYTES):
        keys = texts.eights[start : start + _STEP_BYTES + slack] * GOLDEN_RATIO_64
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        lookahead = 0
        while lookahead < slack:
            step = min(lookahead + 1, slack - lookahead)
            keys = np.minimum(keys[:-step], keys[step:])
            lookahead = lookahead + step
        anchors[start : start + _STEP_BYTES] = keys.astype(np.uint32)
    return anchors


def _match_suffixes(segments: pa.Table, options: RepeatOptions) -> tasks.Columns:
    """Find repeats by sorting suffixes in batches, keeping each anchor within one batch."""
    segments = segments.sort_by("anchor")
    run_starts, run_sizes = find_runs(segments["anchor"].to_numpy())
    suffix_counts = np.add.reduceat(
        segments["size"].to_numpy() - options.min_bytes + 1, run_starts
    )
    results = [
        _find_segment_repeats(
            segments.slice(run_starts[batch.start], run_sizes[batch].sum()), options
        )
        for batch in iter_batch_slices(suffix_counts, options.sort_suffixes)
    ]
    return dict(zip(("doc_id", "start", "end"), map(np.concatenate, zip(*results))))


def _find_segment_repeats(
    segments: pa.Table, options: RepeatOptions
) -> tuple[np.ndarray, ...]:
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_KEYS])
    texts = TextBlock(segments["text"].to_pylist())
    origins = segments["start"].to_numpy()
    align_offsets = -origins % options.stride
    counts = (texts.sizes - align_offsets - options.min_bytes) // options.stride + 1
    segment_ids = sizes_to_segment_ids(counts)
    offsets = align_offsets[segment_ids] + options.stride * concat_ranges(0, counts)
    order, lcp = build_suffix_array(
        texts.data, texts.starts[segment_ids] + offsets, options.min_bytes
    )
    lpf = longest_previous_factors(order, lcp)
    if not options.keep_first:
        lpf = np.maximum(lpf, longest_previous_factors(-order, lcp))
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = lpf == options.min_bytes

    run_starts, run_sizes = find_runs(is_repeat, segment_ids)
    run_starts, run_sizes = (
        run_starts[is_repeat[run_starts]],
        run_sizes[is_repeat[run_starts]],
    )
    starts = origins[segment_ids[run_starts]] + offsets[run_starts]
    doc_ids = segments["doc_id"].to_numpy()[segment_ids[run_starts]]
    return (
        doc_ids,
        starts,
        starts + (run_sizes - 1) * options.stride + options.min_bytes,
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. A document's byte length bounds its span count."""
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .drop("run")
    )


def _with_spans(docs: DataFrame, options: RepeatOptions) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans = (
        find_repeated_spans(docs, options)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    return corpus.join_doc_results(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``text``. The resulting string may be invalid UTF-8."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.octet_length(text))

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start).cast("string")

    return F.array_join(F.zip_with(starts, ends, slice_text), "")


def _align_to_utf8_boundaries(text: Column, span: Column) -> Column:
    """Shrink a span until neither end points at a UTF-8 continuation byte."""

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * step for step in range(4)]
        boundaries = [
            F.when(
                ~F.substring(text, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf")),
                pos,
            )
            for pos in candidates
        ]
        return F.coalesce(*boundaries, position)

    return F.struct(
        find_boundary(span.start, 1).alias("start"),
        find_boundary(span.end, -1).alias("end"),
    )
