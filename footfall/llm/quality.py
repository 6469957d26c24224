"""Filter out repetitive documents by the fraction of characters in duplicate n-grams and lines.

Words are split on ASCII whitespace and compared exactly. Lines are split on line feeds, and lines
without words are ignored. Character counts include only the code points inside words.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import tasks
from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
)
from footfall.llm.texts import TextBlock, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Maximum fraction of characters in duplicate n-grams, by n. These and the line limit are from Rae
# et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. The first two are the base rules; the rest ignore first occurrences."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_dup_line_chars: float = 0.20
    max_dup_ngram_chars: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's ``doc_id``, repetition metrics, and ``base_failed`` and ``kept`` flags.

    * ``n_words``, ``word_chars``, and ``n_symbols``, which counts characters in ``SYMBOLS``;
    * ``n_dup_lines`` and ``dup_line_chars``: lines equal to an earlier one, and their characters;
    * ``n_repeat_words``: words in any occurrence of a repeated 8-gram, including the first;
    * ``dup_5gram_chars`` and so on: characters in an n-gram that has occurred before.

    All metrics are zero for a null or empty text, so it fails the minimum word count.
    """
    metrics = F.col("found")
    return docs.select("doc_id", _compute_metrics(rules).alias("found")).select(
        "doc_id",
        "found.*",
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _passes_all_rules(metrics, rules).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Keep the rows that pass all rules. Does not require a shuffle."""
    return docs.filter(_passes_all_rules(_compute_metrics(rules), rules))


def _compute_metrics(rules: RepetitionRules) -> Column:
    lengths = sorted(rules.max_dup_ngram_chars)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names += ["dup_line_chars", *(f"dup_{length}gram_chars" for length in lengths)]
    schema = ", ".join(f"{name} long" for name in names)
    return tasks.measure(
        "text", partial(_compute_block_metrics, lengths=lengths), schema
    )


def _fails_base_rules(metrics: Column, rules: RepetitionRules) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return (metrics.n_words < rules.min_words) | is_repetitive


def _passes_all_rules(metrics: Column, rules: RepetitionRules) -> Column:
    limits = {
        f"dup_{n}gram_chars": limit for n, limit in rules.max_dup_ngram_chars.items()
    }
    limits["dup_line_chars"] = rules.max_dup_line_chars
    within_limits = (
        metrics[name] <= limit * metrics.word_chars for name, limit in limits.items()
    )
    return reduce(operator.and_, within_limits, ~_fails_base_rules(metrics, rules))


def _compute_block_metrics(texts: TextBlock, lengths: list[int]) -> tasks.Columns:
    words = texts.words()
    row_idx = sizes_to_segment_ids(words.counts)
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    char_counts = words.ends - words.starts
    char_counts -= np.bincount(
        np.searchsorted(words.ends, continuations, "right"), minlength=len(char_counts)
    )

    def sum_per_text(
        selection: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        weights = None if weights is None else weights[selection]
        return np.bincount(row_idx[selection], weights, len(texts)).astype(np.int64)

    first_words, in_dup_line = _find_duplicate_lines(texts, words, row_idx)
    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_text(np.arange(len(row_idx)), char_counts),
        "n_symbols": texts.count(np.flatnonzero(texts.holds(SYMBOLS))),
        "n_dup_lines": sum_per_text(first_words),
        "dup_line_chars": sum_per_text(in_dup_line, char_counts),
    }
    for length, starts, seen_before in _find_duplicate_ngrams(
        words, row_idx, max([REPEAT_WINDOW, *lengths])
    ):
        if length == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_per_text(_get_covered_words(starts, length))
        if length in lengths:
            metrics[f"dup_{length}gram_chars"] = sum_per_text(
                _get_covered_words(starts[seen_before], length), char_counts
            )
    return metrics


def _find_duplicate_ngrams(
    words: Words, row_idx: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the starts of n-grams repeated within a text, and a mask of those seen before.

    The rolling hashes are extended by one word for each n. An n-gram can repeat only if its first
    n - 1 words do, so most candidates are pruned in the first few iterations.
    """
    starts = np.arange(len(row_idx))
    rolling_hashes = mix64(row_idx)
    words_left = np.cumsum(words.counts)[row_idx] - starts
    for length in range(1, max_length + 1):
        in_bounds = words_left[starts] >= length
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_RATIO_64
            + words.hashes[starts + length - 1]
        )
        is_repeated, seen_before = _flag_duplicates(rolling_hashes)
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield length, starts, seen_before[is_repeated]


def _find_duplicate_lines(
    texts: TextBlock, words: Words, row_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first word index of each line seen before, and a mask of those lines' words."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_words = np.searchsorted(words.starts, starts)
    counts = np.diff(first_words, append=len(row_idx))
    starts, ends, first_words, counts = (
        a[counts > 0] for a in (starts, ends, first_words, counts)
    )
    _, seen_before = _flag_duplicates(
        texts.hashes(starts, ends) + mix64(row_idx[first_words])
    )
    return first_words[seen_before], np.repeat(seen_before, counts)


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for whether each hash occurs more than once and whether it was seen before."""
    order = np.argsort(hashes)
    run_starts, counts = find_runs(hashes[order])
    is_repeated = np.ones(len(order), bool)
    seen_before = np.ones(len(order), bool)
    is_repeated[order[run_starts[counts == 1]]] = False
    seen_before[np.minimum.reduceat(order, run_starts)] = False
    return is_repeated, seen_before


def _get_covered_words(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct word indices in the n-grams at ``starts``, which must be ascending."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=np.iinfo(np.int64).max), length)
    )
