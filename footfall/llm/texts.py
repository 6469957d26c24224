"""Blocks of texts stored in a single buffer for vectorized splitting and hashing with NumPy."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    iter_batch_slices,
    sizes_to_offsets,
)

BLOCK_BYTES = 1 << 20
# Added to each row's text size to cap the number of rows in a block of short texts.
_ROW_OVERHEAD_BYTES = 512

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Latin-1 symbols, general punctuation, and CJK stops and brackets.
_UNICODE_PUNCTUATION = re.compile(r"[\xa0-\xbf -⁯　-〃〈-】]")
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a block, in order. ``counts`` has one entry per text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class TextBlock:
    """UTF-8 texts concatenated in ``raw``, each followed by a newline."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = sizes_to_offsets(self.sizes + 1)

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def raw(self) -> bytes:
        """The buffer, padded so that eight bytes can be read from any offset in a text."""
        return b"\n".join([*self.texts, b"\n" * 8])

    @property
    def data(self) -> np.ndarray:
        """The buffer as an array of bytes."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def eights(self) -> np.ndarray:
        """A sliding view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def ascii_lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return TextBlock([text.lower() for text in self.texts])

    def folded(self) -> TextBlock:
        """Return a Unicode-lowercased copy with common non-ASCII punctuation replaced by spaces."""
        return TextBlock(
            [
                text.lower() if text.isascii() else _normalize_text(text)
                for text in self.texts
            ]
        )

    def holds(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.raw.translate(table), bool)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted ``positions`` fall in each text."""
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))

    def words(self, separators: bytes = WHITESPACE) -> Words:
        """Split the texts into words on ``separators``, which must include the newline."""
        boundaries = np.flatnonzero(np.diff(self.holds(separators), prepend=True))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return Words(starts, ends, self.hashes(starts, ends), self.count(starts))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, in eight-byte chunks."""
        sizes = ends - starts
        hashes = self._eight_hashes(starts, sizes)
        long_spans = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(1, tail_counts)
        span_ids = np.repeat(long_spans, tail_counts)
        tail_hashes = self._eight_hashes(
            starts[span_ids] + offsets, sizes[span_ids] - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)
        )
        return hashes

    def _eight_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = self.eights[starts] & _PREFIX_MASKS.take(remaining_bytes, mode="clip")
        return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)


def iter_text_blocks(column: pa.Array) -> Iterator[tuple[slice, TextBlock]]:
    """Split a binary column into blocks of about a megabyte. Nulls become empty texts."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    for rows in iter_batch_slices(sizes + _ROW_OVERHEAD_BYTES, BLOCK_BYTES):
        yield rows, TextBlock([text or b"" for text in column[rows].to_pylist()])


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle, in order, and the shingle count per text.

    A text with fewer than ``width`` words, but at least one, yields a single shingle.
    """
    padded_starts = sizes_to_offsets(words.counts + width)
    padded = np.zeros((words.counts + width).sum() + width, np.uint64)
    padded[concat_ranges(padded_starts, words.counts)] = words.hashes
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return mix64(rolling_hashes[concat_ranges(padded_starts, counts)]), counts


def unique_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``values`` in ascending order, and its distinct count."""
    values = values.copy()
    for start, count in zip(sizes_to_offsets(counts).tolist(), counts.tolist()):
        values[start : start + count].sort()
    text_ids = sizes_to_segment_ids(counts)
    run_starts, _ = find_runs(values, text_ids)
    return values[run_starts], np.bincount(text_ids[run_starts], minlength=len(counts))


def _normalize_text(text: bytes) -> bytes:
    return _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode()
