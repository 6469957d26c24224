"""Brute-force Python reference implementations of the corpus operators, kept easy to verify."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations


def shingle_set(words: list, width: int = 5) -> set[tuple]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[i : i + width]) for i in starts}


def shingle_sets(texts: dict[int, str | None], width: int = 5) -> dict[int, set[tuple]]:
    return {
        doc_id: shingle_set(_utf8(text).lower().split(), width)
        for doc_id, text in texts.items()
    }


def jaccard_pairs(
    sets: dict[int, set], percent: int = 75
) -> dict[tuple[int, int], float]:
    edges = {}
    for low_id, high_id in combinations(sorted(sets), 2):
        if overlap := len(sets[low_id] & sets[high_id]):
            union_size = len(sets[low_id]) + len(sets[high_id]) - overlap
            if 100 * overlap >= percent * union_size:
                edges[high_id, low_id] = overlap / union_size
    return edges


def connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def repeated_spans(
    texts: dict[int, str | None], min_bytes: int, keep_first: bool
) -> dict[int, list]:
    return _repeated_runs(
        {doc_id: _utf8(text) for doc_id, text in texts.items()}, min_bytes, keep_first
    )


def repeated_word_spans(
    texts: dict, min_words: int, keep_first: bool
) -> dict[int, list]:
    words = {doc_id: tuple(_utf8(text).split()) for doc_id, text in texts.items()}
    return _repeated_runs(words, min_words, keep_first)


def _repeated_runs(
    texts: dict[int, bytes | tuple], window_size: int, keep_first: bool
) -> dict[int, list]:
    windows_by_doc = {
        doc_id: [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for doc_id, text in sorted(texts.items())
    }
    counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    seen = set()
    spans = {}
    for doc_id, windows in windows_by_doc.items():
        repeat_mask = bytearray(len(windows) + window_size)
        for i, window in enumerate(windows):
            if window in seen if keep_first else counts[window] > 1:
                repeat_mask[i : i + window_size] = b"x" * window_size
            seen.add(window)
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", repeat_mask)]
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    remaining = bytearray(_utf8(text))
    for start, end in reversed(spans):
        del remaining[start:end]
    return bytes(remaining)


def contamination(
    texts: dict, items: dict, percent: int = 75
) -> dict[tuple[int, int], int]:
    def build_shingle_sets(texts_by_id: dict) -> list[tuple[int, set]]:
        words_by_id = {
            key: re.findall(r"[^\W_]+", (text or "").lower())
            for key, text in texts_by_id.items()
        }
        return [
            (key, shingle_set(words)) for key, words in words_by_id.items() if words
        ]

    benchmark_sets = build_shingle_sets(items)
    return {
        (doc_id, item_id): len(item_shingles & doc_shingles)
        for doc_id, doc_shingles in build_shingle_sets(texts)
        for item_id, item_shingles in benchmark_sets
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    }


def repetition_stats(text: str | None) -> dict[str, int]:
    words = _split_words(text or "")
    lines = [line for line in (text or "").split("\n") if _split_words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())

    def find_repeated_ngram_words(length: int, include_first: bool) -> list[str]:
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        counts = Counter(ngrams)
        seen = set()
        covered_indices = set()
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1 if include_first else ngram in seen:
                covered_indices.update(range(i, i + length))
            seen.add(ngram)
        return [words[i] for i in covered_indices]

    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_ngram_words(8, True)),
        "dup_line_chars": len("".join(_split_words(" ".join(duplicate_lines)))),
        **{
            f"dup_{n}gram_chars": len("".join(find_repeated_ngram_words(n, False)))
            for n in range(5, 11)
        },
    }


def _split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _utf8(text: str | None) -> bytes:
    return (text or "").encode()
