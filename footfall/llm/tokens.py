"""Token counts and token ids from a compiled byte-level BPE tokenizer.

Results match the ``tokenizers`` library without BOS/EOS tokens, truncation or padding. As in that
library, a special token's string inside a text is encoded as that single token. A null text has no
tokens, and invalid UTF-8 bytes are read as the replacement character.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm import tasks, transducers
from footfall.llm.texts import TextBlock
from footfall.llm.transducers import CharKind, BpeMerger, PreTokenizer
from footfall.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
PART_CHARACTERS = 1 << 19

# Characters that appear literally in the pre-tokenizer regex.
_KIND_BY_CHARS = {
    " ": CharKind.SPACE,
    "'": CharKind.QUOTE,
    "stmd": CharKind.STMD,
    "rv": CharKind.RV,
    "e": CharKind.E,
    "l": CharKind.L,
}
_UNSEEN = 255
_WORD_END = re.compile(r"(?<=\S)[ \n]")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without a shuffle."""
    definition = broadcast_tokenizer(docs.sparkSession, vocabulary)

    def count_block_tokens(texts: TextBlock) -> tasks.Columns:
        return {"n_tokens": compiled(definition.value).count(texts)}

    counts = tasks.measure(
        F.make_valid_utf8("text"), count_block_tokens, "n_tokens long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), counts.n_tokens.alias("n_tokens")
    )


def broadcast_tokenizer(
    spark: SparkSession, vocabulary: str | None = None
) -> Broadcast:
    """Validate and broadcast a tokenizer's JSON file, by default the one in ``$TOKENIZER_DIR``.

    A path without a scheme refers to a local file on the driver.
    """
    path = vocabulary or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    definition = files.read_text(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    _check_supported(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def compiled(definition: str) -> CompiledTokenizer:
    """Return the tokenizer, cached per Python worker to reuse its transitions across tasks."""
    return CompiledTokenizer(json.loads(definition))


class CompiledTokenizer:
    """Tokenizes blocks of texts with a vocabulary's pre-tokenizer and BPE merge transducers."""

    def __init__(
        self, definition: dict, chunk_symbols: int = transducers.CHUNK_SYMBOLS
    ):
        model = definition["model"]
        alphabet = _build_byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        ids = {
            to_bytes(token): id_
            for token, id_ in model["vocab"].items()
            if token not in added_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = BpeMerger(ids, [tuple(map(to_bytes, pair)) for pair in pairs])
        self._splitter = PreTokenizer()
        self._chunk_symbols = chunk_symbols
        self._lengths = np.zeros(max(ids.values()) + 1, np.intp)
        self._lengths[list(ids.values())] = list(map(len, ids))

        self._special_ids = {token.encode(): id_ for token, id_ in added_tokens.items()}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        for characters, kind in _KIND_BY_CHARS.items():
            self._kinds[list(map(ord, characters))] = kind

    def count(self, texts: TextBlock) -> np.ndarray:
        """Return the token count of each text."""
        return sum(map(self._count, _split_long_text(texts)))

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        ids, counts = zip(*map(self._encode, _split_long_text(texts)))
        return np.concatenate(ids), sum(counts)

    def _count(self, texts: TextBlock) -> np.ndarray:
        """Count tokens by summing the transition outputs for each text."""
        transitions, _, special_matches = self._transduce(texts)
        outputs = transducers.get_outputs(transitions)
        for match in special_matches:
            outputs[slice(*match.span())] = 0
            outputs[match.start()] = 1
        # Each sum includes the newline separator after its text, which counts as one token.
        end = texts.starts[-1] + texts.sizes[-1] + 1
        return np.add.reduceat(outputs[:end], texts.starts, dtype=np.int64) - 1

    def _encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Recover token ids from the states by backtracking from the end of each pre-token."""
        transitions, is_pretoken_start, special_matches = self._transduce(texts)
        last_tokens = self._merger.last_tokens()
        ids = np.full(len(transitions), -1, np.int32)
        ends = np.flatnonzero(is_pretoken_start)[1:]
        while len(ends):
            ids[ends - 1] = tokens = last_tokens[
                transducers.get_target_states(transitions[ends - 1])
            ]
            ends = ends - self._lengths[tokens]
            ends = ends[~is_pretoken_start[ends]]
        for match in special_matches:
            ids[slice(*match.span())] = -1
            ids[match.start()] = self._special_ids[match[0]]
        text_ends = texts.starts + texts.sizes
        ids[text_ends] = -1
        token_positions = np.flatnonzero(ids[: text_ends[-1]] >= 0)
        return ids[token_positions], texts.count(token_positions)

    def _transduce(
        self, texts: TextBlock
    ) -> tuple[np.ndarray, np.ndarray, list[re.Match]]:
        """Return per-byte transitions, a mask of pre-token starts, and special token matches."""
        char_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
        kinds = self._classify(texts)
        kinds[np.searchsorted(char_offsets, texts.starts + texts.sizes)] = CharKind.EDGE
        special_matches = list(self._specials.finditer(texts.raw))
        for match in special_matches:
            kinds[slice(*np.searchsorted(char_offsets, match.span()))] = CharKind.EDGE

        split_flags = transducers.get_outputs(
            transducers.run(self._splitter, kinds, self._chunk_symbols)
        )
        is_start_char = split_flags & PreTokenizer.HERE > 0
        is_start_char[:-1] |= split_flags[1:] >= PreTokenizer.BACK
        is_pretoken_start = np.zeros(len(texts.data), bool)
        is_pretoken_start[char_offsets] = is_start_char

        if self._merger.is_crowded():
            self._merger.reset()
        symbols = is_pretoken_start * np.int16(256) + texts.data
        return (
            transducers.run(self._merger, symbols, self._chunk_symbols),
            is_pretoken_start,
            special_matches,
        )

    def _classify(self, texts: TextBlock) -> np.ndarray:
        code_points = np.frombuffer(texts.raw.decode().encode("utf-32-le"), "<u4")
        kinds = self._kinds.take(code_points)
        if len(unseen := np.flatnonzero(kinds == _UNSEEN)):
            for code_point in np.unique(code_points[unseen]).tolist():
                self._kinds[code_point] = _classify_char(chr(code_point))
            kinds[unseen] = self._kinds[code_points[unseen]]
        return kinds


def _split_long_text(texts: TextBlock) -> Iterator[TextBlock]:
    """Split a single long text at pre-token boundaries. Yield multi-text blocks unchanged."""
    if len(texts) > 1:
        yield texts
        return
    text, start = texts.texts[0].decode(), 0
    while boundary := _WORD_END.search(text, start + PART_CHARACTERS):
        yield TextBlock([text[start : boundary.start()].encode()])
        start = boundary.start()
    yield TextBlock([text[start:].encode()])


def _classify_char(character: str) -> CharKind:
    """Classify using the ``tokenizers`` regex, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, kind in (
        ("a", CharKind.LETTER),
        ("1", CharKind.NUMBER),
        ("!", CharKind.OTHER),
    ):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return kind
    return CharKind.WHITE


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the unprintable bytes they represent in a vocabulary."""
    printable = set(map(ord, ByteLevel.alphabet()))
    return dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=256)
    )


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(name) for name in unsupported_options)
        or definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
