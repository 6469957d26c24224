"""A byte-level BPE tokenizer compiled to two deterministic transducers.

:class:`PreTokenizer` marks where the tokenizer's split pattern starts a pre-token, and
:class:`BpeMerger` reads the marked bytes. Each merger transition outputs the change in the
encoding's token count, which is zero or negative when the byte triggers merges.

A transition is encoded as a single integer that packs the target state and the output.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from enum import IntEnum
from typing import Protocol

import numpy as np

CHUNK_SYMBOLS = 128
_SPECULATION_SYMBOLS = 24

_OUTPUT_BITS = 16
_OUTPUT_MASK = (1 << _OUTPUT_BITS) - 1
START_STATE = 0


class Transducer(Protocol):
    """A finite-state transducer. ``unknown`` is the state to assume when starting mid-text."""

    unknown: int

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the encoded transition for each (state, symbol) pair."""


def get_target_states(transitions: np.ndarray) -> np.ndarray:
    return transitions >> _OUTPUT_BITS


def get_outputs(transitions: np.ndarray) -> np.ndarray:
    return transitions.astype(np.int16)


def _encode_transition(target: int, output: int) -> int:
    return target << _OUTPUT_BITS | output & _OUTPUT_MASK


def run(
    transducer: Transducer, symbols: np.ndarray, width: int = CHUNK_SYMBOLS
) -> np.ndarray:
    """Return the transition taken on each symbol, vectorized across chunks of the input.

    Each chunk has a map from entry state to exit state. The maps are seeded with a speculative
    entry state and extended until every exit of a chunk is an entry of the next. A prefix scan
    then composes them in a logarithmic number of steps to find each chunk's actual entry state.
    """
    num_chunks = len(symbols) // width + 1
    chunks = np.zeros(num_chunks * width, symbols.dtype)
    chunks[: len(symbols)] = symbols
    chunks = np.ascontiguousarray(chunks.reshape(num_chunks, width).T)

    warmup = _run_chunks(
        transducer,
        np.full(num_chunks - 1, transducer.unknown),
        chunks[-_SPECULATION_SYMBOLS:, :-1],
    )
    speculative_states = np.append(START_STATE, get_target_states(warmup[-1]))
    speculative_states[speculative_states == transducer.unknown] = START_STATE

    # State map entries are keyed by ``state * num_chunks + chunk``.
    entries = np.empty(0, np.int64)
    exits = []
    transitions = []
    frontier = speculative_states * num_chunks + np.arange(num_chunks)
    while len(frontier):
        state, chunk = np.divmod(frontier, num_chunks)
        transitions.append(_run_chunks(transducer, state, chunks.take(chunk, axis=1)).T)
        exits.append(
            np.where(
                chunk + 1 < num_chunks,
                get_target_states(transitions[-1][:, -1]) * num_chunks + chunk + 1,
                0,
            )
        )
        entries = np.append(entries, frontier)
        frontier = np.unique(exits[-1][~np.isin(exits[-1], entries, kind="sort")])

    order = np.argsort(entries)
    composed = order[np.searchsorted(entries, np.concatenate(exits), sorter=order)]
    path = np.zeros(1, np.intp)
    while len(path) < num_chunks:
        path = np.append(path, composed[path])
        composed = composed[composed]
    return np.vstack(transitions)[path[:num_chunks]].ravel()[: len(symbols)]


def _run_chunks(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> np.ndarray:
    transitions = np.empty(chunks.shape, np.int64)
    for position, symbols in enumerate(chunks):
        transitions[position] = transducer.step(states, symbols)
        states = get_target_states(transitions[position])
    return transitions


# Character classes used by the split pattern. The last four are the letters of the contractions
# 's, 't, 'm, 'd, 're, 've and 'll. ``EDGE`` marks the boundary between texts.
CharKind = IntEnum(
    "Kind", "EDGE SPACE WHITE NUMBER OTHER QUOTE LETTER STMD RV E L", start=0
)


class PreTokenizer:
    """Transducer for the byte-level BPE split pattern.

    States are named after the class of the last character read. The pattern has one character of
    lookahead, so a transition can start a pre-token at the current character (``HERE``) or the
    previous one (``BACK``).
    """

    HERE, BACK = 1, 2
    unknown = START_STATE

    def __init__(self) -> None:
        self._moves = np.array(
            [
                _encode_transition(*self._rule(state, kind))
                for state in CharKind
                for kind in CharKind
            ]
        )

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._moves.take(states * len(CharKind) + symbols)

    def _rule(self, state: CharKind, kind: CharKind) -> tuple[CharKind, int]:
        if (state, kind) in (
            (CharKind.QUOTE, CharKind.STMD),
            (CharKind.RV, CharKind.E),
            (CharKind.L, CharKind.L),
        ):
            return CharKind.EDGE, 0
        if state == CharKind.QUOTE:
            return (
                (kind, 0)
                if kind in (CharKind.RV, CharKind.L)
                else self._rule(CharKind.OTHER, kind)
            )
        if state in (CharKind.RV, CharKind.L):
            # The contraction did not match, so the letter after the quote started a word.
            target, output = self._rule(CharKind.LETTER, kind)
            return target, output | self.BACK

        whitespace = (CharKind.SPACE, CharKind.WHITE)
        if kind == CharKind.EDGE:
            return kind, self.HERE
        if kind in whitespace:
            return kind, 0 if state in whitespace else self.HERE
        run_kind = (
            CharKind.OTHER if kind == CharKind.QUOTE else min(kind, CharKind.LETTER)
        )
        if state == CharKind.SPACE:
            return run_kind, self.BACK
        if state == run_kind:
            return run_kind, 0
        return min(kind, CharKind.LETTER), self.HERE | self.BACK * (
            state == CharKind.WHITE
        )


class BpeMerger:
    """Transducer for BPE merges. A symbol is a byte, plus 256 if it starts a pre-token.

    A token sequence is the encoding of its bytes if and only if no adjacent tokens would merge
    across their boundary; see Berglund et al., "Constructing a BPE Tokenization DFA" (2024). A
    state is therefore the last token of the current encoding, plus the partial tokens that could
    still replace the last few. Each of these is (prefix, bitset of allowed completions, token count
    delta), where bit 0 represents the first token, in sorted order, with that prefix.

    Transitions are compiled lazily because a corpus uses only a small fraction of them.
    """

    unknown = 1
    MAX_STATES = 100_000
    _SLOT_BITS = 20

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self._parts = {bytes([byte]): None for byte in range(256)}
        self._merges_after = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            if (
                left not in self._parts
                or right not in self._parts
                or left + right in self._parts
            ):
                raise ValueError(
                    "every merge must make a new token of two earlier ones"
                )
            self._parts[left + right] = rank, right
            self._merges_after[left].append((rank, right))
        self._ids, self._tokens = ids, sorted(self._parts)
        self._beyond = b"\xff" * max(map(len, self._tokens))
        self.reset()

    def reset(self) -> None:
        """Clear all compiled transitions, invalidating any that were already returned."""
        self._states, self._numbers, self._last_ids = [(None, ()), None], {}, [0, 0]
        self._grown, self._barred = {}, {}
        # Linear-probing hash table from (state, byte) to transition, for vectorized numpy lookups.
        self._table, self._filled = np.full((1 << self._SLOT_BITS, 2), -1), 0

    def is_crowded(self) -> bool:
        """Return whether the caches are full and the caller should reset to bound memory use."""
        return len(self._states) + len(self._barred) // 8 > self.MAX_STATES

    def last_tokens(self) -> np.ndarray:
        """Return, for each state, the id of the last token if the pre-token ended there."""
        return np.array(self._last_ids, np.int32)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = np.where(symbols < 256, states << 8, -256) + symbols
        slots = self._slots(keys)
        stored_keys, transitions = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(stored_keys != keys)
        if len(misses):
            stored_keys, transitions[misses] = self._table.take(
                slots[misses] + 1, axis=0, mode="wrap"
            ).T
            misses = misses[stored_keys != keys[misses]]
            transitions[misses] = list(
                map(self._probe, keys[misses].tolist(), slots[misses].tolist())
            )
        return transitions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._SLOT_BITS)).view(np.int64)

    def _probe(self, key: int, slot: int) -> int:
        table = self._table
        if 2 * self._filled > len(table):
            table[:], self._filled = -1, 0
        while (stored_key := table.item(slot, 0)) != key:
            if stored_key < 0:
                table[slot] = key, self._compile(key >> 8, bytes([key & 255]))
                self._filled += 1
                break
            slot = (slot + 1) % len(table)
        return table.item(slot, 1)

    def _compile(self, state: int, byte: bytes) -> int:
        if state == self.unknown:
            return _encode_transition(state, 0)
        last_token, partial_tokens = self._states[state]
        allowed_next = ~self._barred_after(last_token, byte) if last_token else -1
        candidates = [(byte, allowed_next, 1, bisect_left(self._tokens, byte))]
        candidates += [(prefix + byte, *rest) for prefix, *rest in partial_tokens]

        partial_tokens = []
        for prefix, allowed, delta, base in candidates:
            first = bisect_left(self._tokens, prefix, base)
            count = bisect_left(self._tokens, prefix + self._beyond, first) - first
            allowed = (allowed >> (first - base)) & ((1 << count) - 1)
            if allowed & 1 and self._tokens[first] == prefix:
                last_token, output, allowed = prefix, delta, allowed - 1
            if allowed:
                partial_tokens.append((prefix, allowed, delta, first))
        target = last_token, tuple(
            (a, b, delta - output, c) for a, b, delta, c in partial_tokens
        )
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            self._last_ids.append(self._ids[last_token])
        return _encode_transition(self._numbers[target], output)

    def _barred_after(
        self, token: bytes, byte: bytes, rank_limit: float = float("inf")
    ) -> int:
        """Return a bitset of the tokens starting with ``byte`` that cannot follow ``token``.

        A token is disallowed if a merge would apply across the boundary between the two.
        ``rank_limit`` is the rank of the merge that makes ``token`` the suffix of a longer token.
        """
        if (disallowed := self._barred.get((token, byte, rank_limit))) is None:
            disallowed = 0
            base = bisect_left(self._tokens, byte)
            for rank, right in self._merges_after.get(token, ()):
                if rank >= rank_limit:
                    break
                if right.startswith(byte):
                    shift = bisect_left(self._tokens, right) - base
                    disallowed |= self._grown_from(right, rank) << shift
            if source_merge := self._parts[token]:
                disallowed |= self._barred_after(source_merge[1], byte, source_merge[0])
            self._barred[token, byte, rank_limit] = disallowed
        return disallowed

    def _grown_from(self, token: bytes, min_rank: int) -> int:
        """Return a bitset of ``token`` (bit 0) and its right extensions from ``min_rank`` on."""
        if (extensions := self._grown.get((token, min_rank))) is None:
            extensions = 1
            base = bisect_left(self._tokens, token)
            for rank, right in self._merges_after.get(token, ()):
                if rank >= min_rank:
                    shift = bisect_left(self._tokens, token + right) - base
                    extensions |= self._grown_from(token + right, 0) << shift
            self._grown[token, min_rank] = extensions
        return extensions
