"""Test the compiled tokenizer against the reference ``tokenizers`` library."""

import json
import random
from itertools import chain, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm import tokens
from footfall.llm.texts import TextBlock
from footfall.llm.transducers import BpeMerger
from tests.builders import collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
    vocabulary_path,
)

FRAGMENTS = [*"' \nsrvelLx1.\xa0é٣", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    """Use a small chunk size so most words, and all long tokens, cross chunk boundaries."""
    return tokens.CompiledTokenizer(json.loads(Path(vocabulary_path()).read_bytes()), 7)


def assert_same_tokens(tokenizer, texts):
    expected = reference_token_ids(texts)
    block = TextBlock([text.encode() for text in texts])
    ids, counts = tokenizer.encode(block)
    assert (
        tokenizer.count(block).tolist() == counts.tolist() == list(map(len, expected))
    )
    assert ids.tolist() == list(chain(*expected))


def test_matches_reference_on_short_fragment_combinations(tokenizer):
    assert_same_tokens(tokenizer, list(map("".join, product(FRAGMENTS, repeat=4))))


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(), min_size=1, max_size=20))
def test_matches_reference_on_arbitrary_unicode(tokenizer, texts):
    assert_same_tokens(tokenizer, texts)


def test_matches_reference_on_concatenated_vocabulary_tokens(tokenizer):
    rng = random.Random(6)
    reference = Tokenizer.from_file(vocabulary_path())
    id_sequences = [
        rng.choices(range(reference.get_vocab_size()), k=3) for _ in range(2_000)
    ]
    assert_same_tokens(tokenizer, reference.decode_batch(id_sequences))


def test_matches_reference_on_repeats_with_long_range_state(tokenizer):
    patterns = ("a", "-", "=", "0", " ", "\n", "ab", "ー", "ÃÂ")
    assert_same_tokens(
        tokenizer,
        [pattern * count for pattern in patterns for count in (63, 64, 1_001)],
    )


def test_transition_cache_eviction_does_not_change_tokens(tokenizer, monkeypatch):
    monkeypatch.setattr(BpeMerger, "MAX_STATES", 0)
    assert_same_tokens(tokenizer, [random_text(random.Random(7), 100)])


def test_splitting_long_text_does_not_change_tokens(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "PART_CHARACTERS", 5)
    assert_same_tokens(
        tokenizer, ["".join(random.Random(0).choices(FRAGMENTS, k=3_000))]
    )


def test_count_tokens_returns_full_counts_for_every_row(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(8), 200_000)]
    rows = [*enumerate(texts), (3, "one"), (3, "one")]
    counts = collect_sorted(
        tokens.count_tokens(make_documents(spark, [(None, "no id"), *rows]))
    )
    assert counts == [(None, 5, 2)] + sorted(
        (doc_id, len((text or "").encode()), len(reference_token_ids([text])[0]))
        for doc_id, text in rows
    )
    assert collect_sorted(tokens.count_tokens(make_documents(spark, {}))) == []


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string")
    )
    counts_df = tokens.count_tokens(docs_df.toDF("doc_id", "text"))
    assert collect_sorted(counts_df) == [(0, 2, len(reference_token_ids(["a�"])[0]))]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.broadcast_tokenizer(
            spark, str(Path(vocabulary_path()).with_name("word_bpe_49k.json"))
        )
