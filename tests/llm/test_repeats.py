"""Test repeated-passage removal against a brute-force sliding-window count."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import repeats
from footfall.llm.repeats import RepeatOptions
from footfall.llm.suffix_array import longest_previous_factors, build_suffix_array
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    assign_random_ids,
    random_text,
)


@settings(deadline=None)
@given(st.text("ab", min_size=8, max_size=80))
def test_longest_previous_factors_match_brute_force(text):
    depth, starts = 8, np.arange(len(text) - 7)
    order, lcp = build_suffix_array(
        np.frombuffer(text.encode(), np.uint8), starts, depth
    )
    prefixes = [text[i : i + depth] for i in starts]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert longest_previous_factors(order, lcp).tolist() == [
        max(
            (
                len(os.path.commonprefix([prefix, prefixes[i]]))
                for prefix in prefixes[:i]
            ),
            default=0,
        )
        for i in order
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passage = random_text(rng, 120)
    original = random_text(rng, 900)
    at_threshold, below_threshold = (
        rng.randbytes(200).hex()[:size] for size in (400, 399)
    )
    return assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{delimiter}{shared}{delimiter}"
                for shared in (at_threshold, below_threshold)
                for delimiter in ("<", ">", "")
            ),
            *(
                f"{random_text(rng, 30)} {passage[rng.randrange(99) :]}{i}"
                for i in range(60)
            ),
            *(
                mutate_text(rng, original, num_edits)
                for num_edits in (0, 0, 0, 1, 3, 9, 30)
            ),
            *("".join(rng.choices("ab", (40, 1), k=900)) for _ in range(6)),
            f"{random_text(rng, 100)} | " * 3,
        ]
    )


@pytest.mark.parametrize(
    "options",
    [
        RepeatOptions(keep_first=False),
        RepeatOptions(sort_suffixes=500),
        RepeatOptions(min_bytes=60, keep_first=False, sort_suffixes=300),
    ],
)
def test_removed_byte_spans_match_brute_force(spark, texts, options):
    spans = brute_force.repeated_spans(texts, options.min_bytes, options.keep_first)
    assert collect_sorted(
        repeats.compute_repeat_removals(make_documents(spark, texts), options)
    ) == [
        (
            doc_id,
            len((text or "").encode()),
            spans[doc_id],
            brute_force.remove_spans(text, spans[doc_id]),
        )
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize(
    "size, keep_first, sort_suffixes", [(50, False, 5_000), (7, True, 300)]
)
def test_repeated_word_spans_match_brute_force(
    spark, texts, size, keep_first, sort_suffixes
):
    rng = random.Random(6)
    prefix = random_text(rng, 50)
    suffix = random_text(rng, 50)
    # With this many distinct words, some hashes share a prefix or suffix.
    variants = {
        doc_id: rng.choice(" \t\n").join([prefix, str(doc_id), suffix])
        for doc_id in range(600)
    }
    input_texts = texts | variants
    actual = repeats.find_repeated_word_spans(
        make_documents(spark, input_texts), size, keep_first, sort_suffixes
    )
    spans = brute_force.repeated_word_spans(input_texts, size, keep_first)
    assert collect_sorted(actual) == [
        (doc_id, *span) for doc_id in sorted(input_texts) for span in spans[doc_id]
    ]


def test_removes_later_occurrences_without_splitting_utf8_characters(spark):
    rng = random.Random(5)
    passage = random_text(rng, 100)
    long_text = random_text(rng, 300_000)
    # On each side of the passage, the two multi-byte characters share the byte adjacent to it.
    rows = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, f"{long_text}|{passage}"), (1, f"é{passage}é"), (None, passage)]
    docs = make_documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted(cleaned, "doc_id", "text", "n_chars") == [
        (1, f"é{passage}é", -1),
        (2, "©è", 2),
        (4, None, -1),
        (5, "", -1),
        (6, f"{long_text}|", len(long_text) + 1),
    ]


def test_empty_table_has_no_repeats(spark):
    assert (
        collect_sorted(repeats.compute_repeat_removals(make_documents(spark, {}))) == []
    )
