"""Test repetition metrics against brute-force counts, and filter decisions at their thresholds."""

import random

from footfall.llm import quality
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, random_text


def distinct_words(start: int, count: int) -> str:
    return " ".join(f"w{i:03}" for i in range(start, start + count))


def test_metrics_match_brute_force_counts(spark):
    rng = random.Random(11)
    fragments = ["a ", "a ", "bé ", "a\n", "\n", "#\t", "long-word-of-many-bytes "]
    repetitive_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *repetitive_texts,
        f"{random_text(rng, 90_000)}\n" * 2,
    ]
    metric_names = list(brute_force.repetition_stats(""))
    evaluated = quality.evaluate_repetition(
        make_documents(spark, list(enumerate(texts)))
    )
    assert collect_sorted(evaluated, "doc_id", *metric_names) == [
        (doc_id, *brute_force.repetition_stats(text).values())
        for doc_id, text in enumerate(texts)
    ]


def test_filter_decisions_change_just_past_each_threshold(spark):
    nine_gram = distinct_words(900, 9)
    five_gram = distinct_words(900, 5)
    line = "menu " * 2
    cases = {
        distinct_words(0, 19): (True, False),
        distinct_words(0, 20): (False, True),
        f"{nine_gram} {distinct_words(0, 41)} {nine_gram}": (True, False),
        f"{nine_gram} {distinct_words(0, 42)} {nine_gram}": (False, False),
        f"{five_gram} {distinct_words(0, 23)} {five_gram}": (False, False),
        f"{five_gram} {distinct_words(0, 24)} {five_gram}": (False, True),
        f"{line}\n{'a b c d e f g h i j k l m n o p q r s t u v w'}\n{line}": (
            False,
            False,
        ),
        f"{line}\n{'a b c d e f g h i j k l m n o p q r s t u v w x'}\n{line}": (
            False,
            True,
        ),
    }
    evaluated = quality.evaluate_repetition(
        make_documents(spark, list(enumerate(cases)))
    )
    assert [
        row[1:] for row in collect_sorted(evaluated, "doc_id", "base_failed", "kept")
    ] == [*cases.values()]


def test_filter_evaluates_rows_independently(spark):
    valid_text = distinct_words(0, 30)
    docs = make_documents(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (None, valid_text),
            (2, None),
            (3, "same " * 99),
        ],
    )
    filtered = quality.drop_repetitive(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted(filtered, "doc_id") == [(None,), (1,), (1,)]
    assert collect_sorted(quality.evaluate_repetition(make_documents(spark, {}))) == []
