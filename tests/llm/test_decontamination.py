"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random

import pytest

from footfall.llm import decontamination
from footfall.llm.decontamination import SearchOptions
from tests.builders import collect_sorted, table
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents,
    mutate_text,
    assign_random_ids,
    random_text,
)


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", list(items))


@pytest.mark.parametrize(
    "options", [SearchOptions(), SearchOptions(percent=30, index_bytes=6_000)]
)
def test_finds_contamination_across_item_and_document_sizes(spark, options):
    rng = random.Random(10)
    sizes = (0, 2, 5, 6, 8, 12, 20, 35, 36, 70, 150, 600)
    items = dict(enumerate([*(random_text(rng, size) for size in sizes), None]))
    texts = [None, "", "?!", items[1], f"{random_text(rng, 200_000)} {items[3]}"]
    for item in list(items.values())[2:-1]:
        words = item.split()
        fragments = [" ".join(words[i : i + 9]) for i in range(0, len(words), 5)]
        texts += [
            item,
            f"{random_text(rng, 3_000)} “{item.upper().replace(' ', ', ')}” {random_text(rng, 50)}",
            f" {random_text(rng, 70)} ".join(fragments),
            *(
                f"{random_text(rng, 99)} {mutate_text(rng, item, num_edits)}"
                for num_edits in (1, 2, 4)
            ),
            *(
                " ".join(words[: 4 + quarters * (len(words) - 4) // 4])
                for quarters in (1, 2, 3)
            ),
        ]
    texts = assign_random_ids(texts)
    matches = decontamination.find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items.items()), options
    )
    expected = brute_force.contamination(texts, items, options.percent)
    assert collect_sorted(matches.drop("containment")) == sorted(
        (*pair, n) for pair, n in expected.items()
    )
    assert (0.75,) in collect_sorted(matches, "containment")


def test_drops_only_contaminated_documents(spark):
    question = "what is the capital of the moon"
    docs = make_documents(
        spark, [(1, f"Say, {question}?"), (2, "clean"), (2, "clean"), (3, None)]
    )
    items = make_benchmark(spark, [(None, question), (None, question), (4, None)])
    decontaminated = decontamination.decontaminate(docs, items)
    assert decontaminated.dtypes == docs.dtypes
    assert collect_sorted(decontaminated, "doc_id", "text") == [(2, "clean"), (3, None)]


def test_empty_inputs_have_no_matches(spark):
    rows = [(1, "a b c d e f")]
    for docs, items in ((rows, []), ([], rows), ([(1, "")], rows)):
        matches = decontamination.find_contamination(
            make_documents(spark, docs), make_benchmark(spark, items)
        )
        assert collect_sorted(matches) == []
