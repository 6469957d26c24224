"""Test the pipeline stages on injected cases, running each on the previous stage's output."""

import random

import numpy as np
import pytest

import corpus_pipeline
from footfall.runtime import staged
from tests.builders import collect_sorted, table
from tests.llm.samples import (
    mutate_text,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_table(spark, tmp_path):
    def write(name, schema, rows):
        table(spark, schema, rows).coalesce(2).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    return write


def test_each_stage_removes_only_its_target_cases(spark, tmp_path, write_table):
    rng = random.Random(16)
    passage = random_text(rng, 51)
    question = random_text(rng, 20)
    clean_texts = {doc_id: random_text(rng, 150) for doc_id in range(30)} | {
        30: random_text(rng, 150_000)
    }
    boilerplate = "All rights reserved worldwide, " * 3 + random_text(rng, 30)
    clean_texts |= {doc_id: f"{clean_texts[doc_id]} {boilerplate}" for doc_id in (8, 9)}
    injected_texts = {
        40: None,
        41: "",
        42: "404 ...",
        50: clean_texts[0],
        51: mutate_text(rng, clean_texts[1], 2),
        60: f"{random_text(rng, 99)}\n{passage}",
        61: f"{random_text(rng, 99)}|{passage}",
        70: f"{random_text(rng, 99)} {question}",
    }
    texts = [
        *clean_texts.items(),
        *injected_texts.items(),
        (2, clean_texts[2]),
        (None, random_text(rng, 50)),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None) for doc_id, text in texts
    ]
    docs = input_docs = with_conflicting_columns(
        write_table("documents", DOCUMENT_SCHEMA, rows)
    )
    write_table("benchmark", "item_id long, text string", [(1, question)])

    expected = clean_texts | injected_texts
    stage_changes = [
        ({40, 41, 42}, {}),
        ({50, 51}, {}),
        ((), {61: injected_texts[61].removesuffix(passage)}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, [*stage_changes, ({70}, {})]
    ):
        docs = staged(stage(spark, docs, str(tmp_path)))
        expected = {
            doc_id: text
            for doc_id, text in (expected | updated_texts).items()
            if doc_id not in dropped_ids
        }
        assert docs.dtypes == input_docs.dtypes
        assert (
            dict(collect_sorted(docs.dropna(subset="doc_id"), "doc_id", "text"))
            == expected
        )

    restored = {doc_id: [] for doc_id in expected}
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    for doc_id, _, ids in collect_sorted(packed, "doc_id", "start", "ids"):
        restored[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(restored.values()) == [
        [*ids, 0] for ids in reference_token_ids(list(expected.values()))
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path, write_table):
    write_table("documents", DOCUMENT_SCHEMA, [])
    write_table("benchmark", "item_id long, text string", [])
    assert collect_sorted(corpus_pipeline.run(spark, str(tmp_path))) == []
    assert (tmp_path / "documents.parquet").exists()
