"""Test the built-in corpus jobs on the smallest sample tables, with edge-case rows added."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, reference_token_ids


def read_texts(path, id_column):
    columns = pq.read_table(path).to_pydict()
    return dict(zip(columns[id_column], columns["text"]))


@pytest.fixture(scope="module")
def texts(sample_data):
    sample_texts = read_texts(sample_data / "sf0.001/documents.parquet", "doc_id")
    return dict(
        sorted([*sample_texts.items(), *enumerate(EDGE_CASE_TEXTS, start=10**6)])
    )


@pytest.fixture(scope="module")
def tables(sample_data, texts, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    pq.write_table(docs, corpus_dir / "documents.parquet")
    (corpus_dir / "benchmark.parquet").symlink_to(
        sample_data / "sf0.001/benchmark.parquet"
    )
    return str(corpus_dir)


def test_near_duplicate_groups(spark, tables, texts):
    shingles = brute_force.shingle_sets(texts)
    roots = brute_force.connected_components(
        shingles, brute_force.jaccard_pairs(shingles)
    )
    groups = queries.near_duplicate_groups(spark, tables)
    assert groups.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert collect_sorted(groups) == [
        (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in texts
    ]


def test_repeated_passages(spark, tables, texts):
    expected = []
    word_spans = brute_force.repeated_word_spans(texts, 50, keep_first=True)
    for doc_id, spans in brute_force.repeated_spans(
        texts, 400, keep_first=False
    ).items():
        remaining = brute_force.remove_spans(texts[doc_id], spans)
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        num_passage_words = sum(end - start for start, end in word_spans[doc_id])
        expected.append(
            (
                doc_id,
                len(remaining) + num_removed,
                num_removed,
                len(spans),
                digest,
                num_passage_words,
            )
        )
    assert collect_sorted(queries.repeated_passages(spark, tables)) == expected


def test_reports_repeated_passage_of_short_words(spark, tmp_path):
    passage, phrase = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("a", 51), ("b", 49))
    )
    input_texts = [
        f"one {passage} two",
        f"three {passage}",
        f"four {phrase} five",
        f"{phrase} six",
    ]
    docs = pa.table({"doc_id": [1, 2, 3, 4], "text": input_texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    actual = queries.repeated_passages(spark, str(tmp_path))
    expected = [(1, 0, 0), (2, 0, 51), (3, 0, 0), (4, 0, 0)]
    assert collect_sorted(actual, "doc_id", "n_removed", "n_passage_words") == expected


def test_benchmark_contamination(spark, tables, texts):
    items = read_texts(f"{tables}/benchmark.parquet", "item_id")
    expected = brute_force.contamination(texts, items)
    actual = collect_sorted(
        queries.benchmark_contamination(spark, tables), "doc_id", "item_id"
    )
    assert actual and actual == sorted(expected)


def test_token_counts_and_packed_chunks(spark, tables, texts):
    token_ids_by_doc = dict(zip(texts, reference_token_ids(list(texts.values()))))
    assert collect_sorted(
        queries.token_counts(spark, tables), "doc_id", "n_tokens", "over_limit"
    ) == [
        (doc_id, len(token_ids), len(token_ids) > 1024)
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert collect_sorted(
        queries.packed_chunks(spark, tables), "doc_id", "start", "ids_crc32"
    ) == [
        (
            doc_id,
            start,
            zlib.crc32(np.array([*token_ids, 0][start : start + 1024], "<u4")),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
        for start in range(0, len(token_ids) + 1, 1024)
    ]


def test_shard_manifest(spark, tables, texts):
    manifest = collect_sorted(queries.shard_manifest(spark, tables))
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert [row[:4] for row in manifest] == [
        (doc_id, len(content) + 8, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    loads = Counter(row[4] for row in manifest)
    assert (
        sorted(loads) == list(range(24))
        and max(loads.values()) - min(loads.values()) <= 1
    )
