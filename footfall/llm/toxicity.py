"""Score toxicity with a factorization machine over hashed terms.

A linear model cannot capture interactions, such as an insult being more toxic when it appears with
the name of a group. A factorization machine learns these from a low-rank vector per term.

Terms are the words of the full text, lowercased and stripped of punctuation, plus the stems of
longer words, which let the model generalize across forms of the same word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import tasks
from footfall.llm.arrays import (
    to_list_array,
    lookup_sorted,
    mix64,
    sizes_to_segment_ids,
    sizes_to_offsets,
)
from footfall.llm.factorization import FactorizationMachine
from footfall.llm.texts import PUNCTUATION, TextBlock, unique_per_text, hash_shingles
from footfall.runtime import release_staged, staged

THRESHOLD = 0.5

_STEM_BYTES = 6
# G-test critical value at p = 0.01 for independence between a term and the label.
_MIN_G_STATISTIC = 6.63
_FILTER_MASK = (1 << 16) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected ``terms`` and a factorization machine over their counts."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null text is scored as empty."""

        def score_block(texts: TextBlock) -> tasks.Columns:
            return {"score": self.machine.chances(_extract_features(texts, self.terms))}

        return tasks.measure(text, score_block, "score double").score


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 512,
    rank: int = 8,
) -> ToxicityModel:
    """Train a toxicity model from ``labels``, which maps ``doc_id`` to ``toxic`` (0 or 1).

    Samples up to ``max_rows`` labelled documents by id hash. Spark selects at most ``max_terms``
    terms from the sample, and only their counts are collected to the driver. Null labels are
    ignored, and conflicting labels resolve to toxic. Without labels, no text is classified as toxic.
    """
    sample = staged(_sample_labelled_docs(docs, labels, max_rows))
    terms = _select_terms(sample, max_terms)
    schema = "positions array<int>, values array<float>"
    sparse_features = tasks.measure(
        "text", partial(_extract_sparse_features, terms=terms), schema
    )
    examples = sample.select("doc_id", "toxic", sparse_features.alias("found"))
    examples = examples.select("doc_id", "toxic", "found.*").toArrow().sort_by("doc_id")
    release_staged(sample)

    features = np.zeros((len(examples), len(terms) + 1), np.float32)
    row_indices = sizes_to_segment_ids(
        pc.list_value_length(examples["values"]).to_numpy()
    )
    positions, values = (
        pc.list_flatten(examples[name]) for name in ("positions", "values")
    )
    features[row_indices, positions.to_numpy()] = values.to_numpy()
    machine = FactorizationMachine.fit(features, examples["toxic"].to_numpy(), rank)
    return ToxicityModel(terms, machine)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, without a shuffle."""
    return docs.filter(model.score() < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled documents, dropping most near-duplicates, which would bias term selection."""
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    min_hash = tasks.measure("text", _compute_min_shingle_hash, "hash long").hash
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("sketch", min_hash)
        .groupBy("sketch", "toxic")
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select("toxic", "first.*")
    )


def _select_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top terms by G statistic, plus the most frequent for possible interactions."""
    num_docs, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    term = F.explode(
        tasks.measure("text", _extract_distinct_terms, "terms array<long>").terms
    )
    doc_freq = F.count("*")
    toxic_freq = F.sum("toxic")
    split_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(F.lit(num_toxic), F.lit(num_docs))
    )
    term_stats = staged(
        sample.select("toxic", term.alias("term"))
        .groupBy("term")
        .agg(doc_freq.alias("holders"), g_statistic.alias("evidence"))
        .filter(F.col("holders") > 1)
    )
    frequent = term_stats.orderBy(F.desc("holders"), "term").limit(max_terms // 32)
    significant = term_stats.filter(F.col("evidence") > _MIN_G_STATISTIC).orderBy(
        F.desc("evidence"), "term"
    )
    selected = significant.limit(max_terms - max_terms // 32).union(frequent).toArrow()
    release_staged(term_stats)
    return np.unique(selected["term"].to_numpy())


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``positives`` out of ``total``."""

    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return x_log_x(positives) + x_log_x(total - positives) - x_log_x(total)


def _hash_terms(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return all term hashes, concatenated in text order, and the number of terms per text."""
    texts = texts.folded()
    words = texts.words(PUNCTUATION)
    stem_hashes = mix64(texts.eights[words.starts] << np.uint64(64 - 8 * _STEM_BYTES))
    has_stem = words.ends - words.starts >= _STEM_BYTES
    mask = np.column_stack([np.ones_like(has_stem), has_stem])
    hashes = np.column_stack([words.hashes, stem_hashes])[mask]
    return hashes.view(np.int64), words.counts + texts.count(words.starts[has_stem])


def _extract_features(texts: TextBlock, terms: np.ndarray) -> np.ndarray:
    """Return the saturated frequency of each of ``terms``, followed by a text length feature."""
    hashes, sizes = _hash_terms(texts)
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[terms & _FILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[hashes & _FILTER_MASK])
    matched, term_indices = lookup_sorted(terms, hashes[candidates])

    counts = np.zeros((len(texts), len(terms) + 1), np.float32)
    row_indices = np.searchsorted(np.cumsum(sizes), candidates[matched], "right")
    np.add.at(
        counts.ravel(), row_indices * counts.shape[1] + term_indices, np.float32(1)
    )
    # Saturation keeps the features of very long texts within the range seen in training.
    features = counts / (counts + 1 + sizes[:, None].astype(np.float32) / 1000)
    features[:, -1] = sizes / (sizes + 1000)
    return features


def _extract_sparse_features(texts: TextBlock, terms: np.ndarray) -> tasks.Columns:
    features = _extract_features(texts, terms)
    row_indices, positions = np.nonzero(features)
    sizes = np.bincount(row_indices, minlength=len(texts))
    return {
        "positions": to_list_array(positions.astype(np.int32), sizes),
        "values": to_list_array(features[row_indices, positions], sizes),
    }


def _extract_distinct_terms(texts: TextBlock) -> tasks.Columns:
    return {"terms": to_list_array(*unique_per_text(*_hash_terms(texts)))}


def _compute_min_shingle_hash(texts: TextBlock) -> tasks.Columns:
    hashes, counts = hash_shingles(texts.words(), 8)
    min_hashes = np.zeros(len(texts), np.uint64)
    min_hashes[counts > 0] = np.minimum.reduceat(
        hashes, sizes_to_offsets(counts)[counts > 0]
    )
    return {"hash": min_hashes.view(np.int64)}
