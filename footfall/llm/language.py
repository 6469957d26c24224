"""Identify languages in two stages: first the family, then the language within it.

Both stages use one-versus-one linear SVMs on the hashed byte trigrams and words of the full text.
Each within-family SVM is trained on only two closely related languages, so its weights focus on
the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import tasks
from footfall.llm.arrays import to_list_array, sizes_to_segment_ids
from footfall.llm.svm import OneVsOneClassifier
from footfall.llm.texts import PUNCTUATION, TextBlock
from footfall.operators.ranking import top_n_per_group
from footfall.operators.skew import lookup
from footfall.runtime import staged

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages. Each unlisted language is its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
}

_DIMENSION_BITS = 13
DIMENSIONS = 1 << _DIMENSION_BITS
# Excerpt lengths in words. Training on excerpts as well as full texts helps with short inputs.
_EXCERPT_WORDS = (3, 12)
_NON_LETTERS = PUNCTUATION + b"0123456789"
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family."""

    family: OneVsOneClassifier
    members: Mapping[str, OneVsOneClassifier]

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``lang_pred``, its ``score`` from 0 to 1, and its ``family``.

        The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if
        the model had no training data.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang_pred string, score double, family string"
        return tasks.measure(
            text, lambda texts: broadcast_model.value.classify(texts), schema
        )

    def classify(self, texts: TextBlock) -> tasks.Columns:
        """Return the predictions for one block of texts."""
        families = np.full(len(texts), UNDETERMINED, object)
        languages = families.copy()
        scores = np.zeros(len(texts))
        if self.members:
            features = _extract_features(texts)
            has_letters = [
                bool(_LETTER.search(text.decode(errors="ignore")))
                for text in texts.texts
            ]
            predicted_families, confidence = self.family.predict(features)
            families[has_letters], scores[has_letters] = (
                predicted_families[has_letters],
                confidence[has_letters],
            )
            for family, classifier in self.members.items():
                in_family = families == family
                languages[in_family], confidence = classifier.predict(
                    features[in_family]
                )
                scores[in_family] *= confidence
        return {"lang_pred": languages, "score": scores, "family": families}


def fit_languages(
    docs: DataFrame,
    per_language: int = 1000,
    max_rows: int = 20_000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a language classifier on the rows with non-null ``text``, ``lang`` and ``doc_id``.

    Documents are sampled by id hash, up to ``per_language`` for each language and ``max_rows`` in
    total. Executors convert each into at most three feature vectors of size ``DIMENSIONS``.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        F.col("lang") != UNDETERMINED
    )
    ids = labelled.select("doc_id", "lang").dropna().distinct()
    sampled_ids = (
        _sample_by_hash(ids, per_language).orderBy("place", "lang").limit(max_rows)
    )
    sample = (
        labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"])
        .groupBy("lang", "place")
        .agg(F.max("text").alias("text"))
    )
    schema = "lang string, place long, words int, positions array<short>, values array<float>"
    examples = (
        tasks.map_text_blocks(sample, _build_training_examples, schema)
        .filter(F.size("values") > 0)
        .toArrow()
    )
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "place", "words")]
    )

    ends = np.cumsum(pc.list_value_length(examples["values"]).to_numpy())
    flat_arrays = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("positions", "values")
    )
    sparse_rows = list(zip(*(np.split(array, ends)[:-1] for array in flat_arrays)))
    languages = examples["lang"].to_numpy()
    family_by_language = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    family_labels = np.array(
        [family_by_language.get(code, code) for code in languages], object
    )

    def fit_within_family(family: str) -> OneVsOneClassifier:
        indices = np.flatnonzero(family_labels == family)
        return OneVsOneClassifier.fit(
            [sparse_rows[i] for i in indices], languages[indices], DIMENSIONS
        )

    family_classifier = OneVsOneClassifier.fit(sparse_rows, family_labels, DIMENSIONS)
    return LanguageModel(
        family_classifier,
        {name: fit_within_family(name) for name in family_classifier.classes},
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows classified as a known language with a score of at least ``min_score``."""
    prediction = model.predict()
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _sample_by_hash(ids: DataFrame, sample_size: int) -> DataFrame:
    """Take ``sample_size`` ids per language by hash, prefiltering to about twice that many."""
    id_hash = F.xxhash64("doc_id")
    ids_with_counts = lookup(
        ids, staged(ids.groupBy("lang").count()), "lang", salt=["doc_id"]
    )
    candidates = ids_with_counts.filter(
        (id_hash / 2.0**64 + 0.5) * F.col("count") <= 2 * sample_size + 50
    )
    return top_n_per_group(
        candidates.drop("count"), ["lang"], [id_hash, "doc_id"], sample_size
    )


def _build_training_examples(blocks: tasks.Blocks) -> Iterator[tasks.Columns]:
    for rows, texts in blocks:
        for n_words in (0, *_EXCERPT_WORDS):
            training_texts = (
                TextBlock([_extract_excerpt(text, n_words) for text in texts.texts])
                if n_words
                else texts
            )
            features = _extract_features(training_texts)
            row_idx, feature_idx = np.nonzero(features)
            sizes = np.bincount(row_idx, minlength=len(texts))
            yield {
                "lang": rows["lang"],
                "place": rows["place"],
                "words": np.full(len(texts), n_words),
                "positions": to_list_array(feature_idx.astype(np.int16), sizes),
                "values": to_list_array(features[row_idx, feature_idx], sizes),
            }


def _extract_excerpt(text: bytes, n_words: int) -> bytes:
    words = text.split()
    return b" ".join(words[max(0, len(words) - n_words) // 2 :][:n_words])


def _extract_features(texts: TextBlock) -> np.ndarray:
    """Return L2-normalized square roots of hashed counts. Digits and punctuation act as spaces."""
    texts = TextBlock(
        [b" %b " % text.translate(_TO_SPACES) for text in texts.folded().texts]
    )
    shift = 32 - _DIMENSION_BITS
    end = (texts.sizes + 1).sum()
    # Left-shifting each four-byte window by one byte leaves a trigram.
    trigrams = (np.ndarray(end, "<u4", texts.raw, strides=(1,)) << 8) * np.uint32(
        0x9E3779B1
    )
    trigram_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * DIMENSIONS, texts.sizes + 1
    )
    trigram_indices += trigrams >> shift
    within_word = texts.data[1 : end + 1] > ord(" ")

    words = texts.words()
    word_indices = sizes_to_segment_ids(words.counts) * DIMENSIONS + (
        words.hashes.astype(np.uint32) >> shift
    )
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    for flat_indices in (trigram_indices[within_word], word_indices):
        np.add.at(counts.ravel(), flat_indices, np.float32(1))
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)
