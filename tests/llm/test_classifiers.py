"""Test the language and toxicity classifiers on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import corpus, language, queries, toxicity
from tests.builders import collect_sorted, table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    words,
)

# Synthetic languages with real language codes. Related languages differ by only two syllables.
SYLLABLES = {
    "da": "sk en tø og hv ej bl kv",
    "nb": "sk en tø og hv ej gj øy",
    "es": "la os qu ci ar ue ll ñe",
    "pt": "la os qu ci ar ue ão nh",
    "el": "κα το να οι πο με",
}


def test_language_accuracy_on_held_out_documents(spark, large_tables):
    predictions = queries.document_languages(spark, large_tables)
    labels = corpus.read_table(spark, large_tables).select("doc_id", "lang")
    results = collect_sorted(
        predictions.filter("held_out").join(labels, "doc_id"),
        "lang",
        "lang_pred",
        "score",
    )
    assert sum(lang == predicted for lang, predicted, _ in results) > 0.99 * len(
        results
    )
    assert all(0 <= score <= 1 for _, _, score in results)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(12)
    rows = [
        (doc_id, code, random_text(rng, 40, syllables=SYLLABLES[code]))
        for doc_id, code in enumerate(list(SYLLABLES) * 60)
    ]
    rows += [rows[0], (None, "xx", "no id"), (900, None, "no label"), (901, "yy", None)]
    docs = table(spark, "doc_id long, lang string, text string", rows)
    return language.fit_languages(with_conflicting_columns(docs), per_language=50)


def test_distinguishes_languages_in_same_family(spark, language_model):
    rng = random.Random(13)
    codes = list(SYLLABLES) * 30
    texts = [random_text(rng, 15, syllables=SYLLABLES[code]) for code in codes]
    texts[0] = f"{texts[2]} {random_text(rng, 300_000, syllables=SYLLABLES[codes[0]])}"
    predictions = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", language_model.predict()
    )
    is_correct = [
        lang == codes[doc_id] for doc_id, (lang, _, _) in collect_sorted(predictions)
    ]
    assert is_correct[0] and sum(is_correct) > 0.99 * len(codes)
    assert {
        family: list(model.classes) for family, model in language_model.members.items()
    } == {
        "el": ["el"],
        "germanic": ["da", "nb"],
        "romance": ["es", "pt"],
    }


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, language_model):
    docs = make_documents(
        spark, [(1, None), (2, ""), (3, "12 ½ €!"), *[(None, "κατο ναοι πομε")] * 2]
    )
    predictions = collect_sorted(
        docs.filter("doc_id > 0").select(language_model.predict())
    )
    assert predictions == [(("und", 0, "und"),)] * 3
    filtered = language.filter_by_language_score(docs, language_model)
    assert (
        filtered.dtypes == docs.dtypes
        and collect_sorted(filtered, "doc_id") == [(None,)] * 2
    )


@pytest.mark.parametrize(
    "given, expected", [([], ("und", 0)), ([(1, "xx", "a")], ("xx", 1))]
)
def test_fit_handles_zero_or_one_language(spark, given, expected):
    model = language.fit_languages(
        table(spark, "doc_id long, lang string, text string", given)
    )
    assert (
        collect_sorted(make_documents(spark, {1: "words"}).select(model.predict()))[0][
            0
        ][:2]
        == expected
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_tables):
    scores = queries.toxicity_scores(spark, large_tables).filter("held_out")
    labels = corpus.read_table(spark, large_tables, "labels")
    results = collect_sorted(scores.join(labels, "doc_id"), "toxic", "predicted")
    true_positives, false_negatives, false_positives = map(
        results.count, ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives > 9 * false_negatives and true_positives > 9 * false_positives


def test_toxicity_model_learns_non_additive_term_interactions(spark):
    # Synthetic XOR labels: each word is toxic with one fictional group and benign with the other.
    rng, labels, texts = random.Random(14), [], []
    for doc_id in range(1_200):
        word_index = rng.randrange(2)
        group_index = rng.randrange(2)
        terms = [
            ("snarf", "glorp")[word_index],
            ("zibs", "wumps")[group_index],
            *words(rng, 6),
        ]
        texts.append((doc_id, " ".join(rng.sample(terms, len(terms)))))
        labels.append((doc_id, int(word_index == group_index)))
    docs = make_documents(spark, texts)
    model = toxicity.fit_toxicity(
        docs, table(spark, "doc_id long, toxic int", labels[:1_000])
    )
    retained_ids = collect_sorted(
        toxicity.drop_toxic(docs.filter("doc_id >= 1000"), model), "doc_id"
    )
    assert retained_ids == [(doc_id,) for doc_id, toxic in labels[1_000:] if not toxic]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 0), (3, None), (None, 1), (4, 0), (99, 1)]]
)
def test_toxicity_scores_are_valid_for_edge_case_rows_and_labels(spark, labels):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "ONE"),
        (None, random_text(random.Random(15), 200_000)),
    ]
    docs = make_documents(spark, rows)
    model = toxicity.fit_toxicity(docs, table(spark, "doc_id long, toxic int", labels))
    scores = [score for (score,) in collect_sorted(docs.select(model.score()))]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert labels or max(scores) < toxicity.THRESHOLD


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    original_dir = str(sample_data / "sf0.001")
    held_out = corpus.is_held_out()
    for table_name, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ):
        label_expr = F.when(held_out, wrong_label).otherwise(F.col(column))
        relabelled = corpus.read_table(spark, original_dir, table_name).withColumn(
            column, label_expr
        )
        relabelled.write.parquet(f"{tmp_path}/{table_name}.parquet")
    for job in (queries.document_languages, queries.toxicity_scores):
        assert collect_sorted(job(spark, str(tmp_path))) == collect_sorted(
            job(spark, original_dir)
        )
