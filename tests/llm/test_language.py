import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    cluttered,
    make_corpus,
    make_corpus_with_ids,
    generate_prose,
)
from tests.support import collect_sorted
from yieldframe.llm import language
from yieldframe.llm.documents import read, training_sample
from yieldframe.llm.jobs import document_languages
from yieldframe.llm.language import LanguageModel, SpectrumKernel, identify_languages
from yieldframe.runtime import create_small_df


def make_examples(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (generate_prose(60, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(25)
    ]
    edge_cases = [
        (None, "en"),
        ("", "de"),
        ("12 34", "fr"),
        (generate_prose(50, 1, "de"), None),
        *rows[:10],
    ]
    return LanguageModel.fit(
        cluttered(make_examples(spark, rows + edge_cases)), landmarks=64
    )


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    texts = ["The cat, the HAT", "that hat"]
    normalized = [" the cat  the hat ", " that hat "]
    first, second = (
        {text[i : i + n] for n in (2, 3, 4) for i in range(len(text) - n + 1)}
        for text in normalized
    )
    features = next(SpectrumKernel(bits=22).features(texts))
    assert features[0] @ features[1] == pytest.approx(
        len(first & second) / (len(first) * len(second)) ** 0.5, rel=1e-5
    )


def test_chunking_long_text_preserves_ngram_features(monkeypatch):
    expected = next(SpectrumKernel().features([generate_prose(300, 1, "ru")]))
    monkeypatch.setattr(language, "PASSAGES_AT_ONCE", 2)
    np.testing.assert_allclose(
        next(SpectrumKernel().features([generate_prose(300, 1, "ru")])), expected
    )


def test_scores_match_dense_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = [
        (generate_prose(4, seed, lang)[:24], lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    test_texts = [
        generate_prose(6, 100 + seed, lang) for lang in SYLLABLES for seed in range(5)
    ]
    languages = sorted(SYLLABLES)
    x_train, x_test = (
        np.vstack(list(SpectrumKernel().features(texts)))
        for texts in ([row[0] for row in rows], test_texts)
    )
    one_hot_labels = [[label == lang for lang in languages] for _, label in rows]
    expected_scores = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.3 * np.eye(len(rows)), one_hot_labels)
    )
    # For texts this short, both excerpts equal the full text, so each example counts three times.
    fitted = LanguageModel.fit(
        make_examples(spark, rows), landmarks=3 * len(rows), ridge=3 * 0.3
    )
    _, predictions, scores = zip(
        *collect_sorted(identify_languages(make_corpus(spark, test_texts), fitted))
    )
    assert list(predictions) == [languages[i] for i in expected_scores.argmax(axis=1)]
    np.testing.assert_allclose(
        scores, expected_scores.max(axis=1).clip(0, 1), atol=1e-3
    )


def test_ties_break_alphabetically_by_language(spark):
    zero_weight_model = LanguageModel(
        SpectrumKernel(),
        ("de", "en"),
        np.zeros((1 << SpectrumKernel().bits, 2), np.float32),
    )
    assert collect_sorted(
        identify_languages(make_corpus(spark, ["any words"]), zero_weight_model),
        "lang_pred",
    ) == [("de",)]


def test_predicts_dominant_language_of_mixed_text(spark, model):
    mixed_texts = [
        f"{generate_prose(300, 501, 'en')} {generate_prose(100, 502, lang)}"
        for lang in SYLLABLES
    ]
    assert collect_sorted(
        identify_languages(make_corpus(spark, mixed_texts), model), "lang_pred"
    ) == [("en",)] * len(mixed_texts)


def test_identifies_unseen_texts_of_any_length(spark, model):
    cases = [
        (lang, generate_prose(count, 1000 + count, lang))
        for lang in SYLLABLES
        for count in (4, 30, 500, 100_000)
    ]
    predictions = collect_sorted(
        identify_languages(make_corpus(spark, [text for _, text in cases]), model)
    )
    assert [lang for _, lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.3 < score <= 1 for *_, score in predictions)


def test_handles_edge_case_rows(spark, model):
    german = generate_prose(20, 77, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 😀"),
        (4, german),
        (4, german),
        (None, german.upper()),
        (5, "漢字"),
    ]
    predictions = collect_sorted(
        identify_languages(cluttered(make_corpus_with_ids(spark, rows)), model)
    )
    assert [row[:2] for row in predictions[:-1]] == [
        (None, "de"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "de"),
        (4, "de"),
    ]
    assert [row[2] for row in predictions[1:4]] == [0, 0, 0]
    assert predictions[-1][1] in SYLLABLES and predictions[-1][2] < 0.2
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_predicts_undetermined_without_labelled_examples(spark):
    empty_model = LanguageModel.fit(make_examples(spark, [("no label", None)]))
    assert collect_sorted(
        identify_languages(make_corpus(spark, ["some words", None]), empty_model)
    ) == [(0, "und", 0), (1, "und", 0)]


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    labelled = [(f"text {n}", "rare" if n < 10 else "common") for n in range(2000)]
    examples = make_examples(spark, labelled * 2).toDF("text", "label")
    sample = training_sample(examples, 100)
    assert collect_sorted(sample.groupBy("label").count()) == [
        ("common", 90),
        ("rare", 10),
    ]
    assert collect_sorted(
        training_sample(examples.repartition(5), 100)
    ) == collect_sorted(sample)


def test_accuracy_on_held_out_sample_documents(spark, small_data):
    predictions = document_languages(spark, small_data).join(
        read(spark, small_data, "documents"), "doc_id"
    )
    pdf = predictions.toPandas()
    assert pdf.held_out.mean() == pytest.approx(0.25, abs=0.08)
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.95
