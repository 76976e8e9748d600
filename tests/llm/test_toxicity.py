"""The abusive language in these texts is synthetic test data."""

import math
import random
import zlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    cluttered,
    make_corpus,
    make_corpus_with_ids,
    generate_prose,
    generate_words,
)
from tests.support import collect_sorted
from yieldframe.llm.documents import read
from yieldframe.llm.jobs import toxicity_scores
from yieldframe.llm.lexicon import TermMatcher
from yieldframe.llm.toxicity import Lexicon, score_toxicity
from yieldframe.runtime import create_small_df


@pytest.mark.parametrize(
    "text, matches",
    [
        ("You IDIOT!!! What a loser$$$", 2),
        ("1d10t, 1oser, l0s3r, tr@sh, tra$h, !diot", 6),
        ("іdіоt in Cyrillic, ｉｄｉｏｔ in full width, id​iot with a hidden space", 3),
        ("idiots and idiotic, but not trashy or closer", 2),
        ("shut\n up, shut the door up", 1),
        ("trash, not the trash can or the tr4sh cans", 1),
        ("10537 is a number", 0),
        ("", 0),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, matches):
    matcher = TermMatcher(["idiot*", "loser", "trash", "shut up"], ["trash can*"])
    assert matcher.count(matcher.fold(text)).total() == matches


@given(st.lists(st.sampled_from(["a", "ab", "abc", "b", "ba"])))
def test_term_counts_match_naive_search(tokens):
    matcher = TermMatcher(["a", "ab*", "a a"], ["b a"])
    previous_tokens = ["", *tokens]
    expected = [
        sum(
            word == "a" and previous != "b"
            for previous, word in zip(previous_tokens, tokens)
        ),
        sum(word.startswith("ab") for word in tokens),
        sum(word == previous == "a" for previous, word in zip(previous_tokens, tokens)),
    ]
    counts = matcher.count(matcher.fold(" ".join(tokens)))
    assert [counts[term] for term in range(3)] == expected


def test_scores_match_length_normalised_weight_sum(spark):
    rng = random.Random(2)
    weights = {"idiot": 30.0, "1D10TS": 30.0, "trash": 12.5, "trash can": 0, "tea": 0}
    samples = [
        rng.choices(list(weights), [1, 1, 1, 1, 20], k=length) for length in range(120)
    ]
    texts = [" ".join(phrases) for phrases in samples]
    raw_scores = [
        sum(map(weights.get, phrases)) / math.sqrt(len(text.split()) + 50)
        for phrases, text in zip(samples, texts)
    ]
    actual = collect_sorted(
        score_toxicity(
            make_corpus(spark, texts),
            Lexicon({"idiot*": 30, "trash": 12.5}, ["trash can"], -9.0),
        )
    )
    assert [row[1] for row in actual] == pytest.approx(
        [1 / (1 + math.exp(9 - score)) for score in raw_scores]
    )
    assert [row[2] for row in actual] == [score >= 9 for score in raw_scores]


def test_score_at_threshold_is_classified_as_toxic(spark):
    assert collect_sorted(
        score_toxicity(make_corpus(spark, ["tea"]), Lexicon(bias=0.0)),
        "score",
        "predicted",
    ) == [(0.5, 1)]


def test_scores_null_empty_duplicate_and_long_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "you idiot")] * 2,
        (None, "moron"),
        (4, f"{generate_prose(100_000, 1)} idiot"),
    ]
    scored_df = score_toxicity(cluttered(make_corpus_with_ids(spark, rows)))
    assert collect_sorted(scored_df.drop("score")) == [
        (None, 1, 1, 1),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        *[(3, 1, 1, 2)] * 2,
        (4, 0, 1, 100_001),
    ]
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert score_toxicity(make_corpus(spark, [])).isEmpty()
    assert collect_sorted(
        score_toxicity(make_corpus(spark, ["idiot"]), Lexicon({}, ())), "predicted"
    ) == [(0,)]


def test_fit_learns_new_stems_and_downweights_benign_seed_terms(spark):
    rng = random.Random(1)

    def make_example(seed: int) -> tuple[str, int]:
        is_toxic = seed % 4 == 0
        slurs = (
            [f"zorg{suffix}" for suffix in generate_words(3, -seed)]
            if is_toxic
            else ["clown"] * (seed % 2)
        )
        return " ".join(generate_words(rng.randint(20, 200), seed) + slurs), int(
            is_toxic
        )

    rows = [make_example(seed) for seed in range(1, 301)]
    train_df = create_small_df(
        spark, [*rows[:200], (None, 1), ("zorg", None)], "text string, toxic int"
    )
    lexicon = Lexicon().fit(cluttered(train_df))
    assert lexicon.weights["idiot*"] == Lexicon().weights["idiot*"]
    holdout_df = score_toxicity(
        make_corpus(spark, [text for text, _ in rows[200:]]), lexicon
    )
    assert collect_sorted(holdout_df, "doc_id", "predicted") == [
        (doc_id, label) for doc_id, (_, label) in enumerate(rows[200:])
    ]
    assert (
        Lexicon().fit(train_df.where("toxic = 1"))
        == Lexicon().fit(train_df.limit(0))
        == Lexicon()
    )


def test_texts_without_matches_score_at_class_prior(spark, tmp_path):
    rows = [(n, str(n), "en", None, 1, int(n % 10 == 0)) for n in range(1000)]
    df = create_small_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars int, toxic int",
    )
    for name in ("documents", "labels"):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    direct_df = score_toxicity(df, Lexicon().fit(df, max_examples=40))
    for scored_df in (
        direct_df,
        toxicity_scores(spark, str(tmp_path), max_examples=40),
    ):
        assert scored_df.toPandas().score.median() == pytest.approx(0.1, abs=0.02)


def test_predicts_sample_holdout_without_label_leakage(spark, test_data, tmp_path):
    sample_dir = str(test_data / "sf0.01")
    scored_df = toxicity_scores(spark, sample_dir)
    holdout_pdf = (
        scored_df.join(read(spark, sample_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.7
        and holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.05
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    holdout_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id
    ]
    labels.assign(toxic=labels.toxic.mask(holdout_mask, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted(toxicity_scores(spark, str(tmp_path))) == collect_sorted(
        scored_df
    )
