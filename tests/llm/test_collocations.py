"""Test that sharded collocation mining produces the same counts and ranking as brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import cluttered, generate_prose
from tests.support import assert_matches_sql, collect_sorted
from yieldframe.llm import collocations, phrases
from yieldframe.llm.collocations import CollocationMiner
from yieldframe.llm.jobs import top_collocations
from yieldframe.llm.jobs_sql import TOP_COLLOCATIONS
from yieldframe.llm.phrases import PhraseCounter
from yieldframe.runtime import create_small_df


def make_documents(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


def brute_force_phrase_counts(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            lang_counts[()] += len(words)
            for length in range(1, max_words + 1):
                lang_counts.update(zip(*(words[i:] for i in range(length))))
    return counts


def brute_force_collocations(rows: list[tuple], miner: CollocationMiner) -> list[tuple]:
    ranked = []
    for lang, counts in brute_force_phrase_counts(
        rows, miner.counter.max_words
    ).items():
        candidates = {
            phrase: freq
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= miner.counter.support
        }
        fragments = {
            subphrase
            for phrase, freq in candidates.items()
            for length in range(2, len(phrase))
            for subphrase in zip(*(phrase[i:] for i in range(length)))
            if 100 * freq >= miner.fragment_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - fragments:
            freq, splits = counts[phrase], [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
            )
            scored.append(
                (
                    " ".join(phrase),
                    freq,
                    left,
                    right,
                    counts[()],
                    10**6 * freq * freq // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[: miner.top], 1)
        ]
    return sorted(ranked)


def skewed_texts() -> list[tuple]:
    rng = random.Random(3)
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "😀",
        "\uff5e",
        "a\u00a0b",
        *(f"w{i}" for i in range(40)),
    ]
    separators = [" "] * 30 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]
    weights = range(48, 0, -1)

    def random_text() -> str:
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, [n**4 for n in weights], k=150)
        )

    return [
        (random_text(), rng.choice(["en", "en", "de", "und", None])) for _ in range(300)
    ]


@pytest.mark.parametrize(
    "miner",
    [
        CollocationMiner(),
        CollocationMiner(
            PhraseCounter(3, max_words=4, shards=2, max_filter_bits=256),
            top=25,
            fragment_percent=20,
        ),
    ],
    ids=["as in production", "full filter and several heats"],
)
def test_ranking_matches_brute_force(spark, monkeypatch, miner):
    monkeypatch.setattr(phrases, "HELD_HASHES", 100)
    monkeypatch.setattr(collocations, "FAN_IN", 4)
    expected = brute_force_collocations(skewed_texts(), miner)
    assert len(expected) >= 75 and {row[2].count(" ") for row in expected} > {1}
    assert collect_sorted(miner.mine(make_documents(spark, skewed_texts()))) == expected


def test_support_threshold_applies_to_total_count_across_shards(spark):
    rows = [(f"p{n % 30} q. alone{n}", "en") for n in range(300)] + [
        ("local pair, " * 9, "en"),
        ("local pair", "de"),
    ]
    counts = brute_force_phrase_counts(rows, 3)
    expected = [
        (lang, " ".join(p), freq)
        for lang, lang_counts in counts.items()
        for p, freq in lang_counts.items()
        if freq >= 10 or not p
    ]
    assert (
        collect_sorted(PhraseCounter().count(make_documents(spark, rows)))
        == sorted(expected)
        and len(expected) == 63
    )


def test_shard_emits_only_phrases_meeting_local_support(spark):
    counter = PhraseCounter()
    shard = make_documents(
        spark,
        [("a b c", "en")] * 4
        + [("d e", "en")] * 3
        + [("d e", "de")] * 3
        + [("f", "en")] * 5000,
    )
    assert (
        counter.local_support == 4 and counter.mine_shard(shard, groups=1).count() == 7
    )


def test_tie_breaking_for_splits_and_phrases(spark):
    rows = [("b c. a d. 😀 e. \uff5e f. g h", "en"), ("m n o. m. o", "de")] * 10 + [
        ("g h", "en")
    ]
    actual = collect_sorted(CollocationMiner().mine(make_documents(spark, rows)))
    assert actual[0] == ("de", 1, "m n o", 10, 20, 10, 50, 500_000)
    assert [row[2] for row in actual[1:6]] == ["g h", "a d", "b c", "\uff5e f", "😀 e"]


def test_scores_stay_exact_beyond_64_bits(spark):
    freq = 10**14 + 1
    left = 10**14 + 2
    right = 10**14 + 1
    counts = create_small_df(
        spark,
        [("en", "x", left), ("en", "y", right)],
        "lang string, phrase string, count bigint",
    )
    bigram = create_small_df(
        spark, [("en", "x y", freq)], "lang string, phrase string, a bigint"
    )
    assert collect_sorted(collocations._min_score_splits(bigram, counts), "score") == [
        (999_999,)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, "en"),
        ("", None),
        (" .\n", "fr"),
        (generate_prose(400_000, 1), "en"),
        *[("la la la", None)] * 10,
        ("x", ""),
    ]
    miner = CollocationMiner(PhraseCounter(support=4))
    assert (
        collect_sorted(miner.mine(cluttered(make_documents(spark, rows))))
        == brute_force_collocations(rows, miner)
        != []
    )
    assert (
        miner.mine(make_documents(spark, [])).isEmpty()
        and miner.mine(make_documents(spark, rows[:3])).isEmpty()
    )


def test_top_collocations_matches_sql_on_sample_data(spark, small_data):
    assert_matches_sql(
        top_collocations(spark, small_data), TOP_COLLOCATIONS, small_data
    )
