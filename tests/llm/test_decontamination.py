"""Test that verbatim and re-parameterised benchmark items are detected and clean documents are not flagged."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import (
    cluttered,
    make_corpus,
    make_corpus_with_ids,
    generate_prose,
    generate_words,
)
from tests.support import collect_sorted
from tests.test_plans import explain_plan
from yieldframe.llm.decontamination import TemplateMatcher
from yieldframe.llm.jobs import benchmark_contamination
from yieldframe.runtime import create_small_df

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} apples. Then {} gives {} apples to {}, who eats half of them. "
    "How many apples does {} have left after walking another {} {} home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", 12, "Tom", 4, "Mary", "Tom", 3, "miles"
)
SHORT_QUESTION = "what is the boiling point of water"
ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "yes or no"),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (5, None),
    (6, ""),
]


def make_benchmark(spark, items=ITEMS):
    return create_small_df(spark, items, "item_id bigint, text string")


def test_detects_verbatim_and_modified_items(spark):
    variant = QUESTION_TEMPLATE.format(
        "Zoë", "7.5", "km", "1,200", "Zoë", 9, "Ann", "Zoë", "7.5", "km"
    )
    texts = [
        f"{generate_prose(300, 1)} {ORIGINAL_QUESTION} {generate_prose(300, 2)}",
        variant,
        f"{ORIGINAL_QUESTION}\n{variant}",
        *(
            ORIGINAL_QUESTION.lower().replace(" ", "\n"),
            ORIGINAL_QUESTION.upper(),
            ORIGINAL_QUESTION.title(),
        ),
        ORIGINAL_QUESTION.replace("eats half", "eats about half"),
        f"I wonder: {SHORT_QUESTION}?",
        "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14",
        # Negative cases: inconsistent slots, a short excerpt, unrelated numbers, and an item below the minimum length.
        QUESTION_TEMPLATE.format(
            "Ann", 5, "km", 12, "Bob", 4, "Mary", "Eve", 6, "miles"
        ),
        "he walks 3 miles to the market and buys 12 pears",
        " ".join(map(str, range(100, 130))),
        "yes or no",
    ]
    matches = TemplateMatcher().occurrences(
        make_corpus(spark, texts), make_benchmark(spark)
    )
    assert collect_sorted(
        matches, "doc_id", "item_id", "first_token", "coverage", "changed_slots"
    ) == [
        (0, 1, 300, 1, 0),
        (1, 1, 0, 1, 10),
        *[(2, 1, 0, 1, 0), (2, 1, 36, 1, 10)],
        *[(doc_id, 1, 0, 1, 0) for doc_id in (3, 4, 5, 6)],
        (7, 2, 2, 1, 0),
        (8, 4, 0, 1, 0),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", explain_plan(matches)
    )


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    # The questions are synthetic test data.
    slot_heavy_question = (
        "Tom walks 3 miles in 2 hours. Mary walks 5 miles in 4 hours. Who is faster?"
    )
    items = [
        slot_heavy_question,
        "What is the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19, 21?",
        "Tom ran 3 miles, Mary 5 miles, Bob 7 miles. Who won?",
        "Al Fox and Bo Lee and Cy Ray and Di Orr and Ed Poe share a cake, so how much does each get?",
    ]
    texts = [
        slot_heavy_question,
        slot_heavy_question.replace("5", "6"),
        f"{generate_prose(20, 1)} Ann walks 7 km in 30 minutes. Zoë walks 9 km in 45 minutes. Who is faster? {generate_prose(20, 2)}",
        "What is the mean of 2, 4, 6, 8, 10, 12, 14, 16, 18, 20?",
        "Ann ran 4 km, Eve 6 km, Joe 8 km. Who won?",
        # Negative cases: inconsistent units, different wording, a partial question, and lists with little overlap.
        "Ann walks 7 km in 30 minutes. Zoë walks 9 feet in 45 days. Who is faster?",
        "Ann swims 7 km in 30 minutes. Zoë rows 9 km in 45 minutes. Who is tired?",
        "Ann walks 7 km in 30 minutes. Then she rests.",
        "Paris France and Rome Italy and Oslo Norway and Bern Switzerland and Lima Peru",
        "Our Town Will Soon Open Its Doors To A Great Many Guests From All Over The World",
    ]
    matches = TemplateMatcher().occurrences(
        make_corpus(spark, texts), make_benchmark(spark, list(enumerate(items)))
    )
    assert collect_sorted(
        matches,
        "doc_id",
        "item_id",
        "first_token",
        "n_tokens",
        "changed_slots",
        "consistency",
    ) == [
        (0, 0, 0, 17, 0, 1),
        (1, 0, 0, 17, 1, 1),
        (2, 0, 20, 17, 10, 1),
        (3, 1, 0, 12, 7, 1),
        (4, 2, 0, 12, 9, 1),
    ]


def test_slots_include_number_words_and_full_names_but_not_function_words(spark):
    # The questions are synthetic test data.
    template = (
        "{} has {} apples and buys {} more. How many are left after eating {} of them?"
    )
    items = [
        template.format("Tom", "three", "five", "two"),
        ORIGINAL_QUESTION,
        "Which of the following is true?",
    ]
    texts = [
        template.format("Ann", "four", "nine", "six"),
        template.format("Ann", "Twenty-one", "two hundred forty five", 7),
        QUESTION_TEMPLATE.format(
            "Ann Lee",
            3,
            "miles",
            12,
            "Ann\nLee",
            4,
            "Bo Van Ray",
            "Ann Lee",
            3,
            "miles",
        ),
        f"Hard Question {ORIGINAL_QUESTION}",
        "So: which of the following is true",
        # Negative cases: a different function word, and two distinct names replaced by the same name.
        "None of the following is true.",
        QUESTION_TEMPLATE.format(
            "Ann", 3, "miles", 12, "Ann", 4, "Ann", "Ann", 3, "miles"
        ),
    ]
    matches = TemplateMatcher().occurrences(
        make_corpus(spark, texts), make_benchmark(spark, list(enumerate(items)))
    )
    expected = [(0, 0, 1, 4), (1, 0, 1, 4), (2, 1, 1, 4), (3, 1, 1, 0), (4, 2, 1, 0)]
    assert (
        collect_sorted(matches, "doc_id", "item_id", "coverage", "changed_slots")
        == expected
    )


def test_short_items_match_verbatim_and_too_short_items_are_logged(spark, caplog):
    items = make_benchmark(
        spark,
        [
            (1, "Who wrote Moby Dick?"),
            (2, "yes or no"),
            (3, None),
            (4, ORIGINAL_QUESTION),
        ],
    )
    texts = [
        "Quiz: Who wrote Moby Dick? Guess.",
        "who wrote moby dick",
        "Who wrote Tom Jones?",
        "yes or no",
        ORIGINAL_QUESTION,
    ]
    flags = TemplateMatcher().flag(make_corpus(spark, texts), items)
    assert collect_sorted(flags, "doc_id", "item_ids") == list(
        enumerate([[1], [1], [], [], [4]])
    )
    assert (
        collect_sorted(TemplateMatcher().too_short(items), "item_id") == [(2,), (3,)]
        and "2 benchmark items" in caplog.text
    )


def test_alignment_ties_resolve_to_earliest_offset(spark):
    docs = make_corpus(spark, ["so " + "tick tock " * 9])
    matches = TemplateMatcher().occurrences(
        docs, make_benchmark(spark, [(1, "tick tock " * 7)])
    )
    assert collect_sorted(matches, "first_token", "n_tokens") == [(1, 14)]


def test_prefix_shared_by_all_items_does_not_cause_join_explosion(spark):
    shared_prefix = "read the passage below and pick the best answer"

    def count_hits(n_items: int) -> int:
        items = [
            f"{shared_prefix} item{'x' * i} {generate_prose(12, i)}"
            for i in range(n_items)
        ]
        texts = [
            f"{shared_prefix} doc {generate_prose(30, 1000 + n)} {shared_prefix}"
            for n in range(1, 5 * n_items)
        ] + items[: n_items // 10]
        texts.append(" ".join(items[-1].split()[:13]))
        tables = make_corpus(spark, texts), make_benchmark(
            spark, list(enumerate(items))
        )
        assert (
            TemplateMatcher().flag(*tables).where("contaminated").count()
            == n_items // 10 + 1
        )
        return TemplateMatcher()._hits(*tables).count()

    assert count_hits(100) <= 2 * count_hits(50) < 400


SLOT_VALUES = {
    "<name>": ["Tom", "Ann Lee", "Zoë", "Bo"],
    "<number>": ["3", "7.5", "nine", "forty-two"],
    "<unit>": ["km", "hours"],
}


def reference_matches(tokens: list[str], item_tokens: list[str]) -> list[tuple]:
    """Return the start offset and changed slot count of each full template match with consistent slots."""
    slot_types = {
        value: slot_type
        for slot_type, values in SLOT_VALUES.items()
        for value in values
    }
    matches = []
    for start in range(len(tokens) - len(item_tokens) + 1):
        pairs, substitutions = list(zip(item_tokens, tokens[start:])), defaultdict(
            Counter
        )
        if all(
            slot_types.get(old, old) == slot_types.get(new, new) for old, new in pairs
        ):
            for old, new in (pair for pair in pairs if pair[0] in slot_types):
                substitutions[old][new] += 1
            n_repeats = sum(counts.total() - 1 for counts in substitutions.values())
            n_consistent = sum(
                max(counts.values()) - 1 for counts in substitutions.values()
            )
            names = [
                max(zip(counts.values(), counts))[1]
                for old, counts in substitutions.items()
                if slot_types[old] == "<name>"
            ]
            if n_consistent >= 0.75 * n_repeats and len(set(names)) >= 0.75 * len(
                names
            ):
                matches.append((start, sum(old != new for old, new in pairs)))
    return matches


def test_random_substitutions_match_reference_implementation(spark):
    rng = random.Random(6)

    def fill_template(template: list[str], resample_rate: float) -> list[str]:
        bindings = {
            f"{slot_type}{n}": rng.choice(values)
            for slot_type, values in SLOT_VALUES.items()
            for n in range(2)
        }
        resample_mask = [
            token in bindings and rng.random() < resample_rate for token in template
        ]
        return [
            rng.choice(SLOT_VALUES[t[:-1]]) if resample else bindings.get(t, t)
            for t, resample in zip(template, resample_mask)
        ]

    def generate_template(seed: int) -> list[str]:
        words = generate_words(3 * rng.randint(2, 13), seed)
        return [
            f"{rng.choice([*SLOT_VALUES])}{rng.randrange(2)}" if n % 3 == 1 else w
            for n, w in enumerate(words)
        ]

    templates = [generate_template(seed) for seed in range(12)]
    items = [fill_template(template, 0) for template in templates]
    docs = [
        generate_words(n % 9, -n - 100)
        + fill_template(rng.choice(templates), 0.2)
        + generate_words(5, n + 100)
        for n in range(400)
    ]
    expected = [
        (d, i, *match)
        for d in range(400)
        for i in range(12)
        for match in reference_matches(docs[d], items[i])
    ]
    tables = make_corpus(spark, map(" ".join, docs)), make_benchmark(
        spark, list(enumerate(map(" ".join, items)))
    )
    assert 50 < len(expected) < 350
    matches = TemplateMatcher().occurrences(*tables)
    assert (
        collect_sorted(matches, "doc_id", "item_id", "first_token", "changed_slots")
        == expected
    )


def test_symbols_are_units_next_to_numbers_and_ignored_elsewhere(spark):
    item = "a coat costs $40 and is sold at 15% off in the winter sale, so what is its new price?"
    texts = [
        item.replace("$40", "€ 55"),
        item.replace(" is", "$$$ is").replace(" the", "%%% the"),
    ]
    matches = TemplateMatcher().occurrences(
        make_corpus(spark, texts), make_benchmark(spark, [(1, item)])
    )
    assert collect_sorted(matches, "doc_id", "coverage", "changed_slots") == [
        (0, 1, 2),
        (1, 1, 0),
    ]


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_prose(150_000, 1)} {ORIGINAL_QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, f"{SHORT_QUESTION} {ORIGINAL_QUESTION}")] * 2,
        (None, SHORT_QUESTION),
    ]
    items = cluttered(
        make_benchmark(
            spark, [*ITEMS, *ITEMS, (7, SHORT_QUESTION), (None, ORIGINAL_QUESTION)]
        )
    )
    assert collect_sorted(
        TemplateMatcher().flag(cluttered(make_corpus_with_ids(spark, rows)), items)
    ) == [
        (1, False, [], 0, 0),
        (2, False, [], 0, 0),
        (3, True, [1], 1, 0),
        (4, True, [1, 2, 7], 1, 0),
    ]


def test_handles_empty_input(spark):
    assert (
        TemplateMatcher().flag(make_corpus(spark, []), make_benchmark(spark)).isEmpty()
    )
    assert collect_sorted(
        TemplateMatcher().flag(
            make_corpus(spark, [ORIGINAL_QUESTION]), make_benchmark(spark, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_flags_sample_documents_containing_benchmark_items(spark, small_data):
    def load_normalised_texts(table: str, id_column: str) -> dict[int, str]:
        rows = pq.read_table(f"{small_data}/{table}.parquet").to_pylist()
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    items = load_normalised_texts("benchmark", "item_id")
    docs = load_normalised_texts("documents", "doc_id")
    expected = [
        (doc_id, [item_id for item_id in sorted(items) if items[item_id] in text])
        for doc_id, text in docs.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert collect_sorted(
        benchmark_contamination(spark, small_data), "doc_id", "item_ids"
    ) == sorted(expected)
