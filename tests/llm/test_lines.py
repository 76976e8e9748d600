"""Line deduplication matches a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from tests.llm.corpus import (
    cluttered,
    make_corpus,
    make_corpus_with_ids,
    generate_prose,
)
from tests.support import collect_sorted
from yieldframe.llm.lines import (
    LineDedupRules,
    drop_duplicate_lines,
    char_deletion_hashes,
    find_duplicate_lines,
)
from yieldframe.operators import joins


def one_edit_apart(line: str, other: str) -> bool:
    shorter, longer = sorted((line, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def one_word_apart(line: str, other: str) -> bool:
    def deletion_variants(words: list[str]) -> dict[int, list[str]]:
        return {
            i: words[:i] + words[i + 1 :]
            for i, word in enumerate(words)
            if 2 * len(word) < len("".join(words))
        }

    shorter, longer = sorted((line.split(), other.split()), key=len)
    if len(shorter) == len(longer):
        mismatches = [i for i in range(len(shorter)) if shorter[i] != longer[i]]
        return len(mismatches) < 2 and all(
            i in deletion_variants(shorter) and i in deletion_variants(longer)
            for i in mismatches
        )
    return (
        len(longer) == len(shorter) + 1
        and shorter in deletion_variants(longer).values()
    )


def brute_force_duplicate_lines(texts: list[str], min_near_chars: int) -> list[tuple]:
    lines = [
        (doc_id, line_no, line.strip())
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    ]
    duplicates = []
    for i, (doc_id, line_no, line) in enumerate(lines):
        exact_matches = [
            (*location, 0) for *location, other in lines[:i] if line and other == line
        ]
        candidates = [
            entry
            for entry in lines[:i]
            if min(len(line), len(entry[2])) >= min_near_chars
        ]
        near_matches = [
            (*location, 1)
            for *location, other in candidates
            if one_edit_apart(line, other) or one_word_apart(line, other)
        ]
        duplicates += [
            (doc_id, line_no, *first_match)
            for first_match in (exact_matches or near_matches)[:1]
        ]
    return duplicates


def mutated_texts() -> list[str]:
    """Generate texts by mutating lines over a small alphabet, giving character runs and edit chains of varying length."""
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("abé😀", k=length))
        for length in (1, 6, 7, 8, 9, 15, 16, 17, 24, 31, 32, 50)
    ]
    for _ in range(700):
        line = rng.choice(lines)
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "b", "é", "😀"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


@pytest.mark.parametrize(
    "min_near_chars, broadcast_rows", [(1, 0), (16, joins.BROADCAST_ROWS)]
)
def test_duplicates_with_char_edits_match_brute_force(
    spark, monkeypatch, min_near_chars, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts = mutated_texts()
    expected = brute_force_duplicate_lines(texts, min_near_chars)
    assert sum(edits for *_, edits in expected) > 50
    assert (
        collect_sorted(
            find_duplicate_lines(
                make_corpus(spark, texts).repartition(3),
                LineDedupRules(1, min_near_chars),
            )
        )
        == expected
    )


def test_duplicates_with_word_edits_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "or", "été", "😀😀", "2031-04-17", "x" * 30]
    lines = [
        rng.choices(vocabulary, k=length)
        for length in (1, 2, 3, 4, 5, 7, 8, 9, 12, 16, 17, 40)
    ]
    for _ in range(500):
        line = rng.choice(lines)
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choices(vocabulary, k=rng.randint(0, 1))
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    joined_lines = [rng.choice([" ", " ", "\t", "  "]).join(line) for line in lines]
    texts = [
        "\n".join(joined_lines[start : start + 7])
        for start in range(0, len(joined_lines), 7)
    ]
    expected = brute_force_duplicate_lines(texts, LineDedupRules().min_near_chars)
    assert sum(edits for *_, edits in expected) > 100
    assert (
        collect_sorted(find_duplicate_lines(make_corpus(spark, texts).repartition(3)))
        == expected
    )


def test_single_word_edit_is_near_duplicate_unless_word_dominates_line(spark):
    # The notices and URLs are synthetic test data.
    notice = "Updated on 2031-04-17 by the editor or 25 readers"
    edits = [
        (" or ", " as "),
        ("2031-04-17", "2032-11-05"),
        ("25", "78"),
        ("the ", ""),
        ("the", "the deputy"),
    ]
    distinct_lines = ["See https://one.example/first", "See https://two.example/other"]
    deduplicated = drop_duplicate_lines(
        make_corpus(
            spark, [notice, *(notice.replace(*edit) for edit in edits), *distinct_lines]
        )
    )
    assert collect_sorted(deduplicated, "doc_id", "text") == list(
        enumerate([notice, *[""] * len(edits), *distinct_lines])
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(40_000, 1)
    notice = "All rights reserved by the author"
    rows = [
        (-5, f"{notice}\n\nab\n\n {notice}\r\nac"),
        (1, None),
        (2, ""),
        *[(3, long_text)] * 2,
        (4, f"{long_text[:1000]}{long_text[1001:]}\nown line"),
        (5, f"{notice}."),
        (6, "smaller"),
        (6, "the greater text"),
        (None, "without an id"),
    ]
    assert collect_sorted(
        drop_duplicate_lines(cluttered(make_corpus_with_ids(spark, rows)))
    ) == [
        (-5, f"{notice}\n\nab\n\nac", 6, 1, 0),
        (1, "", 1, 0, 0),
        (2, "", 1, 0, 0),
        (3, long_text, 1, 0, 0),
        (4, "own line", 2, 0, 1),
        (5, "", 1, 0, 1),
        (6, "the greater text", 1, 0, 0),
    ]


def test_zero_max_edits_finds_only_exact_duplicates(spark):
    line = "a line that is long enough to be near"
    duplicates = find_duplicate_lines(
        make_corpus(spark, [line, f"{line}!\n{line}"]), LineDedupRules(max_edits=0)
    )
    assert collect_sorted(duplicates) == [(1, 1, 0, 0, 0)]
    with pytest.raises(ValueError, match="negative"):
        LineDedupRules(max_edits=-1)


def test_deletion_hashes_match_hashes_of_edited_lines():
    line = "héllo wörld"
    assert list(char_deletion_hashes(line)[1:]) == [
        char_deletion_hashes(line[:i] + line[i + 1 :])[0] for i in range(len(line))
    ]


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(make_corpus(spark, [])).isEmpty()
