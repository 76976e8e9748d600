"""Per-section token counts match the offsets from Hugging Face Tokenizers for the same vocabulary."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import cluttered, make_corpus, make_corpus_with_ids
from tests.support import collect_sorted
from yieldframe.llm.documents import read
from yieldframe.llm.jobs import paragraph_token_counts
from yieldframe.llm.token_counts import (
    ALLOCATION_RULES,
    allocate_tokens,
    count_section_tokens,
    fields,
    paragraphs,
)
from yieldframe.llm.tokens import OffsetEncoder, vocabulary_path
from yieldframe.runtime import create_small_df

RANK_FILE_PATH = vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder() -> OffsetEncoder:
    return OffsetEncoder(Path(RANK_FILE_PATH).read_text())


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    untrimmed_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    untrimmed_tokenizer.post_processor = None
    return untrimmed_tokenizer


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n.é漢😀", "the", "in", "formation"])).map(
            "".join
        ),
        min_size=1,
        max_size=6,
    )
)
def test_allocates_tokens_to_sections_by_character_offset(encoder, tokenizer, sections):
    text = "".join(sections)
    bounds = np.cumsum([0, *map(len, sections)])
    char_to_section = [i for i, section in enumerate(sections) for _ in section]
    token_sections = [
        char_to_section[start:end]
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets
    ]
    for rule, select_section in {
        "first": min,
        "last": max,
        "majority": lambda section_ids: max(section_ids, key=section_ids.count),
    }.items():
        token_counts, crossing_counts = Counter(
            map(select_section, token_sections)
        ), Counter(
            select_section(section_ids)
            for section_ids in token_sections
            if section_ids[0] != section_ids[-1]
        )
        expected = [
            [counts[i] for i in range(len(sections))]
            for counts in (token_counts, crossing_counts)
        ]
        assert [
            actual.tolist()
            for actual in allocate_tokens(
                *encoder.spans(text), bounds, ALLOCATION_RULES[rule]
            )
        ] == expected


@pytest.mark.parametrize(
    "rule, counts", [("first", [2, 1]), ("last", [1, 2]), ("majority", [1, 2])]
)
def test_token_spanning_two_fields_follows_allocation_rule(spark, rule, counts):
    records = create_small_df(
        spark, [(1, "Hello", "world!")], "doc_id bigint, prompt string, answer string"
    )
    result = count_section_tokens(
        fields(records, "prompt", "answer", separator=" "), RANK_FILE_PATH, rule
    )
    expected = [(0, 6, "prompt", counts[0]), (6, 12, "answer", counts[1])]
    assert collect_sorted(result, "start", "end", "label", "n_tokens") == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a | b\n\nend\n")] * 2,
        (None, "word"),
        (4, " " * 1_500_000 + "word" * 100_000),
    ]
    result = count_section_tokens(
        paragraphs(cluttered(make_corpus_with_ids(spark, rows))), RANK_FILE_PATH
    )
    assert collect_sorted(
        result, "doc_id", "section_no", "label", "end", "n_tokens", "doc_tokens"
    ) == [
        (None, 0, "prose", 4, 1, 1),
        (1, 0, "blank", 0, 0, 0),
        (2, 0, "blank", 0, 0, 0),
        *[(3, 0, "table", 6, 4, 7)] * 2,
        *[(3, 1, "blank", 7, 1, 7)] * 2,
        *[(3, 2, "prose", 11, 2, 7)] * 2,
        (4, 0, "prose", 1_900_000, 1_599_999, 1_599_999),
    ]
    assert count_section_tokens(
        paragraphs(make_corpus(spark, [])), RANK_FILE_PATH
    ).isEmpty()
    with pytest.raises(ValueError, match="Unknown rule"):
        count_section_tokens(
            paragraphs(make_corpus(spark, [])), RANK_FILE_PATH, "random"
        )


def test_section_counts_sum_to_document_totals(spark, small_data, tokenizer):
    by_document = paragraph_token_counts(spark, small_data).groupBy(
        "doc_id", "doc_tokens"
    )
    totals = by_document.agg(F.sum("n_tokens"), F.max("end")).join(
        read(spark, small_data, "documents"), "doc_id"
    )
    for _, doc_tokens, section_sum, end, text, *_ in totals.collect():
        assert doc_tokens == section_sum == len(
            tokenizer.encode(text, add_special_tokens=False)
        ) and end == len(text)
