"""Sequence packing preserves every document's tokens and chooses minimum-cost cuts."""

from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    cluttered,
    make_corpus,
    make_corpus_with_ids,
    generate_prose,
    generate_words,
)
from tests.support import collect_sorted
from yieldframe.llm import packing, ranges
from yieldframe.llm.documents import read
from yieldframe.llm.jobs import packed_pieces
from yieldframe.llm.packing import Packer, assemble_sequences, find_optimal_cuts
from yieldframe.llm.ranges import IdRanges
from yieldframe.llm.tokens import Encoder, vocabulary_path

WORD_BPE_PATH = vocabulary_path("word_bpe_49k.json")
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"aZ9.'s \t\n\x0b\x1c ́İΣ漢😀", "the", "<|endoftext|>"])
    | st.text(max_size=2)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(st.lists(st.none() | EDGE_CASE_TEXTS.map("".join), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@pytest.mark.parametrize("held_bytes", [1, 5000, 10**9])
def test_token_ids_are_independent_of_encoding_batch_size(
    encoders, monkeypatch, held_bytes
):
    tokenizer, encoder = encoders
    monkeypatch.setattr(packing, "ENCODED_BYTES", held_bytes)
    texts = [
        *(generate_prose(seed % 40, seed) for seed in range(60)),
        *[None, "", " \n"] * 30,
        generate_prose(2000, 1),
        "?!",
    ]
    batches = pa.table({"text": texts}).to_batches(7)
    encoded = list(
        Packer(WORD_BPE_PATH, end_id=2, block_bytes=1000)._encoded_blocks(
            iter(batches), encoder
        )
    )
    actual = [
        ids[start:end].tolist()
        for _, (ids, bounds) in encoded
        for start, end in pairwise(bounds)
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert len(encoded) > 10 and all(
        len(bounds) == len(block) + 1 for block, (_, bounds) in encoded
    )


def test_encoder_matches_tokenizer_on_unicode_characters_within_words(encoders):
    tokenizer, encoder = encoders
    text = " ".join(
        f"{char} a{char}{char}, {char}Ω!?" for char in map(chr, range(0x21, 0x600))
    )
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert encoder._by_word == bool(tokenizer.model.end_of_word_suffix)


@pytest.mark.parametrize("unpadded", [(), (8, 4, 2, 1)])
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])),
        min_size=1,
        max_size=9,
    )
)
def test_cuts_have_minimum_cost(unpadded, steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = [0, *(penalty for _, penalty in steps)]

    def padding(length: int) -> float:
        return 0 if length in unpadded else 10 - length if length <= 10 else np.inf

    def cost(cuts) -> float:
        return sum(
            padding(b - a) + penalties[positions.index(b)] for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *inner, positions[-1]]
        for count in range(len(steps))
        for inner in combinations(positions[1:-1], count)
    )
    actual = find_optimal_cuts(positions, penalties, window=10, unpadded=unpadded)
    assert (actual[0], actual[-1]) == (0, positions[-1]) and cost(actual) == min(
        map(cost, candidates)
    )


def test_cost_ties_prefer_later_cut():
    assert find_optimal_cuts([0, 4, 6, 8, 12], [0] * 5, window=10) == [0, 8, 12]


def test_preserves_all_tokens_in_order_for_edge_case_rows(spark):
    texts = {3 * seed: generate_prose(seed % 90, seed) for seed in range(200)}
    texts |= {
        -(2**63): None,
        1: "",
        2: " ".join(generate_words(30_000, 1)),
        4: texts[30],
        2**63 - 1: "The last.",
    }
    docs = cluttered(
        make_corpus_with_ids(
            spark, [*texts.items(), (4, texts[4]), (None, "without an id")]
        )
    )
    packer = Packer(
        WORD_BPE_PATH, end_id=2, window=256, block_bytes=10_000, range_bytes=30_000
    )
    pieces = packer.pieces(docs).cache()
    rows = pieces.orderBy("sequence_id", "offset").collect()

    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    expected = {
        doc_id: [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        for doc_id in sorted(texts)
    }
    assert np.frombuffer(
        b"".join(row.token_ids for row in rows), "<u4"
    ).tolist() == sum(expected.values(), [])
    for row in rows:
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist()
            == expected[row.doc_id][row.start : row.start + row.length]
        )
        assert row.doc_tokens == len(expected[row.doc_id])
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 256, pad_id=7).collect()
    }
    for sequence_id, sequence_rows in groupby(rows, lambda row: row.sequence_id):
        packed_bytes = b""
        for row in sequence_rows:
            assert 4 * row.offset == len(packed_bytes)
            packed_bytes += row.token_ids
        assert (
            len(packed_bytes) <= 1024
            and sequences[sequence_id].token_ids
            == (packed_bytes + b"\7\0\0\0" * 256)[:1024]
        )
    assert len({row.sequence_id >> 32 for row in rows}) > 2
    assert collect_sorted(packer.pieces(docs.repartition(5))) == collect_sorted(pieces)


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    sentence = "one two three four five six seven eight nine. "
    pieces = Packer(WORD_BPE_PATH, end_id=2, window=64).pieces(
        make_corpus(spark, [sentence * 5, sentence * 2, sentence * 10])
    )
    assert collect_sorted(pieces, "sequence_id", "doc_id", "length") == [
        (0, 0, 51),
        (1, 1, 21),
        (1, 2, 40),
        (2, 2, 61),
    ]


def test_splits_remainder_into_unpadded_lengths(spark):
    sentence = "one two three four five six seven. "
    docs = make_corpus(spark, [sentence * 43 + sentence.removeprefix("one ")])
    pieces = Packer(WORD_BPE_PATH, end_id=2, window=256, unpadded=(64, 32)).pieces(docs)
    sequences = assemble_sequences(pieces, 256, unpadded=(64, 32))
    assert collect_sorted(sequences.select("n_tokens", F.length("token_ids"))) == [
        (32, 128),
        (64, 256),
        (256, 1024),
    ]
    with pytest.raises(ValueError, match="unpadded"):
        Packer(WORD_BPE_PATH, end_id=2, window=256, unpadded=(512,))


def test_ranges_are_balanced_by_text_size_despite_id_skew(spark):
    docs = make_corpus_with_ids(
        spark,
        [
            (n if n % 10 else 2**60 + n, "x" * (1000 if n < 500 else 36))
            for n in range(5000)
        ],
    )
    id_ranges = IdRanges.of(docs, 100_000)
    sizes = collect_sorted(
        id_ranges.docs.groupBy("range").agg(
            F.min("doc_id"), F.sum(F.length("text") + ranges.ROW_BYTES)
        )
    )
    start_ids = [
        doc_id
        for (doc_id,) in collect_sorted(id_ranges.docs.filter("opens_range"), "doc_id")
    ]
    assert [row[:2] for row in sizes] == list(enumerate(start_ids))
    assert (
        8 <= id_ranges.count == len(start_ids) <= 12
        and max(row[2] for row in sizes) < 170_000
    )


def test_join_fallback_for_many_ranges_preserves_ranges_and_pieces(spark, monkeypatch):
    docs = make_corpus_with_ids(
        spark,
        [
            (3 * n - 40, generate_prose(3000 if n == 70 else n % 30, n) if n else None)
            for n in range(200)
        ],
    )
    packer = Packer(WORD_BPE_PATH, end_id=2, window=128, range_bytes=8000)
    listed_ranges = IdRanges.of(docs, 1000)
    expected_pieces = collect_sorted(packer.pieces(docs))
    monkeypatch.setattr(ranges, "MAX_LISTED_RANGES", 3)
    joined_ranges = IdRanges.of(docs, 1000)
    assert joined_ranges.count == listed_ranges.count > 20 and collect_sorted(
        joined_ranges.docs
    ) == collect_sorted(listed_ranges.docs)
    assert collect_sorted(packer.pieces(docs)) == expected_pieces


def test_padding_overhead_is_low_on_sample_documents(spark, small_data):
    fixed_window_pieces = Packer(WORD_BPE_PATH, end_id=2).pieces(
        read(spark, small_data, "documents")
    )
    n_tokens, n_sequences = fixed_window_pieces.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert n_tokens / (4096 * (n_sequences - 1)) > 0.99
    lengths = [
        length
        for _, length in collect_sorted(
            packed_pieces(spark, small_data).groupBy("sequence_id").sum("length")
        )
    ]
    padded_lengths = [length if length.bit_count() == 1 else 4096 for length in lengths]
    assert sum(lengths) == n_tokens and n_tokens / sum(padded_lengths) > 0.99


def test_handles_empty_input(spark):
    assert Packer(WORD_BPE_PATH, end_id=2).pieces(make_corpus(spark, [])).isEmpty()
