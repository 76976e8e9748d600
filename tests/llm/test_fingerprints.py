"""Test that Order MinHash matches its theoretical collision probability and is sensitive to order and repetition."""

import re
from bisect import bisect_left
from collections import Counter
from math import comb

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    cluttered,
    make_corpus,
    make_corpus_with_ids,
    generate_prose,
    generate_words,
)
from tests.support import collect_sorted
from tests.test_plans import explain_plan
from yieldframe.llm import fingerprints
from yieldframe.llm.expressions import count_below
from yieldframe.llm.fingerprints import (
    RING_BITS,
    RINGS,
    OrderMinHash,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
)
from yieldframe.runtime import create_small_df


def compute_similarities(
    spark, scheme: OrderMinHash, text: str, other_texts: list[str]
) -> list[float]:
    similarity = signature_similarity(
        scheme.signature(F.col("text")), scheme.signature(F.lit(text))
    )
    return [
        value
        for _, value in collect_sorted(
            make_corpus(spark, other_texts).select("doc_id", similarity)
        )
    ]


def test_similarity_matches_ordered_pair_collision_probability(spark):
    first, second, third = ([f"{letter}{i}" for i in range(2000)] for letter in "abc")
    variants = [
        first + third,
        second + first,
        (first + second)[::-1],
        (first + second) * 2,
        third,
    ]
    expected = [
        comb(2000, 2) / comb(6000, 2),
        2 * comb(2000, 2) / comb(4000, 2),
        0,
        comb(4000, 2) / comb(8000, 2),
        0,
    ]
    actual = compute_similarities(
        spark,
        OrderMinHash(k=1, slots=1000),
        " ".join(first + second),
        [*map(" ".join, variants)],
    )
    assert actual == pytest.approx(expected, abs=0.05)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def chained_hash(*values: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, where each value's hash seeds the next."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return to_signed_int64(digest)


def reference_minhash_tuples(text: str, scheme: OrderMinHash) -> list[list[int]]:
    """Return the hashes of each slot's minimal occurrence-indexed k-mers, ordered by position in the text."""

    def to_bytes(value: int, n_bytes: int = 8) -> bytes:
        return value.to_bytes(n_bytes, "little", signed=True)

    token_hashes = [
        to_bytes(chained_hash(word.encode())) for word in text.lower().split()
    ]
    kmer_counts = Counter()
    indexed_kmers = []
    starts = range(max(len(token_hashes) - scheme.k + 1, 1))
    kmers = [
        chained_hash(to_bytes(scheme.seed, 4), *token_hashes[start : start + scheme.k])
        for start in starts
    ]
    for kmer in (full_hash >> 28 << 28 for full_hash in kmers):
        indexed_kmers.append(
            chained_hash(to_bytes(kmer), to_bytes(kmer_counts[kmer], 4)) >> 28 << 28
            if kmer_counts[kmer]
            else kmer
        )
        kmer_counts[kmer] += 1
    slot_tuples = []
    for ring_index in range(RINGS):
        shift = ring_index * RING_BITS
        ring = sorted(
            (to_signed_int64(kmer << shift), position)
            for position, kmer in enumerate(indexed_kmers)
        )
        for slot in range(ring_index, scheme.slots, RINGS):
            first = bisect_left(ring, ((slot << 64) // scheme.slots - 2**63,))
            positions = sorted(
                ring[(first + step) % len(ring)][1] for step in range(scheme.tuple_size)
            )
            slot_tuples.append(
                [
                    to_signed_int64(indexed_kmers[i] % 2 ** (64 - shift) ^ kmers[i])
                    for i in positions
                ]
            )
    return slot_tuples


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(k=2, tuple_size=3, slots=15, seed=7)]
)
def test_signatures_match_reference_implementation(spark, scheme):
    texts = [
        "",
        "One",
        "a b " * 90,
        generate_prose(20, 1),
        generate_prose(700, 2, "fr"),
        f"{generate_prose(30, 3)} " * 5,
    ]
    df = create_small_df(
        spark,
        [(t, reference_minhash_tuples(t, scheme)) for t in texts],
        "text string, plain array<array<bigint>>",
    )
    signatures = df.select(
        scheme.signature(df.text), F.transform("plain", lambda kmers: F.hash(kmers))
    )
    assert all(actual == expected for actual, expected in signatures.collect())


def test_multiple_rings_bring_short_text_variance_close_to_independent_slots(
    spark, monkeypatch
):
    def make_text(doc_id: int, tail_marker: str) -> str:
        return " ".join(f"{tail_marker * (i >= 16)}{doc_id}-{i}" for i in range(20))

    def estimate_similarities(n_rings: int) -> np.ndarray:
        monkeypatch.setattr(fingerprints, "RINGS", n_rings)
        return np.array(
            pairs.select(
                signature_similarity(
                    *map(OrderMinHash().signature, (pairs.text, pairs.other))
                )
            ).collect()
        )

    pairs = create_small_df(
        spark,
        [(make_text(doc_id, "a"), make_text(doc_id, "b")) for doc_id in range(400)],
        "text string, other string",
    )
    single_ring = estimate_similarities(1)
    multi_ring = estimate_similarities(RINGS)
    collision_prob = comb(12, 2) / comb(20, 2)
    assert [single_ring.mean(), multi_ring.mean()] == pytest.approx(
        [collision_prob] * 2, abs=0.03
    ) and single_ring.std() > 1.5 * multi_ring.std()
    assert (
        multi_ring.std()
        < 1.5 * (collision_prob * (1 - collision_prob) / OrderMinHash().slots) ** 0.5
    )


def test_similarity_decreases_with_more_edits(spark):
    original = generate_words(600, 1)
    edited = [
        " ".join("x" if i % interval == 7 else word for i, word in enumerate(original))
        for interval in (600, 60, 20, 8)
    ]
    similarities = compute_similarities(
        spark, OrderMinHash(slots=256), " ".join(original), edited
    )
    assert (
        1 > similarities[0] > 0.9
        and similarities == sorted(similarities, reverse=True)
        and similarities[-1] < 0.15
    )


def test_repeated_character_kmers_are_indexed_by_occurrence(spark):
    scheme = OrderMinHash(k=3, slots=500, separator="")
    assert compute_similarities(
        spark, scheme, "a" * 3000, ["A" * 3000, "a" * 1500]
    ) == pytest.approx([1, 0.25], abs=0.07)


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(100_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one"),
        (4, "one"),
        (None, "One "),
        (5, long_text),
        (6, long_text[:-200_000]),
    ]
    signatures = fingerprint_documents(cluttered(make_corpus_with_ids(spark, rows)))
    actual = collect_sorted(
        signatures.select("doc_id", signature_to_hex(F.col("signature")))
    )
    hex_by_id = dict(actual)
    assert len(actual) == len(rows) and all(
        re.fullmatch("[0-9a-f]{512}", signature) for signature in hex_by_id.values()
    )
    assert (
        hex_by_id[1] == hex_by_id[2] == hex_by_id[3] != hex_by_id[4] == hex_by_id[None]
        and hex_by_id[5] != hex_by_id[6]
    )
    assert not re.search("Python|Arrow|Pandas", explain_plan(signatures))
    assert fingerprint_documents(make_corpus(spark, [])).isEmpty()


def test_count_below_matches_linear_scan(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(10)
        for value in range(-1, 2 * size + 1)
    ]
    df = create_small_df(spark, cases, "ascending array<int>, value int")
    for sorted_values, value, actual in df.select(
        "*", count_below(df.ascending, df.value)
    ).collect():
        assert actual == sum(x < value for x in sorted_values)
