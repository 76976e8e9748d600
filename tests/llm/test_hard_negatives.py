"""The multi-index returns the same triplets as brute-force search while scoring fewer pairs."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import cluttered
from tests.support import collect_sorted
from yieldframe.llm import hard_negatives, multi_index
from yieldframe.llm.hard_negatives import NegativeMiner
from yieldframe.llm.jobs import hard_negative_triplets
from yieldframe.llm.multi_index import (
    HIGHEST,
    LOWEST,
    MultiIndex,
    LabelledVectors,
    ScoreWindows,
    fit_codebooks,
    multi_sequence,
)
from yieldframe.runtime import create_small_df


def make_embeddings(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_triplets(
    rows: list[tuple], miner: NegativeMiner, anchor_stride: int
) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    quantized = np.floor(np.array(vectors) * miner.scale).astype(np.int64)
    triplets = []
    for anchor, vector, label in (
        row for row in zip(ids, quantized, labels) if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            zip((quantized @ vector).tolist(), ids, labels),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive, _ in [
            row for row in ranked if row[2] == label and row[1] != anchor
        ][: miner.positives]:
            in_window = [
                row
                for row in ranked
                if miner.min_percent * positive_score
                <= 100 * row[0]
                <= miner.max_percent * positive_score
            ]
            negatives = [row for row in in_window if row[2] != label][: miner.negatives]
            triplets += [
                (anchor, positive, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def clustered_vectors(count: int, dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(12, dim))[
        rng.integers(12, size=count)
    ] + noise * rng.normal(size=(count, dim))


@pytest.mark.parametrize(
    "miner, width, noise",
    [
        (NegativeMiner(), 16, 0.1),
        (NegativeMiner(2, 7, 0, 100, scale=1.5, max_examples=40), 5, 1.0),
        (NegativeMiner(scale=2.0**27), 6, 0.5),
    ],
    ids=["tight clusters", "many ties", "beyond 53 bits"],
)
def test_triplets_match_brute_force(spark, monkeypatch, miner, width, noise):
    monkeypatch.setattr(hard_negatives, "SHARD_COMPONENTS", 400 * width)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 6)
    monkeypatch.setattr(multi_index, "ROWS_AT_ONCE", 50)
    monkeypatch.setattr(multi_index, "QUERIES_AT_ONCE", 16)
    vectors = clustered_vectors(1200, width, noise)
    vectors[::3] = vectors[0]
    rows = [(i - 100, vector, i % 7 % 4) for i, vector in enumerate(vectors.tolist())][
        ::-1
    ]
    expected = brute_force_triplets(rows, miner, 10)
    assert len(expected) > 1000
    assert (
        collect_sorted(
            miner.mine(make_embeddings(spark, rows), F.col("vec_id") % 10 == 0)
        )
        == expected
    )


def test_job_matches_brute_force_on_sample_embeddings(spark, small_data):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_data}/embeddings.parquet").to_pylist()
    ]
    assert (
        collect_sorted(hard_negative_triplets(spark, small_data))
        == brute_force_triplets(rows, NegativeMiner(), 50)
        != []
    )


def test_multi_sequence_yields_cells_by_descending_sum():
    first = np.random.default_rng(2).integers(20, size=9).astype(float)
    second = np.array([3.0, -1.0, 3.0, 8.0])
    visited = list(multi_sequence(first, second))
    sums = list(map(sum, product(first, second)))
    assert [total for total, _ in visited] == sorted(sums, reverse=True)
    assert sorted(visited) == sorted(zip(sums, range(36)))


@pytest.mark.parametrize(
    "share_of_top", [(0.9, 2.0), (0.1, 0.15)], ids=["at the top", "far below it"]
)
def test_window_search_is_exact_and_prunes_most_clustered_vectors(share_of_top):
    vectors = (100 * clustered_vectors(6000, 16, 0.03)).astype(np.int32)
    rows, queries = (
        LabelledVectors(np.arange(size), np.zeros(size), vectors[:size])
        for size in (6000, 100)
    )
    scores = vectors[:100].astype(np.int64) @ vectors.T
    lower_bounds, upper_bounds = (
        (ratio * scores.max(axis=1)).astype(np.int64) for ratio in share_of_top
    )
    index = MultiIndex(rows, fit_codebooks(vectors[:1000], 40))
    windows = ScoreWindows(np.ones(100, int), lower_bounds, upper_bounds, 3)
    index.search(queries, windows, same_label=True)
    np.fill_diagonal(scores, HIGHEST)
    in_window = np.where(
        (lower_bounds[:, None] <= scores) & (scores <= upper_bounds[:, None]),
        scores,
        LOWEST,
    )
    assert (
        windows.scores == -np.sort(-in_window)[:, :3]
    ).all() and index.scored < scores.size / 4


def test_window_bounds_are_inclusive_and_ties_break_by_id(spark):
    scores = {1: 1000, 2: -4, 9: 951, 8: 950, 7: 950, 6: 500, 5: 499}
    rows = [
        (0, [1.0, 0.0], 1),
        *((n, [score + 0.9, 5.0], 1 if n < 3 else 2) for n, score in scores.items()),
    ]
    triplets = NegativeMiner(negatives=9, scale=1).mine(
        make_embeddings(spark, rows), F.col("vec_id") == 0
    )
    assert collect_sorted(triplets) == [
        (0, 1, 1, 7, 1000, 950),
        (0, 1, 2, 8, 1000, 950),
        (0, 1, 3, 6, 1000, 500),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [9.0, None],
        [9.0, np.nan],
        [9.0, np.inf],
        [9.0, -1e300],
        [9.0, 3e9],
    ]
    rows = [
        *[(0, [1.0], 1), (1, [10.0], 1), (2, [8.0, *[1.0] * 5000], 2)] * 2,
        *[(3, [6.0], 2), (3, [7.0], 2), (4, [], 2), (None, [9.0], 2), (5, [9.0], None)],
        *[(10 + i, vector, 2) for i, vector in enumerate(invalid_vectors)],
    ]
    miner = NegativeMiner(scale=1)
    triplets = miner.mine(
        cluttered(make_embeddings(spark, rows)), F.col("vec_id").isin(0, 4)
    )
    zero_score_triplets = [
        (4, positive, rank, rank - 1, 0, 0) for positive in (2, 3) for rank in (1, 2)
    ]
    assert collect_sorted(triplets) == [
        (0, 1, 1, 2, 10, 8),
        (0, 1, 2, 3, 10, 7),
        *zero_score_triplets,
    ]
    for subset in ([], rows[:1], rows[-6:]):
        empty_result = miner.mine(make_embeddings(spark, subset), F.lit(True))
        assert empty_result.isEmpty() and empty_result.dtypes == triplets.dtypes
