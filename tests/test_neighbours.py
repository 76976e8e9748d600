"""The pruned nearest-neighbour search exactly matches a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import column, panel, collect_sorted
from tests.test_plans import explain_plan
from yieldframe.domain import INPUTS
from yieldframe.functions.arrays import as_vectors
from yieldframe.operators import neighbours
from yieldframe.operators.cell_search import search_cell, search_radii
from yieldframe.operators.split_tree import SplitTree
from yieldframe.runtime import create_small_df

COMPARED_COLUMNS = (*INPUTS, "year", "yield")


def brute_force_neighbours(points: np.ndarray, groups: np.ndarray) -> list[tuple]:
    imputations = []
    for row, axis in zip(*np.nonzero(np.isnan(points[:, : len(INPUTS)]))):
        squared_diffs = (points - points[row]) ** 2
        shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
        donors = np.flatnonzero(
            (shared_counts > 0) & ~np.isnan(points[:, axis]) & (groups == groups[row])
        )
        distances = np.sqrt(
            len(COMPARED_COLUMNS)
            / shared_counts[donors]
            * np.nansum(squared_diffs[donors], axis=1)
        )
        nearest = np.argsort(distances, kind="stable")[:5]
        distances = distances[nearest]
        values = points[donors[nearest], axis]
        if not len(values):
            value = np.nanmean(points[:, axis])
        else:
            value = (
                values[distances == 0].mean()
                if distances[0] == 0
                else np.average(values, weights=1 / distances)
            )
        imputations.append((row, INPUTS[axis], pytest.approx(value), len(values)))
    return sorted(imputations, key=lambda imputation: imputation[:2])


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray]:
    """Integer-valued points (for exact ties) with NaNs in the widest-range columns, duplicates and near-empty rows."""
    rng = np.random.default_rng(5)
    points = np.floor(rng.random((2500, 9)) * [4, 30, 4, 4, 3000, 9000, 3, 5, 3])
    points[
        rng.random(points.shape) < [0.05, 0.05, 0.05, 0.05, 0.2, 0.4, 0.05, 0.05, 0.05]
    ] = np.nan
    points[100:400] = points[np.flatnonzero(np.isnan(points[:, 0]))[0]]
    points[400:420, :7], points[420] = np.nan, np.nan
    groups = np.where(rng.random(2500) < 0.6, 0.0, rng.integers(1, 150, 2500))
    groups[:5] = np.nan
    points[groups == 0, 3] = np.nan
    return points, groups


@pytest.mark.parametrize("by", [None, "country"])
@pytest.mark.parametrize("cell_rows", [100, neighbours.CELL_ROWS])
def test_knn_search_matches_brute_force(spark, monkeypatch, sample, by, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    points, groups = sample
    rows = [
        (row_id, *(None if np.isnan(value) else float(value) for value in values))
        for row_id, values in enumerate(np.column_stack([groups, points]))
    ]
    df = create_small_df(
        spark,
        rows,
        "row_id long, "
        + ", ".join(f"{name} double" for name in ("country", *COMPARED_COLUMNS)),
    )
    actual = collect_sorted(
        neighbours.compute_knn_imputations(df, by=by),
        "row_id",
        "column_name",
        "filled_value",
        "donor_count",
    )
    assert actual == brute_force_neighbours(
        points, groups if by else np.zeros(len(points))
    )


def test_all_null_column_stays_null(spark):
    df = panel(spark, {"area": None, "humidity": None}, {"area": 5.0, "humidity": None})
    imputed_df = neighbours.fill_nearest(df)
    assert (column(imputed_df, "area"), column(imputed_df, "humidity")) == (
        [5, 5],
        [None, None],
    )


def test_search_prunes_most_leaves():
    points = np.column_stack(
        [np.zeros(20_000), np.random.default_rng(0).random((20_000, 2))]
    )
    tree = SplitTree(points, 32)
    queries = points[:100]
    query_indices, leaves = tree.visits(queries, np.ones(100, dtype=int), None)
    radius_query_indices, _ = tree.visits(
        queries, np.ones(100, dtype=int), np.full(100, 0.01)
    )
    assert set(enumerate(tree.locate(queries))) <= set(zip(query_indices, leaves))
    assert len(query_indices) + len(radius_query_indices) < 0.02 * len(queries) * len(
        tree.axis
    )


@pytest.mark.parametrize(
    "gap_year", [2000, 2003], ids=["at distance zero", "further away"]
)
def test_ties_among_many_donors_are_broken_by_lowest_row_id(gap_year):
    num_rows, values = 50_000, np.arange(50_000.0)
    nans = np.full(num_rows, np.nan)
    zeros = np.zeros(num_rows)
    # Axes: group, target measure, year, and a measure only the queries have. Donors with even IDs lack the target.
    donors = np.column_stack(
        [zeros, np.where(values % 2, values, np.nan), zeros + 2000, nans]
    )
    queries = np.column_stack([zeros, nans, zeros + gap_year, values])
    donor_table = pa.table(
        {
            "row_id": np.arange(num_rows),
            "group": [""] * num_rows,
            "point": as_vectors(donors),
        }
    )
    query_table = pa.table(
        {
            **{
                "row_id": num_rows + np.arange(num_rows),
                "group": [""] * num_rows,
                "point": as_vectors(queries),
            },
            **{"wanted": np.ones(num_rows, np.int32), "radius": zeros + np.inf},
        }
    )
    actual = search_cell(
        query_table, donor_table.take(np.arange(num_rows)[::-1]), width=4, k=5
    )
    assert actual["donor"].to_pylist() == [1, 3, 5, 7, 9] * num_rows


def test_small_sample_bounds_radius_so_each_tree_is_searched_once(spark, monkeypatch):
    plans = []
    original_materialize = neighbours.materialize
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: plans.append(explain_plan(df)) or original_materialize(df),
    )
    monkeypatch.setattr(neighbours, "MAX_BOUNDING_ROWS", 20)
    points = np.floor(
        np.random.default_rng(2).random((1500, 9)) * [4, 30, 4, 4, 3000, 9000, 3, 5, 3]
    )
    points[::7, 0], points[12:, 2] = np.nan, np.nan
    rows = [
        (row_id, *np.where(np.isnan(values), None, values))
        for row_id, values in enumerate(points)
    ]
    input_df = create_small_df(
        spark,
        rows,
        "row_id long, " + ", ".join(f"{name} double" for name in COMPARED_COLUMNS),
    )
    actual = collect_sorted(
        neighbours.compute_knn_imputations(input_df),
        "row_id",
        "column_name",
        "filled_value",
        "donor_count",
    )
    assert actual == brute_force_neighbours(points, np.zeros(len(points)))
    assert "".join(plans).count("FlatMapCoGroupsInArrow") == 1


def test_radius_is_unbounded_with_fewer_than_k_sampled_donors():
    # Axes: group and two measures. Only one donor in the query's group has the second measure.
    donors = np.array([[0, 1, np.nan], [0, 2, np.nan], [0, 5, 3], [0, 9, 7.0]])
    donor_table = pa.table(
        {"row_id": range(4), "group": ["a", "a", "a", "b"], "point": as_vectors(donors)}
    )
    query_table = pa.table(
        {
            "row_id": [9],
            "group": ["a"],
            "point": as_vectors(np.array([[0, 1, np.nan]])),
            "wanted": [2],
        }
    )
    assert [search_radii(query_table, donor_table, 3, k)[0] for k in (1, 2)] == [
        np.sqrt(32),
        np.inf,
    ]
