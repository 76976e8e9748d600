"""Splitting large groups into slices gives the same results as a plain window over each whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_sorted
from yieldframe.operators import ordering
from yieldframe.operators.ordering import OrderedGroups
from yieldframe.runtime import create_small_df

SORT_COLUMNS = ["year", "crop", "row_id"]
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@pytest.fixture
def rows(spark, monkeypatch):
    """Skewed data with two large countries and many small ones. A third of rows share one country, year and crop."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 50)
    rng = random.Random(3)

    def generate_key() -> tuple:
        if rng.random() < 1 / 3:
            return "hot", 2001, "rice"
        country = rng.choice(["hot", 'wär"m', f"cold {rng.randrange(60)}"])
        return (
            country,
            rng.randrange(2000, 2004),
            rng.choice(["rice", "Zea", "é", "🌾", "￮", None]),
        )

    def generate_value(non_null_rate: float) -> float | None:
        return float(rng.randrange(100)) if rng.random() < non_null_rate else None

    data = [
        (row_id, *generate_key(), generate_value(0.7), generate_value(0.003), None)
        for row_id in range(3000)
    ]
    schema = "row_id long, country string, year int, crop string, common double, rare double, never double"
    return create_small_df(spark, data, schema).repartition(4)


def test_hot_key_is_split_across_slices(rows):
    slice_sizes_df = (
        OrderedGroups.of(rows, ["country"], SORT_COLUMNS)
        .rows.groupBy("country", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < rows.count() / 4


@pytest.mark.parametrize("keys", [["country"], []])
def test_row_numbers_and_forward_backward_fill_match_window(rows, keys):
    window = Window.partitionBy(*keys).orderBy(*SORT_COLUMNS)
    columns = ["common", "rare", "never"]
    fill_exprs = {
        name: F.coalesce(
            F.last(name, True).over(window),
            F.first(name, True).over(window.rowsBetween(*UNBOUNDED_FRAME)),
        )
        for name in columns
    }
    expected_df = rows.withColumns(
        {**fill_exprs, "position": F.row_number().over(window) - 1}
    )
    actual_df = (
        OrderedGroups.of(rows, keys, SORT_COLUMNS)
        .carried(columns)
        .numbered("position")
        .result()
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_group_mean_imputation_matches_window(rows):
    expected_df = rows.withColumns(
        {
            "rare": F.coalesce(
                "rare", F.avg("rare").over(Window.partitionBy("country"))
            ),
            "common": F.coalesce(
                "common", F.avg("common").over(Window.partitionBy("country", "year"))
            ),
        }
    )
    imputed_groups = (
        OrderedGroups.of(rows, ["country"], SORT_COLUMNS)
        .mean_filled(["rare", "never"])
        .mean_filled(["common"], ["year"])
    )
    assert collect_sorted(imputed_groups.result()) == collect_sorted(expected_df)
