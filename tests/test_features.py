import pytest

from tests.support import column, panel, collect_sorted
from yieldframe.operators import features


def test_window_features_skip_year_gaps_and_are_partitioned_by_series(spark):
    values = {1: 1.0, 2: 2.0, 7: 4.0, 8: 9.0}
    series = [
        {"year": year, "yield": value, "temperature": value}
        for year, value in values.items()
    ]
    df = panel(spark, *series, {"crop": "rice", "year": 9}).withColumns(
        features.history_columns()
    )
    assert column(df, "yield_lag_1") == [None, 1, 2, 4, None]
    assert column(df, "yield_rolling_mean_3") == pytest.approx([1, 1.5, 7 / 3, 5, 3])
    assert column(df, "temp_rolling_std_3") == pytest.approx(
        [0, 0.707107, 1.527525, 3.605551, 0]
    )


def test_country_trend_is_per_reported_row_or_per_year(spark):
    df = panel(
        spark,
        *(
            {"year": 10 * year, "yield": value}
            for year, value in enumerate([1.0, None, 2.0, 4.0, 9.0])
        )
    )
    assert collect_sorted(features.country_history(df)) == [
        ("Aland", 4, 4, pytest.approx(2.6))
    ]
    assert collect_sorted(features.country_history(df, per_year=True)) == [
        ("Aland", 4, 4, pytest.approx(160 / 875))
    ]
