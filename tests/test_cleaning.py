import math

import pytest
from pyspark.sql import functions as F

from tests.support import column, panel, collect_sorted
from yieldframe.domain import INPUTS, KEY_COLUMNS, MEASURES
from yieldframe.operators import impute
from yieldframe.operators.cleaning import (
    FILL_STRATEGIES,
    CleaningPipeline,
    CleaningRules,
)
from yieldframe.operators.rows import within_bounds
from yieldframe.operators.scaling import METHODS, Scaler
from yieldframe.plans.cleaning import read_raw_reports, run_cleaning
from yieldframe.plans.workspace import Workspace
from yieldframe.sources.storage import Folder


def test_all_null_country_uses_global_mean_after_group_imputation(spark):
    rainfall = [("a", 10.0), ("a", None), ("a", None), ("b", 30.0), ("c", None)]
    df = panel(
        spark, *({"country": country, "rainfall": value} for country, value in rainfall)
    )
    assert column(impute.fill_group_means(df), "rainfall") == [10, 10, 10, 30, 15]


def test_forward_and_backward_fill_are_partitioned_by_country(spark):
    series = [
        {"year": year, "area": value}
        for year, value in enumerate([None, 3.0, None, 7.0, None])
    ]
    df = panel(spark, *series, {"country": "Zembla", "area": None})
    assert column(impute.fill_forward(df), "area") == [3, 3, 3, 7, 7, 4.6]


def test_cleaning_report_reconciles_row_counts(spark, tmp_path):
    df = panel(
        spark,
        {},
        {},
        {"yield": 9.0, "data_source": "Registry"},
        {"country": None},
        {"year": 2001, "yield": math.nan},
        {"year": 2002, "temperature": 99.0},
        {"year": 2002},
        {"year": 2003, "rainfall": None},
    ).withColumn("humidity", F.when(F.col("row_id") < 4, 60.0))
    workspace = Workspace(spark, tmp_path)
    cleaned_df = run_cleaning(workspace, df)

    actual = collect_sorted(
        cleaned_df, "row_id", "rainfall", "humidity", "humidity_outlier"
    )
    assert actual == [(1, 600, None, False), (8, 600, None, False)]
    report = workspace.reports.document("cleaning_report")
    assert report["account"] == {
        "input_rows": 8,
        "null_key_rows": 1,
        "null_yield_rows": 1,
        "exact_duplicate_rows": 1,
        "key_duplicate_rows": 2,
        "out_of_bounds_rows": 1,
        "output_rows": 2,
        "retained_pct": 25.0,
        "retired_columns": 1,
        "filled_values": 1,
        "outlier_rows": 0,
        "remaining_nulls": 2,
    }
    assert report["retired"] == ["humidity"] and len(report["scorecard"]) == 13
    assert collect_sorted(
        spark.read.json(f"{workspace.reports.path}/source_overlap.json"), "key_overlap"
    ) == [(1,)]


@pytest.mark.parametrize("strategy", FILL_STRATEGIES)
def test_fill_strategies_produce_complete_in_bounds_unique_rows(
    spark, odd_data, strategy
):
    raw_df = read_raw_reports(spark, odd_data)
    valid_df = CleaningPipeline(raw_df, CleaningRules(strategy)).survivors
    row_count = valid_df.count()
    assert (
        row_count
        == valid_df.filter(within_bounds(MEASURES))
        .select(*KEY_COLUMNS)
        .dropna()
        .distinct()
        .count()
        > 1000
    )
    assert row_count == valid_df.join(raw_df, ["row_id", "yield"], "left_semi").count()


def test_target_is_imputed_only_when_enabled(spark):
    df = panel(spark, {}, {"year": 2001, "yield": None})
    assert column(CleaningPipeline(df, CleaningRules("mean")).survivors, "yield") == [3]
    pipeline = CleaningPipeline(df, CleaningRules("mean", fill_target=True))
    assert column(pipeline.survivors, "yield") == [3, 3]
    assert (
        pipeline.account().items() >= {"null_yield_rows": 0, "filled_values": 1}.items()
    )


def test_bounds_and_outlier_thresholds_are_configurable(spark):
    df = panel(
        spark,
        *(
            {"year": year, "temperature": value}
            for year, value in enumerate([20, 20, 20, 28, 70])
        ),
    )

    def get_outlier_flags(**rules) -> list:
        return column(
            CleaningPipeline(df, CleaningRules(**rules)).cleaned, "temperature_outlier"
        )

    assert get_outlier_flags(outlier_method="zscore") == [False] * 4
    assert get_outlier_flags(outlier_method="zscore", outlier_threshold=1.4) == [
        False,
        False,
        False,
        True,
    ]
    assert get_outlier_flags(bounds={"temperature": (25, None)}) == [False, False]


@pytest.mark.parametrize(
    "rules",
    [
        {"fill_strategy": "guess"},
        {"outlier_method": "eye"},
        {"bounds": {"wind": (0, 1)}},
    ],
)
def test_unknown_cleaning_options_raise(rules):
    with pytest.raises(ValueError, match="Unknown"):
        CleaningRules(**rules)


@pytest.mark.parametrize("method", METHODS)
def test_saved_scaler_round_trips_values(spark, tmp_path, method):
    df = panel(
        spark,
        *(
            {"area": area, "rainfall": 0.1, "humidity": None}
            for area in (1.0, 2.0, 7.0, None)
        ),
    )
    Scaler.fit(df, method).save(Folder(spark, str(tmp_path)))
    scaler = Scaler.load(Folder(spark, str(tmp_path)))
    scaled_df = scaler.transform(df)
    assert (
        collect_sorted(scaled_df, "rainfall", "humidity", "yield") == [(0, None, 3)] * 4
    )
    assert collect_sorted(scaler.restore(scaled_df), *INPUTS) == [
        pytest.approx(row) for row in collect_sorted(df, *INPUTS)
    ]


def test_unknown_scaling_method_raises(spark):
    with pytest.raises(ValueError, match="scaling method"):
        Scaler.fit(panel(spark, {}), "log")
