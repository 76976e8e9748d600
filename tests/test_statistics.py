import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import panel, collect_sorted
from tests.test_plans import explain_plan
from yieldframe.domain import DATA_COLUMNS, INPUTS
from yieldframe.operators import distributions, statistics
from yieldframe.operators.isolation import flag_isolated
from yieldframe.operators.rows import Selection
from yieldframe.operators.sampling import sample_rows
from yieldframe.plans import cleaning, dashboard, exploration
from yieldframe.plans.panel import sample_panel_rows
from yieldframe.sources.tables import read_panel


def test_skewness_and_kurtosis_are_bias_corrected_and_zero_for_constant_column(spark):
    df = panel(
        spark,
        *({"yield": value, "area": 0.1} for value in (1.0, 2.0, 4.0, 9.0, 30.0, 31.0)),
    ).repartition(4)
    summary_df = statistics.summary_statistics(df, ["area", "yield"])
    assert collect_sorted(
        summary_df, "column_name", "q1", "median", "skewness", "kurtosis"
    ) == [
        ("area", 0.1, 0.1, 0, 0),
        ("yield", 2.5, 6.5, pytest.approx(0.813323), pytest.approx(-1.914154)),
    ]
    assert collect_sorted(statistics.correlations(df, [("area", "yield")])) == [
        ("area", "yield", 6, None)
    ]
    histogram_df = distributions.histograms(df, ["area"])
    assert collect_sorted(
        histogram_df, "bin_no", "bin_start", "bin_end", "value_count"
    ) == [(0, 0.1, 0.1, 6)]


def test_summary_aggregate_count_is_independent_of_column_count(spark):
    summary_df = statistics.summary_statistics(
        panel(spark, {"area": None}, {"area": None}), ["yield", "area", "year"]
    )
    assert explain_plan(summary_df).count("partial_kurtosis") == 1
    actual = [
        (row.column_name, row.value_count, row.mean) for row in summary_df.collect()
    ]
    assert actual == [("yield", 2, 3), ("area", 0, None), ("year", 2, 2000)]


def test_empty_filter_list_matches_all_values(spark):
    df = panel(spark, {}, {"country": "B", "crop": "oats"}, {"year": 1999})
    assert collect_sorted(Selection(crops=()).apply(df), "row_id") == [(1,), (2,)]
    assert collect_sorted(
        Selection(["Aland"], years=(1990, 1999)).apply(df), "row_id"
    ) == [(3,)]


def test_dashboard_tables_are_empty_when_input_is_missing(spark, tmp_path):
    metrics_df = dashboard.refresh_dashboard_tables(
        spark, str(tmp_path / "nothing"), tmp_path
    )
    assert collect_sorted(metrics_df, "scope", "row_count", "avg_yield") == [
        ("all", 0, None),
        ("selection", 0, None),
    ]
    for name in dashboard.CHARTS:
        assert spark.read.csv(
            str(tmp_path / f"reports/dashboard/{name}.csv"), header=True
        ).isEmpty()


def test_sketch_estimates_are_within_error_bounds(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    panel_pdf = read_panel(spark, data_dir).toPandas()
    estimates = exploration.approx_column_uniqueness(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(DATA_COLUMNS)
    for row in estimates:
        assert (
            row.value_count
            == panel_pdf[row.column_name].count()
            >= row.distinct_estimate
        )
        assert row.distinct_estimate == pytest.approx(
            panel_pdf[row.column_name].nunique(), rel=0.05
        )
    for row in exploration.approx_quantile_fences(spark, data_dir).collect():
        values = panel_pdf[row.column_name].dropna()
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (
                (values < estimate).mean() - 0.001
                <= probability
                <= (values <= estimate).mean() + 0.001
            )
        assert (
            row.outlier_count
            == (~values.between(row.lower_bound - 1e-9, row.upper_bound + 1e-9)).sum()
        )


def test_sketches_handle_empty_table(spark, empty_data):
    assert {
        row[1:]
        for row in collect_sorted(
            exploration.approx_column_uniqueness(spark, empty_data)
        )
    } == {(0, 0, 0, 0)}
    fences_df = exploration.approx_quantile_fences(spark, empty_data)
    assert (
        collect_sorted(
            fences_df, "value_count", "median", "upper_bound", "outlier_count"
        )
        == [(0, None, None, 0)] * 8
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("row_id"))
    sample = collect_sorted(sample_rows(df, 500))
    draw_numbers, row_ids = zip(*sample)
    assert draw_numbers == tuple(range(1, 501)) and len(set(row_ids)) == 500
    assert np.mean(row_ids) == pytest.approx(2500, abs=250)
    assert (
        collect_sorted(sample_rows(df.repartition(3), 500))
        == sample
        != collect_sorted(sample_rows(df, 500, seed=1))
    )


def test_small_table_is_oversampled_to_requested_size(spark, odd_data):
    source_rows = set(
        collect_sorted(
            read_panel(spark, odd_data), "row_id", "country", "crop", "year", "yield"
        )
    )
    sample = collect_sorted(sample_panel_rows(spark, odd_data))
    assert [row[0] for row in sample] == list(range(1, 5001))
    assert {row[1:] for row in sample} == source_rows


def test_sampling_handles_empty_input_and_rejects_zero_size(spark):
    assert sample_rows(panel(spark), 3).isEmpty()
    with pytest.raises(ValueError):
        sample_rows(panel(spark, {}), 0)


def test_isolation_forest_detects_injected_anomalies_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    inliers = [
        {name: float(rng.normal(50, 5)) for name in INPUTS[:6]} for _ in range(600)
    ]
    outliers = [
        inliers[0] | {"rainfall": 900.0},
        dict.fromkeys(INPUTS),
        dict.fromkeys(INPUTS[:6], 70.0),
    ]
    df = panel(spark, *outliers, inliers[0], *inliers)
    scored_rows = collect_sorted(
        flag_isolated(df), "row_id", "anomaly_score", "isolation_forest_outlier"
    )
    _, scores, flags = map(np.array, zip(*scored_rows))

    assert flags[:3].all() and scores[3] == scores[4]
    assert (
        flags == (scores > np.quantile(scores, 0.95))
    ).all() and 0 < scores.min() < scores.max() <= 1
    assert (
        collect_sorted(
            flag_isolated(df.repartition(3)),
            "row_id",
            "anomaly_score",
            "isolation_forest_outlier",
        )
        == scored_rows
    )


def test_isolation_forest_flags_five_percent_of_panel_and_none_when_rows_are_identical(
    spark, odd_data
):
    flags = (
        cleaning.flag_outliers_isolation(spark, odd_data)
        .toPandas()
        .isolation_forest_outlier
    )
    assert 0.04 <= flags.mean() <= 0.051
    for num_rows in (1, 3):
        scored_df = flag_isolated(panel(spark, *[{}] * num_rows))
        assert (
            collect_sorted(scored_df, "anomaly_score", "outlier_score")
            == [(pytest.approx(0.5), 0)] * num_rows
        )
