"""End-to-end job tests on small inputs with hand-calculated expected results."""

import math
from datetime import datetime

import pytest
from pytest import approx

from tests.support import DEFAULT_REPORT, reports, collect_sorted, write_rows
from yieldframe.plans import (
    dashboard,
    exploration,
    ingestion,
    integration,
    panel,
    release,
    scoring,
    streams,
    whatif,
)
from yieldframe.sources import tables

OPTIMAL_CLIMATE = {
    "temperature": 20.0,
    "rainfall": 550.0,
    "co2_emission": 400.0,
    "humidity": 65.0,
}
# Predicts 2 up to 20 degrees and 6 above.
STUMP = [
    {
        "feature": "temperature",
        "threshold": 20.0,
        "left_node": 1,
        "right_node": 2,
        "cover": 2,
    },
    {"leaf_value": 2.0, "cover": 1},
    {"leaf_value": 6.0, "cover": 1},
]
FOREST = [{"tree_id": 1, "model": "random_forest", "weight": 1.0, "nodes": STUMP}]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a panel of default reports with per-row overrides, plus any tables passed by name."""

    def run_job(job, *overrides: dict, **extra_tables: list[dict]):
        for name, rows in {"crop_panel": reports(*overrides), **extra_tables}.items():
            write_rows(
                tmp_path / f"{name}.parquet", getattr(tables, name.upper()), rows
            )
        return job(spark, str(tmp_path))

    return run_job


def yield_rows(*values: float | None, **common_fields) -> list[dict]:
    return [{"yield": value, **common_fields} for value in values]


def export_row(country: str, element: str, value: float) -> dict:
    return {
        "country": country,
        "crop": "Wheat",
        "year": 2000,
        "element": element,
        "value": value,
    }


def test_profiles_join_on_normalised_names_and_fall_back_to_defaults(run):
    aland = {
        "country": "Aland",
        "base_temp": 7.0,
        "base_rain": 1.0,
        "base_humidity": 1.0,
        "area_scale": 1.0,
    }
    wheat = {
        "crop": "wheat",
        "optimal_temp": 15.0,
        "optimal_rain": 1.0,
        "base_yield": 1.0,
        "base_area": 1.0,
    }
    result = run(
        panel.attach_profiles,
        *(
            {"country": " Aland", "crop": "WHEAT "},
            {"country": "aland"},
            {"crop": None},
        ),
        country_profiles=[aland | {"adaptation": 1.0}],
        crop_profiles=[wheat | {"heat_sensitivity": 1.0}],
    )
    assert collect_sorted(
        result, "row_id", "country_known", "crop_known", "base_temp", "optimal_temp"
    ) == [
        (1, True, True, 7, 15),
        (2, False, True, 19.5, 15),
        (3, True, False, 7, 21),
    ]


def test_key_grid_covers_all_staple_crops_and_years_and_keeps_first_report(run):
    grid = run(
        panel.densify_key_grid,
        *yield_rows(None, 5.0),
        {"country": "Kenya", "crop": "oats"},
    )
    assert grid.count() == 2 * 4 * 26
    assert collect_sorted(grid.filter("report_count > 0")) == [
        ("Aland", "wheat", 2000, 2, 1, None)
    ]


def test_keys_are_normalised_before_counting(run):
    overrides = (
        {},
        {"country": "Aland ", "crop": "Wheat"},
        {"country": "ALAND"},
        {"country": " "},
        {"year": None},
    )
    result = run(panel.distinct_panel_keys, *overrides, fallback_panel=[DEFAULT_REPORT])
    assert collect_sorted(result) == [
        ("ALAND", "wheat", 2000, 1, False),
        ("Aland", "wheat", 2000, 2, True),
    ]


def test_backfill_prefers_station_data_over_fallback(run):
    result = run(
        integration.backfill_panel_gaps,
        *(
            {"rainfall": None},
            {"rainfall": None, "humidity": None},
            {"rainfall": None, "year": 1990},
        ),
        station_rainfall=[
            {"country": "Aland", "year": 2000, "rainfall": mm} for mm in (100.0, 300.0)
        ],
        fallback_panel=[DEFAULT_REPORT | {"humidity": 77.0}],
    )
    assert collect_sorted(
        result, "row_id", "rainfall", "humidity", "station_filled", "fallback_filled"
    ) == [
        (1, 200, 60, True, 0),
        (2, 200, 77, True, 1),
        (3, None, 60, False, 0),
    ]


def test_synthetic_values_are_audited_and_half_null_columns_are_kept(run):
    sources = {
        "crop_export": [
            export_row("Aland", "Production", 8.0),
            export_row("Kenya", "Yield", 2.0),
        ],
        "fallback_panel": [DEFAULT_REPORT],
    }
    audit = run(integration.synthetic_usage_audit, **sources).filter(
        "column_name IN ('yield', 'area', 'production')"
    )
    assert collect_sorted(audit.drop("year", "crop")) == [
        ("area", 0, 1, 1, 50),
        ("production", 1, 0, 1, 0),
        ("yield", 1, 1, 0, 50),
    ]
    sparsity = run(integration.prune_sparse_columns, **sources).filter(
        "column_name IN ('area', 'population', 'yield')"
    )
    assert collect_sorted(sparsity) == [
        ("area", 2, 1, 50, False),
        ("population", 2, 2, 100, True),
        ("yield", 2, 0, 0, False),
    ]


def test_each_standard_name_maps_to_one_header(run):
    file = {
        "file_id": 1,
        "source_key": "fao",
        "body": "Area, Item ,Area harvested,AREA,,Yield (t/ha)\n",
    }
    result = run(
        ingestion.resolve_file_headers,
        landed_files=[file | {"modified_at": datetime(2026, 1, 1)}],
    )
    assert collect_sorted(result, "column_no", "name_key", "standard_name") == [
        (1, "area", "country"),
        (2, "item", "crop"),
        (3, "area_harvested", "area"),
        (4, "area", None),
        (5, None, None),
        (6, "yield_t_ha", "yield"),
    ]


def test_overview_and_scorecard_of_four_reports(run):
    overrides = {}, {}, {"humidity": None}, {"humidity": 120.0}
    humidity_filter = "column_name = 'humidity'"
    overview = run(exploration.dataset_overview, *overrides).filter(humidity_filter)
    assert collect_sorted(overview) == [("humidity", "double", 1, 25, 4, 13, 1)]
    scores = run(exploration.quality_scorecard, *overrides).filter(humidity_filter)
    # The score is 0.5 * 3/4 + 0.3 * 2/4 + 0.2, and the twelve other columns score 1.
    assert collect_sorted(scores) == [
        ("humidity", 0.75, 0.5, 0.5, 0.725, 0.9788, 80, 34.641, 60, 120, 1.7321)
    ]


def test_countries_rank_by_yield_then_name_with_nulls_last(run):
    kenya = yield_rows(3.0, country="Kenya")
    benin = yield_rows(None, country="Benin")
    chad = yield_rows(9.0, country="Chad", year=1999)
    ranking = run(
        exploration.country_comparison,
        *yield_rows(2.0, 4.0, None),
        *kenya,
        *benin,
        *chad,
    )
    assert collect_sorted(ranking, "yield_rank", "country", "avg_yield", "records") == [
        (1, "Aland", 3, 2),
        (2, "Kenya", 3, 1),
        (3, "Benin", None, 0),
    ]


def test_correlations_of_three_points(run):
    points = [
        {"temperature": t, "rainfall": -y, "yield": y}
        for t, y in ((1.0, 1.0), (2.0, 3.0), (3.0, 2.0))
    ]
    correlations = run(exploration.crop_climate_correlations, *points, {"crop": "rice"})
    assert collect_sorted(correlations, "column_name", "wheat", "rice") == [
        ("co2_emission", None, None),
        ("humidity", None, None),
        ("rainfall", -1, None),
        ("temperature", 0.5, None),
    ]


def test_box_plot_with_one_outlier(run):
    box_stats = run(
        exploration.crop_yield_boxes,
        *yield_rows(1.0, 2.0, 3.0, 4.0, 7.5),
        *yield_rows(5.0, crop="rice"),
    )
    assert collect_sorted(box_stats) == [
        ("rice", 1, 5, 5, 5, 5, 5, 0, 0),
        ("wheat", 5, 2, 3, 4, 1, 4, 0, 1),
    ]


def test_kernel_density_of_two_yields(run):
    overrides = {"yield": 1.0}, {"yield": 3.0, "year": 2001}, {"crop": "rice"}
    bandwidth = 1.059 * (1 / 1.349) * 2**-0.2
    endpoint_density = (1 + math.exp(-((2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    endpoints = [
        ("wheat", i, approx(x), approx(bandwidth), approx(endpoint_density))
        for i, x in ((0, 1), (99, 3))
    ]
    assert (
        collect_sorted(
            run(exploration.crop_yield_density, *overrides).filter(
                "point_no IN (0, 99)"
            )
        )
        == endpoints
    )
    violins = run(dashboard.dashboard_yield_violins, *overrides).filter("point_no = 0")
    assert collect_sorted(violins) == [
        ("rice", 0, None, None, None, 1, 3, 3, 3, 3, 3),
        (*endpoints[0], 2, 1.5, 2, 2.5, 1, 3),
    ]


def test_scatter_bins_span_the_range_of_both_axes(run):
    points = [
        {"temperature": t, "yield": y}
        for t, y in ((0.0, 0.0), (0.5, 0.1), (25.0, 10.0), (50.0, 5.0))
    ]
    bins = run(exploration.climate_yield_bins, *points).filter(
        "column_name = 'temperature'"
    )
    expected = [(0, 0, 0, 0, 2), (25, 49, 25, approx(9.8), 1), (49, 25, 49, 5, 1)]
    assert collect_sorted(bins.drop("column_name", "crop")) == expected


def test_error_metrics_and_residuals_of_a_decision_stump(run):
    overrides = (
        {"yield": 1.0},
        {"yield": 3.0},
        {"yield": 8.0, "temperature": 30.0},
        {"yield": -1.0},
    )
    metrics = run(scoring.evaluate_saved_models, *overrides, saved_trees=FOREST)
    mape = 100 * (1 + 1 / 3 + 2 / 8) / 3
    assert collect_sorted(metrics.drop("model")) == [
        approx((3, 2, math.sqrt(2), 4 / 3, 1 - 6 / 26, mape), rel=1e-4)
    ]
    bins = run(scoring.residual_analysis, *overrides, saved_trees=FOREST).filter(
        "row_count > 0"
    )
    assert collect_sorted(bins, "axis", "bin_no", "row_count", "mean_residual") == [
        ("prediction", 0, 2, 0),
        ("prediction", 49, 1, 2),
        ("residual", 0, 1, -1),
        ("residual", 33, 1, 1),
        ("residual", 49, 1, 2),
    ]


def test_release_checks_report_the_first_failing_row(run):
    overrides = (
        {},
        {"temperature": 70.0, "year": 2001},
        {"temperature": None, "year": 2002},
    )
    failed_checks = run(
        release.validate_release, *overrides, saved_trees=FOREST
    ).filter("failed_count > 0")
    assert collect_sorted(failed_checks) == [
        ("cleaned", "model_present", "sampled_boosting", 1, 1, None, False),
        ("cleaned", "prediction_range", "random_forest", 2, 1, 3, False),
        ("raw", "in_bounds", "temperature", 3, 2, 2, False),
        ("raw", "model_present", "sampled_boosting", 1, 1, None, False),
        ("raw", "not_null", "temperature", 3, 1, 3, False),
        ("raw", "prediction_range", "random_forest", 2, 1, 2, False),
    ]


def test_source_disagreement_uses_first_non_null_value_per_source(run):
    census = yield_rows(None, 2.0, 9.0)
    registry = yield_rows(8.0, data_source="Registry")
    atlas = yield_rows(2.0, data_source="Atlas")
    result = run(
        exploration.source_disagreement, *census, *registry, *atlas, {"year": 2001}
    )
    assert collect_sorted(
        result.filter("column_name IN ('yield', 'area')").drop("country", "crop")
    ) == [
        (2000, "area", 3, 100, 100, 100, "Atlas", "Atlas", 0, 0),
        (2000, "yield", 3, 2, 8, 4, "Atlas", "Registry", 6, 75),
    ]


def test_temperature_sweep_endpoints(run):
    sweep = run(whatif.sensitivity_sweep, *yield_rows(4.0, 6.0))
    assert sweep.count() == 4 * 4 * 60
    endpoints = sweep.filter(
        "crop = 'wheat' AND column_name = 'temperature' AND step_no IN (0, 59)"
    )
    # At -5 degrees the estimate is 5 + 20 + 0.5 + 1.4; at both endpoints the risk is 40 + 2.7 + 2.
    assert collect_sorted(
        endpoints, "swept_value", "estimated_yield", "risk_score"
    ) == [(-5, approx(26.9), 44.7), (45, 5, 44.7)]


def test_unknown_country_falls_back_to_global_history(run):
    requests = [
        {"request_id": 1, "country": "ALAND"},
        {"request_id": 2, "country": "Nowhere"},
    ]
    kenya = {"country": "Kenya", "yield": 7.0}
    context = run(
        whatif.historical_context,
        {},
        kenya,
        kenya | {"crop": "rice"},
        whatif_requests=requests,
    )
    assert collect_sorted(
        context.filter("crop IN ('rice', 'wheat')"), *context.columns[:4]
    ) == [
        ("aland", "rice", True, None),
        ("aland", "wheat", True, 3),
        ("nowhere", "rice", False, 7),
        ("nowhere", "wheat", False, 5),
    ]


def test_risk_monitor_counts_valid_reports_by_band(run):
    hot = OPTIMAL_CLIMATE | {"temperature": 45.0}
    hot_dry = OPTIMAL_CLIMATE | {"temperature": 45.0, "rainfall": 0.0}
    result = run(
        streams.stream_risk_monitor,
        OPTIMAL_CLIMATE,
        OPTIMAL_CLIMATE,
        hot,
        hot_dry,
        {"humidity": 101.0},
    )
    assert collect_sorted(result) == [
        (2000, 4, 2, 1, 1, (40 + 70) / 4, 32.5, 412.5, 400, 3)
    ]
