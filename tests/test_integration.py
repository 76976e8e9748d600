import shutil
from datetime import datetime

import pytest

from tests.support import make_df, panel, reports, collect_sorted, write_rows
from yieldframe.operators import integration, quality
from yieldframe.operators.integration import Sources
from yieldframe.operators.rows import distinct_keys
from yieldframe.plans.drops import run_folder_build
from yieldframe.plans.integration import run_integration, source_lineage
from yieldframe.plans.workspace import Workspace
from yieldframe.runtime import create_small_df
from yieldframe.sources import landed
from yieldframe.sources.indicators import latest_indicators
from yieldframe.sources.tables import FALLBACK_PANEL, INDICATOR_PAYLOADS
from yieldframe.sources.versions import VersionedTable

EXPORT_SCHEMA = "country string, year int, crop string, production double, area double, yield double"
PROVENANCE_COLUMNS = (
    "country",
    "yield",
    "temperature",
    "population",
    "synthetic_data_used",
    "data_sources_used",
)


def test_missing_context_stays_null_and_only_filled_rows_are_flagged_synthetic(spark):
    harvests = [
        ("Aland", 2000, "wheat", 8.0, 2.0, 4.0),
        ("Kenya", 2000, "wheat", 1.0, 1.0, 1.0),
    ]
    export_df = create_small_df(spark, harvests, EXPORT_SCHEMA)
    merged_df = integration.integrate(
        Sources(export_df, fallback=make_df(spark, FALLBACK_PANEL, reports({})))
    )
    assert merged_df.dtypes == [
        (name, dtype) for name, (dtype, _) in integration.DATA_DICTIONARY.items()
    ]
    assert collect_sorted(merged_df, *PROVENANCE_COLUMNS) == [
        ("Aland", 4, 20, None, True, "FAO|NOAA/Synthetic|Synthetic"),
        ("Kenya", 1, None, None, False, "FAO"),
    ]
    assert (
        collect_sorted(integration.integrate(Sources(export_df)), "data_sources_used")
        == [("FAO",)] * 2
    )


def test_empty_export_uses_fallback(spark):
    sources = Sources(
        create_small_df(spark, [], EXPORT_SCHEMA),
        fallback=make_df(spark, FALLBACK_PANEL, reports({})),
    )
    merged_df = integration.integrate(sources)
    assert collect_sorted(merged_df, *PROVENANCE_COLUMNS) == [
        ("Aland", 3, 20, None, True, "NOAA/Synthetic|Synthetic")
    ]
    with pytest.raises(ValueError):
        integration.integrate(Sources())


def test_run_without_sources_publishes_fallback_and_records_lineage(
    spark, small_data, tmp_path
):
    shutil.copy(f"{small_data}/fallback_panel.parquet", tmp_path)
    workspace = Workspace(spark, tmp_path / "out")
    row_count = run_integration(
        workspace, str(tmp_path), run_time=datetime(2026, 5, 4, 3, 2, 1)
    ).count()

    published = VersionedTable(workspace.published / "integrated")
    for tag in ("latest", "20260504T030201Z"):
        reported_count = published.report("quality_report", tag)["summary"]["row_count"]
        assert published.read(tag).count() == reported_count == row_count > 0
        assert {
            entry["source_key"]: entry["status"]
            for entry in published.report("lineage", tag)
        } == {
            "fao": "missing_local_export",
            "world_bank": "unavailable",
            "nasa": "unavailable",
            "noaa": "missing_local_export",
            "usgs": "optional_missing",
        }
    assert (
        len(published.report("data_dictionary"))
        == len(published.report("schema"))
        == 22
    )
    assert len(published.report("source_catalogue")) == 5


def test_missing_source_reports_zero_for_applicable_lineage_counts(spark, tmp_path):
    assert collect_sorted(source_lineage(spark, str(tmp_path))) == [
        ("fao", 0, 0, 0, None, None),
        ("nasa", 0, None, None, None, None),
        ("noaa", 0, 0, None, None, None),
        ("usgs", 0, 0, None, None, None),
        ("world_bank", 0, 0, None, None, None),
    ]


def test_payload_allows_duplicate_keys_but_must_be_single_valid_json_array(spark):
    def make_record(country: str) -> str:
        return f'{{"country": {{"value": "{country}"}}, "date": "2001", "value": 1, "value": 2}}'

    bodies = [
        f'[{{"page": 1, "page": 1}}, [{make_record("Repeated")}]]',
        f'[{{}}, [{make_record("Followed")}]],"end"',
        f'[{{}}, [{make_record("Closed early")}]],"end"]',
        f'[{{}}, [{make_record("Cut off")}]',
    ]
    metadata = {
        "payload_id": 1,
        "indicator": "SP.POP.TOTL",
        "fetched_at": datetime(2026, 1, 1),
    }
    payloads_df = make_df(
        spark, INDICATOR_PAYLOADS, [metadata | {"body": body} for body in bodies]
    )
    assert collect_sorted(
        latest_indicators(payloads_df), "country", "year", "population"
    ) == [("Repeated", 2001, 2)]


def write_exports(folder, exports: dict[str, str]) -> str:
    for name, body in exports.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(body)
    return str(folder)


@pytest.mark.parametrize(
    "part_lines", [1, landed.PART_LINES], ids=["in parts", "whole"]
)
def test_folder_build_integrates_and_publishes_exports(
    spark, tmp_path, monkeypatch, part_lines
):
    monkeypatch.setattr(landed, "PART_LINES", part_lines)
    exports = {
        "raw/fao_production.csv": "Country,Crop,Year,Yield\nAland,wheat,2001,9",
        "raw/fao_crop_data.csv": "Area,Item,Year,Production,Area harvested\nAland,Wheat,2001,5,1\nAland,wheat,2001,3,1",
        "raw/noaa_precipitation.csv": "\ncountry,iso3,year,Jan,Feb\r\nAland,ALA,2001,30,40\r\n",
        "raw/nasa_gistemp.csv": "Anomalies\n2001,9\nYear,J-D\n2001,0.5\n2001,0.7",
        "cache/world_bank_context.csv": "Country,Year,Population\nAland,2001,\nAland,2001,5\nAland,2001,6",
        "raw/notes.csv": "Country,Year\nB,1",
    }
    workspace = Workspace(spark, tmp_path / "out")
    summary_df = run_folder_build(workspace, write_exports(tmp_path / "in", exports))
    merged_df = VersionedTable(workspace.published / "folder").read()
    columns = (
        "country_code",
        "yield",
        "rainfall",
        "population",
        "global_temperature_anomaly",
    )
    assert collect_sorted(merged_df, *columns) == [("ALA", 4, 70, 5, 0.5)]
    assert collect_sorted(
        summary_df, "source_key", "status", "source_rows", "row_count"
    ) == [
        ("fao", "local_file", 1, 1),
        ("nasa", "local_file", 1, 1),
        ("noaa", "local_file", 1, 1),
        ("usgs", "optional_missing", 0, 1),
        ("world_bank", "cache", 3, 1),
    ]


def test_large_export_is_split_across_tasks_and_preserves_line_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    files_df = landed.read_folder(
        spark,
        write_exports(
            tmp_path, {"a.csv": "n\n\n" + "\n".join(map(str, range(1, 2001)))}
        ),
    )
    lines_df = landed.explode_data_lines(landed.parse_files(files_df), {}).rows
    assert files_df.count() > 3
    assert collect_sorted(lines_df, "line_no", "cells") == [
        (line_no, [str(line_no)]) for line_no in range(1, 2001)
    ]


def test_folder_build_uses_fallback_until_production_export_arrives(spark, tmp_path):
    write_rows(
        tmp_path / "in/fallback_panel.parquet",
        FALLBACK_PANEL,
        reports({}, {"year": 2001}),
    )
    workspace = Workspace(spark, tmp_path / "out")
    columns = ("base_data_source", "row_count", "quality_score")
    initial_summary_df = run_folder_build(
        workspace, str(tmp_path / "in"), datetime(2026, 1, 1)
    )
    assert collect_sorted(initial_summary_df, *columns) == [("Synthetic", 2, 100)] * 5

    folder = write_exports(
        tmp_path / "in",
        {"raw/fao_production.csv": "Country,Crop,Year,Yield\nKenya,rice,2001,9"},
    )
    assert (
        collect_sorted(
            run_folder_build(workspace, folder, datetime(2026, 1, 2)), *columns
        )
        == [("FAO", 1, 83.33)] * 5
    )
    published = VersionedTable(workspace.published / "folder")
    for tag, expected_count in {
        "20260101T000000Z": 2,
        "20260102T000000Z": 1,
        "latest": 1,
    }.items():
        (report_path,) = tmp_path.glob(
            f"out/published/folder/**/{tag}/quality_report.json"
        )
        assert (
            published.read(tag).count()
            == spark.read.json(str(report_path)).first().row_count
            == expected_count
        )


def test_missing_required_column_lowers_completeness_score(spark):
    df = panel(spark, {}, {"year": 2030}).drop("humidity", "rainfall")
    score_columns = (
        "completeness_score",
        "uniqueness_score",
        "temporal_validity_score",
        "quality_score",
    )
    assert collect_sorted(quality.panel_quality(df), *score_columns) == [
        (75, 100, 50, 75)
    ]
    assert collect_sorted(
        quality.panel_quality(df, last_valid_year=2030), *score_columns
    ) == [(75, 100, 100, 91.67)]


def test_distinct_keys_raises_on_missing_key_column(spark):
    with pytest.raises(ValueError, match="no crop column"):
        distinct_keys(panel(spark, {}).drop("crop"))
