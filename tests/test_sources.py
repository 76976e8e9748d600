"""Tests for source readers and storage. All file contents, including the malformed ones, are synthetic."""

import csv
from pathlib import Path

import pytest

from tests.awkward import BODIES, edge_case_rows
from tests.support import (
    assert_matches_sql,
    make_df,
    panel,
    make_text_files,
    collect_sorted,
    write_rows,
)
from yieldframe.plans import ingestion
from yieldframe.plans.ingestion_sql import RESOLVED_HEADERS
from yieldframe.runtime import create_small_df
from yieldframe.sources import (
    anomalies,
    indicators,
    panel_files,
    production,
    stations,
    tables,
)
from yieldframe.sources.storage import Folder
from yieldframe.sources.versions import VersionedTable

HARVEST_ROWS = [
    ("India", 2019, "rice", 1400, 280, 5),
    ("India", 2019, "wheat", 1000, 200, 5),
]


def test_long_and_wide_exports_standardise_to_same_rows(spark):
    long_df = create_small_df(
        spark,
        [
            ("India", "Wheat", 2019, "Production", 1000.0),
            ("India", "Wheat", 2019, "Area harvested", 200.0),
            ("India", "Rice, paddy", 2019, "Production", 1400.0),
            ("India", "Rice, paddy", 2019, "Area harvested", 280.0),
            ("India", "Oats", 2019, "Production", 1.0),
        ],
        "Area string, Item string, Year int, Element string, Value double",
    )
    wide_df = create_small_df(
        spark,
        [
            ("India", "Wheat", "2019", 200, 1000.0, "x"),
            ("India", "Rice", "2019.0", 280, 1400.0, "y"),
        ],
        "Area string, `Item Name` string, YEAR string, `Area (harvested)` int, Production double, `No.` string",
    )
    assert (
        collect_sorted(production.standardise_export(long_df))
        == collect_sorted(production.standardise_export(wide_df))
        == HARVEST_ROWS
    )
    assert collect_sorted(production.standardise_export(long_df, ["oats"])) == [
        ("India", 2019, "oats", 1, None, None)
    ]
    with pytest.raises(ValueError, match="no year column"):
        production.standardise_export(long_df.drop("Year"))


def test_production_files_are_parsed_with_per_file_headers(spark):
    parsed_df, rejected_df = production.read_production_files(
        make_text_files(spark, *BODIES["fao"], None)
    )
    assert collect_sorted(parsed_df) == [
        (1, "USA", 2001, "rice", 10, 4, 2.5),
        (2, "Aland", 2001, "maize", 5, 0, None),
        (2, "Aland", 2002, "maize", 5, 2, 3.5),
        (3, "Aland", 2001, "wheat", None, None, None),
    ]
    assert collect_sorted(rejected_df) == [(4, "no year header"), (5, "no header line")]


def test_anomaly_files_use_one_column_and_round_trip_through_cache_format(spark):
    parsed_df, rejected_df = anomalies.read_anomaly_files(
        make_text_files(spark, *BODIES["nasa"])
    )
    assert collect_sorted(parsed_df) == [(1, 2001, 1), (1, 2002, 3), (2, 2003, -0.25)]
    assert collect_sorted(rejected_df) == [
        (3, "no annual or month header"),
        (4, "no header line"),
    ]
    assert collect_sorted(
        anomalies.read_anomaly_files(anomalies.to_standard_csv(parsed_df)).rows
    ) == collect_sorted(parsed_df)


def test_incomplete_payloads_and_invalid_records_are_ignored(spark):
    payloads_df = make_df(
        spark, tables.INDICATOR_PAYLOADS, edge_case_rows()["indicator_payloads"]
    )
    latest_df = indicators.latest_indicators(payloads_df, {"SP.POP.TOTL": "people"})
    assert collect_sorted(latest_df) == [
        ("Aland", "AL", 2001, 2.5),
        ("USA", None, 2002, None),
    ]


def test_station_keys_are_required_but_hydrology_measures_are_optional(spark):
    keys_df = create_small_df(
        spark, [("Aland", "2001"), ("Aland ", "2001")], "Country string, Year string"
    )
    readings_df = tables.conform(keys_df, tables.HYDROLOGY_READINGS)
    assert collect_sorted(stations.mean_hydrology(readings_df)) == [
        ("Aland", None, 2001, None, None, 2)
    ]
    with pytest.raises(ValueError, match="no rainfall or jan"):
        tables.conform(keys_df, tables.STATION_RAINFALL)
    with pytest.raises(ValueError, match="no country column"):
        tables.conform(keys_df.drop("Country"), tables.HYDROLOGY_READINGS)


def test_csv_panel_is_cast_to_schema_and_assigned_row_ids(spark, tmp_path):
    body = "Country,Crop,Year,Yield,CO2_Emission\nAland,rice,2001.0,3,n/a\nB,rice,2002,,400\n"
    (tmp_path / "crop_panel.csv").write_text(body)
    df = tables.read_panel(spark, str(tmp_path))
    actual = collect_sorted(
        df, "row_id", "country", "year", "yield", "co2_emission", "area"
    )
    assert actual == [
        (0, "Aland", 2001, 3, None, None),
        (1, "B", 2002, None, 400, None),
    ]


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.read_panel(spark, str(tmp_path))
    assert tables.read_table(
        spark, str(tmp_path), tables.CROP_PANEL, missing_ok=True
    ).isEmpty()


def test_reads_panel_files_from_directory(spark, tmp_path):
    empty_df = panel_files.read_panel_folder(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text("Yield,Country\n2,Île\n", encoding="utf-8-sig")
    (tmp_path / "a.csv").write_text("country,yield\nAland,1\n\nAland,x\n")
    df = panel_files.read_panel_folder(spark, str(tmp_path))
    actual = collect_sorted(df, "file_id", "line_no", "country", "yield")
    assert actual == [(1, 1, "Aland", 1), (1, 2, "Aland", None), (2, 1, "Île", 2)]
    assert empty_df.isEmpty() and empty_df.dtypes == df.dtypes


@pytest.mark.parametrize(
    "job", [ingestion.ingest_indicator_payloads, ingestion.ingest_anomaly_files]
)
def test_ingestion_falls_back_to_cache_when_input_is_missing(
    spark, small_data, tmp_path, job
):
    first_run_rows = collect_sorted(job(spark, small_data, tmp_path / "out"))
    assert (
        first_run_rows
        and collect_sorted(job(spark, str(tmp_path / "nothing"), tmp_path / "out"))
        == first_run_rows
    )


def test_rejected_files_are_reported(spark, odd_data, tmp_path):
    ingestion.ingest_crop_files(spark, odd_data, tmp_path)
    report_df = spark.read.csv(
        str(tmp_path / "reports/rejected_crop_files.csv"), header=True
    )
    assert {"no header line", "no year header"} == {
        row.reason for row in report_df.collect()
    }


def test_csv_round_trip_is_lossless(spark, tmp_path):
    edge_case_strings = [
        None,
        "",
        " padded\t",
        'say "hi"',
        "a,b",
        "two\nlines",
        "crlf\r\n",
        "back\\slash",
        "\\N",
        "#",
        "Île",
    ]
    df = panel(
        spark,
        *(
            {"country": value, "yield": 0.1 + 0.2, "area": 1e-300}
            for value in edge_case_strings
        )
    )
    folder = Folder(spark, str(tmp_path))
    folder.write_csv("table", df)
    assert collect_sorted(folder.csv("table", df.schema)) == collect_sorted(df)


def test_versions_are_immutable_and_latest_is_sorted(spark, tmp_path):
    table = VersionedTable(Folder(spark, str(tmp_path)))
    v1_df = panel(spark, {})
    v2_df = panel(spark, {"year": 2003}, {"year": 2001, "crop": "z"}, {"year": 2001})
    assert table.publish(v1_df, "v1", {"quality": {"rows": 1}})
    assert table.publish(v2_df, "v2", {"quality": {"rows": 3}})
    assert not table.publish(v2_df, "v1", {"quality": {"rows": 3}})

    assert collect_sorted(table.read("v1")) == collect_sorted(v1_df)
    assert (
        collect_sorted(table.read())
        == collect_sorted(table.read("v2"))
        == collect_sorted(v2_df)
    )
    assert (table.report("quality", "v1"), table.report("quality")) == (
        {"rows": 1},
        {"rows": 3},
    )
    part_files = sorted(Path(tmp_path, "latest/rows.csv").glob("*.csv"))
    assert [
        row["row_id"]
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ] == ["3", "2", "1"]
    with pytest.raises(ValueError):
        table.publish(v1_df, "../v3", {})


def test_partially_written_version_can_be_republished(spark, tmp_path):
    table = VersionedTable(Folder(spark, str(tmp_path)))
    panel(spark, {}).write.parquet(str(tmp_path / "versions/v1/rows.parquet"))
    with pytest.raises(FileNotFoundError):
        table.read("v1")
    assert table.publish(panel(spark, {}, {"year": 2001}), "v1", {})
    assert table.read("v1").count() == 2


def test_duplicate_header_gets_no_standard_name(spark, tmp_path):
    landed_file = {
        "file_id": 1,
        "drop_id": 1,
        "source_key": "fao",
        "body": "Area,Item,Year, AREA\nAland,rice,2000,5",
    }
    write_rows(tmp_path / "landed_files.parquet", tables.LANDED_FILES, [landed_file])
    resolved_df = ingestion.resolve_file_headers(spark, str(tmp_path))
    assert collect_sorted(
        resolved_df.filter("name_key = 'area'"), "column_no", "standard_name"
    ) == [(1, "country"), (4, None)]
    assert_matches_sql(resolved_df, RESOLVED_HEADERS, str(tmp_path))
