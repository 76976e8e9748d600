"""Tests for diffing a refreshed export against the previous build, and for pairwise source overlap."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations

from tests.support import reports, collect_sorted, write_rows
from yieldframe.operators.quality import compute_source_overlap
from yieldframe.plans.drops import compare_drop_versions, review_drop_refresh
from yieldframe.plans.workspace import Workspace
from yieldframe.runtime import create_small_df
from yieldframe.sources.tables import FALLBACK_PANEL, LANDED_FILES

HEADER = "Country,Crop,Year,Production,Area harvested\n"
RAIN = "country,year,rainfall\n"
# Drop 1 updates production, drop 2 gets an empty rainfall file, drop 3 is new and drop 4 has no eligible file.
FILES = [
    (
        1,
        "fao",
        "fao_crop_data.csv",
        HEADER + "".join(f"Aland,wheat,{year},8,2\n" for year in range(2000, 2005)),
    ),
    (2, "fao", "fao_crop_data.csv", HEADER + "Aland,wheat,2001,8,2"),
    (2, "noaa", "noaa_precipitation.csv", RAIN + "Aland,2001,500"),
    (
        *(1, "fao", "fao_crop_data.csv"),
        HEADER
        + "Aland,wheat,2000,8,\nAland,wheat,2001,8.000000000001,2\nAland,wheat,2002,10,2\n"
        "Aland,wheat,2004,8,2\nAland,wheat,2005,8,2",
    ),
    (2, "noaa", "noaa_precipitation.csv", RAIN),
    (3, "fao", "fao_production.csv", HEADER + "Aland,wheat,2000,6,3"),
    (1, "fao", "fao_production.csv", HEADER + "Aland,wheat,1999,1,1"),
    (4, "fao", "notes.csv", HEADER + "Aland,wheat,2000,1,1"),
]


def test_refresh_review_reports_changes_and_data_loss(spark, tmp_path):
    columns = ("drop_id", "source_key", "file_name", "body")
    files = [
        {"file_id": file_id, "folder": "raw", **dict(zip(columns, file))}
        for file_id, file in enumerate(FILES, 1)
    ]
    write_rows(tmp_path / "landed_files.parquet", LANDED_FILES, files)
    write_rows(tmp_path / "fallback_panel.parquet", FALLBACK_PANEL, reports({}))
    review_df = review_drop_refresh(
        spark, str(tmp_path), tmp_path / "out", datetime(2030, 1, 1)
    )
    assert collect_sorted(review_df.drop("country", "crop")) == [
        (1, 2000, 4, "fao", "changed", "area|yield", 4, 3, 5, 7, True),
        (1, 2001, 4, "fao", "unchanged", None, 4, 8.000000000001 / 2, 0, 0, False),
        (1, 2002, 4, "fao", "changed", "production|yield", 4, 5, 0, 0, False),
        (1, 2003, 4, "fao", "removed", None, 4, None, 0, None, True),
        (1, 2004, 4, "fao", "unchanged", None, 4, 4, 0, 0, False),
        (1, 2005, 4, "fao", "added", None, None, 4, None, 0, False),
        (2, 2001, 5, "noaa", "changed", "rainfall|data_sources_used", 4, 4, 0, 0, True),
        (3, 2000, 6, "fao", "added", None, None, 2, None, 5, False),
    ]

    diff_df = compare_drop_versions(
        Workspace(spark, tmp_path / "out"),
        "20300101T000000Z-before",
        "20300101T000000Z",
    )
    assert collect_sorted(diff_df) == collect_sorted(
        review_df.drop("file_id", "source_key")
    )
    versions_dir = tmp_path / "out/published/reviewed_drops/versions"
    assert (
        spark.read.json(f"{versions_dir}/20300101T000000Z/comparison.json").count() == 8
    )
    for suffix, expected_counts in {
        "-before": [(1, 5), (2, 1)],
        "": [(1, 5), (2, 1), (3, 1)],
    }.items():
        quality_df = spark.read.json(
            f"{versions_dir}/20300101T000000Z{suffix}/quality_report.json"
        ).filter("row_count > 0")
        assert collect_sorted(quality_df, "drop_id", "row_count") == expected_counts


def test_source_overlap_returns_all_pairs_for_600_sources(spark):
    rng = random.Random(5)
    rows = [
        (f"Land {rng.randrange(90)}", "rice", 2000, f"source {n % 600}")
        for n in range(2400)
    ]
    rows += [
        (None, "rice", 2000, "source 1"),
        (None, "rice", 2000, "source 2"),
        ("Land 1", "rice", 2000, None),
    ]
    countries_by_source = defaultdict(list)
    for country, *_, source in rows[:-1]:
        countries_by_source[source].append(country)
    expected = [
        (
            a,
            b,
            len(countries_by_source[a]),
            len(countries_by_source[b]),
            len(set(countries_by_source[a]) & set(countries_by_source[b]) - {None}),
        )
        for a, b in combinations(sorted(countries_by_source), 2)
    ]
    overlap_df = compute_source_overlap(
        create_small_df(
            spark, rows, "country string, crop string, year int, data_source string"
        )
    )
    assert (
        len(expected) == 179_700
        and sorted(zip(*overlap_df.toArrow().to_pydict().values())) == expected
    )
