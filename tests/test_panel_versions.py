"""Panel snapshots share a single grouping and a single sort."""

import csv
from datetime import datetime

from tests.support import panel, collect_sorted
from tests.test_plans import explain_plan
from yieldframe.domain import DATA_COLUMNS, KEY_COLUMNS, ROW_ID
from yieldframe.operators.rows import (
    first_per_key,
    first_per_key_as_of,
    filter_reported_before,
)
from yieldframe.plans.integration import publish_panel_versions


def test_as_of_snapshots_keep_first_report_per_key_without_extra_shuffle(spark):
    report_years = [
        ("A", 2025),
        ("A", 2015),
        ("A", 2005),
        ("B", 2005),
        ("B", 2015),
        ("C", None),
        ("C", 2020),
        ("D", 2030),
    ]
    reports_df = panel(
        spark,
        *(
            {"country": country, "reported_at": year and datetime(year, 1, 1)}
            for country, year in report_years
        )
    )
    cutoffs = [datetime(year, 1, 1) for year in (2020, 2000, 2027, 2010, 2020)]
    columns = [ROW_ID, *DATA_COLUMNS]
    with first_per_key_as_of(reports_df.repartition(2), cutoffs, columns) as snapshots:
        assert [
            [row[0] for row in collect_sorted(snapshot)] for snapshot in snapshots
        ] == [[2, 4], [], [1, 4, 7], [3, 4], [2, 4]]
        assert collect_sorted(snapshots[2]) == collect_sorted(
            first_per_key(
                filter_reported_before(reports_df, cutoffs[2]).select(*columns)
            )
        )
        for downstream_df in (
            snapshots[0].orderBy(*KEY_COLUMNS),
            snapshots[2].groupBy(*KEY_COLUMNS).count(),
        ):
            assert (
                "Exchange"
                not in explain_plan(downstream_df).partition("InMemoryRelation")[0]
            )


def test_latest_part_files_are_globally_sorted(spark, small_data, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    publish_panel_versions(spark, small_data, tmp_path)
    part_files = sorted(tmp_path.glob("published/panel/latest/rows.csv/part-*"))
    keys = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            keys += [
                (int(row["year"]), row["country"], row["crop"])
                for row in csv.DictReader(csv_file)
            ]
    assert len(part_files) > 1 and keys == sorted(set(keys))
