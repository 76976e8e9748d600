"""Build, publish and audit the integrated table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import DATA_COLUMNS, KEY_COLUMNS, MEASURES, ROW_ID, STAPLE_CROPS
from yieldframe.operators import integration, quality
from yieldframe.operators.joins import measured
from yieldframe.operators.rows import first_per_key_as_of, drop_null_keys
from yieldframe.plans import ingestion
from yieldframe.plans.workspace import INTEGRATED, Workspace
from yieldframe.runtime import run_in_parallel, materialize, create_small_df, union_all
from yieldframe.sources import anomalies, tables
from yieldframe.sources.catalogue import CACHE, LOCAL_FILE, SOURCES
from yieldframe.sources.storage import Folder
from yieldframe.sources.versions import LATEST, VersionedTable, version_tag

BUILD_TIMESTAMPS = (datetime(2010, 1, 1), datetime(2020, 1, 1), datetime(2027, 1, 1))
SOURCE_TABLES = {
    "fao": tables.CROP_EXPORT,
    "world_bank": tables.INDICATOR_PAYLOADS,
    "nasa": tables.LANDED_FILES,
    "noaa": tables.STATION_RAINFALL,
    "usgs": tables.HYDROLOGY_READINGS,
}
# Source and column metadata published with every build.
DESCRIPTIONS = {
    "source_catalogue": {key: asdict(source) for key, source in SOURCES.items()},
    "data_dictionary": [
        {"column": name, "type": data_type, "description": description}
        for name, (data_type, description) in integration.DATA_DICTIONARY.items()
    ],
}

_COVERAGE_SCHEMA = "row_count bigint, country_count bigint, crop_count bigint, year_min int, year_max int"


class LoadedSource(NamedTuple):
    """A standardised source and its provenance. ``rows`` and ``location`` are None if the source is missing."""

    rows: DataFrame | None
    status: str
    location: str | None


def load_sources(
    workspace: Workspace,
    data_dir: str,
    crops: Sequence[str] = STAPLE_CROPS,
    skip: Sequence[str] = (),
) -> dict[str, LoadedSource]:
    """Load and standardise all five sources in parallel.

    Each source is read from its table, falling back to its cache, and is marked as missing if neither exists.
    """
    spark, root = workspace.spark, workspace.root.path
    readers = {
        "fao": lambda: materialize(
            ingestion.ingest_crop_export(spark, data_dir, crops)
        ),
        "world_bank": lambda: ingestion.ingest_indicator_payloads(
            spark, data_dir, root
        ),
        "nasa": lambda: measured(
            anomalies.anomaly_by_year(
                ingestion.ingest_anomaly_files(spark, data_dir, root)
            )
        ),
        "noaa": lambda: materialize(ingestion.ingest_station_rainfall(spark, data_dir)),
        "usgs": lambda: materialize(ingestion.ingest_hydrology(spark, data_dir)),
    }
    caches = {"world_bank": ingestion.INDICATOR_CACHE, "nasa": ingestion.ANOMALY_CACHE}

    def load_source(key: str) -> LoadedSource:
        if key not in skip and (
            path := tables.locate(spark, data_dir, SOURCE_TABLES[key])
        ):
            return LoadedSource(readers[key](), LOCAL_FILE, path)
        if (
            key not in skip
            and key in caches
            and workspace.tables.has(f"{caches[key]}.parquet")
        ):
            return LoadedSource(
                readers[key](), CACHE, f"{workspace.tables.path}/{caches[key]}.parquet"
            )
        return LoadedSource(None, SOURCES[key].missing_status, None)

    return dict(
        zip(
            SOURCES,
            run_in_parallel(spark, [partial(load_source, key) for key in SOURCES]),
        )
    )


def source_fingerprints(
    spark: SparkSession, data_dir: str
) -> dict[str, list[int | None]]:
    """Return a fingerprint of each input table, keyed by path, for detecting changes to any of its files."""
    candidate_paths = (
        tables.locate(spark, data_dir, table)
        for table in (*SOURCE_TABLES.values(), tables.FALLBACK_PANEL)
    )
    paths = [path for path in candidate_paths if path]
    return dict(
        zip(
            paths,
            run_in_parallel(spark, [Folder(spark, path).fingerprint for path in paths]),
        )
    )


def run_integration(
    workspace: Workspace,
    data_dir: str,
    crops: Sequence[str] = STAPLE_CROPS,
    skip: Sequence[str] = (),
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the integrated table and publish it with its catalogue, data dictionary, lineage and quality report.

    ``skip`` lists sources to treat as missing; include "fallback" to disable imputation from the fallback panel.
    """
    spark, run_time = workspace.spark, run_time or datetime.now(timezone.utc)
    loaded_sources = load_sources(workspace, data_dir, crops, skip)

    def build_table_and_report() -> tuple[DataFrame, dict[str, Any]]:
        df = workspace.tables.write_table(
            INTEGRATED,
            integration.integrate(
                _build_sources(spark, data_dir, loaded_sources, skip)
            ),
        )
        return df, quality_document(df)

    (integrated_df, report), lineage = run_in_parallel(
        spark,
        [build_table_and_report, lambda: _build_lineage(loaded_sources, run_time)],
    )
    metadata = {**DESCRIPTIONS, "lineage": lineage, "quality_report": report}
    VersionedTable(workspace.published / INTEGRATED).publish(
        integrated_df, version_tag(run_time), metadata
    )
    return integrated_df


def integrate_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all sources into a versioned country-year-crop table, imputing nulls and recording provenance."""
    return run_integration(Workspace(spark, output_dir), data_dir)


def integrate_on_fallback_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the integration without the FAO production export, using the fallback panel as the base table."""
    return run_integration(Workspace(spark, output_dir), data_dir, skip=["fao"])


def source_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return coverage statistics for each standardised source.

    Also writes a JSON lineage report that adds each source's status, columns, location and capture time.
    """
    workspace = Workspace(spark, output_dir)
    lineage = _build_lineage(
        load_sources(workspace, data_dir), datetime.now(timezone.utc)
    )
    workspace.reports.write_document("lineage", lineage)
    rows = [(entry["source_key"], *entry["coverage"].values()) for entry in lineage]
    return create_small_df(spark, rows, f"source_key string, {_COVERAGE_SCHEMA}")


def integration_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_valid_year: int = quality.LAST_VALID_YEAR,
) -> DataFrame:
    """Compare the integrated table with the raw panel on completeness, key uniqueness and year validity."""
    workspace = Workspace(spark, output_dir)

    def profile_integrated_table() -> dict[str, Any]:
        sources = _build_sources(spark, data_dir, load_sources(workspace, data_dir))
        return quality_document(
            materialize(integration.integrate(sources)), last_valid_year
        )

    def profile_raw_panel() -> dict[str, Any]:
        return quality_document(tables.read_panel(spark, data_dir), last_valid_year)

    reports = dict(
        zip(
            ("integrated", "raw_panel"),
            run_in_parallel(spark, [profile_integrated_table, profile_raw_panel]),
        )
    )
    workspace.reports.write_document("quality_report", reports)
    score_schema = "completeness_score double, uniqueness_score double, temporal_validity_score double, quality_score double"
    rows = [(name, *report["summary"].values()) for name, report in reports.items()]
    return create_small_df(
        spark,
        rows,
        f"dataset string, {_COVERAGE_SCHEMA}, duplicate_keys bigint, {score_schema}",
    )


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the integrated table without its mostly null columns and return null statistics for every column."""
    workspace = Workspace(spark, output_dir)
    integrated_df = materialize(
        integration.integrate(
            _build_sources(spark, data_dir, load_sources(workspace, data_dir))
        )
    )
    is_sparse = quality.is_sparse(F.col("null_count"), F.col("row_count"))
    report_df = quality.missing_values(integrated_df).withColumn("dropped", is_sparse)
    column_stats = report_df.collect()
    sparse_columns = [row.column_name for row in column_stats if row.dropped]
    workspace.tables.write_table(
        "integrated_pruned", integrated_df.drop(*sparse_columns)
    )
    return create_small_df(spark, column_stats, report_df.schema)


def synthetic_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the integrated table is imputed from synthetic data, per year, crop and measure."""
    loaded_sources = load_sources(Workspace(spark), data_dir)
    return integration.summarise_fill_counts(
        integration.merge_sources(_build_sources(spark, data_dir, loaded_sources))
    )


def backfill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the raw panel from station rainfall first, then from the fallback panel."""
    return integration.backfill(
        tables.read_panel(spark, data_dir).select(
            ROW_ID, *KEY_COLUMNS, *MEASURES, "synthetic_data_used"
        ),
        ingestion.ingest_station_rainfall(spark, data_dir),
        tables.read_table(spark, data_dir, tables.FALLBACK_PANEL),
    )


def publish_panel_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = BUILD_TIMESTAMPS,
) -> DataFrame:
    """Publish a panel snapshot as of each UTC cutoff (exclusive), then read back those versions and the latest."""
    versioned_table = VersionedTable(Workspace(spark, output_dir).published / "panel")
    reports_df = drop_null_keys(tables.read_panel(spark, data_dir))
    tags = [version_tag(cutoff) for cutoff in cutoffs]
    with first_per_key_as_of(
        reports_df, cutoffs, [ROW_ID, *DATA_COLUMNS], versioned_table.order
    ) as snapshots:
        quality_reports = run_in_parallel(
            spark, [partial(quality_document, snapshot_df) for snapshot_df in snapshots]
        )
        for tag, snapshot_df, quality_report in zip(tags, snapshots, quality_reports):
            versioned_table.publish(
                snapshot_df, tag, {"quality_report": quality_report}
            )
    readers = [
        partial(versioned_table.read_labelled, tag)
        for tag in dict.fromkeys([*tags, LATEST])
    ]
    return union_all(run_in_parallel(spark, readers))


def quality_document(
    df: DataFrame, last_valid_year: int = quality.LAST_VALID_YEAR
) -> dict[str, Any]:
    """Return a table's quality scores and the percentage of missing values in each column."""
    summary_df = quality.panel_quality(df, last_valid_year)
    null_stats_df = quality.missing_values(df)
    (scores,), column_stats = run_in_parallel(
        df.sparkSession, [summary_df.collect, null_stats_df.collect]
    )
    return {
        "summary": scores.asDict(),
        "missing_pct": {row.column_name: row.missing_pct for row in column_stats},
    }


def _build_sources(
    spark: SparkSession,
    data_dir: str,
    loaded_sources: Mapping[str, LoadedSource],
    skip: Sequence[str] = (),
) -> integration.Sources:
    has_fallback = "fallback" not in skip and tables.locate(
        spark, data_dir, tables.FALLBACK_PANEL
    )
    return integration.Sources(
        production=loaded_sources["fao"].rows,
        indicators=loaded_sources["world_bank"].rows,
        anomalies=loaded_sources["nasa"].rows,
        rainfall=loaded_sources["noaa"].rows,
        hydrology=loaded_sources["usgs"].rows,
        fallback=(
            tables.read_table(spark, data_dir, tables.FALLBACK_PANEL)
            if has_fallback
            else None
        ),
    )


def _build_lineage(
    loaded_sources: Mapping[str, LoadedSource], captured_at: datetime
) -> list[dict[str, Any]]:
    source_dfs = {
        key: source.rows
        for key, source in loaded_sources.items()
        if source.rows is not None
    }
    coverage_dfs = [
        quality.coverage(df).select(F.lit(key).alias("key"), F.struct("*"))
        for key, df in source_dfs.items()
    ]
    coverage_by_source = (
        {key: coverage.asDict() for key, coverage in union_all(coverage_dfs).collect()}
        if coverage_dfs
        else {}
    )

    def build_empty_coverage(key: str) -> dict[str, int | None]:
        counts = {
            "country_count": None if key == "nasa" else 0,
            "crop_count": 0 if key == "fao" else None,
        }
        return {"row_count": 0, **counts, "year_min": None, "year_max": None}

    return [
        {
            "source_key": key,
            "status": source.status,
            "location": source.location,
            "captured_at": captured_at.isoformat(),
            "columns": source_dfs[key].columns if key in source_dfs else [],
            "coverage": coverage_by_source.get(key, build_empty_coverage(key)),
        }
        for key, source in loaded_sources.items()
    ]
