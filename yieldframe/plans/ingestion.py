"""Ingestion jobs that convert each source type to its standard schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import STAPLE_CROPS
from yieldframe.plans.workspace import Workspace
from yieldframe.runtime import run_in_parallel, spread
from yieldframe.sources import (
    anomalies,
    catalogue,
    indicators,
    landed,
    panel_files,
    production,
    stations,
    tables,
)
from yieldframe.sources.tables import read_table

INDICATOR_CACHE = "indicator_cache"
ANOMALY_CACHE = "anomaly_cache"


def read_landed_files(spark: SparkSession, data_dir: str, source_key: str) -> DataFrame:
    """Read the ``file_id`` and ``body`` of one source's landed files."""
    files_df = read_table(spark, data_dir, tables.LANDED_FILES)
    return spread(
        files_df.filter(F.col("source_key") == source_key).select("file_id", "body")
    )


def ingest_crop_export(
    spark: SparkSession, data_dir: str, crops: Sequence[str] = STAPLE_CROPS
) -> DataFrame:
    """Load production, area and yield per country, year and crop from the production export."""
    export_df = tables.read_raw(
        spark, tables.require_table_path(spark, data_dir, tables.CROP_EXPORT)
    )
    return production.standardise_export(spread(export_df), crops)


def ingest_crop_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crops: Sequence[str] = STAPLE_CROPS,
) -> DataFrame:
    """Load production, area and yield per landed file (long or wide format). Invalid files are reported and skipped."""
    result = production.read_production_files(
        read_landed_files(spark, data_dir, "fao"), crops
    )
    return _report_rejections(Workspace(spark, output_dir), "crop", result)


def ingest_indicator_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest indicator values per country and year, or the last run's cache if payloads are missing."""
    workspace = Workspace(spark, output_dir)
    if tables.locate(spark, data_dir, tables.INDICATOR_PAYLOADS) is None:
        return workspace.tables.table(INDICATOR_CACHE)
    payloads_df = read_table(spark, data_dir, tables.INDICATOR_PAYLOADS)
    return workspace.tables.write_table(
        INDICATOR_CACHE, indicators.latest_indicators(payloads_df)
    )


def ingest_indicator_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the landed indicator files into one typed row per line and indicator."""
    result = indicators.read_indicator_files(
        read_landed_files(spark, data_dir, "world_bank")
    )
    return _report_rejections(Workspace(spark, output_dir), "indicator", result)


def ingest_anomaly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly series from each anomaly file, or from the last run's cache if landed files are missing."""
    workspace = Workspace(spark, output_dir)
    if tables.locate(spark, data_dir, tables.LANDED_FILES) is None:
        return anomalies.read_anomaly_files(workspace.tables.table(ANOMALY_CACHE)).rows
    result = anomalies.read_anomaly_files(read_landed_files(spark, data_dir, "nasa"))

    def write_anomalies() -> DataFrame:
        series_df = workspace.tables.write_table("anomalies", result.rows)
        workspace.tables.write_table(
            ANOMALY_CACHE, anomalies.to_standard_csv(series_df)
        )
        return series_df

    return run_in_parallel(
        spark,
        [write_anomalies, lambda: _report_rejections(workspace, "anomaly", result)],
    )[0]


def ingest_station_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rainfall per country and year across all stations."""
    raw_df = tables.read_raw(
        spark, tables.require_table_path(spark, data_dir, tables.STATION_RAINFALL)
    )
    return stations.mean_rainfall(
        tables.conform(spread(raw_df), tables.STATION_RAINFALL)
    )


def ingest_rainfall_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean rainfall per landed rainfall file, country and year."""
    result = stations.read_rainfall_files(read_landed_files(spark, data_dir, "noaa"))
    return _report_rejections(Workspace(spark, output_dir), "rainfall", result)


def ingest_hydrology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean soil moisture and streamflow per country and year across all monitoring sites."""
    return stations.mean_hydrology(
        read_table(spark, data_dir, tables.HYDROLOGY_READINGS)
    )


def ingest_hydrology_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean soil moisture and streamflow per landed hydrology file, country and year."""
    result = stations.read_hydrology_files(read_landed_files(spark, data_dir, "usgs"))
    return _report_rejections(Workspace(spark, output_dir), "hydrology", result)


def load_panel_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every line of the landed panel files into the panel schema and write the result as a typed table."""
    typed_df = panel_files.read_panel_files(read_landed_files(spark, data_dir, "panel"))
    return Workspace(spark, output_dir).tables.write_table("delivered_panel", typed_df)


def pick_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file to load for each data drop and source, or the reason none is available."""
    return catalogue.select_source_files(
        read_table(spark, data_dir, tables.LANDED_FILES)
    )


def resolve_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's header-to-column mapping, for debugging unexpectedly empty columns."""
    return landed.describe_headers(read_table(spark, data_dir, tables.LANDED_FILES))


def _report_rejections(
    workspace: Workspace, source_type: str, result: landed.IngestionResult
) -> DataFrame:
    workspace.save_csvs({f"rejected_{source_type}_files": lambda: result.rejected})
    return result.rows
