"""Streaming jobs that replay a stored table as a stream and return the contents of the sink.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes any new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yieldframe.domain import CLIMATE_COLUMNS, KEY_COLUMNS, TARGET
from yieldframe.operators.whatif import TypicalYields
from yieldframe.plans.workspace import Workspace
from yieldframe.runtime import run_in_parallel
from yieldframe.sources import tables
from yieldframe.sources.indicators import latest_indicators
from yieldframe.sources.stations import mean_hydrology
from yieldframe.streaming import feeds
from yieldframe.streaming.inbox import process_available, replay
from yieldframe.streaming.tables import StreamedTable


def stream_panel_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one valid report per key as reports arrive, and quarantine rejected reports with a reason."""
    folder = Workspace(spark, output_dir).streams / "panel_merge"
    reports_df = replay(data_dir, tables.CROP_PANEL, folder)
    return _run_and_read(
        StreamedTable(feeds.merge_reports(reports_df), folder / "panel", KEY_COLUMNS),
        StreamedTable(feeds.rejected_reports(reports_df), folder / "quarantine"),
    )


def stream_risk_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update yearly climate, yield and risk aggregates as reports arrive."""
    folder = Workspace(spark, output_dir).streams / "risk_monitor"
    reports_df = replay(
        data_dir, tables.CROP_PANEL, folder, ["year", *CLIMATE_COLUMNS, TARGET]
    )
    return _run_and_read(
        StreamedTable(feeds.yearly_risk(reports_df), folder / "figures", ["year"])
    )


def stream_whatif_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming what-if requests and compute a heuristic yield estimate for each."""
    folder = Workspace(spark, output_dir).streams / "whatif_scoring"
    requests_df, typical_yields = run_in_parallel(
        spark,
        [
            lambda: replay(data_dir, tables.WHATIF_REQUESTS, folder),
            lambda: TypicalYields.fit(tables.read_panel(spark, data_dir)),
        ],
    )
    estimate_yields = partial(feeds.estimated_requests, typical=typical_yields)
    return _run_and_read(
        StreamedTable(
            feeds.deduplicate_requests(requests_df),
            folder / "answers",
            finish=estimate_yields,
        )
    )


def stream_indicator_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest indicator values per country and year, allowing for out-of-order payloads."""
    folder = Workspace(spark, output_dir).streams / "indicator_cache"
    payloads_df = replay(data_dir, tables.INDICATOR_PAYLOADS, folder)
    return _run_and_read(
        StreamedTable(
            latest_indicators(payloads_df), folder / "cache", ["country", "year"]
        )
    )


def stream_hydrology_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update mean soil moisture and streamflow per country and year as readings arrive."""
    folder = Workspace(spark, output_dir).streams / "hydrology_means"
    readings_df = replay(data_dir, tables.HYDROLOGY_READINGS, folder)
    return _run_and_read(
        StreamedTable(
            mean_hydrology(readings_df).drop("country_code"),
            folder / "means",
            ["country", "year"],
        )
    )


def _run_and_read(
    result_table: StreamedTable, *side_outputs: StreamedTable
) -> DataFrame:
    process_available([table.writer() for table in (result_table, *side_outputs)])
    return result_table.read()
