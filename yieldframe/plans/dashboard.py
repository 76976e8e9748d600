"""Jobs that build the dashboard's chart tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.operators import distributions, statistics
from yieldframe.operators.cleaning import CleaningPipeline
from yieldframe.operators.rows import Selection
from yieldframe.plans.workspace import CLEANED, Workspace
from yieldframe.runtime import run_in_parallel, create_small_df, union_all
from yieldframe.sources.tables import CROP_PANEL, read_table

CHARTS = {
    "yearly_trends": statistics.means_by_year,
    "crop_yearly_yield": statistics.yield_by_year_and_crop,
    "yield_boxes": distributions.yield_boxes,
    "yield_violins": distributions.yield_violins,
    "country_comparison": statistics.compare_countries,
    "correlation_matrix": lambda df: statistics.correlate_all(df).filter(
        "pair_count > 0"
    ),
}


def run_dashboard(
    workspace: Workspace, selection: Selection = Selection()
) -> DataFrame:
    """Refresh the dashboard from the stored cleaned table, writing empty tables if it does not exist yet."""
    table_exists = workspace.tables.has(f"{CLEANED}.parquet")
    cleaned_df = (
        workspace.tables.table(CLEANED)
        if table_exists
        else create_small_df(workspace.spark, [], CROP_PANEL.schema)
    )
    return _refresh(workspace, cleaned_df, selection)


def refresh_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Write the chart tables for ``selection`` and return summary metrics for both it and the full cleaned panel."""
    return _refresh(
        Workspace(spark, output_dir), _load_cleaned_or_empty(spark, data_dir), selection
    )


def dashboard_yield_violins(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return each selected crop's yield density and box plot statistics. The panel is cleaned before filtering."""
    return distributions.yield_violins(
        selection.apply(_load_cleaned_or_empty(spark, data_dir))
    )


def _load_cleaned_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleaningPipeline(
        read_table(spark, data_dir, CROP_PANEL, missing_ok=True).drop("reported_at")
    ).survivors


def _refresh(
    workspace: Workspace, cleaned_df: DataFrame, selection: Selection
) -> DataFrame:
    selected_df = selection.apply(cleaned_df)

    def write_summary_metrics() -> DataFrame:
        metrics_df = union_all(
            statistics.compute_summary_metrics(df).select(
                F.lit(scope).alias("scope"), "*"
            )
            for scope, df in {"all": cleaned_df, "selection": selected_df}.items()
        )
        return workspace.save_summary("dashboard/headlines", metrics_df, "scope")

    charts = {
        f"dashboard/{name}": partial(build_chart, selected_df)
        for name, build_chart in CHARTS.items()
    }
    return run_in_parallel(
        workspace.spark, [write_summary_metrics, partial(workspace.save_csvs, charts)]
    )[0]
