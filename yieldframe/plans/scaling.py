"""Fit, save and apply feature scalers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import CLIMATE_COLUMNS, MEASURES, ROW_ID
from yieldframe.operators.cleaning import CleaningPipeline
from yieldframe.operators.scaling import METHODS, Scaler
from yieldframe.plans.cleaning import load_cleaned_rows, read_raw_reports
from yieldframe.plans.workspace import CLEANED, PROCESSED, Workspace
from yieldframe.runtime import run_in_parallel, create_small_df, union_all
from yieldframe.sources.storage import Folder
from yieldframe.sources.tables import WHATIF_REQUESTS, read_panel, read_table


def scaler_folder(workspace: Workspace, method: str = "standard") -> Folder:
    """Return the workspace folder for the given method's scaler."""
    return workspace.models / f"{method}_scaling"


def run_scaling(workspace: Workspace, method: str = "standard") -> DataFrame:
    """Fit a scaler on the cleaned table, save it, and write the scaled rows to the processed table."""
    cleaned_df = workspace.tables.table(CLEANED)
    scaler = Scaler.fit(cleaned_df, method)
    scaler.save(scaler_folder(workspace, method))
    return workspace.tables.write_table(PROCESSED, scaler.transform(cleaned_df))


def clean_and_scale_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "standard",
) -> DataFrame:
    """Clean the panel and scale its numeric features, leaving the yield unscaled."""
    workspace = Workspace(spark, output_dir)
    workspace.tables.write_table(
        CLEANED, CleaningPipeline(read_raw_reports(spark, data_dir)).cleaned
    )
    return run_scaling(workspace, method)


def scale_robust_minmax(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = ("robust", "minmax")
) -> DataFrame:
    """Scale the raw panel with each method and union the results for comparison."""
    panel_df = read_panel(spark, data_dir)
    return union_all(
        scaler.transform(panel_df).select(
            ROW_ID, F.lit(scaler.method).alias("method"), "year", *MEASURES
        )
        for scaler in run_in_parallel(
            spark, [partial(Scaler.fit, panel_df, method) for method in methods]
        )
    )


def scaler_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one scaler per method on the raw panel, and return the fitted parameters."""
    workspace = Workspace(spark, output_dir)
    panel_df = read_panel(spark, data_dir)

    def fit_and_save(method: str) -> Scaler:
        scaler = Scaler.fit(panel_df, method)
        scaler.save(scaler_folder(workspace, method))
        return scaler

    scalers = run_in_parallel(
        spark, [partial(fit_and_save, method) for method in METHODS]
    )
    rows = [
        (scaler.method, name, *params)
        for scaler in scalers
        for name, params in scaler.scales.items()
    ]
    schema = "method string, column_name string, value_count bigint, center double, spread double"
    return create_small_df(spark, rows, schema)


def scale_new_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale each distinct request's climate columns with a scaler fitted on the cleaned panel, saved and reloaded."""
    folder = scaler_folder(Workspace(spark, output_dir))
    Scaler.fit(load_cleaned_rows(spark, data_dir)).save(folder)
    requests_df = read_table(spark, data_dir, WHATIF_REQUESTS).select(
        "request_id", *CLIMATE_COLUMNS
    )
    return Scaler.load(folder).transform(requests_df.dropDuplicates(["request_id"]))
