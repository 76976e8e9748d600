"""Batch jobs for climate risk scoring and what-if analysis."""

from pyspark.sql import DataFrame, SparkSession

from yieldframe.domain import ROW_ID
from yieldframe.functions.climate import stress_components
from yieldframe.models.saved import load_saved_models
from yieldframe.operators import whatif
from yieldframe.operators.risk import with_risk
from yieldframe.plans.cleaning import load_cleaned_rows
from yieldframe.plans.workspace import Workspace
from yieldframe.sources.tables import WHATIF_REQUESTS, read_panel, read_table


def run_whatif_requests(
    workspace: Workspace, cleaned_df: DataFrame, data_dir: str
) -> DataFrame:
    """Score the requests in ``data_dir`` with any saved models found there and write the results."""
    requests_df = read_table(workspace.spark, data_dir, WHATIF_REQUESTS)
    models = load_saved_models(workspace.spark, data_dir, missing_ok=True)
    return workspace.tables.write_table(
        "whatif_answers", whatif.answer_requests(requests_df, cleaned_df, models)
    )


def answer_whatif_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each request's yield with the requested model, score its risk and compare it to the cleaned history."""
    return run_whatif_requests(
        Workspace(spark, output_dir), load_cleaned_rows(spark, data_dir), data_dir
    )


def panel_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the food-security risk and the stress from each climate variable for every panel row."""
    stress_columns = stress_components()
    scored_df = with_risk(read_panel(spark, data_dir)).withColumns(stress_columns)
    return scored_df.select(ROW_ID, "risk_score", "risk_band", *stress_columns)


def sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of estimated yield and risk to each climate variable, per country and staple crop."""
    return whatif.sweep_climate(read_panel(spark, data_dir))


def historical_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical staple crop yields for each country in the requests."""
    return whatif.country_context(
        read_panel(spark, data_dir), read_table(spark, data_dir, WHATIF_REQUESTS)
    )
