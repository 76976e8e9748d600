"""Run the pipeline from sources to yield forecast in five persisted stages, resumable after any interruption."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import DATA_COLUMNS, KEY_COLUMNS, ROW_ID
from yieldframe.models.regressors import MODELS, Settings
from yieldframe.models.saved import DEFAULT_MODEL
from yieldframe.operators.columns import null_count, row_count, summarise
from yieldframe.operators.impute import fill_constants
from yieldframe.operators.integration import CONTEXT_COLUMNS
from yieldframe.operators.quality import FIRST_VALID_YEAR, LAST_VALID_YEAR, is_sparse
from yieldframe.operators.scenarios import for_each_crop
from yieldframe.plans.cleaning import run_cleaning
from yieldframe.plans.features import run_features
from yieldframe.plans.forecasting import world_scenarios
from yieldframe.plans.integration import run_integration, source_fingerprints
from yieldframe.plans.training import run_training
from yieldframe.plans.workspace import CLEANED, INTEGRATED, Workspace
from yieldframe.runtime import get_option

STAGES = ("integrate", "clean", "features", "train", "forecast")
FORECAST = "forecast"


def sources_to_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = MODELS[DEFAULT_MODEL],
) -> DataFrame:
    """Integrate, clean, derive features, train and forecast staple yields per scenario.

    Stages already completed in ``output_dir`` with the same source files and settings are skipped.
    """
    workspace = Workspace(spark, output_dir)
    run_stages(
        workspace, data_dir, unfinished_stages(workspace, data_dir, settings), settings
    )
    return workspace.tables.table(FORECAST)


def run_stages(
    workspace: Workspace,
    data_dir: str,
    stages: Sequence[str] = STAGES,
    settings: Settings = MODELS[DEFAULT_MODEL],
) -> None:
    """Run the given stages, each on the persisted output of the previous stage.

    A stage's completion marker is cleared before it starts and written once all its output is persisted.
    The marker records the stage's external inputs and the upstream run tokens, so changing the input or
    settings, or rerunning a stage, also invalidates the downstream stages.
    """
    jobs = {
        "integrate": lambda: run_integration(workspace, data_dir),
        "clean": lambda: run_cleaning(
            workspace, as_panel(workspace.tables.table(INTEGRATED))
        ),
        "features": lambda: run_features(workspace),
        "train": lambda: run_training(
            workspace, {DEFAULT_MODEL: settings}, cross_validate=False
        ),
        "forecast": lambda: run_trained_forecast(workspace),
    }
    stage_inputs = _get_stage_inputs(workspace, data_dir, settings)
    tokens = _completed_stage_tokens(workspace, stage_inputs)
    for stage in stages:
        job = get_option(jobs, stage, "stage")
        stage_index = STAGES.index(stage)
        if stage_index > len(tokens):
            raise FileNotFoundError(
                f"Stage {STAGES[len(tokens)]!r} has not finished on this input and settings."
            )
        if stage_index < len(tokens):
            workspace.reports.write_document(f"stages/{stage}", {})
        job()
        tokens[stage_index:] = [uuid.uuid4().hex]
        workspace.reports.write_document(
            f"stages/{stage}", {"tokens": tokens, "given": stage_inputs.get(stage)}
        )


def unfinished_stages(
    workspace: Workspace, data_dir: str, settings: Settings = MODELS[DEFAULT_MODEL]
) -> Sequence[str]:
    """Return the first stage without a valid completion marker for these sources and settings, and all later stages."""
    return STAGES[
        len(
            _completed_stage_tokens(
                workspace, _get_stage_inputs(workspace, data_dir, settings)
            )
        ) :
    ]


def as_panel(integrated_df: DataFrame) -> DataFrame:
    """Filter the integrated rows to valid years and convert them to the panel schema for cleaning.

    Sparse context columns are dropped and the rest are mean-imputed. Keys are already unique,
    so the row ID, normally used to order duplicates, is just a hash of the key.
    """
    valid_years_df = integrated_df.filter(
        F.col("year").between(FIRST_VALID_YEAR, LAST_VALID_YEAR)
    )
    context_stats = summarise(
        valid_years_df, CONTEXT_COLUMNS, nulls=null_count, rows=row_count, mean=F.avg
    )
    means = {
        name: stats.mean
        for name, stats in context_stats.items()
        if not is_sparse(stats.nulls, stats.rows)
    }
    imputed_df = fill_constants(valid_years_df, means).withColumnRenamed(
        "base_data_source", "data_source"
    )
    return imputed_df.select(
        F.xxhash64(*KEY_COLUMNS).alias(ROW_ID), *DATA_COLUMNS, *means
    )


def run_trained_forecast(
    workspace: Workspace, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Predict and persist per-scenario yields for an average country using the workspace's latest model."""
    version = workspace.model_store.version()
    scenarios_df = for_each_crop(world_scenarios(workspace.tables.table(CLEANED)))
    forecast = version.model(model_name).predict(
        version.data.statistics.add_features(scenarios_df), "predicted_yield"
    )
    return workspace.tables.write_table(
        FORECAST, forecast.select(*scenarios_df.columns, "predicted_yield")
    )


def _get_stage_inputs(
    workspace: Workspace, data_dir: str, settings: Settings
) -> dict[str, Any]:
    """Return the external inputs (source fingerprints and model settings), keyed by stage."""
    return {
        "integrate": source_fingerprints(workspace.spark, data_dir),
        "train": asdict(settings),
    }


def _completed_stage_tokens(
    workspace: Workspace, stage_inputs: Mapping[str, Any]
) -> list[str]:
    """Return the run token of each completed stage, stopping at the first missing or stale completion marker."""
    tokens = []
    for stage in STAGES:
        marker = workspace.reports.document(f"stages/{stage}", missing_ok=True)
        if (
            not marker
            or marker["tokens"][:-1] != tokens
            or marker.get("given") != stage_inputs.get(stage)
        ):
            break
        tokens = marker["tokens"]
    return tokens
