"""Scoring, evaluation, ensembling and explainability jobs for the saved climate models."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import ROW_ID, TARGET
from yieldframe.models import metrics, saved, shapley
from yieldframe.models.saved import DEFAULT_MODEL
from yieldframe.models.trees import TreeModel
from yieldframe.plans.cleaning import load_cleaned_rows
from yieldframe.plans.workspace import Workspace
from yieldframe.runtime import materialize, scratch_tables, create_small_df
from yieldframe.sources.tables import read_panel


def predict_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's prediction for every report with non-null crop and climate columns."""
    scorable_df = saved.filter_scorable_rows(read_panel(spark, data_dir))
    scored_df, prediction_columns = saved.with_predictions(
        scorable_df, saved.load_saved_models(spark, data_dir)
    )
    return saved.stack_predictions(scored_df, prediction_columns).select(
        ROW_ID, "model", "prediction"
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's error metrics against the reported yields that are within physical bounds."""
    return metrics.evaluate(*_predict_valid_rows(spark, data_dir))


def weighted_ensemble(
    spark: SparkSession, data_dir: str, first_test_year: int = 2020
) -> DataFrame:
    """Weight the saved models by R2 before ``first_test_year``, then evaluate them and the ensemble on the rest."""
    scored_df, prediction_columns = _predict_valid_rows(spark, data_dir)
    validation_metrics_df = metrics.evaluate(
        scored_df.filter(F.col("year") < first_test_year), prediction_columns
    )
    r2_by_model = dict(validation_metrics_df.select("model", "r2").collect())
    weights = metrics.blend_weights(r2_by_model)
    test_df = scored_df.filter(F.col("year") >= first_test_year).withColumn(
        "blended", metrics.blend(prediction_columns, weights)
    )
    weights_df = create_small_df(
        spark,
        [(name, r2_by_model[name], weights[name]) for name in prediction_columns],
        "model string, validation_r2 double, weight double",
    )
    return (
        metrics.evaluate(test_df, {**prediction_columns, metrics.ENSEMBLE: "blended"})
        .join(F.broadcast(weights_df), "model", "left")
        .selectExpr(
            *weights_df.columns,
            "row_count AS test_rows",
            "r2 AS test_r2",
            "rmse",
            "mae",
            "mape"
        )
    )


def residual_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's residual histogram and its mean residual per prediction bin."""
    scored_df, prediction_columns = _predict_valid_rows(spark, data_dir)
    predictions_df = materialize(scored_df.select(TARGET, *prediction_columns.values()))
    return metrics.residual_bins(
        saved.stack_predictions(predictions_df, prediction_columns)
    )


def shapley_attributions(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Decompose each report's prediction into a base value and an exact Shapley value per feature."""
    model = saved.load_saved_model(spark, data_dir, model_name)
    scorable_df = saved.filter_scorable_rows(read_panel(spark, data_dir))
    return (
        shapley.with_attributions(scorable_df, model, saved.saved_feature_vector())
        .select("*", F.posexplode_outer("attributions").alias("index", "attribution"))
        .select(
            ROW_ID,
            F.get(F.lit(list(model.features)), "index").alias("feature"),
            F.get("feature_values", "index").alias("feature_value"),
            "attribution",
            F.lit(shapley.base_value(model)).alias("base_value"),
            "prediction",
        )
    )


class Explanation(NamedTuple):
    """A model's features ranked by mean absolute attribution, and the binned attributions of each feature."""

    ranking: DataFrame
    beeswarm: DataFrame


def run_explanation(
    workspace: Workspace, cleaned_df: DataFrame, model: TreeModel
) -> Explanation:
    """Compute attributions for the cleaned rows once, and write the feature importance and beeswarm reports."""
    scored_df = shapley.with_attributions(
        saved.filter_scorable_rows(cleaned_df), model, saved.saved_feature_vector()
    )
    with scratch_tables(workspace.spark) as write_scratch_table:
        attributions_df = write_scratch_table(
            scored_df.select("feature_values", "attributions", "prediction")
        )
        importance_df = shapley.feature_importance(attributions_df, model.features)
        report_df = importance_df.select(
            "feature", "row_count", "importance", "importance_rank"
        )
        ranking_df = workspace.save_summary(
            "feature_importance", report_df, "importance_rank"
        )
        rank_lookup_df = F.broadcast(ranking_df.select("feature", "importance_rank"))
        bins_df = shapley.attribution_bins(attributions_df, model.features).join(
            rank_lookup_df, "feature"
        )
        return Explanation(
            ranking_df,
            workspace.save_summary("attribution_beeswarm", bins_df, "importance_rank"),
        )


def explain_yield_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Rank a saved model's features by importance over the whole cleaned panel."""
    return _explain_saved_model(
        Workspace(spark, output_dir), data_dir, model_name
    ).ranking


def attribution_beeswarm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Return each feature's attribution distribution, showing which values raise or lower the predicted yield."""
    return _explain_saved_model(
        Workspace(spark, output_dir), data_dir, model_name
    ).beeswarm


def _explain_saved_model(
    workspace: Workspace, data_dir: str, model_name: str
) -> Explanation:
    model = saved.load_saved_model(workspace.spark, data_dir, model_name)
    return run_explanation(
        workspace, load_cleaned_rows(workspace.spark, data_dir), model
    )


def _predict_valid_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    valid_df = saved.filter_evaluation_rows(read_panel(spark, data_dir))
    return saved.with_predictions(valid_df, saved.load_saved_models(spark, data_dir))
