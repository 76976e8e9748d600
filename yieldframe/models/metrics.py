"""Evaluate predictions against reported yields and blend models by score."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import TARGET
from yieldframe.functions.numeric import add_up
from yieldframe.operators.columns import aggregate_per_column
from yieldframe.operators.distributions import BINS, equal_width_bins
from yieldframe.runtime import create_small_df

ENSEMBLE = "ensemble"

# Keeps the percentage error finite where the yield is 0.
MAPE_OFFSET = 1e-5


def mse(prediction: Column) -> Column:
    """Return the mean squared error."""
    error = F.col(TARGET) - prediction
    return F.avg(error * error)


def rmse(prediction: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse(prediction))


def mae(prediction: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col(TARGET) - prediction))


def r2(prediction: Column) -> Column:
    """Return the coefficient of determination (R-squared), or null if the yield is constant."""
    return F.when(
        F.min(TARGET) < F.max(TARGET),
        1 - F.try_divide(mse(prediction), F.var_pop(TARGET)),
    )


def mape(prediction: Column) -> Column:
    """Return the mean absolute percentage error."""
    return 100 * F.avg(
        F.abs(F.try_divide(F.col(TARGET) - prediction, F.col(TARGET) + MAPE_OFFSET))
    )


METRICS = {"mse": mse, "rmse": rmse, "mae": mae, "r2": r2, "mape": mape}


def evaluate(scored_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Compute ``row_count`` and all ``METRICS`` for each model's prediction column in a single scan."""
    if not columns:
        schema = ", ".join(
            [
                "model string",
                "row_count bigint",
                *(f"{name} double" for name in METRICS),
            ]
        )
        return create_small_df(scored_df.sparkSession, [], schema)
    predictions = {name: scored_df[column] for name, column in columns.items()}
    return aggregate_per_column(
        scored_df, predictions, row_count=F.count, **METRICS
    ).withColumnRenamed("column_name", "model")


def blend_weights(scores: Mapping[str, float | None]) -> dict[str, float]:
    """Return weights proportional to the positive scores, or equal weights if no score is positive."""
    clipped_scores = {name: max(0.0, score or 0.0) for name, score in scores.items()}
    total = sum(clipped_scores.values())
    return {
        name: score / total if total else 1 / len(clipped_scores)
        for name, score in clipped_scores.items()
    }


def blend(columns: Mapping[str, str], weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the models' prediction columns."""
    return add_up(
        weight * F.col(columns[name]) for name, weight in weights.items()
    ).cast("double")


def residual_bins(stacked_df: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Bin each model's rows separately by residual and by prediction to show bias and heteroscedasticity."""
    residual = F.col(TARGET) - F.col("prediction")
    prediction = F.col("prediction")
    axes = (
        F.struct(F.lit(axis).alias("axis"), value.alias("value"))
        for axis, value in {"residual": residual, "prediction": prediction}.items()
    )
    values_df = stacked_df.select(
        "model", TARGET, "prediction", F.inline(F.array(*axes))
    )
    means = {"mean_residual": F.avg(residual), "mean_prediction": F.avg(prediction)}
    binned_df = equal_width_bins(values_df, ["model", "axis"], num_bins, **means)
    return binned_df.drop("bin_end", "mean")
