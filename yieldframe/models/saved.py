"""Score rows with the saved climate models, which are trained externally and stored as a table of trees."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import CLIMATE_COLUMNS, TARGET
from yieldframe.functions.arrays import vector
from yieldframe.functions.climate import crop_interactions
from yieldframe.functions.numeric import all_not_null
from yieldframe.models.trees import TreeModel, load_models
from yieldframe.operators.features import CROP_FEATURES
from yieldframe.operators.rows import within_bounds
from yieldframe.runtime import get_option, spread
from yieldframe.sources.tables import SAVED_TREES, read_table

DEFAULT_MODEL = "sampled_boosting"
SCORING_INPUTS = ("crop", *CLIMATE_COLUMNS)
SAVED_FEATURES = (*CLIMATE_COLUMNS, *CROP_FEATURES)


def load_saved_models(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> dict[str, TreeModel]:
    """Load all saved models, keyed by name."""
    return load_models(
        read_table(spark, data_dir, SAVED_TREES, missing_ok), SAVED_FEATURES
    )


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> TreeModel:
    """Load a saved model by name, raising an error if the name is unknown."""
    return get_option(load_saved_models(spark, data_dir), name, "model")


def saved_feature_vector() -> Column:
    """Return the ``SAVED_FEATURES`` vector, or null if the crop or any climate value is missing."""
    return F.when(
        all_not_null(SCORING_INPUTS),
        vector([*CLIMATE_COLUMNS, *crop_interactions().values()]),
    )


def filter_scorable_rows(df: DataFrame) -> DataFrame:
    """Keep rows where the crop and all climate columns are non-null."""
    return spread(df.filter(all_not_null(SCORING_INPUTS)))


def filter_evaluation_rows(df: DataFrame) -> DataFrame:
    """Keep rows valid for evaluation: a non-null crop, with climate and yield values within bounds."""
    return spread(
        df.filter(F.isnotnull("crop") & within_bounds([*CLIMATE_COLUMNS, TARGET]))
    )


def with_predictions(
    df: DataFrame, models: Mapping[str, TreeModel]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with one prediction column per model, and a mapping from model name to column name."""
    columns = {name: f"prediction_{position}" for position, name in enumerate(models)}
    for name, model in models.items():
        df = model.with_prediction(df, saved_feature_vector(), columns[name])
    return df, columns


def stack_predictions(scored_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Unpivot the prediction columns into one ``prediction`` per input row and ``model``."""
    entries = [
        F.struct(F.lit(name), F.col(column).alias("prediction"))
        for name, column in columns.items()
    ]
    stacked = F.inline(
        F.array(*entries).cast("array<struct<model: string, prediction: double>>")
    )
    return scored_df.select(
        *(name for name in scored_df.columns if name not in columns.values()), stacked
    )
