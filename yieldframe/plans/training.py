"""Train, validate and persist yield models. Every job defaults to the full-size ``MODELS``.

Jobs with the same ``output_dir`` share a model store, so prepared inputs and fitted models are reused
instead of recomputed.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import KEY_COLUMNS, MEASURES, ROW_ID, TARGET
from yieldframe.functions.arrays import vector
from yieldframe.functions.numeric import double
from yieldframe.models import metrics, shapley
from yieldframe.models.matrix import TEST, TRAIN
from yieldframe.models.regressors import MODELS, Settings
from yieldframe.models.saved import DEFAULT_MODEL
from yieldframe.models.store import Models, TrainingData, Version
from yieldframe.models.trainer import Trainer
from yieldframe.models.validation import (
    CURVE_SIZES,
    ROW_COLUMNS,
    CrossValidation,
    mean_and_std,
)
from yieldframe.operators.cleaning import CleaningPipeline
from yieldframe.operators.features import engineer_features
from yieldframe.plans.features import request_features
from yieldframe.plans.workspace import ENGINEERED, Workspace
from yieldframe.runtime import (
    get_option,
    run_in_parallel,
    create_small_df,
    spread,
    store,
)
from yieldframe.sources.tables import read_panel
from yieldframe.sources.versions import LATEST

OUT_OF_FOLD = "out_of_fold_predictions"
CURVE_MODELS = {name: MODELS[name] for name in ("random_forest", "sampled_boosting")}

_REPORT_SCHEMA = (
    "model string, trees int, max_depth int, train_rows bigint, test_rows bigint, train_r2 double, test_r2 double, "
    "cv_r2_mean double, cv_r2_std double, rmse double, mae double, mape double, weight double"
)
_FOLDS_SCHEMA = "model string, fold int, fit_rows bigint, validation_rows bigint, r2 double, cv_r2_mean double, cv_r2_std double"
_CURVES_SCHEMA = (
    "model string, size_pct int, mean_fit_rows double, train_r2_mean double, train_r2_std double, "
    "validation_r2_mean double, validation_r2_std double"
)


def prepare_training_data(workspace: Workspace, panel: DataFrame) -> TrainingData:
    """Clean a raw panel and engineer its features, reusing the model store's cached result if there is one."""

    def build_features(raw_df: DataFrame) -> DataFrame:
        cleaned_df = CleaningPipeline(
            raw_df.select(ROW_ID, *KEY_COLUMNS, *MEASURES)
        ).cleaned
        return engineer_features(
            cleaned_df.select(ROW_ID, *KEY_COLUMNS, *MEASURES, "outlier_score"), store
        )

    return workspace.model_store.prepare(panel, build_features)


def load_engineered_data(workspace: Workspace) -> TrainingData:
    """Load training data from the persisted engineered table."""
    return workspace.model_store.prepare(workspace.tables.table(ENGINEERED))


def get_or_train_models(
    workspace: Workspace, panel: DataFrame, models: Models, name: str | None = None
) -> Version:
    """Return a version with all ``models``, or just ``name``, training on the raw panel if needed."""
    selected_models = {name: get_option(models, name, "model")} if name else models
    return workspace.model_store.publish(
        prepare_training_data(workspace, panel), selected_models
    ).version


@contextmanager
def validation_of(data: TrainingData) -> Iterator[CrossValidation]:
    """Yield a ``CrossValidation`` backed by the training data's matrix and ledger."""
    with Trainer.on(data.matrix) as trainer:
        yield CrossValidation(trainer, data.ledger)


def run_training(
    workspace: Workspace,
    models: Models = MODELS,
    cross_validate: bool = True,
    data: TrainingData | None = None,
) -> DataFrame:
    """Train on ``data`` (default: the engineered table), then persist the models and the training report.

    Ensemble weights come from cross-validation scores to avoid test set leakage.
    """
    data = data or load_engineered_data(workspace)
    with validation_of(data) as cv:
        publish = partial(
            workspace.model_store.publish, data, models, trainer=cv.trainer
        )
        trials = [(settings, 100) for settings in models.values() if cross_validate]
        (_, version), cv_results = run_in_parallel(
            workspace.spark, [publish, partial(cv.cross_validate, trials)]
        )
    cv_scores = dict.fromkeys(models, (None, None))
    cv_scores |= {
        name: mean_and_std(fold.r2 for fold in folds)
        for name, folds in zip(models, cv_results)
    }
    return workspace.save_summary(
        "training_report", _build_training_report(version, cv_scores)
    )


def _build_training_report(
    version: Version, cv_scores: Mapping[str, tuple[float | None, ...]]
) -> DataFrame:
    """Build one row per model plus one for the ensemble. ``cv_scores`` holds each model's R2 mean and std."""
    matrix_df = version.data.matrix.rows
    spark = matrix_df.sparkSession
    models = {name: version.model(name) for name in cv_scores}
    weights = metrics.blend_weights(
        {name: mean for name, (mean, _) in cv_scores.items()}
    )
    columns = {name: f"by_{name}" for name in (*models, metrics.ENSEMBLE)}
    scored_df = matrix_df.withColumns(
        {columns[name]: model.prediction() for name, model in models.items()}
    )
    scored_df = scored_df.withColumn(
        columns[metrics.ENSEMBLE], metrics.blend(columns, weights)
    )
    actions = [
        metrics.evaluate(scored_df.filter(F.col("split") == split), columns).collect
        for split in (TRAIN, TEST)
    ]
    train, test = (
        {row.model: row for row in rows} for rows in run_in_parallel(spark, actions)
    )

    def build_row(name: str) -> tuple:
        model_size = (
            (models[name].settings.trees, models[name].settings.max_depth)
            if name in models
            else (None, None)
        )
        fit_metrics = (
            train[name].row_count,
            test[name].row_count,
            train[name].r2,
            test[name].r2,
        )
        error_metrics = (test[name].rmse, test[name].mae, test[name].mape)
        return (
            name,
            *model_size,
            *fit_metrics,
            *cv_scores.get(name, (None, None)),
            *error_metrics,
            weights.get(name),
        )

    return create_small_df(spark, map(build_row, columns), _REPORT_SCHEMA)


def train_and_predict(
    workspace: Workspace, data_dir: str, name: str, models: Models = MODELS
) -> DataFrame:
    """Train and persist one model, then score the full training matrix with the persisted copy."""
    version = get_or_train_models(
        workspace, read_panel(workspace.spark, data_dir), models, name
    )
    scored_df = version.model(name).predict(version.data.matrix.rows)
    return scored_df.select(
        ROW_ID, "split", TARGET, "prediction", *_size_columns(models[name])
    )


def _size_columns(settings: Settings | None) -> list[Column]:
    return [
        F.lit(getattr(settings, name, None)).cast("int").alias(name)
        for name in ("trees", "max_depth")
    ]


def build_learning_curve_table(
    cv: CrossValidation, models: Models, sizes: Sequence[int] = CURVE_SIZES
) -> DataFrame:
    """Compute training and validation R2 for each model and percentage of the training set."""
    points = [(name, size) for name in models for size in sizes]
    rows = []
    for point, folds in zip(
        points, cv.cross_validate([(models[name], size) for name, size in points])
    ):
        fit_rows, _, train_r2, validation_r2 = zip(*folds)
        rows.append(
            (
                *point,
                fmean(fit_rows),
                *mean_and_std(train_r2),
                *mean_and_std(validation_r2),
            )
        )
    return create_small_df(cv.trainer.rows.sparkSession, rows, _CURVES_SCHEMA)


def split_training_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the training matrix for the training jobs and return each row's split and fold assignment."""
    data = prepare_training_data(
        Workspace(spark, output_dir), read_panel(spark, data_dir)
    )
    return data.matrix.rows.select(ROW_ID, *KEY_COLUMNS, TARGET, "split", "fold")


def train_yield_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Train, cross-validate, ensemble and persist the three regressors, and return the training report."""
    workspace = Workspace(spark, output_dir)
    return run_training(
        workspace,
        models,
        data=prepare_training_data(workspace, read_panel(spark, data_dir)),
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Train and persist a random forest, then score every row."""
    return train_and_predict(
        Workspace(spark, output_dir), data_dir, "random_forest", models
    )


def train_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Train and persist shallow gradient-boosted trees, then score every row."""
    return train_and_predict(
        Workspace(spark, output_dir), data_dir, "gradient_boosting", models
    )


def train_sampled_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Train and persist deeper gradient-boosted trees with row and feature subsampling, then score every row."""
    return train_and_predict(
        Workspace(spark, output_dir), data_dir, "sampled_boosting", models
    )


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Run k-fold cross-validation on the training set and return each regressor's per-fold scores."""
    with validation_of(
        prepare_training_data(Workspace(spark, output_dir), read_panel(spark, data_dir))
    ) as cv:
        cv_results = cv.cross_validate(
            [(settings, 100) for settings in models.values()]
        )
    rows = [
        (
            name,
            fold_index,
            fold.fit_rows,
            fold.validation_rows,
            fold.r2,
            *mean_and_std(f.r2 for f in folds),
        )
        for name, folds in zip(models, cv_results)
        for fold_index, fold in enumerate(folds)
    ]
    return create_small_df(spark, rows, _FOLDS_SCHEMA)


def run_out_of_fold(
    workspace: Workspace, data: TrainingData, models: Models = MODELS
) -> DataFrame:
    """Write out-of-fold predictions for every row from each model and the ensemble.

    Ensemble weights come from the fold scores of these predictions to avoid test set leakage.
    """
    with validation_of(data) as cv:
        oof_df = cv.out_of_fold(models)
        results = cv.cross_validate([(settings, 100) for settings in models.values()])
    weights = metrics.blend_weights(
        {
            name: mean_and_std(f.r2 for f in folds)[0]
            for name, folds in zip(models, results)
        }
    )
    predictions = {name: F.col(name) for name in models}
    predictions[metrics.ENSEMBLE] = metrics.blend(
        {name: name for name in models}, weights
    )

    def build_prediction_struct(name: str) -> Column:
        fields = (
            predictions[name].alias("prediction"),
            double(weights.get(name)).alias("weight"),
        )
        return F.struct(
            F.lit(name).alias("model"),
            *ROW_COLUMNS[1:],
            *fields,
            *_size_columns(models.get(name)),
        )

    unpivoted_df = oof_df.select(
        ROW_ID, F.inline(F.array(*map(build_prediction_struct, predictions)))
    )
    return workspace.tables.write_table(OUT_OF_FOLD, unpivoted_df)


def out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Compute out-of-fold predictions from each regressor and the ensemble, and persist them for downstream jobs."""
    workspace = Workspace(spark, output_dir)
    return run_out_of_fold(
        workspace, prepare_training_data(workspace, read_panel(spark, data_dir)), models
    )


def learning_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = CURVE_MODELS,
    sizes: Sequence[int] = CURVE_SIZES,
) -> DataFrame:
    """Compute R2 by training set size to show whether more data would help."""
    with validation_of(
        prepare_training_data(Workspace(spark, output_dir), read_panel(spark, data_dir))
    ) as cv:
        return build_learning_curve_table(cv, models, sizes)


def run_trained_explanation(
    workspace: Workspace, name: str = DEFAULT_MODEL, version: str = LATEST
) -> DataFrame:
    """Rank a persisted model's features by Shapley value over its full matrix and write the ranking."""
    model_version = workspace.model_store.version(version)
    trees = model_version.model(name).trees
    attributions_df = shapley.with_attributions(
        spread(model_version.data.matrix.rows), trees, vector(trees.features)
    )
    importance_df = shapley.feature_importance(attributions_df, trees.features).select(
        *("feature", "importance", "mean_attribution", "importance_rank", "row_count"),
        F.lit(shapley.base_value(trees)).alias("base_value"),
        "mean_prediction",
    )
    return workspace.save_summary(
        f"{name}_feature_importance", importance_df, "importance_rank"
    )


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Train and persist the default model, then rank its features by Shapley value over all rows."""
    workspace = Workspace(spark, output_dir)
    version = get_or_train_models(
        workspace, read_panel(spark, data_dir), models, DEFAULT_MODEL
    )
    return run_trained_explanation(workspace, version=version.tag)


def run_request_scoring(
    workspace: Workspace,
    data_dir: str,
    name: str = DEFAULT_MODEL,
    version: str = LATEST,
) -> DataFrame:
    """Predict the yield for each complete request using only a persisted model and its training statistics."""
    model_version = workspace.model_store.version(version)
    features_df = request_features(
        workspace.spark, data_dir, model_version.data.statistics
    )
    scored_df = model_version.model(name).predict(features_df, "predicted_yield")
    return workspace.tables.write_table(
        "request_predictions", scored_df.select("request_id", "crop", "predicted_yield")
    )


def score_requests_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Models = MODELS,
) -> DataFrame:
    """Train and persist the default model, then use it to predict the yield for every complete request."""
    workspace = Workspace(spark, output_dir)
    version = get_or_train_models(
        workspace, read_panel(spark, data_dir), models, DEFAULT_MODEL
    )
    return run_request_scoring(workspace, data_dir, version=version.tag)
