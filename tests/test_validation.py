"""Fold scores, blend weights, learning curves and hyperparameter searches reuse fits through the fit cache."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import column, r_squared
from yieldframe.models.regressors import MODELS
from yieldframe.models.trainer import FitSpec
from yieldframe.models.validation import FoldScore, FitCache, SearchResult
from yieldframe.plans import training
from yieldframe.plans.workspace import Workspace
from yieldframe.sources.storage import Folder
from yieldframe.sources.tables import read_panel

SMALL_MODELS = {
    "random_forest": MODELS["random_forest"].limited(3, 4),
    "boosted": MODELS["sampled_boosting"].limited(2, 3),
}


def test_truncated_score_file_is_a_cache_miss(spark, tmp_path):
    cache = FitCache(Folder(spark, str(tmp_path)))
    spec = FitSpec(SMALL_MODELS["boosted"], 1, 30)
    cache.record(spec, FoldScore(8, 2, 0.5, None))
    assert (
        cache.score(spec) == (8, 2, 0.5, None)
        and cache.score(spec._replace(left_out=2)) is None
    )
    (part_file,) = tmp_path.glob("**/part-*.json")
    part_file.write_bytes(b"")
    assert cache.score(spec) is None and not cache.has_predictions(spec)


def test_search_breaks_ties_by_candidate_order_and_ranks_null_scores_last():
    assert SearchResult("abcd", [None, -3.0, -2.0, -2.0]).winner == "c"


def test_predictions_scores_weights_and_final_curve_point_reuse_cached_fits(
    spark, planted_data, tmp_path, fits
):
    oof = training.out_of_fold_predictions(
        spark, planted_data, tmp_path, SMALL_MODELS
    ).toPandas()
    folds = training.cross_validate_models(
        spark, planted_data, tmp_path, SMALL_MODELS
    ).toPandas()
    curve = (
        training.learning_curves(spark, planted_data, tmp_path, SMALL_MODELS, (100,))
        .toPandas()
        .set_index("model")
    )
    assert len(fits) == 10
    report = (
        training.train_yield_models(spark, planted_data, tmp_path, SMALL_MODELS)
        .toPandas()
        .set_index("model")
    )
    assert len(fits) == 12

    scores = (
        oof[oof.model != "ensemble"]
        .groupby(["model", "fold"])[["yield", "prediction"]]
        .apply(r_squared)
    )
    means = scores.groupby("model").mean()
    weights = oof.groupby("model").weight.first().dropna()
    np.testing.assert_allclose(folds.sort_values(["model", "fold"]).r2, scores)
    np.testing.assert_allclose(curve.validation_r2_mean[means.index], means)
    np.testing.assert_allclose(weights, means / means.sum())
    np.testing.assert_allclose(report.weight[weights.index], weights)
    wide = oof.pivot(index="row_id", columns="model", values="prediction")
    np.testing.assert_allclose(wide.ensemble, wide[weights.index] @ weights)

    workspace = Workspace(spark, tmp_path)
    data = training.prepare_training_data(workspace, read_panel(spark, planted_data))
    assert (
        workspace.tables.table(training.OUT_OF_FOLD).count()
        == wide.count().sum()
        == 3 * data.matrix_rows
    )
    fold_preds = np.array(
        [
            column(
                data.ledger.predictions(FitSpec(SMALL_MODELS["boosted"], n)),
                "prediction",
            )
            for n in range(5)
        ]
    ).T
    expected = [
        preds.mean() if fold is None else preds[fold]
        for preds, fold in zip(fold_preds, column(data.matrix.rows, "fold"))
    ]
    np.testing.assert_allclose(wide.boosted, expected)
