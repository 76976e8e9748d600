"""Cross-validation, learning curves and hyperparameter search, backed by a shared persistent fit cache."""

import itertools
import random
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import ROW_ID, SEED, TARGET
from yieldframe.models import metrics
from yieldframe.models.regressors import Settings, YieldModel
from yieldframe.models.trainer import FitSpec, Trainer
from yieldframe.runtime import run_in_parallel, union_all
from yieldframe.sources.storage import Folder

SearchSpace = Mapping[str, Sequence[float | int | None]]

CURVE_SIZES = tuple(range(10, 101, 10))
ROW_COLUMNS = (ROW_ID, "split", "fold", TARGET)


class FoldScore(NamedTuple):
    """Row counts and R-squared for a model's training rows and its validation fold."""

    fit_rows: int
    validation_rows: int
    fit_r2: float | None
    r2: float | None


class SearchResult(NamedTuple):
    """Hyperparameter search results: each candidate's mean R-squared across folds."""

    candidates: Sequence[Settings]
    scores: Sequence[float | None]

    @property
    def best(self) -> int:
        """The index of the highest score. Ties go to the earlier candidate."""
        return max(
            range(len(self.scores)),
            key=lambda i: (self.scores[i] is not None, self.scores[i] or 0.0),
        )

    @property
    def winner(self) -> Settings:
        """The candidate with the highest score."""
        return self.candidates[self.best]


def mean_and_std(values: Iterable[float | None]) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation, ignoring None values."""
    non_null = [value for value in values if value is not None]
    return (fmean(non_null), pstdev(non_null)) if non_null else (None, None)


def build_param_grid(family: str, space: SearchSpace) -> list[Settings]:
    """Return every parameter combination in the search space."""
    return [
        Settings(family, **dict(zip(space, values)))
        for values in itertools.product(*space.values())
    ]


def sample_param_grid(
    family: str, space: SearchSpace, num_samples: int, seed: int = SEED
) -> list[Settings]:
    """Sample parameter combinations uniformly without replacement."""
    grid = build_param_grid(family, space)
    return random.Random(seed).sample(grid, min(num_samples, len(grid)))


@dataclass(frozen=True)
class FitCache:
    """Persistent cache of each fit's score and, optionally, its predictions for all rows of one feature matrix.

    Each fit writes its own entry on completion, so an interrupted run loses only the fits in progress.
    """

    folder: Folder

    def score(self, fit: FitSpec) -> FoldScore | None:
        """Return the cached score, or None if it is missing or was only partially written."""
        cached = self._entry(fit).document("score", missing_ok=True)
        return FoldScore(**cached) if cached else None

    def record(self, fit: FitSpec, score: FoldScore) -> None:
        """Write a fit's score to the cache."""
        self._entry(fit).write_document("score", score._asdict())

    def has_predictions(self, fit: FitSpec) -> bool:
        """Return whether both the fit's predictions and its score, which is written last, are fully stored."""
        return (self._entry(fit) / "predictions.parquet").is_complete() and self.score(
            fit
        ) is not None

    def predictions(self, fit: FitSpec) -> DataFrame:
        """Read a fit's ``prediction`` for every row, with a ``fitted`` flag marking its training rows."""
        return self._entry(fit).table("predictions")

    def keep_predictions(self, fit: FitSpec, predictions: DataFrame) -> DataFrame:
        """Write a fit's predictions and return the stored table."""
        return self._entry(fit).write_table("predictions", predictions)

    def _entry(self, fit: FitSpec) -> Folder:
        return (
            self.folder
            / "-".join(map(str, astuple(fit.settings)))
            / f"fold-{fit.left_out}-size-{fit.size_pct}"
        )


@dataclass(frozen=True)
class CrossValidation:
    """Scores models on the folds of the trainer's feature matrix, reusing cached results instead of refitting."""

    trainer: Trainer
    ledger: FitCache

    def cross_validate(
        self, trials: Sequence[tuple[Settings, int]]
    ) -> list[list[FoldScore]]:
        """Return the fold scores for each trial, given as (model settings, percentage of training rows to use).

        Fits that use all training rows cache their predictions and are scored from the cache.
        """
        fits = [self._folds(*trial) for trial in trials]
        self.trainer.fit_all(self._unscored(itertools.chain(*fits)), self._record_own)
        return [[self.ledger.score(fit) for fit in folds] for folds in fits]

    def out_of_fold(self, models: Mapping[str, Settings]) -> DataFrame:
        """Return out-of-fold predictions for every row of the feature matrix, with one column per model.

        A training row uses the fit that held it out. A test row uses the mean prediction across all folds.
        """
        fits = [
            (name, fit)
            for name, settings in models.items()
            for fit in self._folds(settings)
        ]
        self.trainer.fit_all(
            [fit for _, fit in fits if not self.ledger.has_predictions(fit)],
            self._record_own,
        )
        fold_dfs = run_in_parallel(
            self.ledger.folder.spark,
            [partial(self.ledger.predictions, fit) for _, fit in fits],
        )
        predictions_df = union_all(
            df.withColumn("model", F.lit(name)) for (name, _), df in zip(fits, fold_dfs)
        )
        model_means = (
            F.avg(F.when(F.col("model") == name, F.col("prediction"))).alias(name)
            for name in models
        )
        return (
            predictions_df.filter(~F.col("fitted"))
            .groupBy(*ROW_COLUMNS)
            .agg(*model_means)
        )

    def search(self, candidates: Sequence[Settings]) -> SearchResult:
        """Cross-validate all candidates.

        Candidates that differ only in stopping criteria are scored as submodels of one fit per fold: forests with
        fewer or shallower trees or a larger minimum split size, and boosted models with fewer trees.
        """
        submodels = defaultdict(list)
        for fit in self._unscored(itertools.chain(*map(self._folds, candidates))):
            submodels[fit._replace(settings=fit.settings.widened(candidates))].append(
                fit.settings
            )
        self.trainer.fit_all(
            list(submodels),
            lambda fit, model: self._record_within(fit, model, submodels[fit]),
        )
        scores = [
            mean_and_std(self.ledger.score(fit).r2 for fit in self._folds(params))[0]
            for params in candidates
        ]
        return SearchResult(candidates, scores)

    def _folds(self, settings: Settings, size_pct: int = 100) -> list[FitSpec]:
        return [
            FitSpec(settings, fold, size_pct)
            for fold in range(self.trainer.matrix.folds)
        ]

    def _unscored(self, fits: Iterable[FitSpec]) -> list[FitSpec]:
        return [fit for fit in fits if self.ledger.score(fit) is None]

    def _record_own(self, fit: FitSpec, model: YieldModel) -> None:
        if fit.size_pct != 100:
            self._record_within(fit, model, [fit.settings])
            return
        scored_df = model.predict(self.trainer.rows).select(
            *ROW_COLUMNS, fit.chosen().alias("fitted"), "prediction"
        )
        stored_df = self.ledger.keep_predictions(fit, scored_df)
        self.ledger.record(
            fit, *_fold_scores(stored_df, fit.left_out, [F.col("prediction")])
        )

    def _record_within(
        self, fit: FitSpec, model: YieldModel, submodels: Sequence[Settings]
    ) -> None:
        staged = model.predictions_within(submodels, self.trainer.bins)
        scored_df = self.trainer.binned.withColumns(
            {"fitted": fit.chosen(), "staged": staged}
        )
        predictions = [F.col("staged")[i] for i in range(len(submodels))]
        for settings, score in zip(
            submodels, _fold_scores(scored_df, fit.left_out, predictions)
        ):
            self.ledger.record(fit._replace(settings=settings), score)


def _fold_scores(
    scored_df: DataFrame, fold: int, predictions: Sequence[Column]
) -> list[FoldScore]:
    """Score each prediction column on the ``fitted`` rows and the validation fold in a single scan."""
    grouped = scored_df.filter(F.col("fitted") | (F.col("fold") == fold)).groupBy(
        "fitted"
    )
    stats_df = grouped.agg(
        F.struct(F.count("*"), F.array(*map(metrics.r2, predictions)))
    )
    stats = defaultdict(lambda: (0, [None] * len(predictions)), stats_df.collect())
    (fit_rows, fit_r2), (validation_rows, r2) = stats[True], stats[False]
    return [FoldScore(fit_rows, validation_rows, *pair) for pair in zip(fit_r2, r2)]
