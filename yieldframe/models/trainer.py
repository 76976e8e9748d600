"""Fit multiple models on one training matrix, with concurrency bounded by the available cores."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import KEY_COLUMNS, SEED, TARGET
from yieldframe.functions.numeric import uniform
from yieldframe.models.bins import BINS, FeatureBins, with_bin_vector
from yieldframe.models.matrix import TRAIN, TrainingMatrix
from yieldframe.models.regressors import (
    FittedTrees,
    Settings,
    YieldModel,
    grow,
    fit_by_level,
)
from yieldframe.models.shallow_trees import TrainingSubsets
from yieldframe.models.splits import exact_quantization_step
from yieldframe.runtime import run_in_parallel, materialize, parallelism

T = TypeVar("T")

# Per-task overhead in rows: sending a histogram for every node costs about as much as reading this many.
TASK_COST_ROWS = 12_000
MAX_ROWS_PER_TASK = 1_000_000
# Limits memory use on the driver, which holds the trees of every running fit.
MAX_FITS_AT_ONCE = 16
# Oversubscribe the cores, since a fit leaves them idle between passes and while waiting for straggler tasks.
FITS_PER_CORE = 3
# Above this number of training rows, shallow models use the level-wise trainer instead of MLlib.
BY_LEVEL_ROWS = 250_000


class FitSpec(NamedTuple):
    """A model to fit on ``size_pct`` percent of the training rows, excluding the ``left_out`` fold if set."""

    settings: Settings
    left_out: int | None = None
    size_pct: int = 100

    def chosen(self) -> Column:
        """Return the filter for this fit's training rows. Smaller samples are subsets of larger ones."""
        in_train_folds = F.isnotnull("fold") & ~F.col("fold").eqNullSafe(self.left_out)
        return in_train_folds & (F.col("lot") < self.size_pct / 100)


def num_training_partitions(rows: int) -> int:
    """Return the partition count for training. It depends only on the row count, as MLlib samples per partition.

    More tasks mean fewer rows per task but more histograms to transfer; the square root balances the two costs.
    """
    return max(
        1, round(math.sqrt(rows / TASK_COST_ROWS)), math.ceil(rows / MAX_ROWS_PER_TASK)
    )


def max_concurrent_fits(cores: int, tasks_per_fit: int) -> int:
    """Return the number of fits to run concurrently to keep the cores busy."""
    return min(
        math.ceil(FITS_PER_CORE * cores / tasks_per_fit), cores, MAX_FITS_AT_ONCE
    )


@dataclass(frozen=True)
class Trainer:
    """Fits models on the binned training rows of a matrix.

    Fits from all callers share one thread pool (``budget``), with ``at_once`` workers to match the available cores.
    Boosting runs many short jobs in sequence while a forest runs a few long ones, so boosting is submitted first.
    Under fair scheduling each model family has its own scheduler pool, so forest tasks do not block short jobs.
    """

    matrix: TrainingMatrix
    rows: DataFrame
    bins: FeatureBins
    binned: DataFrame
    budget: Executor
    at_once: int
    row_count: int
    yield_step: float

    @classmethod
    @contextmanager
    def on(cls, matrix: TrainingMatrix) -> Iterator["Trainer"]:
        """Yield a trainer for a stored matrix. Fits still queued when the context exits are cancelled.

        Partitioning and sort order depend only on the row keys, so the same settings sample the same rows for each
        tree regardless of core count or input file layout.
        """
        df = matrix.rows.withColumn("lot", uniform(SEED, F.lit("subset"), *KEY_COLUMNS))
        train_df = df.filter(F.col("split") == TRAIN)
        count, magnitude = train_df.agg(
            F.count("*"), F.sum(F.rint(F.abs(TARGET)) + 1)
        ).first()
        if not count:
            raise ValueError("There are no complete rows to train on.")
        bins = FeatureBins.fit(train_df, matrix.features, count)
        partitions = num_training_partitions(count)
        partitioned_df = (
            bins.with_bins(train_df)
            .select(TARGET, "fold", "lot", BINS)
            .repartition(partitions, "lot")
        )
        # Unlike caching, checkpointing truncates the lineage, keeping it out of the thousands of downstream tasks.
        binned_df = with_bin_vector(
            materialize(partitioned_df.sortWithinPartitions("lot"))
        )
        workers = max_concurrent_fits(parallelism(df), partitions)
        pool = ThreadPoolExecutor(workers)
        try:
            yield cls(
                matrix,
                df.coalesce(partitions),
                bins,
                binned_df,
                pool,
                workers,
                count,
                exact_quantization_step(magnitude),
            )
        finally:
            pool.shutdown(cancel_futures=True)

    def fit(self, settings: Settings) -> YieldModel:
        """Train on all training rows."""
        return self.fit_all([FitSpec(settings)], lambda _, model: model)[
            FitSpec(settings)
        ]

    def fit_all(
        self, specs: Sequence[FitSpec], callback: Callable[[FitSpec, YieldModel], T]
    ) -> dict[FitSpec, T]:
        """Fit each distinct spec, call ``callback`` as soon as its model is ready, and return the results by spec."""
        queue = sorted(
            dict.fromkeys(specs),
            key=lambda spec: (-spec.settings.steps, -spec.size_pct),
        )
        groups, pending = defaultdict(list), {}
        for spec in queue:
            groups[spec.settings, spec.size_pct].append(spec)
        for group in groups.values():
            pending |= zip(group, self._start(group))

        def finish_fit(spec: FitSpec) -> T:
            return callback(
                spec,
                YieldModel.of(pending.pop(spec)(), self.bins.features, spec.settings),
            )

        results = run_in_parallel(
            self.rows.sparkSession,
            [partial(finish_fit, spec) for spec in queue],
            2 * self.at_once,
        )
        return dict(zip(queue, results))

    def _start(self, specs: Sequence[FitSpec]) -> list[Callable[[], list[FittedTrees]]]:
        """Submit fits that differ only in their held-out fold. Return one callable per fit that waits for its trees."""
        settings, _, size_pct = specs[0]
        if settings.shallow and self.row_count > BY_LEVEL_ROWS:
            filters = [spec.chosen() for spec in specs]
            subsets = TrainingSubsets(
                self.binned, filters, self.row_count * size_pct / 100, self.yield_step
            )
            models_future = self._submit(
                settings, lambda: fit_by_level(subsets, self.bins, settings)
            )
            return [lambda i=i: [models_future.result()[i]] for i in range(len(specs))]

        def fit_part(spec: FitSpec, part: range) -> FittedTrees:
            return grow(self.binned.filter(spec.chosen()), self.bins, settings, part)

        jobs = [
            [
                self._submit(settings, partial(fit_part, spec, part))
                for part in settings.parts()
            ]
            for spec in specs
        ]
        return [
            lambda futures=futures: [future.result() for future in futures]
            for futures in jobs
        ]

    def _submit(self, settings: Settings, func: Callable[[], T]) -> Future[T]:
        spark = self.rows.sparkSession

        def run_in_scheduler_pool() -> T:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", settings.family)
            return func()

        return self.budget.submit(
            inheritable_thread_target(spark)(run_in_scheduler_pool)
        )
