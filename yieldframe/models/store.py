"""A versioned store of trained models, which jobs check before fitting.

``inputs/<fingerprint>/`` holds the artifacts prepared from one input: the training matrix, serving statistics,
yield history and validation fit cache. ``versions/<tag>/`` holds the models fitted by one run.
Each folder's manifest is written last as a commit marker: a folder is ignored until it has one, and is immutable
afterwards. The store supports a single writer and any number of concurrent readers.
"""

import hashlib
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import KEY_COLUMNS, TARGET
from yieldframe.models import metrics
from yieldframe.models.matrix import TEST, TRAIN, TrainingMatrix
from yieldframe.models.regressors import Settings, YieldModel
from yieldframe.models.trainer import FitSpec, Trainer
from yieldframe.models.validation import FitCache
from yieldframe.operators.serving import ServingStatistics
from yieldframe.runtime import get_option, run_in_parallel
from yieldframe.sources.storage import Folder
from yieldframe.sources.versions import LATEST, version_tag

Models = Mapping[str, Settings]

TRAINED, REUSED = "trained", "reused"
_MANIFEST = "manifest"


def content_fingerprint(df: DataFrame) -> tuple[str, int]:
    """Return a hash of the schema and data, independent of ordering and partitioning, along with the row count."""
    columns = [df[name] for name in sorted(df.columns)]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(38, 0)"))
        for seed in (1, 2)
    )
    stats = df.agg(F.count("*"), *checksums).first()
    return (
        hashlib.sha256(repr([sorted(df.dtypes), *stats]).encode()).hexdigest()[:32],
        stats[0],
    )


@dataclass(frozen=True)
class TrainingData:
    """The artifacts prepared from one input, with the row count at each step."""

    folder: Folder
    fingerprint: str
    input_rows: int
    cleaned_rows: int
    matrix_rows: int
    train_rows: int

    @cached_property
    def matrix(self) -> TrainingMatrix:
        """The training matrix."""
        return TrainingMatrix.load(self.folder / "matrix")

    @cached_property
    def statistics(self) -> ServingStatistics:
        """The statistics needed to reproduce the training features for new rows."""
        return ServingStatistics.load(self.folder / "statistics")

    @property
    def history(self) -> DataFrame:
        """The key columns and yield of every cleaned row."""
        return self.folder.table("history")

    @property
    def test(self) -> DataFrame:
        """The held-out test split, never used for training or model selection."""
        return self.matrix.rows.filter(F.col("split") == TEST)

    @property
    def ledger(self) -> FitCache:
        """The cache of validation fits already run on the matrix."""
        return FitCache(self.folder / "ledger")

    def test_scores(self, model: YieldModel) -> dict[str, float | None]:
        """Compute a model's ``METRICS`` and ``mean_residual`` on the test split. Undefined metrics are None."""
        prediction = F.col("prediction")
        metric_columns = [
            metric(prediction).alias(name) for name, metric in metrics.METRICS.items()
        ]
        bias = F.avg(F.col(TARGET) - prediction).alias("mean_residual")
        return model.predict(self.test).agg(*metric_columns, bias).first().asDict()


@dataclass(frozen=True)
class Version:
    """A snapshot of the models trained on one input, as of one run.

    ``entries`` maps each model name to its ``settings``, test ``scores`` and the version it was ``fitted_in``.
    """

    tag: str
    data: TrainingData
    entries: Mapping[str, Mapping[str, Any]]
    versions: Folder

    def has(self, name: str, settings: Settings) -> bool:
        """Return whether this version contains a model with the given name and settings."""
        return (
            name in self.entries
            and Settings(**self.entries[name]["settings"]) == settings
        )

    def model(self, name: str) -> YieldModel:
        """Load a model by name, raising an error if the name is unknown."""
        return YieldModel.load(
            self.versions
            / get_option(self.entries, name, "trained model")["fitted_in"]
            / name
        )

    def scores(self, name: str) -> Mapping[str, float | None]:
        """Return a model's stored ``TrainingData.test_scores``."""
        return self.entries[name]["scores"]


class Publication(NamedTuple):
    """The version a run published, and whether it was ``TRAINED`` or ``REUSED``."""

    action: str
    version: Version


@dataclass(frozen=True)
class ModelStore:
    """A model store rooted at ``folder``, which need not exist yet."""

    folder: Folder

    def prepare(
        self,
        df: DataFrame,
        build_features: Callable[[DataFrame], DataFrame] | None = None,
    ) -> TrainingData:
        """Prepare training data from a stored feature table, or from a table that ``build_features`` turns into one.

        An input that was already prepared, in any row order, is reused at the cost of a single scan.
        """
        fingerprint, input_rows = content_fingerprint(df)
        if cached := self._data(fingerprint):
            return cached
        folder = self.folder / "inputs" / fingerprint
        features_df = build_features(df) if build_features else df

        def save_matrix() -> tuple[int, int]:
            matrix_df = TrainingMatrix.build(features_df).save(folder / "matrix").rows
            return matrix_df.agg(
                F.count("*"), F.count_if(F.col("split") == TRAIN)
            ).first()

        jobs = [
            save_matrix,
            lambda: folder.write_table(
                "history", features_df.select(*KEY_COLUMNS, TARGET)
            ).count(),
            lambda: ServingStatistics.fit(features_df).save(folder / "statistics"),
        ]
        (matrix_rows, train_rows), cleaned_rows, _ = run_in_parallel(folder.spark, jobs)
        counts = {
            "input": input_rows,
            "cleaned": cleaned_rows,
            "matrix": matrix_rows,
            "train": train_rows,
        }
        folder.write_document(
            _MANIFEST, {f"{step}_rows": count for step, count in counts.items()}
        )
        return self._data(fingerprint)

    def publish(
        self,
        data: TrainingData,
        models: Models,
        timestamp: datetime | None = None,
        trainer: Trainer | None = None,
    ) -> Publication:
        """Publish a version with these models as the latest, fitting only those not already trained on ``data``.

        A new version is tagged with ``timestamp`` (default: now) and also references the data's other models. Pass
        an existing ``trainer`` for the data's matrix, if there is one, so that all fits share its thread pool.
        """
        candidates = (self._version(tag, data) for tag in self.tags())
        existing = [version for version in candidates if version]
        matching = [
            version
            for version in existing
            if all(version.has(*model) for model in models.items())
        ]
        tag = version_tag(timestamp or datetime.now(timezone.utc))
        version = (
            matching[-1]
            if matching
            else self._add_version(tag, data, models, existing, trainer)
        )
        self.folder.write_document(LATEST, {"version": version.tag})
        return Publication(REUSED if matching else TRAINED, version)

    def tags(self) -> list[str]:
        """List the tags of all committed versions, oldest first."""
        return sorted(
            tag for tag in (self.folder / "versions").entries() if self._manifest(tag)
        )

    def version(self, tag: str = LATEST) -> Version:
        """Load a version by tag, by default the last one published. Partially written versions count as missing."""
        if tag == LATEST:
            pointer = self.folder.document(LATEST, missing_ok=True)
            tag = pointer["version"] if pointer else max(self.tags(), default=LATEST)
        if not (version := self._version(tag)):
            raise FileNotFoundError(
                f"No {tag} version of the models in {self.folder.path}; train them first."
            )
        return version

    def _add_version(
        self,
        tag: str,
        data: TrainingData,
        models: Models,
        existing: list[Version],
        trainer: Trainer | None,
    ) -> Version:
        if self._manifest(tag):
            raise ValueError(
                f"Version {tag} exists with another input or other settings, and cannot change."
            )
        folder = self.folder / "versions" / tag
        entries = dict(existing[-1].entries if existing else {})
        reusable = {
            name: prior.entries[name]
            for prior in existing
            for name in models
            if prior.has(name, models[name])
        }
        missing = {
            name: FitSpec(settings)
            for name, settings in models.items()
            if name not in reusable
        }

        def save_and_evaluate(spec: FitSpec, model: YieldModel) -> dict[str, Any]:
            for name in (
                name for name, requested in missing.items() if requested == spec
            ):
                model.save(folder / name)
            return {
                "settings": asdict(spec.settings),
                "scores": data.test_scores(model),
                "fitted_in": tag,
            }

        with (
            nullcontext(trainer) if trainer else Trainer.on(data.matrix)
        ) as active_trainer:
            new_entries = active_trainer.fit_all(
                list(missing.values()), save_and_evaluate
            )
        entries |= reusable | {
            name: new_entries[spec] for name, spec in missing.items()
        }
        folder.write_document(_MANIFEST, {"input": data.fingerprint, "models": entries})
        return self._version(tag, data)

    def _manifest(self, tag: str) -> dict[str, Any] | None:
        return (self.folder / "versions" / tag).document(_MANIFEST, missing_ok=True)

    def _version(self, tag: str, data: TrainingData | None = None) -> Version | None:
        """Load a version, or return None if it is uncommitted or its input differs from the given ``data``."""
        manifest = self._manifest(tag)
        if not manifest or (data and data.fingerprint != manifest["input"]):
            return None
        return Version(
            tag,
            data or self._data(manifest["input"]),
            manifest["models"],
            self.folder / "versions",
        )

    def _data(self, fingerprint: str) -> TrainingData | None:
        folder = self.folder / "inputs" / fingerprint
        counts = folder.document(_MANIFEST, missing_ok=True)
        return TrainingData(folder, fingerprint, **counts) if counts else None
