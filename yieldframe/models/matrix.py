"""Build the training matrix: complete rows, leakage-free features and a deterministic train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import CLIMATE_COLUMNS, KEY_COLUMNS, ROW_ID, SEED, TARGET
from yieldframe.functions.numeric import uniform
from yieldframe.operators.columns import row_count, summarise
from yieldframe.operators.features import (
    COUNTRY_FEATURES,
    COUNTRY_HISTORY,
    DERIVED_FEATURES,
    country_history,
    with_country_features,
)
from yieldframe.sources.storage import Folder

# These features are computed from the row's own yield, so they leak the target.
LEAKY_FEATURES = ("production", "yield_rolling_mean_3", "yield_vs_baseline")
MODEL_FEATURES = (
    *CLIMATE_COLUMNS,
    "area",
    "extreme_weather_events",
    "outlier_score",
    *(name for name in DERIVED_FEATURES if name not in LEAKY_FEATURES),
)
TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class TrainingMatrix:
    """Model input rows with their ID, key, yield, ``features`` and ``split``. Training rows also have a ``fold``."""

    rows: DataFrame
    features: Sequence[str]
    folds: int

    @classmethod
    def build(
        cls,
        features_df: DataFrame,
        test_fraction: float = 0.2,
        folds: int = 5,
        seed: int = SEED,
        allow_leaky: bool = False,
    ) -> "TrainingMatrix":
        """Build the matrix from the feature table, which may or may not include the country features.

        All-null features are dropped first, then rows missing any remaining feature. A row's split and fold
        depend only on its key. Country baselines and trends are fitted on the training rows to avoid leaking
        test yields; countries without training rows are imputed with the training means.
        """
        candidates = [*MODEL_FEATURES, *(LEAKY_FEATURES if allow_leaky else ())]
        input_features = [name for name in candidates if name not in COUNTRY_FEATURES]
        counts = summarise(features_df, input_features, values=F.count, rows=row_count)
        features = [
            name
            for name in candidates
            if name not in input_features or counts[name].values
        ]
        incomplete_features = [
            name for name, stats in counts.items() if 0 < stats.values < stats.rows
        ]
        is_test = uniform(seed, F.lit("split"), *KEY_COLUMNS) < test_fraction
        split_columns = {
            "split": F.when(is_test, TEST).otherwise(TRAIN),
            "fold": F.when(
                ~is_test,
                F.floor(folds * uniform(seed, F.lit("fold"), *KEY_COLUMNS)).cast("int"),
            ),
        }
        split_df = (
            features_df.dropna(subset=[TARGET, *incomplete_features])
            .drop(*COUNTRY_FEATURES)
            .withColumns(split_columns)
        )

        history_df = country_history(split_df.filter(F.col("split") == TRAIN))
        weight = F.col("yield_count")
        means = summarise(
            history_df,
            COUNTRY_HISTORY,
            mean=lambda value: F.sum(weight * value) / F.sum(weight),
        )
        matrix_df = with_country_features(
            split_df,
            history_df,
            {name: stats.mean or 0.0 for name, stats in means.items()},
        )
        return cls(
            matrix_df.select(ROW_ID, *KEY_COLUMNS, TARGET, *split_columns, *features),
            features,
            folds,
        )

    def save(self, folder: Folder) -> "TrainingMatrix":
        """Write the rows, then the ordered feature list, and return a matrix backed by the saved table."""
        saved_df = folder.write_table("rows", self.rows)
        folder.write_document(
            "features",
            {"label": TARGET, "features": list(self.features), "folds": self.folds},
        )
        return replace(self, rows=saved_df)

    @classmethod
    def load(cls, folder: Folder) -> "TrainingMatrix":
        """Load a matrix written by ``save``."""
        metadata = folder.document("features")
        return cls(folder.table("rows"), metadata["features"], metadata["folds"])
