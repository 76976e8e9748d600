"""Quantile binning for tree models, with split thresholds allocated by the yield variance each feature explains.

For every node, MLlib allocates, shuffles and scans a histogram over all thresholds of all features, which dominates
the cost of training a deep tree. By default it uses 31 thresholds per feature. Here every feature remains a candidate
at every split, but weak predictors get few thresholds and strong ones get many. The total scales with the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import TARGET
from yieldframe.functions.arrays import as_vectors

BINS, VECTOR = "feature_bins", "feature_vector"
# Sample size for computing thresholds, which MLlib also does on a sample. Trees are still trained on all rows.
SAMPLE_ROWS = 10_000
FEWEST_CUTS, MOST_CUTS = 3, 255
# The budget of additional thresholds is this factor times the cube root of the row count (the usual histogram rule).
CUTS_PER_ROOT = 6


@dataclass(frozen=True)
class FeatureBins:
    """Ascending cut points (``cuts``) for each feature. A value's bin index is the number of cut points below it."""

    features: tuple[str, ...]
    cuts: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], row_count: int
    ) -> "FeatureBins":
        """Compute quantile cut points from the rows with the lowest ``lot``, a sampling key between 0 and 1.

        Values are cast to single precision so that rounding differences from summation order do not shift the cuts.
        """
        sample_df = (
            df.filter(F.col("lot") < 2 * SAMPLE_ROWS / row_count)
            .orderBy("lot")
            .limit(SAMPLE_ROWS)
        )
        sample_table = sample_df.select(
            *(F.col(name).cast("float") for name in (TARGET, *features))
        ).toArrow()
        yields, *columns = (
            np.nan_to_num(column.to_numpy()).astype(float)
            for column in sample_table.columns
        )
        importances = np.array(
            [_explained_variance(values, yields) for values in columns]
        )
        weights = (
            importances / importances.sum()
            if importances.any()
            else np.full(len(columns), 1 / len(columns))
        )
        cut_counts = np.minimum(
            FEWEST_CUTS + weights * CUTS_PER_ROOT * np.cbrt(row_count), MOST_CUTS
        ).astype(int)
        return cls(tuple(features), tuple(map(_quantile_cuts, columns, cut_counts)))

    @property
    def most_bins(self) -> int:
        """The maximum number of bins for any feature, including the missing-value bin."""
        return max(map(len, self.cuts)) + 2

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add an array column of bin indices. Null and NaN share a missing-value bin above all others."""
        cuts = self.cuts

        @F.arrow_udf("array<smallint>")
        def assign_bins(*columns: pa.Array) -> pa.Array:
            bins = np.empty((len(cuts), len(columns[0])), np.int16)
            for feature_bins, feature_cuts, column in zip(bins, cuts, columns):
                values = column.to_numpy(zero_copy_only=False)
                feature_bins[:] = np.where(
                    np.isnan(values),
                    len(feature_cuts) + 1,
                    np.searchsorted(feature_cuts, values),
                )
            return as_vectors(bins.T)

        feature_columns = (F.col(name).cast("double") for name in self.features)
        return df.withColumn(BINS, assign_bins(*feature_columns))

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the bin indices and the corresponding MLlib feature vector."""
        return with_bin_vector(self.with_bins(df))

    def thresholds(
        self, feature_indices: np.ndarray, split_bins: np.ndarray
    ) -> np.ndarray:
        """Convert splits, given as feature index and inclusive upper bin, to thresholds on the raw feature values."""
        lookup = np.full((len(self.cuts), self.most_bins), np.inf)
        for row, cuts in zip(lookup, self.cuts):
            row[: len(cuts)] = cuts
        return lookup[feature_indices, split_bins.astype(int)]

    def stand_ins(self, binned_rows: np.ndarray) -> np.ndarray:
        """Map binned rows to representative values that fall on the same side of every threshold as the originals."""
        lookup = np.full((len(self.cuts), self.most_bins), np.nan)
        for row, cuts in zip(lookup, self.cuts):
            row[: len(cuts) + 1] = np.append(cuts, np.inf)
        flat_indices = binned_rows.astype(np.intp)
        flat_indices += np.arange(len(lookup)) * lookup.shape[1]
        return lookup.take(flat_indices)


def with_bin_vector(binned_df: DataFrame) -> DataFrame:
    """Add the bins as an MLlib vector. It is several times larger than the array, so build it only where needed."""
    return binned_df.withColumn(
        VECTOR, array_to_vector(F.col(BINS).cast("array<double>"))
    )


def as_feature_major(bins: pa.ChunkedArray) -> np.ndarray:
    """Convert a batch of bin arrays to a ``(features, rows)`` matrix with the smallest dtype that fits."""
    flat = pc.list_flatten(bins).to_numpy()
    return flat.reshape(len(bins), -1).T.astype(
        np.min_scalar_type(flat.max()), order="C"
    )


def _explained_variance(values: np.ndarray, yields: np.ndarray) -> float:
    """Return the between-group sum of squares of the yields, grouped by feature decile."""
    deciles = np.searchsorted(_quantile_cuts(values, 9), values)
    sums = np.bincount(deciles, yields - yields.mean())
    counts = np.bincount(deciles)
    return float((sums**2 / np.maximum(counts, 1)).sum())


def _quantile_cuts(values: np.ndarray, count: int) -> np.ndarray:
    """Return 1 to ``count`` cut points for equal-frequency bins, placed at midpoints between distinct values.

    Frequencies are capped at one bin's size so that a dominant value, such as zero in a feature that belongs to
    another crop, does not use up the cut points.
    """
    distinct, frequencies = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) <= count:
        return midpoints if len(midpoints) else distinct
    cumulative = np.cumsum(
        np.minimum(frequencies, (len(values) - frequencies.max()) / count)
    )
    nearest = np.searchsorted(
        (cumulative[:-2] + cumulative[1:-1]) / 2,
        cumulative[-1] * np.arange(1, count + 1) / (count + 1),
    )
    return midpoints[np.unique(nearest)]
