"""Scale numeric columns using parameters that are fitted once and can be saved."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import INPUTS
from yieldframe.functions.numeric import double
from yieldframe.operators.columns import mean, population_std, summarise
from yieldframe.operators.quantiles import column_quartiles
from yieldframe.runtime import get_option
from yieldframe.sources.storage import Folder


class ScalerParams(NamedTuple):
    """A column's fitted parameters; ``center`` and ``spread`` are None if it had no values."""

    value_count: int
    center: float | None
    spread: float | None


def _fit_standard(df: DataFrame, columns: Sequence[str]) -> Mapping[str, Sequence]:
    return summarise(df, columns, values=F.count, center=mean, spread=population_std)


def _fit_robust(df: DataFrame, columns: Sequence[str]) -> Mapping[str, Sequence]:
    counts = summarise(df, columns, values=F.count)
    return {
        name: (counts[name].values, median, None if median is None else q3 - q1)
        for name, (q1, median, q3) in column_quartiles(df, columns).items()
    }


def _fit_minmax(df: DataFrame, columns: Sequence[str]) -> Mapping[str, Sequence]:
    return summarise(
        df,
        columns,
        values=F.count,
        center=F.min,
        spread=lambda x: F.max(x).cast("double") - F.min(x),
    )


METHODS = {"standard": _fit_standard, "robust": _fit_robust, "minmax": _fit_minmax}


@dataclass(frozen=True)
class Scaler:
    """Scales values as ``(value - center) / spread``. Nulls are preserved and results are not clipped."""

    method: str
    scales: Mapping[str, ScalerParams]

    @classmethod
    def fit(
        cls, df: DataFrame, method: str = "standard", columns: Sequence[str] = INPUTS
    ) -> "Scaler":
        """Fit a standard (mean, population std), robust (median, IQR) or min-max (minimum, range) scaler.

        A spread of 0 is replaced with 1, so a constant column scales to 0.
        """
        fitted = get_option(METHODS, method, "scaling method")(df, columns)
        scales = {
            name: (
                ScalerParams(count, float(center), float(spread or 1))
                if count
                else ScalerParams(0, None, None)
            )
            for name, (count, center, spread) in fitted.items()
        }
        return cls(method, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns that are present in ``df``."""
        return df.withColumns(
            {
                name: (df[name] - double(params.center)) / double(params.spread)
                for name, params in self._shared_with(df)
            }
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Inverse-transform scaled values to their original units."""
        return df.withColumns(
            {
                name: df[name] * double(params.spread) + double(params.center)
                for name, params in self._shared_with(df)
            }
        )

    def save(self, folder: Folder) -> None:
        """Save the method, columns and fitted parameters as human-readable JSON."""
        scales = {name: params._asdict() for name, params in self.scales.items()}
        folder.write_document(
            "scaler", {"method": self.method, "columns": list(scales), "scales": scales}
        )

    @classmethod
    def load(cls, folder: Folder) -> "Scaler":
        """Load a scaler written by ``save``."""
        document = folder.document("scaler")
        return cls(
            document["method"],
            {
                name: ScalerParams(**params)
                for name, params in document["scales"].items()
            },
        )

    def _shared_with(self, df: DataFrame) -> list[tuple[str, ScalerParams]]:
        return [
            (name, params) for name, params in self.scales.items() if name in df.columns
        ]
