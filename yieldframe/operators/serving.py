"""Serving-time features for rows without historical data, such as prediction requests and future scenarios."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import TARGET
from yieldframe.functions import climate
from yieldframe.functions.numeric import double
from yieldframe.operators.columns import summarise
from yieldframe.operators.features import (
    COUNTRY_HISTORY,
    LAG_FEATURES,
    Norms,
    calendar_columns,
    climate_columns,
)
from yieldframe.operators.joins import lookup_join
from yieldframe.runtime import run_in_parallel
from yieldframe.sources.storage import Folder

UNAVAILABLE_AT_SERVING = (
    "area",
    "extreme_weather_events",
    "outlier_score",
    *LAG_FEATURES,
    "temp_rolling_std_3",
    "rain_rolling_std_3",
)


@dataclass(frozen=True)
class ServingStatistics:
    """Precomputed statistics that allow scoring without reading the feature table."""

    norms: Norms
    means: Mapping[str, float]
    countries: DataFrame
    series: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> "ServingStatistics":
        """Compute the statistics from a feature table. Null means default to 0."""
        norms, column_stats = run_in_parallel(
            features.sparkSession,
            [
                lambda: Norms.fit(features),
                lambda: summarise(
                    features, [*UNAVAILABLE_AT_SERVING, *COUNTRY_HISTORY], mean=F.avg
                ),
            ],
        )
        return cls(
            replace(
                norms, means={name: mean or 0.0 for name, mean in norms.means.items()}
            ),
            {name: stats.mean or 0.0 for name, stats in column_stats.items()},
            features.groupBy("country").agg(
                *(F.max(name).alias(name) for name in COUNTRY_HISTORY)
            ),
            features.groupBy("country", "crop").agg(
                F.sum(TARGET).alias("total"), F.count(TARGET).alias("yields")
            ),
        )

    def add_features(self, df: DataFrame) -> DataFrame:
        """Derive features from crop, year and climate, and impute the rest with their historical means.

        Country features are looked up, falling back to the mean if the country is unknown or the column is missing.
        """
        imputed = {name: F.lit(mean) for name, mean in self.means.items()}
        if "country" in df.columns:
            df = lookup_join(df, self.countries, ["country"])
            imputed |= {
                name: F.coalesce(name, imputed[name]) for name in COUNTRY_HISTORY
            }
        derived = (
            climate_columns(self.norms)
            | climate.crop_interactions()
            | calendar_columns(self.norms.first_year)
        )
        return df.withColumns(imputed | derived)

    def add_features_with_history(self, df: DataFrame) -> DataFrame:
        """Apply ``add_features`` with yield lags specific to each country and crop.

        Both yield lags are set to the added ``history_yield``: the mean yield for the row's country and crop, falling
        back to the crop mean and then the global mean.
        """
        mean_yield = F.try_divide(F.sum("total"), F.sum("yields"))
        by_series = self.series.select(
            "country", "crop", F.try_divide("total", "yields").alias("_by_series")
        )
        by_crop = self.series.groupBy("crop").agg(mean_yield.alias("_by_crop"))
        joined = lookup_join(
            lookup_join(df, by_series, ["country", "crop"]), by_crop, ["crop"]
        )
        history_yield = F.coalesce(
            "_by_series", "_by_crop", double(self.series.agg(mean_yield).first()[0])
        )
        lags = dict.fromkeys(
            ("history_yield", "yield_lag_1", "yield_lag_2"), history_yield
        )
        return (
            self.add_features(joined).withColumns(lags).drop("_by_series", "_by_crop")
        )

    def save(self, folder: Folder) -> None:
        """Write the lookup tables first, then the global statistics."""
        tables = {"countries": self.countries, "series": self.series}
        run_in_parallel(
            folder.spark,
            [partial(folder.write_table, *table) for table in tables.items()],
        )
        folder.write_document(
            "statistics", {"norms": asdict(self.norms), "means": self.means}
        )

    @classmethod
    def load(cls, folder: Folder) -> "ServingStatistics":
        """Load the statistics written by ``save``."""
        document = folder.document("statistics")
        return cls(
            Norms(**document["norms"]),
            document["means"],
            folder.table("countries"),
            folder.table("series"),
        )
