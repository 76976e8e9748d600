"""Feature engineering for the yield models: climate, history, crop, country and calendar features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldframe.domain import STAPLE_CROPS, TARGET
from yieldframe.functions import climate
from yieldframe.functions.numeric import add_up, double
from yieldframe.operators.columns import mean, sample_std, summarise
from yieldframe.operators.joins import lookup_join, measured
from yieldframe.operators.ordering import with_row_number
from yieldframe.runtime import Store, run_in_parallel

# The weight of each standardised variable in the climate stress index.
STRESS_WEIGHTS = {"temperature": 0.45, "rainfall": -0.30, "co2_emission": 0.25}
WARMING_PER_YEAR = 0.03

STRESS_FEATURES = (
    "climate_stress_index",
    "temp_rain_ratio",
    "growing_season_quality",
    "extreme_weather_risk",
)
LAG_FEATURES = tuple(
    f"{name}_lag_{lag}" for lag in (1, 2) for name in ("yield", "temp", "rain")
)
HISTORY_FEATURES = (
    *LAG_FEATURES,
    "yield_rolling_mean_3",
    "temp_rolling_std_3",
    "rain_rolling_std_3",
)
CROP_FEATURES = tuple(
    f"crop_{crop}_{name}" for crop in STAPLE_CROPS for name in ("temp", "rain")
)
COUNTRY_FEATURES = (
    "country_yield_baseline",
    "yield_vs_baseline",
    "country_yield_trend",
)
CALENDAR_FEATURES = ("years_since_baseline", "decade", "climate_change_index")
CO2_FEATURES = ("co2_anomaly", "co2_fertilization_effect", "climate_co2_interaction")
DERIVED_FEATURES = (
    *STRESS_FEATURES,
    *HISTORY_FEATURES,
    *CROP_FEATURES,
    *COUNTRY_FEATURES,
    *CALENDAR_FEATURES,
    *CO2_FEATURES,
)
COUNTRY_HISTORY = ("country_yield_baseline", "country_yield_trend")


@dataclass(frozen=True)
class Norms:
    """Global statistics used to normalise features, shared between training and scoring."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float]
    first_year: int | None

    @classmethod
    def fit(cls, df: DataFrame) -> "Norms":
        """Compute the statistics in a single scan. Constant columns get a standard deviation of 1."""
        stats = summarise(
            df, [*STRESS_WEIGHTS, "year"], mean=mean, std=sample_std, lowest=F.min
        )
        return cls(
            {name: stats[name].mean for name in STRESS_WEIGHTS},
            {name: stats[name].std or 1.0 for name in STRESS_WEIGHTS},
            stats["year"].lowest,
        )

    def anomaly(self, name: str) -> Column:
        """Return a column's deviation from its mean."""
        return F.col(name) - double(self.means[name])


def climate_columns(norms: Norms) -> dict[str, Column]:
    """Build four climate stress features and three CO2 features. Each is null if any of its inputs is null."""
    stress = add_up(
        weight * (norms.anomaly(name) / norms.deviations[name])
        for name, weight in STRESS_WEIGHTS.items()
    )
    return {
        "climate_stress_index": stress,
        "temp_rain_ratio": climate.temp_rain_ratio(),
        "growing_season_quality": climate.growing_season_quality(),
        "extreme_weather_risk": climate.extreme_weather_risk(),
        "co2_anomaly": norms.anomaly("co2_emission"),
        "co2_fertilization_effect": climate.co2_fertilization_effect(),
        "climate_co2_interaction": stress * norms.anomaly("co2_emission"),
    }


def calendar_columns(first_year: int | None) -> dict[str, Column]:
    """Build calendar features: years since ``first_year``, the decade, and expected warming since ``first_year``."""
    elapsed_years = F.col("year") - F.lit(first_year).cast("int")
    return {
        "years_since_baseline": elapsed_years,
        "decade": F.col("year") - F.pmod("year", F.lit(10)),
        "climate_change_index": WARMING_PER_YEAR * elapsed_years,
    }


def history_columns(
    lags: Sequence[int] = (1, 2), window_size: int = 3
) -> dict[str, Column]:
    """Build lag and rolling features per country and crop. Windows are row-based, so missing years are skipped.

    The input must have one row per key, which also limits each window partition to one row per year.
    """
    window = Window.partitionBy("country", "crop").orderBy("year")
    rolling_window = window.rowsBetween(1 - window_size, Window.currentRow)
    weather_columns = {"temp": "temperature", "rain": "rainfall"}
    lag_columns = {TARGET: TARGET, **weather_columns}
    return {
        **{
            f"{prefix}_lag_{lag}": F.lag(name, lag).over(window)
            for lag in lags
            for prefix, name in lag_columns.items()
        },
        f"yield_rolling_mean_{window_size}": F.avg(TARGET).over(rolling_window),
        **{
            f"{prefix}_rolling_std_{window_size}": F.zeroifnull(
                F.stddev_samp(name).over(rolling_window)
            )
            for prefix, name in weather_columns.items()
        },
    }


def country_history(df: DataFrame, per_year: bool = False) -> DataFrame:
    """Compute ``yield_count``, mean yield and the least-squares trend for each country with yield data.

    The trend is the slope per row ordered by year and crop, or per year if ``per_year`` is set.
    It is 0 when there are fewer than two points.
    """
    yields_df = df.select("country", "year", "crop", TARGET).dropna()
    series_df = (
        yields_df
        if per_year
        else with_row_number(yields_df, ["country"], ["year", "crop"], "position")
    )
    slope = F.regr_slope(TARGET, "year" if per_year else "position")
    history_df = series_df.groupBy("country").agg(
        F.count("*"), F.avg(TARGET), F.zeroifnull(slope)
    )
    return measured(history_df.toDF("country", "yield_count", *COUNTRY_HISTORY))


def with_country_features(
    df: DataFrame, history_df: DataFrame, fallback: Mapping[str, float] | None = None
) -> DataFrame:
    """Join the ``country_history`` baseline and trend, fill nulls from ``fallback``, and add ``yield_vs_baseline``."""
    defaults = {"country_yield_trend": 0.0, **(fallback or {})}
    joined_df = lookup_join(df, history_df.drop("yield_count"), ["country"]).fillna(
        defaults
    )
    return joined_df.withColumn(
        "yield_vs_baseline", F.col(TARGET) - F.col("country_yield_baseline")
    )


def with_series_features(
    df: DataFrame, norms: Norms, persist: Store | None = None
) -> DataFrame:
    """Add all derived features except ``COUNTRY_FEATURES`` to a DataFrame with one row per key.

    If the result is read repeatedly, pass ``persist`` to materialise it after the features that require a shuffle.
    The remaining features are cheaper to recompute than to write and read back.
    """
    row_features = (
        climate_columns(norms)
        | climate.crop_interactions()
        | calendar_columns(norms.first_year)
    )
    lagged_df = df.withColumns(history_columns())
    return (persist(lagged_df) if persist else lagged_df).withColumns(row_features)


def engineer_features(df: DataFrame, persist: Store | None = None) -> DataFrame:
    """Add all ``DERIVED_FEATURES`` to a DataFrame with one row per key. See ``with_series_features`` for ``persist``."""
    norms, history_df = run_in_parallel(
        df.sparkSession, [lambda: Norms.fit(df), lambda: country_history(df)]
    )
    return with_series_features(
        with_country_features(df, history_df), norms, persist
    ).select(*df.columns, *DERIVED_FEATURES)
