"""Column expressions derived from ``temperature``, ``rainfall``, ``co2_emission`` and ``humidity``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldframe.domain import STAPLE_CROPS
from yieldframe.functions.numeric import clip_lower, clip_upper, clip

# Optimal growing conditions (degrees Celsius, mm per year, percent).
OPTIMAL_TEMPERATURE = 20
OPTIMAL_RAINFALL = 550
OPTIMAL_RAINFALL_RANGE = (400, 700)
OPTIMAL_HUMIDITY = 65
PREINDUSTRIAL_CO2 = 280

# Food-security risk bands in ascending order, and the lower bounds of the second and third.
RISK_BANDS = ("Low", "Moderate", "High")
RISK_THRESHOLDS = (33, 66)

MIN_YIELD_ESTIMATE = 5.0


def temp_rain_ratio() -> Column:
    """Return the temperature-to-rainfall ratio, a measure of aridity."""
    return F.try_divide("temperature", F.col("rainfall") + 1)


def growing_season_quality() -> Column:
    """Score how close temperature and rainfall are to optimal, from 0 to 1."""
    rain_score = F.when(
        F.col("rainfall").between(*OPTIMAL_RAINFALL_RANGE), 1.0
    ).otherwise(clip(1 - _rainfall_deviation() / 550))
    return 0.6 * clip(1 - _temperature_deviation() / 20) + 0.4 * rain_score


def extreme_weather_risk() -> Column:
    """Score how far temperature and rainfall deviate from optimal, from 0 to 1."""
    return 0.6 * clip(_temperature_deviation() / 20) + 0.4 * clip(
        _rainfall_deviation() / 550
    )


def co2_fertilization_effect() -> Column:
    """Return the logarithmic growth gain from CO2 above its pre-industrial level."""
    return 5 * F.log(F.col("co2_emission") / PREINDUSTRIAL_CO2)


def crop_interactions(crops: Sequence[str] = STAPLE_CROPS) -> dict[str, Column]:
    """Build per-crop interaction features: temperature and rainfall for that crop's rows, 0 for all others."""
    measures = {"temp": F.col("temperature"), "rain": F.col("rainfall")}
    zeros = {
        suffix: F.when(value.isNotNull(), 0.0) for suffix, value in measures.items()
    }
    is_crop = {crop: F.col("crop") == crop for crop in crops}
    return {
        f"crop_{crop}_{suffix}": F.when(is_crop[crop], value).otherwise(zeros[suffix])
        for crop in crops
        for suffix, value in measures.items()
    }


def unrounded_risk() -> Column:
    """Return the food-security risk score from 0 to 100, or null if any climate value is null."""
    return 100 * (
        0.4 * clip(_temperature_deviation() / 25)
        + 0.3 * clip(_rainfall_deviation() / 550)
        + 0.2 * clip((F.col("co2_emission") - 400) / 200)
        + 0.1 * clip(_humidity_deviation() / 65)
    )


def risk_band(score: Column) -> Column:
    """Map a risk score to its band."""
    (low, moderate, high), (moderate_min, high_min) = RISK_BANDS, RISK_THRESHOLDS
    return (
        F.when(score < moderate_min, low)
        .when(score < high_min, moderate)
        .when(score >= high_min, high)
    )


def stress_components() -> dict[str, Column]:
    """Return a stress score for each climate variable, capped at 1."""
    return {
        "temperature_stress": clip_upper(_temperature_deviation() / 30, 1),
        "rainfall_stress": clip_upper(_rainfall_deviation() / 700, 1),
        "co2_stress": clip_upper((F.col("co2_emission") - 300) / 280, 1),
        "humidity_stress": clip_upper(_humidity_deviation() / 65, 1),
    }


def statistical_yield(
    base_yield: Column, min_yield: float = MIN_YIELD_ESTIMATE
) -> Column:
    """Estimate yield without a model by heuristically adjusting ``base_yield`` for the row's climate."""
    adjusted = (
        base_yield
        - 0.8 * (F.col("temperature") - OPTIMAL_TEMPERATURE)
        + 0.01 * (F.col("rainfall") - OPTIMAL_RAINFALL)
        + 0.02 * (F.col("co2_emission") - 350)
        - 0.05 * _humidity_deviation()
    )
    return clip_lower(adjusted, min_yield)


def _temperature_deviation() -> Column:
    return F.abs(F.col("temperature") - OPTIMAL_TEMPERATURE)


def _rainfall_deviation() -> Column:
    return F.abs(F.col("rainfall") - OPTIMAL_RAINFALL)


def _humidity_deviation() -> Column:
    return F.abs(F.col("humidity") - OPTIMAL_HUMIDITY)
