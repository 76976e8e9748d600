"""The derived features in DuckDB SQL."""

from yieldframe.domain import CLIMATE_COLUMNS, INPUTS, STAPLE_CROPS
from yieldframe.models.matrix import MODEL_FEATURES
from yieldframe.operators.features import (
    COUNTRY_FEATURES,
    COUNTRY_HISTORY,
    DERIVED_FEATURES,
)
from yieldframe.operators.serving import UNAVAILABLE_AT_SERVING
from yieldframe.plans.cleaning_sql import CLEANED_PANEL
from yieldframe.plans.common_sql import (
    DATA_COLUMN_LIST,
    FIRST_PER_KEY,
    HAS_CLIMATE,
    HAS_KEY,
    clip,
    expand_template,
    pearson,
    union_all_sql,
)

_FIRST_REPORTS = f"(FROM crop_panel WHERE {HAS_KEY} {FIRST_PER_KEY})"

_CLIMATE = f"""
    0.45 * (temperature - temperature_mean) / temperature_std - 0.30 * (rainfall - rainfall_mean) / rainfall_std
        + 0.25 * (co2_emission - co2_emission_mean) / co2_emission_std AS climate_stress_index,
    temperature / nullif(rainfall + 1, 0) AS temp_rain_ratio,
    0.6 * {clip("1 - abs(temperature - 20) / 20")}
        + 0.4 * if(rainfall BETWEEN 400 AND 700, 1, {clip("1 - abs(rainfall - 550) / 550")}) AS growing_season_quality,
    0.6 * {clip("abs(temperature - 20) / 20")} + 0.4 * {clip("abs(rainfall - 550) / 550")} AS extreme_weather_risk,
    co2_emission - co2_emission_mean AS co2_anomaly,
    CASE WHEN co2_emission > 0 THEN 5 * ln(co2_emission / 280) END AS co2_fertilization_effect,
    climate_stress_index * co2_anomaly AS climate_co2_interaction"""

CROP_INTERACTIONS = expand_template(
    "if(crop = '@', 1, 0) * temperature AS crop_@_temp, if(crop = '@', 1, 0) * rainfall AS crop_@_rain",
    STAPLE_CROPS,
)

_CROP_AND_TIME = f"""{CROP_INTERACTIONS}, year - first_year AS years_since_baseline,
    (floor(year / 10) * 10)::INT AS decade, 0.03::DOUBLE * years_since_baseline AS climate_change_index"""

_SERIES_WINDOW = "PARTITION BY country, crop ORDER BY year"
_HISTORY = (
    expand_template(
        f"""lag(yield, @) OVER ({_SERIES_WINDOW}) AS yield_lag_@, lag(temperature, @) OVER ({_SERIES_WINDOW}) AS temp_lag_@,
            lag(rainfall, @) OVER ({_SERIES_WINDOW}) AS rain_lag_@""",
        "12",
    )
    + f""", avg(yield) OVER ({_SERIES_WINDOW} ROWS 2 PRECEDING) AS yield_rolling_mean_3,
    coalesce(stddev(temperature) OVER ({_SERIES_WINDOW} ROWS 2 PRECEDING), 0) AS temp_rolling_std_3,
    coalesce(stddev(rainfall) OVER ({_SERIES_WINDOW} ROWS 2 PRECEDING), 0) AS rain_rolling_std_3"""
)


def _normalisation_stats_sql(relation: str) -> str:
    means = expand_template(
        "if(min(@) < max(@), avg(@), coalesce(min(@), 0)) AS @_mean",
        CLIMATE_COLUMNS[:3],
    )
    stddevs = expand_template(
        "if(min(@) < max(@), stddev(@), 1) AS @_std", CLIMATE_COLUMNS[:3]
    )
    return f"(SELECT {means}, {stddevs}, min(year) AS first_year FROM {relation})"


def _country_features_sql(relation: str) -> str:
    return f"""(
    SELECT *, yield - country_yield_baseline AS yield_vs_baseline, coalesce(slope, 0) AS country_yield_trend
    FROM {relation} LEFT JOIN (
        SELECT country, avg(yield) AS country_yield_baseline, if(count(*) > 1, regr_slope(yield, n), 0) AS slope
        FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY year, crop) AS n
              FROM {relation} WHERE yield IS NOT NULL)
        GROUP BY ALL
    ) USING (country))"""


CLIMATE_FEATURES = f"SELECT row_id, {_CLIMATE} FROM crop_panel, {_normalisation_stats_sql('crop_panel')}"

CROP_AND_TIME_FEATURES = f"SELECT row_id, {_CROP_AND_TIME} FROM crop_panel, {_normalisation_stats_sql('crop_panel')}"

SERIES_FEATURES = (
    f"SELECT row_id, country, crop, year, {_HISTORY} FROM {_FIRST_REPORTS}"
)

COUNTRY_YIELD_FEATURES = f"SELECT row_id, country, crop, year, {expand_template('@', COUNTRY_FEATURES)} FROM {_country_features_sql(_FIRST_REPORTS)}"

FEATURE_TABLE = f"""
    WITH history AS ({CLEANED_PANEL})
    SELECT row_id, {DATA_COLUMN_LIST}, {expand_template("@_outlier", INPUTS)}, outlier_score, {expand_template("@", DERIVED_FEATURES)}
    FROM (SELECT *, {_CLIMATE}, {_HISTORY}, {_CROP_AND_TIME} FROM {_country_features_sql("history")}, {_normalisation_stats_sql("history")})"""

_CORRELATIONS = union_all_sql(
    f"SELECT '@' AS feature, {pearson('@', 'yield')} AS r FROM engineered WHERE @ IS NOT NULL",
    DERIVED_FEATURES,
)

FEATURE_RANKING = f"""
    WITH engineered AS ({FEATURE_TABLE})
    SELECT feature, r AS correlation_with_yield, abs(r) AS abs_correlation,
           (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature))::INT AS feature_rank,
           feature_rank <= 15 AS in_top
    FROM ({_CORRELATIONS})"""

REQUEST_FEATURES = f"""
    WITH engineered AS ({FEATURE_TABLE}), requests AS (
        SELECT DISTINCT * REPLACE (lower(crop) AS crop) FROM whatif_requests
        WHERE crop IS NOT NULL AND year IS NOT NULL AND {HAS_CLIMATE}
    )
    SELECT request_id, {expand_template("@", MODEL_FEATURES)} FROM (
        SELECT r.*, {_CLIMATE}, {_CROP_AND_TIME},
               {expand_template("(SELECT coalesce(avg(@), 0) FROM engineered) AS @", UNAVAILABLE_AT_SERVING)},
               {expand_template("coalesce(c.@, (SELECT avg(@) FROM engineered), 0) AS @", COUNTRY_HISTORY)}
        FROM requests r
        LEFT JOIN (SELECT country, {expand_template("max(@) AS @", COUNTRY_HISTORY)} FROM engineered GROUP BY ALL) c
            USING (country),
        {_normalisation_stats_sql("engineered")})"""
