"""Trends, scenarios and forecasts in DuckDB SQL."""

from yieldframe.domain import CLIMATE_COLUMNS
from yieldframe.plans.cleaning_sql import CLEANED_PANEL
from yieldframe.plans.common_sql import (
    RANGE_CHECKS,
    STAPLE_LIST,
    expand_template,
    with_risk,
)
from yieldframe.plans.scoring_sql import predictions


def _trends_sql(relation: str) -> str:
    """Build SQL that fits quadratic trends per country by solving the normal equations on centred years."""
    points_query = " UNION ALL ".join(
        f"SELECT country, year, '{name}' AS column_name, {name} AS y FROM {relation} WHERE {RANGE_CHECKS[name]}"
        for name in CLIMATE_COLUMNS
    )
    return f"""
    WITH points AS (
        SELECT *, year - avg(year) OVER (PARTITION BY country, column_name) AS t
        FROM ({points_query}) WHERE country IS NOT NULL AND year IS NOT NULL
    ), moments AS (
        SELECT country, column_name, count(*) AS point_count, avg(year) AS mean_year, avg(y) AS level,
               least(2, count(DISTINCT year) - 1)::INT AS degree, var_pop(t) AS tt, var_pop(t * t) AS qq,
               covar_pop(t, t * t) AS tq, covar_pop(t, y) AS ty, covar_pop(t * t, y) AS qy
        FROM points GROUP BY ALL
    ), fits AS (
        SELECT *, if(degree = 2, (qy * tt - ty * tq) / (tt * qq - tq * tq), 0) AS c2,
               if(degree > 0, (ty - c2 * tq) / tt, 0) AS c1, level - c2 * tt AS c0
        FROM moments
    )
    SELECT country, column_name, point_count, mean_year, degree, c0, c1, c2,
           CASE WHEN min(y) < max(y) THEN 1 - avg((y - c0 - c1 * t - c2 * t * t) ^ 2) / var_pop(y) END AS r2
    FROM fits JOIN points USING (country, column_name) GROUP BY ALL"""


def _scenarios_sql(trends_query: str) -> str:
    trend_expr = "c0 + c1 * (year - mean_year) + c2 * (year - mean_year) ^ 2"
    return f"""
    SELECT country, scenario, year, temperature * t AS temperature, rainfall * r AS rainfall,
           co2_emission * c AS co2_emission, humidity
    FROM (SELECT country, year, {expand_template(f"max({trend_expr}) FILTER (column_name = '@') AS @", CLIMATE_COLUMNS)}
          FROM (SELECT *, unnest([2026, 2030, 2040, 2050]) AS year FROM ({trends_query})) GROUP BY ALL),
         (VALUES ('baseline', 1, 1, 1), ('warming', 1.3, 0.95, 1.15), ('adaptation', 0.7, 1, 0.85))
             AS factors(scenario, t, r, c)"""


COUNTRY_TRENDS = _trends_sql("crop_panel")

COUNTRY_SCENARIOS = _scenarios_sql(COUNTRY_TRENDS)

WORLD_YIELD_FORECAST = f"""
    WITH world AS (SELECT * REPLACE ('world' AS country) FROM ({CLEANED_PANEL})),
    future AS (SELECT *, unnest({STAPLE_LIST}) AS crop FROM ({_scenarios_sql(_trends_sql("world"))}))
    SELECT scenario, year, crop, {expand_template("@", CLIMATE_COLUMNS)}, prediction AS predicted_yield
    FROM (SELECT unnest(['baseline', 'warming', 'adaptation']) AS scenario)
    JOIN (SELECT unnest([2026, 2030, 2040, 2050]) AS year) ON true JOIN (SELECT unnest({STAPLE_LIST}) AS crop) ON true
    LEFT JOIN future USING (scenario, year, crop)
    LEFT JOIN (FROM {predictions("future", "scenario, year, crop")} WHERE model = 'sampled_boosting')
        USING (scenario, year, crop)"""

COUNTRY_YIELD_INTERVALS = f"""
    WITH future AS (SELECT *, unnest({STAPLE_LIST}) AS crop FROM ({COUNTRY_SCENARIOS}))
    SELECT country, scenario, year, crop, max(prediction) FILTER (model = 'sampled_boosting') AS predicted_yield,
           avg(prediction) AS model_mean, if(count(*) > 1, greatest(stddev_pop(prediction), 0.1), NULL) AS model_spread,
           model_mean - 1.6448536269514722 * model_spread AS lower_90ci,
           model_mean + 1.6448536269514722 * model_spread AS upper_90ci
    FROM {predictions("future", "country, scenario, year, crop")} GROUP BY country, scenario, year, crop"""

RISK_OUTLOOK = f"""
    WITH scored AS (
        SELECT *, list_position(['Low', 'Moderate', 'High'], risk_band) AS severity
        FROM ({with_risk(f"({COUNTRY_SCENARIOS})")})
    )
    SELECT s.scenario, year, count(*) FILTER (s.severity = 1) AS low_countries,
           count(*) FILTER (s.severity = 2) AS moderate_countries, count(*) FILTER (s.severity = 3) AS high_countries,
           count(*) - count(s.severity) AS unscored_countries, avg(s.risk_score) AS avg_risk_score,
           count(*) FILTER (s.severity > b.severity) AS worse_than_baseline
    FROM scored s JOIN scored b USING (country, year) WHERE b.scenario = 'baseline' GROUP BY ALL"""
