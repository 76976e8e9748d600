"""DuckDB SQL queries for risk scoring and what-if analysis."""

from yieldframe.domain import CLIMATE_COLUMNS
from yieldframe.plans.cleaning_sql import CLEANED_PANEL
from yieldframe.plans.common_sql import (
    HAS_CLIMATE,
    STAPLE_LIST,
    STATISTICAL_YIELD,
    expand_template,
    with_risk,
)
from yieldframe.plans.scoring_sql import predictions

DISTINCT_REQUESTS = (
    "(SELECT DISTINCT * REPLACE (lower(crop) AS crop) FROM whatif_requests)"
)


def with_base_yield(relation: str, history: str) -> str:
    """Build SQL that adds ``base_yield``: the historical median per country and crop, or else the global median."""
    return f"""(
    SELECT *, coalesce(typical, (SELECT median(yield) FROM {history})) AS base_yield
    FROM {relation} LEFT JOIN (SELECT country, crop, median(yield) AS typical FROM {history} GROUP BY ALL)
        USING (country, crop))"""


_STRESSES = {
    "temperature_stress": "abs(temperature - 20) / 30",
    "rainfall_stress": "abs(rainfall - 550) / 700",
    "co2_stress": "(co2_emission - 300) / 280",
    "humidity_stress": "abs(humidity - 65) / 65",
}

RISK_SCORES = f"""
    SELECT row_id, risk_score, risk_band,
           {", ".join(f"if({stress} > 1, 1, {stress}) AS {name}" for name, stress in _STRESSES.items())}
    FROM ({with_risk("crop_panel")})"""

REQUEST_ANSWERS = f"""
    WITH history AS ({CLEANED_PANEL}), requests AS {DISTINCT_REQUESTS}
    SELECT request_id, country, crop, model,
           CASE WHEN crop IS NULL OR NOT ({HAS_CLIMATE}) THEN 'incomplete'
                WHEN model = 'statistical' OR prediction IS NOT NULL THEN 'ok' ELSE 'unknown_model' END AS status,
           CASE WHEN status = 'ok' THEN coalesce(prediction, {STATISTICAL_YIELD}) END AS predicted_yield,
           crop_mean_yield,
           100 * (predicted_yield - crop_mean_yield) / nullif(crop_mean_yield, 0) AS change_pct, risk_score, risk_band
    FROM ({with_risk(with_base_yield("requests", "history"))})
    LEFT JOIN {predictions("requests", "request_id")} USING (request_id, model)
    LEFT JOIN (SELECT crop, avg(yield) AS crop_mean_yield FROM history GROUP BY ALL) USING (crop)"""

CLIMATE_SWEEP = f"""
    WITH series AS (SELECT DISTINCT country, unnest({STAPLE_LIST}) AS crop FROM crop_panel WHERE country IS NOT NULL),
    steps AS (
        SELECT column_name, step_no, lo + step_no * (hi - lo) / 59 AS swept_value,
               if(column_name = 'temperature', swept_value, 20) AS temperature,
               if(column_name = 'rainfall', swept_value, 600) AS rainfall,
               if(column_name = 'co2_emission', swept_value, 420) AS co2_emission,
               if(column_name = 'humidity', swept_value, 65) AS humidity
        FROM (SELECT *, unnest(range(60))::INT AS step_no FROM (
            VALUES ('temperature', -5, 45), ('rainfall', 0, 2000), ('co2_emission', 300, 580), ('humidity', 0, 100)
        ) ranges(column_name, lo, hi))
    )
    SELECT country, crop, column_name, step_no, swept_value, base_yield, {STATISTICAL_YIELD} AS estimated_yield,
           risk_score
    FROM {with_base_yield("series", "crop_panel")}, ({with_risk("steps")})"""

COUNTRY_CONTEXT = f"""
    SELECT country_key, crop, known IS NOT NULL AS country_matched,
           if(country_matched, own_mean, world_mean) AS crop_mean_yield, overall.*
    FROM (SELECT DISTINCT lower(country) AS country_key, unnest({STAPLE_LIST}) AS crop
          FROM whatif_requests WHERE country IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT lower(country) AS country_key, true AS known FROM crop_panel) USING (country_key)
    LEFT JOIN (SELECT lower(country) AS country_key, crop, avg(yield) AS own_mean FROM crop_panel GROUP BY ALL)
        USING (country_key, crop)
    LEFT JOIN (SELECT crop, avg(yield) AS world_mean FROM crop_panel GROUP BY ALL) USING (crop),
    (SELECT min(year) AS first_year, {expand_template("avg(@) AS avg_@", CLIMATE_COLUMNS)} FROM crop_panel) overall"""
