"""DuckDB SQL reference queries for the raw panel jobs."""

from yieldframe.plans.common_sql import DATA_COLUMN_LIST, STAPLE_LIST, trim_whitespace

_NORMALISED_KEYS = f"(SELECT row_id, {trim_whitespace('country')} AS country, lower({trim_whitespace('crop')}) AS crop, year FROM crop_panel)"

PROFILED_REPORTS = f"""
    SELECT row_id, country, crop, c.country IS NOT NULL AS country_known, k.crop IS NOT NULL AS crop_known,
           coalesce(base_temp, 19.5) AS base_temp, coalesce(base_rain, 980) AS base_rain,
           coalesce(base_humidity, 68) AS base_humidity, coalesce(area_scale, 0.95) AS area_scale,
           coalesce(adaptation, 0.45) AS adaptation, coalesce(optimal_temp, 21) AS optimal_temp,
           coalesce(optimal_rain, 800) AS optimal_rain, coalesce(base_yield, 3.8) AS base_yield,
           coalesce(base_area, 340000) AS base_area, coalesce(heat_sensitivity, 0.075) AS heat_sensitivity
    FROM {_NORMALISED_KEYS} LEFT JOIN country_profiles c USING (country) LEFT JOIN crop_profiles k USING (crop)"""

DISTINCT_KEYS = f"""
    SELECT country, crop, year, count(*) AS report_count, count(f.yield) > 0 AS in_fallback
    FROM {_NORMALISED_KEYS} LEFT JOIN fallback_panel f USING (country, crop, year)
    WHERE country <> '' AND crop <> '' AND year IS NOT NULL GROUP BY ALL"""

KEY_GRID = f"""
    SELECT country, crop, year::INT AS year, count(row_id) AS report_count, min(row_id) AS first_row_id,
           arg_min_null(yield, row_id) AS yield
    FROM (SELECT *, unnest(range(2000, 2026)) AS year
          FROM (SELECT DISTINCT country, unnest({STAPLE_LIST}) AS crop FROM crop_panel WHERE country IS NOT NULL))
    LEFT JOIN crop_panel USING (country, crop, year) GROUP BY ALL"""

DISTINCT_REPORTS = f"SELECT min(row_id) AS row_id, {DATA_COLUMN_LIST}, count(*) AS copy_count FROM crop_panel GROUP BY ALL"
