"""DuckDB reference queries for the dashboard's summary metrics and violin plots."""

from yieldframe.domain import CLIMATE_COLUMNS
from yieldframe.plans.cleaning_sql import CLEANED_PANEL
from yieldframe.plans.common_sql import SELECTION_FILTER, expand_template
from yieldframe.plans.exploration_sql import YIELD_BOXES, YIELD_DENSITIES

_CHANGE = (
    "avg(@) FILTER (year = last_year) - avg(@) FILTER (year = first_year) AS @_change"
)

SUMMARY_METRICS = f"WITH history AS ({CLEANED_PANEL}) " + " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, count(*) AS row_count, count(DISTINCT country) AS country_count,
               count(DISTINCT crop) AS crop_count, min(year) AS year_min, max(year) AS year_max,
               {expand_template("avg(@) AS avg_@", (*CLIMATE_COLUMNS[:3], "yield"))}, max(co2_emission) - min(co2_emission) AS co2_range,
               stddev(yield) AS yield_std, {expand_template(_CHANGE, CLIMATE_COLUMNS[:2])}
        FROM (SELECT *, min(year) OVER () AS first_year, max(year) OVER () AS last_year FROM history WHERE {predicate})"""
    for scope, predicate in {"all": "true", "selection": SELECTION_FILTER}.items()
)

YIELD_VIOLINS = f"""
    WITH selected AS MATERIALIZED (FROM ({CLEANED_PANEL}) WHERE {SELECTION_FILTER})
    SELECT crop, coalesce(point_no, 0) AS point_no, yield_point, bandwidth, density, yield_count, q1, median, q3,
           lower_whisker, upper_whisker
    FROM ({YIELD_BOXES.replace("crop_panel", "selected")})
    LEFT JOIN ({YIELD_DENSITIES.replace("crop_panel", "selected")}) USING (crop)"""
