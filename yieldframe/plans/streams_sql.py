"""DuckDB SQL reference queries for each streaming job's output after all input has been processed."""

from yieldframe.domain import CLIMATE_COLUMNS
from yieldframe.plans.common_sql import (
    DATA_COLUMN_LIST,
    FIRST_PER_KEY,
    HAS_KEY,
    RANGE_CHECKS,
    VALID_CLIMATE_AND_YIELD,
    STATISTICAL_YIELD,
    expand_template,
    with_risk,
)
from yieldframe.plans.ingestion_sql import MEAN_HYDROLOGY
from yieldframe.plans.whatif_sql import DISTINCT_REQUESTS, with_base_yield

MERGED_REPORTS = f"""
    SELECT row_id, {DATA_COLUMN_LIST}, count(*) OVER (PARTITION BY country, crop, year) AS report_count FROM crop_panel
    WHERE {HAS_KEY} AND yield IS NOT NULL AND {expand_template("coalesce(@, true)", RANGE_CHECKS.values(), " AND ")} {FIRST_PER_KEY}"""

YEARLY_RISK = f"""
    SELECT year, count(*) AS report_count,
           {expand_template("count(*) FILTER (lower(risk_band) = '@') AS @_reports", ["low", "moderate", "high"])},
           {expand_template("avg(@) AS avg_@", ("risk_score", *CLIMATE_COLUMNS[:3], "yield"))}
    FROM ({with_risk("crop_panel")}) WHERE year IS NOT NULL AND {VALID_CLIMATE_AND_YIELD} GROUP BY ALL"""

ESTIMATED_REQUESTS = f"""
    SELECT request_id, base_yield, {STATISTICAL_YIELD} AS estimated_yield, risk_score, risk_band
    FROM ({with_risk(with_base_yield(DISTINCT_REQUESTS, "crop_panel"))})"""

RUNNING_HYDROLOGY = f"SELECT * EXCLUDE (country_code) FROM ({MEAN_HYDROLOGY})"
