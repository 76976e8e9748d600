"""DuckDB SQL reference query for the release checks."""

from yieldframe.plans.cleaning_sql import CLEANED_PANEL
from yieldframe.plans.common_sql import RANGE_CHECKS, union_all_sql
from yieldframe.plans.scoring_sql import predictions

_NOT_NULL_COLUMNS = (
    "country",
    "crop",
    "year",
    "temperature",
    "rainfall",
    "co2_emission",
    "yield",
)
_CONDITIONS = [
    *(("not_null", name, f"{name} IS NOT NULL") for name in _NOT_NULL_COLUMNS),
    *(
        ("in_bounds", name, RANGE_CHECKS[name])
        for name in ("temperature", "rainfall", "yield")
    ),
]
_CHECK_AGGREGATES = """count(row_id) AS checked_count, count(row_id) FILTER (ok IS NOT TRUE) AS failed_count,
    min(row_id) FILTER (ok IS NOT TRUE) AS first_failed_row_id"""
_ROW_CHECKS = " UNION ALL ".join(
    f"SELECT '{check}' AS check_name, '{subject}' AS subject, {_CHECK_AGGREGATES} FROM (SELECT row_id, {condition} AS ok FROM @_rows)"
    for check, subject, condition in _CONDITIONS
)
_CHECKS = f"""
    SELECT '@' AS dataset, *, sum(failed_count) OVER () = 0 AS releasable FROM (
        {_ROW_CHECKS}
        UNION ALL
        SELECT 'prediction_range', model, {_CHECK_AGGREGATES}
        FROM (SELECT DISTINCT model FROM saved_trees) LEFT JOIN (
            SELECT *, prediction >= 0 AND prediction < 2 * max(yield) OVER () AS ok
            FROM {predictions("@_rows", "row_id, yield")}
        ) USING (model) GROUP BY model
        UNION ALL
        SELECT 'model_present', name, 1, (name NOT IN (SELECT model FROM saved_trees))::INT, NULL
        FROM unnest(['random_forest', 'sampled_boosting']) needed(name))"""

RELEASE_CHECKS = f"""
    WITH cleaned_rows AS MATERIALIZED ({CLEANED_PANEL}), raw_rows AS (FROM crop_panel)
    {union_all_sql(_CHECKS, ["cleaned", "raw"])}"""
