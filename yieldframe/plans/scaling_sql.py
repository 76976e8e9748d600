"""DuckDB SQL reference queries for the scaling jobs."""

from yieldframe.domain import CLIMATE_COLUMNS, INPUTS, MEASURES
from yieldframe.plans.cleaning_sql import CLEANED_PANEL
from yieldframe.plans.common_sql import expand_template, union_all_sql

_CENTER_AND_SPREAD = {
    "standard": ("avg(@)", "if(min(@) = max(@), 1, stddev_pop(@))"),
    "robust": (
        "median(@::DOUBLE)",
        """if(count(@) = 0, NULL,
              coalesce(nullif(quantile_cont(@::DOUBLE, 0.75) - quantile_cont(@::DOUBLE, 0.25), 0), 1))""",
    ),
    "minmax": ("min(@)::DOUBLE", "if(min(@) = max(@), 1, max(@) - min(@))::DOUBLE"),
}


def _scale_expr(method: str, training_table: str) -> str:
    center, spread = _CENTER_AND_SPREAD[method]
    return f"(@ - (SELECT {center} FROM {training_table})) / (SELECT {spread} FROM {training_table}) AS @"


STANDARDISED_PANEL = f"""
    WITH history AS ({CLEANED_PANEL}) SELECT * REPLACE ({expand_template(_scale_expr("standard", "history"), INPUTS)}) FROM history"""

ROBUST_AND_MINMAX_SCALES = f"""
    SELECT row_id, method, year, {expand_template("@", MEASURES)} FROM (
        SELECT 'robust' AS method, * REPLACE ({expand_template(_scale_expr("robust", "crop_panel"), INPUTS)}) FROM crop_panel
        UNION ALL SELECT 'minmax', * REPLACE ({expand_template(_scale_expr("minmax", "crop_panel"), INPUTS)}) FROM crop_panel)"""

SCALER_PARAMETERS = " UNION ALL ".join(
    union_all_sql(
        f"""SELECT '{method}' AS method, '@' AS column_name, count(@) AS value_count, {center} AS center,
                   {spread} AS spread FROM crop_panel""",
        INPUTS,
    )
    for method, (center, spread) in _CENTER_AND_SPREAD.items()
)

STANDARDISED_REQUESTS = f"""
    WITH history AS ({CLEANED_PANEL})
    SELECT DISTINCT request_id, {expand_template(_scale_expr("standard", "history"), CLIMATE_COLUMNS)} FROM whatif_requests"""
