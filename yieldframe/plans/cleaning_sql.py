"""DuckDB reference queries for the cleaning jobs."""

from yieldframe.domain import DATA_COLUMNS, INPUTS, MEASURES
from yieldframe.plans.common_sql import (
    DATA_COLUMN_LIST,
    FIRST_PER_KEY,
    HAS_KEY,
    RANGE_CHECKS,
    expand_template,
    round_half_even,
    union_all_sql,
)

_KEYED_ROWS = f"(FROM crop_panel WHERE {HAS_KEY})"
_KEY_AND_MEASURES = f"row_id, country, crop, year, {expand_template('@', MEASURES)}"
_TIME_WINDOW = "PARTITION BY country ORDER BY year, crop, row_id"
_FORWARD_FILLED = f"""coalesce(last_value(@ IGNORE NULLS) OVER ({_TIME_WINDOW}),
    first_value(@ IGNORE NULLS) OVER ({_TIME_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS @"""
_MEAN_FILLED = expand_template("coalesce(@, avg(@) OVER ()) AS @", INPUTS)
_FLAG_COUNT = f"{expand_template('@_outlier::INT', INPUTS, ' + ')} AS outlier_score"

_GROUP_FILLED = f"""
    SELECT * REPLACE ({_MEAN_FILLED}) FROM (
        SELECT * REPLACE (coalesce(temperature, avg(temperature) OVER (PARTITION BY country, year)) AS temperature,
                          {expand_template("coalesce(@, avg(@) OVER (PARTITION BY country)) AS @", ["rainfall", "humidity"])},
                          {expand_template(_FORWARD_FILLED, ["co2_emission"])})
        FROM {_KEYED_ROWS})"""


def _iqr_flags_sql(relation: str, columns: str) -> str:
    is_outlier = "coalesce(@ < @_q[1] - 1.5 * (@_q[2] - @_q[1]) - 1e-9 OR @ > @_q[2] + 1.5 * (@_q[2] - @_q[1]) + 1e-9, false)"
    return f"""
    SELECT {columns}, {expand_template(is_outlier + " AS @_outlier", INPUTS)}, {_FLAG_COUNT}
    FROM {relation}, (SELECT {expand_template("quantile_cont(@::DOUBLE, [0.25, 0.75]) AS @_q", INPUTS)} FROM {relation})"""


def _knn_imputation_sql(columns: str, join_condition: str) -> str:
    features = (*INPUTS, "year", "yield")
    squared_distance = expand_template(
        "coalesce((g.@::DOUBLE - d.@) * (g.@::DOUBLE - d.@), 0)", features, " + "
    )
    shared_feature_count = expand_template(
        "(g.@ IS NOT NULL AND d.@ IS NOT NULL)::INT", features, " + "
    )
    return union_all_sql(
        f"""
        WITH donors AS (
            SELECT row_id, unnest(nearest, recursive := true) FROM (
                SELECT row_id, arg_min({{'distance': distance, 'amount': amount}}, (distance, donor), 5) AS nearest
                FROM (SELECT g.row_id, d.row_id AS donor, d.@ AS amount,
                             sqrt(9 / nullif({shared_feature_count}, 0) * ({squared_distance})) AS distance
                      FROM crop_panel g, crop_panel d WHERE g.@ IS NULL AND d.@ IS NOT NULL AND {join_condition})
                WHERE distance IS NOT NULL GROUP BY ALL)
        )
        SELECT {columns}, '@' AS column_name,
               coalesce(avg(amount) FILTER (distance = 0), sum(amount / distance) / sum(1 / distance),
                        (SELECT avg(@) FROM crop_panel)) AS filled_value,
               count(amount)::INT AS donor_count
        FROM crop_panel LEFT JOIN donors USING (row_id) WHERE @ IS NULL GROUP BY {columns}""",
        INPUTS,
    )


_CLEANING_CTES = f"""
    WITH sparse AS (
        SELECT {expand_template("count(*) > 2 * count(@) AS @_retired", INPUTS)}, false AS yield_retired FROM {_KEYED_ROWS}
    ),
    filled AS (SELECT * REPLACE ({expand_template("if(@_retired, NULL, @) AS @", INPUTS)}) FROM ({_GROUP_FILLED}), sparse),
    firsts AS (FROM filled WHERE yield IS NOT NULL {FIRST_PER_KEY}),
    survivors AS (FROM firsts WHERE {" AND ".join(f"({name}_retired OR {check})" for name, check in RANGE_CHECKS.items())}),
    cleaned AS ({_iqr_flags_sql("survivors", f"row_id, {DATA_COLUMN_LIST}")})"""

CLEANED_PANEL = f"{_CLEANING_CTES} FROM cleaned"

CLEANING_REPORT = f"""{_CLEANING_CTES}, counts AS (
        SELECT (SELECT count(*) FROM crop_panel) AS raw, (SELECT count(*) FROM filled) AS keyed,
               (SELECT count(yield) FROM filled) AS usable,
               (SELECT count(DISTINCT ({DATA_COLUMN_LIST})) FROM filled WHERE yield IS NOT NULL) AS different,
               (SELECT count(*) FROM firsts) AS keys, (SELECT count(*) FROM cleaned) AS kept
    )
    SELECT raw AS input_rows, raw - keyed AS null_key_rows, keyed - usable AS null_yield_rows,
           usable - different AS exact_duplicate_rows, different - keys AS key_duplicate_rows,
           keys - kept AS out_of_bounds_rows, kept AS output_rows,
           {round_half_even("100 * kept / greatest(raw, 1)", 2)} AS retained_pct,
           (SELECT {expand_template("@_retired::INT", INPUTS, " + ")} FROM sparse) AS retired_columns,
           (SELECT {expand_template("count(*) FILTER (k.@ IS NULL AND f.@ IS NOT NULL)", INPUTS, " + ")}
            FROM crop_panel k JOIN filled f USING (row_id)) AS filled_values,
           (SELECT count(*) FROM cleaned WHERE outlier_score > 0) AS outlier_rows,
           (SELECT {expand_template("count(*) - count(@)", DATA_COLUMNS, " + ")} FROM cleaned) AS remaining_nulls
    FROM counts"""

_OPTIONAL_COLUMNS = (*INPUTS, "synthetic_data_used", "data_source")

COMPLETE_REPORTS = f"""
    SELECT row_id, {DATA_COLUMN_LIST} FROM (
        SELECT * REPLACE ({expand_template("if(@_retired, NULL, @) AS @", _OPTIONAL_COLUMNS)})
        FROM {_KEYED_ROWS}, (SELECT {expand_template("count(*) > 2 * count(@) AS @_retired", _OPTIONAL_COLUMNS)} FROM {_KEYED_ROWS})
        WHERE yield IS NOT NULL AND {expand_template("(@_retired OR @ IS NOT NULL)", _OPTIONAL_COLUMNS, " AND ")} {FIRST_PER_KEY}
    ) WHERE {expand_template("coalesce(@, true)", RANGE_CHECKS.values(), " AND ")}"""

GROUP_MEAN_FILLS = f"SELECT {_KEY_AND_MEASURES} FROM ({_GROUP_FILLED})"

FORWARD_FILLS = f"""
    SELECT {_KEY_AND_MEASURES}
    FROM (SELECT * REPLACE ({_MEAN_FILLED}) FROM (SELECT * REPLACE ({expand_template(_FORWARD_FILLED, INPUTS)}) FROM {_KEYED_ROWS}))"""

MEAN_AND_MEDIAN_FILLS = f"""
    SELECT row_id, strategy, {expand_template("@", MEASURES)} FROM (
        SELECT 'mean' AS strategy, * REPLACE ({_MEAN_FILLED}) FROM crop_panel
        UNION ALL
        SELECT 'median', * REPLACE ({expand_template("coalesce(@, (SELECT median(@::DOUBLE) FROM crop_panel)) AS @", INPUTS)})
        FROM crop_panel)"""

NEAREST_IN_COUNTRY_FILLS = _knn_imputation_sql(
    "row_id, country", "g.country = d.country"
)

IQR_FLAGS = _iqr_flags_sql("crop_panel", "row_id")

ZSCORE_FLAGS = f"""
    SELECT *, {_FLAG_COUNT} FROM (
        SELECT row_id,
            {expand_template("coalesce(abs(@ - avg(@) OVER ()) / nullif(stddev(@) OVER (), 0) > 3, false) AS @_outlier", INPUTS)}
        FROM crop_panel)"""

NEAREST_ROW_FILLS = _knn_imputation_sql("row_id", "true")
