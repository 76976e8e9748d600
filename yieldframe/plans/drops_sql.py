"""DuckDB reference queries for each drop's build summary and refresh review."""

from yieldframe.domain import CLIMATE_COLUMNS, KEY_COLUMNS, MEASURES
from yieldframe.operators.integration import DATA_DICTIONARY
from yieldframe.plans import ingestion_sql
from yieldframe.plans.common_sql import expand_template, round_half_even
from yieldframe.plans.integration_sql import INTEGRATED_DROPS, MERGED_DROPS

_NON_NULL_CELL_COUNT = expand_template(
    "count(@)", (*KEY_COLUMNS, *CLIMATE_COLUMNS, "yield"), " + "
)

DROP_BUILDS = f"""
    WITH chosen AS ({ingestion_sql.SELECTED_FILES}), file_rows AS (
        SELECT file_id, country, year FROM ({ingestion_sql.PRODUCTION_BY_FILE})
        UNION ALL SELECT file_id, NULL, year FROM ({ingestion_sql.ANOMALIES_BY_FILE})
        UNION ALL SELECT file_id, country, year FROM ({ingestion_sql.RAINFALL_BY_FILE})
        UNION ALL SELECT file_id, country, year FROM ({ingestion_sql.HYDROLOGY_BY_FILE})
        UNION ALL SELECT file_id, country, year FROM ({ingestion_sql.INDICATORS_BY_LINE}) GROUP BY 1, 2, 3, line_no
    ), lineage AS (
        SELECT drop_id, source_key, status, file_id, count(year) AS source_rows,
               if(source_key = 'nasa', NULL, count(DISTINCT country)) AS source_countries,
               min(year) AS source_year_min, max(year) AS source_year_max
        FROM chosen LEFT JOIN file_rows USING (file_id) GROUP BY drop_id, source_key, status, file_id
    ), builds AS (
        SELECT drop_id, max(base_data_source) AS base_data_source, count(year) AS row_count,
               count(*) FILTER (synthetic_data_used) AS synthetic_rows,
               100 * ({_NON_NULL_CELL_COUNT}) / greatest(8 * row_count, 1) AS filled,
               100 * count(*) FILTER (year BETWEEN 1880 AND 2026) / greatest(row_count, 1) AS plausible
        FROM (SELECT DISTINCT drop_id FROM chosen) LEFT JOIN ({INTEGRATED_DROPS}) USING (drop_id) GROUP BY drop_id
    )
    SELECT * EXCLUDE (filled, plausible), {round_half_even("filled", 2)} AS completeness_score,
           {round_half_even("(filled + 100 + plausible) / 3", 2)} AS quality_score
    FROM lineage JOIN builds USING (drop_id)"""

_WITHIN_TOLERANCE = (
    "abs(o.@::DOUBLE - n.@) <= 1e-9 * greatest(1, abs(o.@::DOUBLE), abs(n.@::DOUBLE))"
)
_CHANGED_COLUMNS = ", ".join(
    expand_template(
        f"if(o.@ IS NOT DISTINCT FROM n.@ OR {_WITHIN_TOLERANCE if dtype in ('double', 'int') else 'false'}, NULL, '@')",
        [name],
    )
    for name, (dtype, _) in DATA_DICTIONARY.items()
    if name not in KEY_COLUMNS
)
_FILLED_COUNT = expand_template(
    "(own_@ IS NULL AND @ IS NOT NULL)::INT", MEASURES, " + "
)

REFRESH_REVIEW = f"""
    WITH refreshes AS (
        SELECT drop_id, max(file_id) AS refresh_id, arg_max(source_key, file_id) AS refresh_key
        FROM ({ingestion_sql.SELECTED_FILES}) WHERE file_id IS NOT NULL GROUP BY drop_id
    ), earlier_files AS (
        SELECT f.* FROM landed_files f JOIN refreshes USING (drop_id) WHERE file_id < refresh_id
    ), new_build AS (SELECT *, {_FILLED_COUNT} AS stand_ins FROM ({MERGED_DROPS})), old_build AS (
        WITH landed_files AS (FROM earlier_files) SELECT *, {_FILLED_COUNT} AS stand_ins FROM ({MERGED_DROPS})
    )
    SELECT drop_id, country, year, crop, refresh_id AS file_id, refresh_key AS source_key,
           CASE WHEN o.stand_ins IS NULL THEN 'added' WHEN n.stand_ins IS NULL THEN 'removed'
                WHEN concat_ws('|', {_CHANGED_COLUMNS}) = '' THEN 'unchanged' ELSE 'changed' END AS change_type,
           if(change_type = 'changed', concat_ws('|', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
           o.yield AS old_yield, n.yield AS new_yield, o.stand_ins AS old_filled, n.stand_ins AS new_filled,
           {expand_template("o.own_@ IS NOT NULL AND n.own_@ IS NULL", MEASURES, " OR ")} AS needs_review
    FROM old_build o FULL JOIN new_build n USING (drop_id, country, year, crop) JOIN refreshes USING (drop_id)"""
