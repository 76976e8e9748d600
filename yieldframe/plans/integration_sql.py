"""DuckDB SQL reference queries for the integration jobs."""

from yieldframe.domain import CLIMATE_COLUMNS, KEY_COLUMNS, MEASURES
from yieldframe.operators.integration import DATA_DICTIONARY
from yieldframe.plans import ingestion_sql
from yieldframe.plans.common_sql import (
    DATA_COLUMN_LIST,
    HAS_KEY,
    expand_template,
    round_half_even,
    name_key,
    union_all_sql,
)
from yieldframe.sources.indicators import INDICATORS

_SOURCES = f"""
    WITH world_bank AS ({ingestion_sql.LATEST_INDICATORS}), noaa AS ({ingestion_sql.MEAN_RAINFALL}),
    usgs AS ({ingestion_sql.MEAN_HYDROLOGY}), nasa AS (
        SELECT year, arg_max(global_temperature_anomaly, file_id) AS global_temperature_anomaly
        FROM ({ingestion_sql.ANOMALIES_BY_FILE}) GROUP BY ALL
    ), fao AS ({ingestion_sql.PRODUCTION_BY_KEY})"""

_FIRST_INDICATORS = expand_template(
    f"arg_min(value, line_no) FILTER ({name_key('indicator_name')} = '@' AND value IS NOT NULL) AS @",
    INDICATORS.values(),
)
_FILES = {
    "fao": ingestion_sql.PRODUCTION_BY_FILE,
    "world_bank": f"""SELECT file_id, country, year, min(country_code) AS country_code, {_FIRST_INDICATORS}
                      FROM ({ingestion_sql.INDICATORS_BY_LINE}) GROUP BY ALL""",
    "nasa": ingestion_sql.ANOMALIES_BY_FILE,
    "noaa": ingestion_sql.RAINFALL_BY_FILE,
    "usgs": ingestion_sql.HYDROLOGY_BY_FILE,
}
_DROPS = (
    f"WITH chosen AS (SELECT drop_id, file_id FROM ({ingestion_sql.SELECTED_FILES})), "
    + ", ".join(
        f"{key} AS (SELECT * EXCLUDE (file_id) FROM ({query}) JOIN chosen USING (file_id))"
        for key, query in _FILES.items()
    )
)


def _merged(
    export_predicate: str, source_ctes: str = _SOURCES, extra_join_keys: str = ""
) -> str:
    """Build CTEs ending in ``merged``: the integrated columns plus pre-imputation values as ``own_<measure>``."""
    return f"""{source_ctes}, base AS (
        SELECT *, 'FAO' AS base_data_source FROM fao WHERE {export_predicate}
        UNION ALL BY NAME
        SELECT country, crop, year, 'Synthetic' AS base_data_source FROM fallback_panel
        WHERE NOT EXISTS (FROM fao WHERE {export_predicate})
        UNION ALL BY NAME FROM fallback_panel WHERE false
    ), sourced AS (
        SELECT b.* REPLACE (if(base_data_source = 'FAO', n.rainfall, NULL) AS rainfall),
               coalesce(w.country_code, n.country_code, u.country_code) AS country_code, global_temperature_anomaly,
               w.* EXCLUDE ({extra_join_keys} country, country_code, year), usgs_soil_moisture, usgs_streamflow_index
        FROM base b LEFT JOIN world_bank w USING ({extra_join_keys} country, year)
        LEFT JOIN noaa n USING ({extra_join_keys} country, year) LEFT JOIN usgs u USING ({extra_join_keys} country, year)
        LEFT JOIN nasa USING ({extra_join_keys} year)
    ), filled AS (
        SELECT s.* REPLACE ({expand_template("coalesce(s.@, f.@) AS @", MEASURES)}), {expand_template("s.@ AS own_@", MEASURES)},
               {expand_template("s.@ IS NULL AND f.@ IS NOT NULL", MEASURES, " OR ")} AS synthetic_data_used
        FROM sourced s LEFT JOIN fallback_panel f USING (country, crop, year)
    ), merged AS (
        SELECT *, concat_ws('|', if(base_data_source = 'FAO', 'FAO', NULL),
            if(global_temperature_anomaly IS NULL, NULL, 'NASA'), if(rainfall IS NULL, NULL, 'NOAA/Synthetic'),
            if(synthetic_data_used, 'Synthetic', NULL),
            if(coalesce(usgs_soil_moisture, usgs_streamflow_index) IS NULL, NULL, 'USGS'),
            if(coalesce(population, gdp_per_capita) IS NULL, NULL, 'WorldBank')) AS data_sources_used
        FROM filled
    )"""


def _quality_scores_sql(dataset: str, table: str) -> str:
    non_null_count = expand_template(
        "count(@)", (*KEY_COLUMNS, *CLIMATE_COLUMNS, "yield"), " + "
    )
    return f"""
    SELECT '{dataset}' AS dataset, * EXCLUDE (c, u, t), {round_half_even("c", 2)} AS completeness_score,
           {round_half_even("u", 2)} AS uniqueness_score, {round_half_even("t", 2)} AS temporal_validity_score,
           {round_half_even("(c + u + t) / 3", 2)} AS quality_score
    FROM (SELECT count(*) AS row_count, count(DISTINCT country) AS country_count, count(DISTINCT crop) AS crop_count,
                 min(year) AS year_min, max(year) AS year_max,
                 count(*) - count(DISTINCT (country, year, crop)) AS duplicate_keys,
                 100 * ({non_null_count}) / greatest(8 * row_count, 1) AS c,
                 100 * (1 - duplicate_keys / greatest(row_count, 1)) AS u,
                 100 * count(*) FILTER (year BETWEEN 1880 AND 2026) / greatest(row_count, 1) AS t
          FROM {table})"""


INTEGRATED_TABLE = (
    f"{_merged('true')} SELECT {expand_template('@', DATA_DICTIONARY)} FROM merged"
)

FALLBACK_BASED_TABLE = (
    f"{_merged('false')} SELECT {expand_template('@', DATA_DICTIONARY)} FROM merged"
)

MERGED_DROPS = f"{_merged('true', _DROPS, 'drop_id,')} FROM merged"

INTEGRATED_DROPS = (
    f"SELECT drop_id, {expand_template('@', DATA_DICTIONARY)} FROM ({MERGED_DROPS})"
)

SOURCE_COVERAGE = f"""{_SOURCES}
    SELECT 'fao' AS source_key, count(*) AS row_count, count(DISTINCT country) AS country_count,
           count(DISTINCT crop) AS crop_count, min(year) AS year_min, max(year) AS year_max FROM fao
    UNION ALL SELECT 'nasa', count(*), NULL, NULL, min(year), max(year) FROM nasa
    UNION ALL """ + union_all_sql(
    "SELECT '@', count(*), count(DISTINCT country), NULL, min(year), max(year) FROM @",
    ["world_bank", "noaa", "usgs"],
)

QUALITY_SCORES = f"{_merged('true')} {_quality_scores_sql('integrated', 'merged')} UNION ALL {_quality_scores_sql('raw_panel', 'crop_panel')}"

SPARSE_COLUMNS = _merged("true") + union_all_sql(
    """SELECT '@' AS column_name, count(*) AS row_count, count(*) - count(@) AS null_count,
              100 * null_count / nullif(row_count, 0) AS missing_pct, null_count > row_count / 2 AS dropped
       FROM merged""",
    DATA_DICTIONARY,
)

IMPUTATION_USAGE = _merged("true") + union_all_sql(
    """SELECT year, crop, '@' AS column_name, count(own_@) AS sourced_rows, count(@) - count(own_@) AS filled_rows,
              count(*) - count(@) AS missing_rows, 100 * filled_rows / count(*) AS filled_pct
       FROM merged GROUP BY year, crop""",
    MEASURES,
)

BACKFILLED_PANEL = f"""
    WITH measured AS (
        SELECT p.* REPLACE (coalesce(p.rainfall, s.rainfall) AS rainfall),
               p.rainfall IS NULL AND s.rainfall IS NOT NULL AS station_filled
        FROM crop_panel p LEFT JOIN ({ingestion_sql.MEAN_RAINFALL}) s USING (country, year)
    )
    SELECT row_id, country, crop, year, {expand_template("coalesce(m.@, f.@) AS @", MEASURES)}, station_filled,
           {expand_template("(m.@ IS NULL AND f.@ IS NOT NULL)::INT", MEASURES, " + ")} AS fallback_filled,
           coalesce(m.synthetic_data_used, false) OR fallback_filled > 0 AS synthetic_data_used
    FROM measured m LEFT JOIN fallback_panel f USING (country, crop, year)"""

PANEL_VERSIONS = f"""
    SELECT version, row_id, {DATA_COLUMN_LIST}
    FROM crop_panel JOIN (
        VALUES ('20100101T000000Z', 2010), ('20200101T000000Z', 2020), ('20270101T000000Z', 2027), ('latest', 2027)
    ) builds(version, until) ON reported_at < make_date(until, 1, 1)
    WHERE {HAS_KEY} QUALIFY row_number() OVER (PARTITION BY version, country, crop, year ORDER BY row_id) = 1"""
