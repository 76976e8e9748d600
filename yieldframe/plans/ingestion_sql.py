"""The results of the ingestion jobs in DuckDB SQL."""

from yieldframe.domain import MEASURES, MONTHS
from yieldframe.plans.common_sql import (
    STAPLE_LIST,
    expand_template,
    name_key,
    parse_number,
    standardise_country,
    trim_whitespace,
    parse_integer,
)
from yieldframe.sources.catalogue import SOURCES
from yieldframe.sources.headers import HEADER_ALIASES
from yieldframe.sources.indicators import INDICATORS


def _parse_csv_sql(source_keys: str, header_predicate: str = "true") -> str:
    """Build the CTEs ``headers`` (one row per header cell) and ``cells`` (one per data line and distinct header)."""
    alias_values = ", ".join(
        f"('{source}', '{standard_name}', '{pattern}', {priority})"
        for source, aliases in HEADER_ALIASES.items()
        for standard_name, patterns in aliases.items()
        for priority, pattern in enumerate(patterns)
    )
    return f"""
    WITH all_lines AS (
        SELECT file_id, source_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
        FROM (SELECT *, regexp_split_to_array(ltrim(body, chr(65279)), '\\r?\\n') AS lines FROM landed_files)
        WHERE source_key IN ({source_keys})
    ), lines AS (
        SELECT file_id, source_key, (row_number() OVER (PARTITION BY file_id ORDER BY n) - 1)::INT AS line_no,
               [nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
                FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
        FROM (FROM all_lines WHERE {trim_whitespace("line")} <> ''
              QUALIFY n >= min(n) FILTER ({header_predicate}) OVER (PARTITION BY file_id))
    ), header_cells AS (
        SELECT *, {name_key("header")} AS name_key
        FROM (SELECT file_id, source_key, generate_subscripts(texts, 1)::INT AS column_no,
                     unnest([nullif({trim_whitespace("t")}, '') FOR t IN texts]) AS header
              FROM lines WHERE line_no = 0)
    ), matches AS (
        SELECT file_id, column_no, standard_name, place
        FROM header_cells JOIN (VALUES {alias_values}) a(source_key, standard_name, pattern, place) USING (source_key)
        WHERE name_key GLOB pattern QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, name_key)
    ), countries AS (
        SELECT file_id, standard_name, arg_min(column_no, (place, column_no)) AS column_no
        FROM matches WHERE standard_name = 'country' GROUP BY ALL
    ), headers AS (
        FROM header_cells LEFT JOIN (
            FROM countries UNION ALL
            SELECT file_id, standard_name, arg_min(column_no, (place, column_no))
            FROM matches ANTI JOIN countries USING (file_id, column_no) WHERE standard_name <> 'country' GROUP BY ALL
        ) USING (file_id, column_no)
    ), cells AS (
        SELECT h.*, line_no, texts[column_no] AS cell
        FROM lines JOIN (
            FROM headers WHERE name_key IS NOT NULL
            QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, name_key)
        ) h USING (file_id)
        WHERE line_no > 0
    )"""


def _pivot_cells_sql(*columns: str, match: str = "standard_name") -> str:
    """Build SQL that pivots ``cells`` to one row per line, with the raw string value of each given column."""
    pivot_exprs = expand_template(f"max(cell) FILTER ({match} = '@') AS \"@\"", columns)
    return f"(SELECT file_id, line_no, {pivot_exprs} FROM cells GROUP BY ALL)"


def _production_sql(relation: str, extra_keys: str = "") -> str:
    return f"""
    SELECT {extra_keys} country, year, crop, production, area, coalesce(reported, production / nullif(area, 0)) AS yield
    FROM (
        SELECT {extra_keys} country, year, crop,
               sum(amount) FILTER (key IN ('production', 'production_quantity')) AS production,
               sum(amount) FILTER (key IN ('area_harvested', 'harvested_area', 'area')) AS area,
               avg(amount) FILTER (starts_with(key, 'yield')) AS reported
        FROM (SELECT {extra_keys} {standardise_country("e.area")} AS country, {parse_integer("e.year")} AS year,
                     CASE lower({trim_whitespace("item")}) WHEN 'rice, paddy' THEN 'rice' WHEN 'corn' THEN 'maize'
                          WHEN 'soybeans' THEN 'soybean' ELSE lower({trim_whitespace("item")}) END AS crop,
                     {name_key("element")} AS key, {parse_number("e.value")} AS amount
              FROM {relation} e)
        WHERE country IS NOT NULL AND year IS NOT NULL AND crop IN {STAPLE_LIST} GROUP BY ALL
    )"""


def _rainfall_sql(
    relation: str, country_code_col: str, total_col: str, extra_keys: str = ""
) -> str:
    month_exprs = expand_template(parse_number('"@"'), MONTHS)
    return f"""
    SELECT {extra_keys} country, min(code) AS country_code, year, avg(amount) AS rainfall, count(*) AS line_count
    FROM (SELECT {extra_keys} {standardise_country("s.country")} AS country, nullif({country_code_col}, '') AS code,
                 {parse_integer("s.year")} AS year, coalesce({parse_number(total_col)}, list_sum([{month_exprs}])) AS amount
          FROM {relation} s)
    WHERE country IS NOT NULL AND year IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""


PRODUCTION_BY_KEY = _production_sql("crop_export")

PRODUCTION_BY_FILE = f"""{_parse_csv_sql("'fao'")}, long_files AS (
        SELECT file_id FROM headers WHERE standard_name IN ('element', 'value') GROUP BY ALL HAVING count(*) = 2
    ), named AS {_pivot_cells_sql("country", "crop", "year", "element", "value")}, export AS (
        SELECT file_id, country AS area, crop AS item, year, element, value FROM named JOIN long_files USING (file_id)
        UNION ALL
        SELECT file_id, country, crop, year, if(standard_name IN ('country', 'crop', 'year'), NULL, header), cell
        FROM named JOIN cells USING (file_id, line_no) ANTI JOIN long_files USING (file_id)
    ) {_production_sql("export", "file_id,")}"""

_LATEST_INDICATOR_COLUMNS = ", ".join(
    f"arg_max(amount, (fetched_at, payload_id, n)) FILTER (indicator = '{code}' AND amount IS NOT NULL) AS {name}"
    for code, name in INDICATORS.items()
)

LATEST_INDICATORS = f"""
    WITH lists AS (
        SELECT *, json_extract(if(json_valid(body), body, '[]'), '$[1][*]') AS items
        FROM indicator_payloads WHERE indicator IN {list(INDICATORS)}
    ), records AS (
        SELECT payload_id, indicator, fetched_at, unnest(items) AS r, generate_subscripts(items, 1) AS n FROM lists
    ), typed AS (
        SELECT *, {standardise_country("(r ->> '$.country.value')")} AS country,
               {parse_integer("(r ->> '$.date')")} AS year,
               nullif(r ->> '$.countryiso3code', '') AS code, {parse_number("(r ->> '$.value')")} AS amount
        FROM records WHERE (r ->> '$.region.value') IS DISTINCT FROM 'Aggregates'
    )
    SELECT country, min(code) AS country_code, year, {_LATEST_INDICATOR_COLUMNS}
    FROM typed WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

INDICATORS_BY_LINE = f"""{_parse_csv_sql("'world_bank'")}
    SELECT file_id, line_no, country, country_code, year, header AS indicator_name, {parse_number("cell")} AS value
    FROM cells JOIN (
        SELECT * REPLACE ({standardise_country("country")} AS country, {parse_integer("year")} AS year)
        FROM {_pivot_cells_sql("country", "country_code", "year")}
    ) USING (file_id, line_no)
    WHERE standard_name IS NULL AND country IS NOT NULL AND year IS NOT NULL"""

ANOMALIES_BY_FILE = f"""{_parse_csv_sql("'nasa'", "line ILIKE 'year%'")}, ranked AS (
        SELECT *, {parse_number("cell")} AS amount,
               list_position(['Global_Temperature_Anomaly', 'J-D', 'D-N', 'Annual', 'Annual Mean'], header) AS place
        FROM cells
    ), series AS (
        SELECT file_id, line_no, max({parse_integer("cell")}) FILTER (column_no = 1) AS year,
               CASE WHEN count(place) > 0 THEN arg_min_null(amount, place)
                    ELSE avg(amount) FILTER (lower(header[:3]) IN {list(MONTHS)}) END AS anomaly
        FROM ranked GROUP BY ALL
    )
    SELECT file_id, year, arg_min(anomaly, line_no) AS global_temperature_anomaly
    FROM series WHERE year IS NOT NULL AND anomaly IS NOT NULL GROUP BY ALL"""

MEAN_RAINFALL = _rainfall_sql("station_rainfall", "iso3", "precipitation_mm")

RAINFALL_BY_FILE = _parse_csv_sql("'noaa'") + _rainfall_sql(
    _pivot_cells_sql(*HEADER_ALIASES["noaa"]), "country_code", "s.rainfall", "file_id,"
)

MEAN_HYDROLOGY = f"""
    SELECT country, min(nullif(country_code, '')) AS country_code, year, avg(soil_moisture) AS usgs_soil_moisture,
           avg(streamflow) AS usgs_streamflow_index, count(*) AS reading_count
    FROM (SELECT * REPLACE ({standardise_country("country")} AS country) FROM hydrology_readings)
    WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

HYDROLOGY_BY_FILE = f"""{_parse_csv_sql("'usgs'")}
    SELECT file_id, country, min(country_code) AS country_code, year,
           avg({parse_number("usgs_soil_moisture")}) AS usgs_soil_moisture,
           avg({parse_number("usgs_streamflow_index")}) AS usgs_streamflow_index, count(*) AS reading_count
    FROM (SELECT * REPLACE ({standardise_country("country")} AS country, {parse_integer("year")} AS year)
          FROM {_pivot_cells_sql(*HEADER_ALIASES["usgs"])})
    WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL"""

PANEL_BY_FILE = f"""{_parse_csv_sql("'panel'")}
    SELECT file_id, line_no, country, crop, {parse_integer("year")} AS year,
           {expand_template(parse_number("@") + " AS @", MEASURES[:-1])},
           {parse_integer("extreme_weather_events")} AS extreme_weather_events,
           CASE lower({trim_whitespace("synthetic_data_used")}) WHEN 'true' THEN true WHEN 'false' THEN false END
               AS synthetic_data_used,
           data_source
    FROM {_pivot_cells_sql("country", "crop", "year", *MEASURES, "synthetic_data_used", "data_source", match="name_key")}"""

_CANDIDATES = ", ".join(
    f"('{source_key}', '{folder}', '{file_name}', {priority})"
    for source_key, source in SOURCES.items()
    for priority, (folder, file_name) in enumerate(
        [
            *(("raw", file_name) for file_name in source.file_names),
            ("cache", source.cache_name),
        ]
    )
    if file_name
)

SELECTED_FILES = f"""
    WITH best AS (
        FROM landed_files JOIN (VALUES {_CANDIDATES}) c(source_key, folder, file_name, place)
            USING (source_key, folder, file_name)
        QUALIFY row_number() OVER (PARTITION BY drop_id, source_key ORDER BY place, file_id DESC) = 1
    )
    SELECT drop_id, source_key,
           CASE WHEN folder = 'raw' THEN 'local_file' WHEN folder = 'cache' THEN 'cache'
                WHEN source_key IN ('fao', 'noaa') THEN 'missing_local_export'
                WHEN source_key = 'usgs' THEN 'optional_missing' ELSE 'unavailable' END AS status,
           file_id, file_name
    FROM (SELECT DISTINCT drop_id, unnest({list(SOURCES)}) AS source_key FROM landed_files)
    LEFT JOIN best USING (drop_id, source_key)"""

RESOLVED_HEADERS = f"""{_parse_csv_sql("'fao', 'world_bank', 'noaa', 'usgs'")}
    SELECT file_id, source_key, column_no, header, name_key, standard_name FROM headers"""
