"""The exploration tables in DuckDB SQL."""

from yieldframe.domain import (
    CLIMATE_COLUMNS,
    DATA_COLUMNS,
    MEASURES,
    NUMERIC_COLUMNS,
    STAPLE_CROPS,
)
from yieldframe.plans.common_sql import (
    DATA_COLUMN_LIST,
    HAS_KEY,
    RANGE_CHECKS,
    SELECTION_FILTER,
    bin_number,
    expand_template,
    round_half_even,
    pearson,
    union_all_sql,
)

_UNPIVOT_TEMPLATE = (
    "SELECT row_id, crop, yield, '@' AS column_name, @::DOUBLE AS x FROM crop_panel"
)
_UNPIVOTED = f"({union_all_sql(_UNPIVOT_TEMPLATE, NUMERIC_COLUMNS)})"
_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"
_SKEWNESS = """CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0
    ELSE avg(d ^ 3) / avg(d ^ 2) ^ 1.5 * sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) END"""
_KURTOSIS = """CASE WHEN count(x) < 4 THEN NULL WHEN min(x) = max(x) THEN 0
    ELSE ((count(x) + 1) * (avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3) + 6) * (count(x) - 1) / (count(x) - 2) / (count(x) - 3)
    END"""
_YIELDS = "(SELECT crop, yield AS x FROM crop_panel WHERE crop IS NOT NULL AND yield IS NOT NULL)"

SUMMARY_STATISTICS = f"""
    SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev(x) AS std, min(x) AS min_value, {_QUARTILES},
           max(x) AS max_value, {_SKEWNESS} AS skewness, {_KURTOSIS} AS kurtosis, stddev(x) / nullif(avg(x), 0) AS cv
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM {_UNPIVOTED})
    RIGHT JOIN (SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name) USING (column_name) GROUP BY column_name"""

PANEL_OVERVIEW = union_all_sql(
    f"""SELECT '@' AS column_name,
               CASE typeof(min(@)) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    ELSE lower(typeof(min(@))) END AS data_type,
               count(*) - count(@) AS null_count, 100 * null_count / nullif(count(*), 0) AS null_pct,
               count(*) AS row_count, 13 AS column_count, count(*) - count(DISTINCT ({DATA_COLUMN_LIST})) AS duplicate_rows
        FROM crop_panel""",
    DATA_COLUMNS,
)


def _column_profile(name: str) -> str:
    value_expr = "NULL" if name in ("country", "crop", "data_source") else name
    validity_expr = (
        f"count(*) FILTER ({RANGE_CHECKS[name]}) / greatest(count(*), 1)"
        if name in RANGE_CHECKS
        else "1"
    )
    return f"""
    SELECT '{name}' AS column_name, 1 - (count(*) - count({name})) / greatest(count(*), 1) AS completeness,
           count(DISTINCT {name}) / greatest(count(*), 1) AS uniqueness, {validity_expr} AS validity, avg(x) AS mean,
           stddev(x) AS std, min(x) AS min_value, max(x) AS max_value, {_SKEWNESS} AS skewness
    FROM (SELECT *, {value_expr}::DOUBLE AS x, x - avg(x) OVER () AS d FROM crop_panel)"""


_SHARES = ("completeness", "uniqueness", "validity")
_FIGURES = ("mean", "std", "min_value", "max_value", "skewness")

COLUMN_SCORES = f"""
    WITH rounded AS (
        SELECT column_name, {expand_template(round_half_even("@", 4, 1e-12) + " AS @", _SHARES + _FIGURES)}
        FROM ({" UNION ALL ".join(map(_column_profile, DATA_COLUMNS))})
    ), scored AS (
        SELECT *,
               {round_half_even("0.5 * completeness + 0.3 * validity + 0.2 * least(10 * uniqueness, 1)", 4, 1e-12)} AS score
        FROM rounded
    )
    SELECT column_name, {expand_template("@", _SHARES)}, score,
           (SELECT {round_half_even("avg(score)", 4, 1e-12)} FROM scored) AS overall_score, {expand_template("@", _FIGURES)}
    FROM scored"""

SOURCE_OVERLAP = f"""
    WITH sizes AS (SELECT data_source, count(*) AS n FROM crop_panel GROUP BY ALL),
    reported AS (SELECT DISTINCT data_source, country, crop, year FROM crop_panel WHERE {HAS_KEY})
    SELECT a.data_source AS source_a, b.data_source AS source_b, a.n AS rows_a, b.n AS rows_b,
           (SELECT count(*) FROM reported x JOIN reported y USING (country, crop, year)
            WHERE x.data_source = a.data_source AND y.data_source = b.data_source) AS key_overlap
    FROM sizes a JOIN sizes b ON a.data_source < b.data_source"""

OUTLIER_COUNTS = f"""
    SELECT column_name, count(*) FILTER (x < lower_bound - 1e-9 OR x > upper_bound + 1e-9) AS outlier_count,
           100 * outlier_count / count(*) AS outlier_pct, lower_bound, upper_bound
    FROM {_UNPIVOTED} JOIN (
        SELECT column_name, {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM {_UNPIVOTED} GROUP BY column_name
    ) USING (column_name)
    GROUP BY column_name, lower_bound, upper_bound HAVING outlier_count > 0"""

CORRELATION_MATRIX = " UNION ALL ".join(
    union_all_sql(
        f"""SELECT '{name}' AS column_a, '@' AS column_b, count(*) AS pair_count, {pearson(name, "@")} AS correlation
            FROM crop_panel WHERE {name} IS NOT NULL AND @ IS NOT NULL""",
        NUMERIC_COLUMNS,
    )
    for name in NUMERIC_COLUMNS
)

_STAPLE_CORRELATIONS = ", ".join(
    f"""(SELECT {round_half_even(pearson("@", "yield"), 3, 1e-15)} FROM crop_panel
         WHERE crop = '{crop}' AND @ + yield IS NOT NULL) AS {crop}"""
    for crop in STAPLE_CROPS
)

YIELD_CORRELATIONS = union_all_sql(
    f"SELECT '@' AS column_name, {_STAPLE_CORRELATIONS}", CLIMATE_COLUMNS
)

YEARLY_MEANS = f"""
    SELECT year, count(*) AS row_count, {expand_template("avg(@) AS avg_@", (*CLIMATE_COLUMNS[:3], "yield"))}
    FROM crop_panel WHERE year IS NOT NULL GROUP BY ALL"""

YEARLY_CROP_YIELDS = """
    SELECT year, crop, count(yield) AS yield_count, avg(yield) AS avg_yield
    FROM crop_panel WHERE year IS NOT NULL AND crop IS NOT NULL GROUP BY ALL"""

CROP_STATISTICS = f"""
    SELECT crop, count(*) AS row_count, avg(yield) AS yield_mean, stddev(yield) AS yield_std, min(yield) AS yield_min,
           max(yield) AS yield_max, {expand_template("avg(@) AS avg_@", CLIMATE_COLUMNS[:3])}
    FROM crop_panel WHERE crop IS NOT NULL GROUP BY ALL"""

COUNTRY_RANKING = f"""
    SELECT country, avg(yield) AS avg_yield, avg(temperature) AS avg_temp, avg(rainfall) AS avg_rain,
           count(yield) AS records,
           row_number() OVER (ORDER BY round(avg(yield), 9) DESC NULLS LAST, country) AS yield_rank
    FROM crop_panel WHERE country IS NOT NULL AND {SELECTION_FILTER} GROUP BY country"""

HISTOGRAMS = f"""
    WITH cells AS (FROM {_UNPIVOTED} WHERE x IS NOT NULL AND column_name IN {[*CLIMATE_COLUMNS, "yield"]}),
    ranges AS (
        SELECT column_name, min(x) AS lo, max(x) AS hi, avg(x) AS mean, median(x) AS median FROM cells GROUP BY ALL
    ),
    counts AS (
        SELECT column_name, {bin_number("x", "lo", "hi")} AS bin_no, count(*) AS n
        FROM cells JOIN ranges USING (column_name) GROUP BY ALL
    )
    SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start, bin_start + (hi - lo) / 50 AS bin_end,
           coalesce(n, 0) AS value_count, mean, median
    FROM (SELECT *, unnest(range(if(lo = hi, 1, 50)))::INT AS bin_no FROM ranges)
    LEFT JOIN counts USING (column_name, bin_no)"""

YIELD_BOXES = f"""
    SELECT crop, count(*) AS yield_count, q1, median, q3, min(x) FILTER (NOT low AND NOT high) AS lower_whisker,
           max(x) FILTER (NOT low AND NOT high) AS upper_whisker, count(*) FILTER (low) AS low_outliers,
           count(*) FILTER (high) AS high_outliers
    FROM (SELECT *, x < q1 - 1.5 * (q3 - q1) - 1e-9 AS low, x > q3 + 1.5 * (q3 - q1) + 1e-9 AS high
          FROM {_YIELDS} JOIN (SELECT crop, {_QUARTILES} FROM {_YIELDS} GROUP BY ALL) USING (crop))
    GROUP BY ALL"""

YIELD_DENSITIES = f"""
    WITH curves AS (
        SELECT crop, min(x) AS lo, max(x) AS hi, {_QUARTILES},
               1.059 * least(stddev(x), (q3 - q1) / 1.349) * count(*) ^ (-0.2) AS bandwidth
        FROM {_YIELDS} GROUP BY crop HAVING count(*) > 1
    ), points AS (
        SELECT *, lo + point_no * (hi - lo) / 99 AS yield_point
        FROM (SELECT *, unnest(range(100))::INT AS point_no FROM curves WHERE bandwidth >= 1e-9)
    )
    SELECT crop, point_no, yield_point, bandwidth,
           avg(exp(-0.5 * ((yield_point - x) / bandwidth) ^ 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM points JOIN {_YIELDS} USING (crop) GROUP BY ALL"""

SCATTER_BINS = f"""
    SELECT column_name, crop, x_bin, y_bin, x_lo + x_bin * (x_hi - x_lo) / 50 AS x_start,
           y_lo + y_bin * (y_hi - y_lo) / 50 AS y_start, count(*) AS row_count
    FROM (SELECT *, {bin_number("x", "x_lo", "x_hi")} AS x_bin, {bin_number("yield", "y_lo", "y_hi")} AS y_bin FROM (
        SELECT *, min(x) OVER w AS x_lo, max(x) OVER w AS x_hi, min(yield) OVER w AS y_lo, max(yield) OVER w AS y_hi
        FROM {_UNPIVOTED} WHERE column_name IN {list(CLIMATE_COLUMNS)} AND x + yield IS NOT NULL AND crop IS NOT NULL
        WINDOW w AS (PARTITION BY column_name)))
    GROUP BY ALL"""

SOURCE_DISAGREEMENT = f"""
    WITH firsts AS (
        SELECT country, crop, year, column_name, data_source, arg_min(x, row_id) AS x
        FROM {_UNPIVOTED} JOIN crop_panel USING (row_id, crop)
        WHERE column_name IN {list(MEASURES)} AND {HAS_KEY} AND data_source IS NOT NULL AND x IS NOT NULL GROUP BY ALL
    )
    SELECT country, crop, year, column_name, count(*) AS source_count, min(x) AS min_value, max(x) AS max_value,
           avg(x) AS mean_value, first(data_source ORDER BY x, data_source) AS low_source,
           first(data_source ORDER BY x DESC, data_source) AS high_source, max(x) - min(x) AS spread,
           coalesce(100 * (max(x) - min(x)) / nullif(max(abs(x)), 0), 0) AS spread_pct
    FROM firsts GROUP BY country, crop, year, column_name HAVING count(*) > 1"""
