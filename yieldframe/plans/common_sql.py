"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from yieldframe.domain import DATA_COLUMNS

DATA_COLUMN_LIST = ", ".join(DATA_COLUMNS)
HAS_KEY = "country IS NOT NULL AND crop IS NOT NULL AND year IS NOT NULL"
HAS_CLIMATE = "temperature + rainfall + co2_emission + humidity IS NOT NULL"
STAPLE_LIST = "['maize', 'rice', 'soybean', 'wheat']"
SELECTION_FILTER = f"crop IN {STAPLE_LIST} AND year BETWEEN 2000 AND 2025"
FIRST_PER_KEY = (
    "QUALIFY row_number() OVER (PARTITION BY country, crop, year ORDER BY row_id) = 1"
)

RANGE_CHECKS = {
    "temperature": "temperature BETWEEN -50 AND 60",
    "rainfall": "rainfall BETWEEN 0 AND 10000",
    "co2_emission": "co2_emission BETWEEN 280 AND 600",
    "humidity": "humidity BETWEEN 0 AND 100",
    "yield": "yield >= 0",
    "area": "area >= 0",
    "production": "production >= 0",
    "extreme_weather_events": "extreme_weather_events >= 0",
}
VALID_CLIMATE_AND_YIELD = " AND ".join(list(RANGE_CHECKS.values())[:5])


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def union_all_sql(template: str, names: Iterable[str]) -> str:
    """Expand the query template for each name and combine the queries with ``UNION ALL``."""
    return expand_template(f"({template})", names, " UNION ALL ")


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces, tabs and line breaks."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    is_numeric = rf"regexp_full_match({trim_whitespace(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"try_cast({trim_whitespace(expr)} AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a numeric string as an integer, truncating toward zero."""
    return f"try_cast(trunc({parse_number(expr)}) AS INT)"


def standardise_country(expr: str) -> str:
    """Return SQL that maps a country to its canonical name."""
    return f"""CASE {trim_whitespace(expr)} WHEN '' THEN NULL WHEN 'United States' THEN 'USA'
        WHEN 'United States of America' THEN 'USA' WHEN 'Russian Federation' THEN 'Russia' ELSE {trim_whitespace(expr)} END"""


def name_key(expr: str) -> str:
    """Return SQL that normalises a column header for comparison."""
    underscored = f"regexp_replace(replace({trim_whitespace(expr)}, '%', 'pct'), '[/ -]', '_', 'g')"
    return f"lower(replace(regexp_replace({underscored}, '[()]', '', 'g'), '__', '_'))"


def clip(value: str) -> str:
    """Return SQL that clips a value to [0, 1], preserving nulls."""
    return f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 1 THEN 1 ELSE {value} END"


def round_half_even(value: str, digits: int, tolerance: float = 1e-9) -> str:
    """Return SQL that rounds half to even, treating values within ``tolerance`` of a midpoint as ties."""
    scaled = f"(({value})::DOUBLE * 1e{digits})"
    is_tie = f"abs({scaled} - floor({scaled}) - 0.5) <= {tolerance} * 1e{digits}"
    return f"(CASE WHEN {is_tie} THEN 2 * round({scaled} / 2) ELSE round({scaled}) END / 1e{digits})"


def bin_number(value: str, low: str, high: str) -> str:
    """Return SQL for a value's zero-based bin index among 50 equal-width bins."""
    index = f"floor(50 * ({value} - {low}) / ({high} - {low}) + 1e-9)"
    return f"(CASE WHEN {low} = {high} THEN 0 ELSE least(49, {index}) END)::INT"


def pearson(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation over non-null pairs, or null if either column is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def with_risk(relation: str) -> str:
    """Return a query that adds ``risk_score`` and ``risk_band`` to ``relation``."""
    risk = f"""100 * (0.4 * {clip("abs(temperature - 20) / 25")} + 0.3 * {clip("abs(rainfall - 550) / 550")}
        + 0.2 * {clip("(co2_emission - 400) / 200")} + 0.1 * {clip("abs(humidity - 65) / 65")})"""
    return f"""
        SELECT *, CASE WHEN risk_score < 33 THEN 'Low' WHEN risk_score < 66 THEN 'Moderate'
                       WHEN risk_score >= 66 THEN 'High' END AS risk_band
        FROM (SELECT *, {round_half_even("risk", 1)} AS risk_score FROM (SELECT *, {risk} AS risk FROM {relation}))"""


_ADJUSTED_YIELD = """base_yield - 0.8 * (temperature - 20) + 0.01 * (rainfall - 550) + 0.02 * (co2_emission - 350)
    - 0.05 * abs(humidity - 65)"""
STATISTICAL_YIELD = f"CASE WHEN {_ADJUSTED_YIELD} < 5 THEN 5 ELSE {_ADJUSTED_YIELD} END"
