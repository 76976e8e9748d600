"""Helpers for building small test tables and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from yieldframe.runtime import create_small_df
from yieldframe.sources.tables import CROP_PANEL, Table

DEFAULT_REPORT = {
    "country": "Aland",
    "crop": "wheat",
    "year": 2000,
    "temperature": 20.0,
    "rainfall": 600.0,
    "co2_emission": 400.0,
    "humidity": 60.0,
    "yield": 3.0,
    "area": 100.0,
    "production": 300.0,
    "extreme_weather_events": 1,
    "synthetic_data_used": False,
    "data_source": "Census",
}


def reports(*overrides: dict) -> list[dict]:
    """Build one panel report per dict of overrides to ``DEFAULT_REPORT``, with row IDs starting at 1."""
    return [
        {"row_id": row_id, **DEFAULT_REPORT, **override}
        for row_id, override in enumerate(overrides, 1)
    ]


def heat_sensitive_reports(post_2015_factor: float = 1.0) -> list[dict]:
    """Build reports whose yield falls 0.2 tonnes per degree, scaling yield and temperature after 2015 by the given factor."""
    rng, rows = np.random.default_rng(3), []
    for country in range(12):
        for year in range(2000, 2020):
            temperature = float(rng.uniform(10, 30))
            factor = post_2015_factor if year > 2015 else 1.0
            measures = {
                "temperature": temperature * factor,
                "yield": (9 - temperature / 5) * factor,
            }
            rows.append({"country": f"Land {country}", "year": year, **measures})
    return reports(*rows)


def r_squared(rows) -> float:
    return 1 - ((rows["yield"] - rows.prediction) ** 2).mean() / rows["yield"].var(
        ddof=0
    )


def make_df(spark, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, setting omitted columns to null."""
    schema = table.schema
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def panel(spark, *overrides: dict) -> DataFrame:
    return make_df(spark, CROP_PANEL, reports(*overrides))


def make_text_files(spark, *bodies: str | None) -> DataFrame:
    return create_small_df(spark, enumerate(bodies, 1), "file_id bigint, body string")


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    return [value for _, value in collect_sorted(df, order_by, name)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert schema and rows match DuckDB's, ignoring row order and floating-point error from summation order."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if field.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name
