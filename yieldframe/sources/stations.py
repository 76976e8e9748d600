"""Aggregate rain gauge and hydrology site readings to one row per country and year."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import MONTHS
from yieldframe.functions import text
from yieldframe.functions.numeric import sum_of_present
from yieldframe.operators.columns import with_columns_no_pushdown
from yieldframe.sources import landed
from yieldframe.sources.tables import (
    HYDROLOGY_MEASURES,
    HYDROLOGY_READINGS,
    STATION_RAINFALL,
    Table,
)


def mean_rainfall(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Average annual rainfall across gauge records. A missing total falls back to the sum of the monthly values."""
    annual_total = F.coalesce("rainfall", sum_of_present(F.array(*MONTHS)))
    rainfall_df = with_columns_no_pushdown(lines, {"rainfall": annual_total}).dropna(
        subset="rainfall"
    )
    return _aggregate_by_country_year(
        rainfall_df,
        within,
        F.avg("rainfall").alias("rainfall"),
        F.count("*").alias("line_count"),
    )


def mean_hydrology(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute unweighted means of soil moisture and streamflow across site readings. Supports streaming input."""
    means = (F.avg(reading).alias(name) for name, reading in HYDROLOGY_MEASURES.items())
    return _aggregate_by_country_year(
        readings, within, *means, F.count("*").alias("reading_count")
    )


def read_rainfall_files(files_df: DataFrame) -> landed.IngestionResult:
    """Compute ``mean_rainfall`` per CSV file. Headers may differ between files."""
    missing_rainfall_columns = F.coalesce(
        *(f"{name}_at" for name in ("rainfall", *MONTHS))
    ).isNull()
    return _read_files(
        files_df,
        STATION_RAINFALL,
        mean_rainfall,
        {"no rainfall or month header": missing_rainfall_columns},
    )


def read_hydrology_files(files_df: DataFrame) -> landed.IngestionResult:
    """Compute ``mean_hydrology`` per CSV file. Headers may differ between files."""
    return _read_files(files_df, HYDROLOGY_READINGS, mean_hydrology, {})


def _read_files(
    files_df: DataFrame,
    table: Table,
    aggregate_lines: Callable[[DataFrame, Sequence[str]], DataFrame],
    rejection_checks: Mapping[str, Column],
) -> landed.IngestionResult:
    parsed_df = landed.with_column_positions(
        landed.parse_files(files_df), table.aliases
    )
    lines_df, rejected_df = landed.explode_data_lines(
        parsed_df,
        {**landed.missing_column_checks("country", "year"), **rejection_checks},
    )
    return landed.IngestionResult(
        aggregate_lines(landed.cast_lines(lines_df, table.schema), ["file_id"]),
        rejected_df,
    )


def _aggregate_by_country_year(
    df: DataFrame, within: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by standardised country and year. If country codes conflict within a group, keep the smallest."""
    standardised_df = with_columns_no_pushdown(
        df, {"country": text.standard_country(F.col("country")), "year": F.col("year")}
    )
    country_code = F.min(text.empty_to_null(F.col("country_code"))).alias(
        "country_code"
    )
    aggregated_df = (
        standardised_df.dropna(subset=["country", "year"])
        .groupBy(*within, "country", "year")
        .agg(country_code, *aggregates)
    )
    leading_columns = [*within, "country", "country_code", "year"]
    return aggregated_df.select(
        *leading_columns, *aggregated_df.columns[len(leading_columns) :]
    )
