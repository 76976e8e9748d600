"""Impute missing measures with means, medians or forward/backward fill. Non-null values are preserved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import INPUTS, ROW_ID
from yieldframe.functions.numeric import double
from yieldframe.operators.columns import mean, summarise
from yieldframe.operators.ordering import GroupSizes, OrderedGroups
from yieldframe.operators.quantiles import column_medians
from yieldframe.runtime import materialize

TIME_ORDER = ("year", "crop", ROW_ID)

# Imputation strategy per climate column: temperature varies by year, rainfall and humidity mostly by location,
# and CO2 drifts slowly.
BY_COUNTRY_AND_YEAR = ("temperature",)
BY_COUNTRY = ("rainfall", "humidity")
FORWARD_FILL_COLUMNS = ("co2_emission",)


def fill_constants(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with a constant per column. Columns become DOUBLE so fractional fill values are not truncated."""
    return df.withColumns(
        {name: F.coalesce(name, double(value)) for name, value in values.items()}
    )


def fill_mean(df: DataFrame, columns: Sequence[str] = INPUTS) -> DataFrame:
    """Fill nulls with each column's global mean."""
    return fill_constants(
        df,
        {name: stats.mean for name, stats in summarise(df, columns, mean=mean).items()},
    )


def fill_median(df: DataFrame, columns: Sequence[str] = INPUTS) -> DataFrame:
    """Fill nulls with each column's exact global median."""
    return fill_constants(df, column_medians(df, columns))


def fill_forward(
    df: DataFrame,
    columns: Sequence[str] = INPUTS,
    by: Sequence[str] = ("country",),
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Forward-fill and then backward-fill within each group. All-null groups fall back to the global mean."""
    return fill_mean(
        materialize(OrderedGroups.of(df, by, order).carried(columns).result()), columns
    )


def fill_group_means(
    df: DataFrame, columns: Sequence[str] = INPUTS, sizes: GroupSizes | None = None
) -> DataFrame:
    """Impute climate columns per country, then fill remaining nulls with the global means of that result."""

    def filter_requested(names: Sequence[str]) -> list[str]:
        return [name for name in names if name in columns]

    country_groups = (
        OrderedGroups.of(df, ["country"], TIME_ORDER, sizes)
        .carried(filter_requested(FORWARD_FILL_COLUMNS))
        .mean_filled(filter_requested(BY_COUNTRY))
        .mean_filled(filter_requested(BY_COUNTRY_AND_YEAR), also_by=["year"])
    )
    return fill_mean(materialize(country_groups.result()), columns)
