"""Flag and count outliers without removing any rows."""

from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import INPUTS
from yieldframe.functions.numeric import FLOAT_TOLERANCE, count_true, double, percent
from yieldframe.operators.columns import (
    aggregate_per_column,
    row_count,
    sample_std,
    summarise,
)
from yieldframe.operators.quantiles import Quartiles, column_quartiles, with_quartiles

IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3.0

Number = TypeVar("Number", float, Column)


def iqr_bounds(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the bounds ``multiplier`` interquartile ranges (IQR) below ``q1`` and above ``q3``."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def flag_iqr(
    df: DataFrame, columns: Sequence[str] = INPUTS, threshold: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``<column>_outlier`` for values outside the exact IQR bounds, and ``outlier_score``."""
    quartiles = column_quartiles(df, columns)
    return with_outlier_flags(
        df,
        {
            name: _is_iqr_outlier(df[name], quartiles[name], threshold)
            for name in columns
        },
    )


def flag_zscore(
    df: DataFrame, columns: Sequence[str] = INPUTS, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Add ``<column>_outlier`` for values whose absolute z-score exceeds ``threshold``, and ``outlier_score``."""
    conditions = {
        name: F.try_divide(F.abs(df[name] - double(mean)), double(std)) > threshold
        for name, (mean, std) in summarise(
            df, columns, mean=F.avg, std=sample_std
        ).items()
    }
    return with_outlier_flags(df, conditions)


def with_outlier_flags(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add a non-null flag per condition, and count each row's true flags in ``outlier_score``."""
    flags = {
        f"{name}_outlier": condition.eqNullSafe(True)
        for name, condition in conditions.items()
    }
    return df.withColumns({**flags, "outlier_score": count_true(flags.values())})


def iqr_outlier_report(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Report each column's IQR bounds and the exact count of values outside them. ``quartiles`` may be approximate."""
    counts = aggregate_per_column(
        df,
        {
            name: _is_iqr_outlier(df[name], quartiles[name], IQR_MULTIPLIER)
            for name in quartiles
        },
        value_count=F.count,
        outlier_count=F.count_if,
        outlier_pct=lambda is_outlier: percent(
            F.count_if(is_outlier), row_count(is_outlier)
        ),
    )
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"))
    return with_quartiles(counts, quartiles).select(
        "column_name",
        "value_count",
        *Quartiles._fields,
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        "outlier_count",
        "outlier_pct",
    )


def _is_iqr_outlier(value: Column, quartiles: Quartiles, multiplier: float) -> Column:
    lower, upper = iqr_bounds(quartiles.q1 or 0.0, quartiles.q3 or 0.0, multiplier)
    return (value < lower - FLOAT_TOLERANCE) | (value > upper + FLOAT_TOLERANCE)
