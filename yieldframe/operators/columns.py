"""Multi-column helpers, mainly for computing column statistics in a single scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Aggregate = Callable[[Column], Column]


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so text would be
    parsed once per reference. It does not push a filter below the generator used here.
    """
    computed = F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
    return df.select(*(name for name in df.columns if name not in columns), computed)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    **aggregates: Aggregate,
) -> DataFrame:
    """Return one row per column with ``column_name`` and each named aggregate, even if the input is empty."""
    columns_by_name = (
        columns
        if isinstance(columns, Mapping)
        else {name: df[name] for name in columns}
    )
    rows = [
        F.struct(F.lit(name), *(aggregate(column) for aggregate in aggregates.values()))
        for name, column in columns_by_name.items()
    ]
    return (
        df.agg(F.array(*rows).alias("rows"))
        .select(F.inline("rows"))
        .toDF("column_name", *aggregates)
    )


def summarise(
    df: DataFrame, columns: Sequence[str], **aggregates: Aggregate
) -> dict[str, Row]:
    """Collect each column's named aggregates to the driver, for use as literals in later expressions."""
    if not columns:
        return {}
    result = df.agg(
        *(aggregate(df[name]) for name in columns for aggregate in aggregates.values())
    ).first()
    values = iter(result)
    return {
        name: Row(**{statistic: next(values) for statistic in aggregates})
        for name in columns
    }


def lookup_by_column_name(
    values: Mapping[str, object], dtype: str = "double"
) -> Column:
    """Look up each row's ``column_name`` in ``values``, for reports with one row per column."""
    lookup = F.map_from_arrays(
        F.lit(list(values)), F.lit(list(values.values())).cast(f"array<{dtype}>")
    )
    return F.try_element_at(lookup, "column_name")


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into rows of ``keep``, ``column_name`` and ``value``, dropping null values."""
    long_df = df.unpivot(list(keep), list(columns), "column_name", "value")
    return long_df.filter("value IS NOT NULL").withColumn(
        "value", F.col("value").cast("double")
    )


def row_count(_: Column) -> Column:
    """Count all rows, including those where the column is null."""
    return F.count(F.lit(1))


def null_count(column: Column) -> Column:
    """Count the rows where the column is null."""
    return row_count(column) - F.count(column)


def zero_if_constant(column: Column, statistic: Column) -> Column:
    """Return ``statistic``, or exactly 0 for a constant column, where merging partial sums leaves rounding error."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(statistic)


def mean(column: Column) -> Column:
    """Return the mean, with no rounding error for a constant column."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
        F.avg(column)
    )


def sample_std(column: Column) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    return F.when(F.count(column) > 1, zero_if_constant(column, F.stddev_samp(column)))


def population_std(column: Column) -> Column:
    """Return the population standard deviation, or null if there are no values."""
    return zero_if_constant(column, F.stddev_pop(column))


def rank_features(df: DataFrame, score_column: str, rank_column: str) -> DataFrame:
    """Add a 1-based rank to a report with one row per ``feature``: score descending, nulls last, ties by name."""
    rounded = F.round(score_column, 9)
    entry = F.struct(
        rounded.isNull(), -rounded, "feature", F.struct(*df.columns).alias("row")
    )
    sorted_df = df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_df.select(F.posexplode("entries.row")).select(
        "col.*", (F.col("pos") + 1).alias(rank_column)
    )
