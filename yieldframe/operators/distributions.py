"""Aggregations for histograms, box plots, violin plots and scatter plots."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import CLIMATE_COLUMNS, TARGET
from yieldframe.functions.numeric import FLOAT_TOLERANCE, bin_edge, bin_index
from yieldframe.operators.columns import (
    lookup_by_column_name,
    unpivot_values,
    sample_std,
)
from yieldframe.operators.joins import lookup_join, measured
from yieldframe.operators.outliers import iqr_bounds
from yieldframe.operators.quantiles import QUARTILES, column_medians, grouped_quantiles
from yieldframe.runtime import run_in_parallel

BINS = 50


def equal_width_bins(
    values: DataFrame,
    series: Sequence[str],
    bins: int = BINS,
    min_range: float = 0.0,
    **aggregates: Column,
) -> DataFrame:
    """Split ``value`` into equal-width bins per series and aggregate each bin, keeping empty bins.

    ``series`` must be low-cardinality keys, such as column or model names, because their ranges are broadcast.
    The result also includes each bin's edges and ``row_count``, and the ``mean`` of the whole series.
    A series that is constant, or varies by less than ``min_range``, has a single bin.
    """
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    min_value = F.min("value")
    max_value = F.max("value")
    upper = F.when(max_value - min_value < min_range, min_value).otherwise(max_value)
    ranges_df = values.groupBy(*series).agg(
        min_value.alias("low"), upper.alias("high"), F.avg("value").alias("mean")
    )
    bin_stats = F.struct(
        F.count("*").alias("row_count"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return (
        values.join(F.broadcast(ranges_df), list(series))
        .groupBy(
            *ranges_df.columns,
            bin_index(F.col("value"), low, high, bins).alias("bin_no"),
        )
        .agg(bin_stats.alias("content"))
        .groupBy(*ranges_df.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "content"))).alias(
                "occupied"
            )
        )
        .withColumn(
            "bin_no",
            F.explode(F.sequence(F.lit(0), F.when(low < high, bins - 1).otherwise(0))),
        )
        .withColumn("content", F.try_element_at("occupied", "bin_no"))
        .select(
            *series,
            "bin_no",
            bin_edge(bin_no, low, high, bins).alias("bin_start"),
            bin_edge(bin_no + 1, low, high, bins).alias("bin_end"),
            "content.*",
            "mean",
        )
        .fillna({"row_count": 0})
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str] = (*CLIMATE_COLUMNS, TARGET),
    bins: int = BINS,
    medians: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Return equal-width bins for each column, with its mean and exact median. Passing ``medians`` saves two scans."""
    bins_df = equal_width_bins(
        unpivot_values(df, columns), ["column_name"], bins
    ).withColumnRenamed("row_count", "value_count")
    return bins_df.withColumn(
        "median", lookup_by_column_name(medians or column_medians(df, columns))
    )


def scatter_bins(
    df: DataFrame,
    columns: Sequence[str] = CLIMATE_COLUMNS,
    by: str = "crop",
    bins: int = BINS,
) -> DataFrame:
    """Compute a 2D histogram of each column against yield per group, omitting empty bins."""
    points_df = unpivot_values(
        df.dropna(subset=[by, TARGET]), columns, keep=[by, TARGET]
    )
    axes = {"x": F.col("value"), "y": F.col(TARGET)}
    bounds = {axis: (F.col(f"{axis}_low"), F.col(f"{axis}_high")) for axis in axes}
    ranges_df = points_df.groupBy("column_name").agg(
        *(F.min(value).alias(f"{axis}_low") for axis, value in axes.items()),
        *(F.max(value).alias(f"{axis}_high") for axis, value in axes.items()),
    )
    bin_indices = (
        bin_index(value, *bounds[axis], bins).alias(f"{axis}_bin")
        for axis, value in axes.items()
    )
    bin_starts = (
        bin_edge(F.col(f"{axis}_bin"), *bounds[axis], bins).alias(f"{axis}_start")
        for axis in axes
    )
    return (
        points_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy(*ranges_df.columns, by, *bin_indices)
        .agg(F.count("*").alias("row_count"))
        .select("column_name", by, "x_bin", "y_bin", *bin_starts, "row_count")
    )


def yield_boxes(df: DataFrame, by: str = "crop") -> DataFrame:
    """Compute exact yield quartiles, whiskers (extreme values within the IQR bounds) and outlier counts per group."""
    yields_df = df.select(by, TARGET).dropna()
    quartiles_df = grouped_quantiles(
        yields_df, [by], TARGET, **QUARTILES
    ).withColumnRenamed("value_count", "yield_count")
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"))
    too_low = F.col(TARGET) < lower - FLOAT_TOLERANCE
    too_high = F.col(TARGET) > upper + FLOAT_TOLERANCE
    inlier = F.when(~too_low & ~too_high, F.col(TARGET))
    return (
        lookup_join(yields_df, measured(quartiles_df), [by])
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(inlier).alias("lower_whisker"),
            F.max(inlier).alias("upper_whisker"),
            F.count_if(too_low).alias("low_outliers"),
            F.count_if(too_high).alias("high_outliers"),
        )
    )


def yield_density(df: DataFrame, by: str = "crop", num_points: int = 100) -> DataFrame:
    """Compute a Gaussian kernel density estimate of yield at evenly spaced points across each group's range.

    The bandwidth follows Silverman's rule. Groups with zero spread are omitted.
    """
    value = F.col(TARGET)
    low = F.col("low")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    yields_df = df.select(by, TARGET).dropna()
    stats_df = yields_df.groupBy(by).agg(
        F.min(value).alias("low"),
        ((F.max(value) - F.min(value)) / (num_points - 1)).alias("step"),
        sample_std(value).alias("std"),
    )
    silverman_bandwidth = (
        1.059
        * F.least("std", (F.col("q3") - F.col("q1")) / 1.349)
        * F.pow("value_count", -0.2)
    )
    kde_params_df = measured(
        stats_df.join(grouped_quantiles(yields_df, [by], TARGET, q1=0.25, q3=0.75), by)
        .select(
            by, "low", "step", "value_count", silverman_bandwidth.alias("bandwidth")
        )
        .filter(bandwidth >= FLOAT_TOLERANCE)
    )

    # One sum per point keeps this a plain aggregation, which avoids exploding rows or shuffling a skewed group.
    kernel_sums = [
        F.expr(f"sum(exp(-0.5 * pow(offset - {i} * stride, 2)))")
        for i in range(num_points)
    ]
    return (
        lookup_join(yields_df, kde_params_df, [by], "inner")
        .withColumns({"offset": (value - low) / bandwidth, "stride": step / bandwidth})
        .groupBy(*kde_params_df.columns)
        .agg(F.array(*kernel_sums).alias("heights"))
        .select("*", F.posexplode_outer("heights").alias("point_no", "height"))
        .select(
            by,
            "point_no",
            (low + F.col("point_no") * step).alias("yield_point"),
            "bandwidth",
            (
                F.col("height")
                / (F.col("value_count") * bandwidth * math.sqrt(2 * math.pi))
            ).alias("density"),
        )
    )


def yield_violins(df: DataFrame, by: str = "crop") -> DataFrame:
    """Join each group's box plot statistics to its density curve. A group without a curve gets a single row."""
    boxes_df, kde_df = run_in_parallel(
        df.sparkSession, [lambda: yield_boxes(df, by), lambda: yield_density(df, by)]
    )
    stats_df = boxes_df.drop("low_outliers", "high_outliers")
    return (
        stats_df.join(kde_df, by, "left")
        .fillna({"point_no": 0})
        .select(*kde_df.columns, *stats_df.columns[1:])
    )
