"""Descriptive statistics of a panel: summaries, correlations and comparisons between groups."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import CLIMATE_COLUMNS, NUMERIC_COLUMNS, STAPLE_CROPS, TARGET
from yieldframe.functions.arrays import vector
from yieldframe.operators.columns import rank_features, sample_std, zero_if_constant
from yieldframe.operators.ordering import with_row_number
from yieldframe.operators.quantiles import Quartiles, column_quartiles, with_quartiles
from yieldframe.runtime import materialize

SUMMARY_CLIMATE_COLUMNS = ("temperature", "rainfall", "co2_emission")


def skewness(column: Column) -> Column:
    """Return the bias-corrected sample skewness: null for fewer than three values, 0 for a constant column."""
    n = F.count(column).cast("double")
    return F.when(
        n > 2,
        zero_if_constant(column, F.skewness(column) * F.sqrt(n * (n - 1)) / (n - 2)),
    )


def kurtosis(column: Column) -> Column:
    """Return the bias-corrected sample excess kurtosis: null for fewer than four values, 0 for a constant column."""
    n = F.count(column).cast("double")
    return F.when(
        n > 3,
        zero_if_constant(
            column, ((n + 1) * F.kurtosis(column) + 6) * (n - 1) / ((n - 2) * (n - 3))
        ),
    )


def averages(*columns: str) -> list[Column]:
    """Return a mean aggregate for each column, aliased as ``avg_<column>``."""
    return [F.avg(name).alias(f"avg_{name}") for name in columns]


def summary_statistics(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    quartiles: Mapping[str, Quartiles] | None = None,
) -> DataFrame:
    """Compute each column's count, mean, dispersion, exact quartiles, skewness and kurtosis.

    Passing precomputed ``quartiles`` saves two scans.

    Values are unpivoted and grouped by column within each task. A single aggregation over all columns would be too
    wide for Spark's code generation, and many times slower.
    """
    value = F.col("value")
    aggregates = {
        "value_count": F.count,
        "mean": F.avg,
        "std": sample_std,
        "min_value": F.min,
        "max_value": F.max,
        "skewness": skewness,
        "kurtosis": kurtosis,
    }
    long_df = df.select(
        F.posexplode(vector(df[name] for name in columns)).alias("column_no", "value")
    )
    aggregated_df = long_df.groupBy("column_no").agg(
        *(agg_fn(value).alias(name) for name, agg_fn in aggregates.items())
    )
    names_df = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("column_no", "column_name")
    )
    stats_df = (
        names_df.join(aggregated_df, "column_no", "left")
        .orderBy("column_no")
        .drop("column_no")
    )
    stats_df = stats_df.fillna({"value_count": 0})
    split = stats_df.columns.index("max_value")
    return with_quartiles(stats_df, quartiles or column_quartiles(df, columns)).select(
        *stats_df.columns[:split],
        *Quartiles._fields,
        *stats_df.columns[split:],
        F.try_divide("std", "mean").alias("cv"),
    )


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``pair_count`` rows where both are non-null.

    The correlation is null if either column is constant on those rows. Without ``by``, every pair has an output row.

    Each row is exploded per pair and partially aggregated before the shuffle. A single aggregation over all pairs
    would be too wide for Spark's code generation, and several times slower.
    """
    columns = sorted({name for pair in pairs for name in pair})
    pair_no = F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("pair_no")

    def lookup_by_pair(values: Sequence[int]) -> Column:
        return F.get(F.lit(list(values)), "pair_no")

    left, right = (
        lookup_by_pair([columns.index(name) for name in side]) for side in zip(*pairs)
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    corr_df = (
        df.select(*by, vector(columns).alias("values"))
        .select("*", pair_no)
        .select(
            *by,
            "pair_no",
            F.get("values", left).alias("x"),
            F.get("values", right).alias("y"),
        )
        .dropna(subset=["x", "y"])
        .groupBy(*by, "pair_no")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                has_variance, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
            ).alias("correlation"),
        )
    )
    if not by:
        all_pairs_df = df.sparkSession.range(1).select(pair_no)
        corr_df = all_pairs_df.join(F.broadcast(corr_df), "pair_no", "left").fillna(
            {"pair_count": 0}
        )
    names = F.lit(columns)
    return corr_df.select(
        *by,
        F.get(names, left).alias("column_a"),
        F.get(names, right).alias("column_b"),
        "pair_count",
        "correlation",
    )


def correlate_all(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Return the symmetric correlation matrix in long format. Each pair is computed once and then mirrored."""
    a, b = F.col("column_a"), F.col("column_b")
    symmetric_pairs = F.array_distinct(
        F.array(F.struct(a, b), F.struct(b.alias("column_a"), a.alias("column_b")))
    )
    upper_triangle_df = correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    exact_diagonal = F.when(a == b, F.rint("correlation")).otherwise(
        F.col("correlation")
    )
    return upper_triangle_df.select(
        F.inline(symmetric_pairs), "pair_count", exact_diagonal.alias("correlation")
    )


def yield_correlations_by_crop(
    df: DataFrame, crops: Sequence[str] = STAPLE_CROPS
) -> DataFrame:
    """Return each climate variable's correlation with yield, pivoted by crop and rounded to 3 decimals."""
    corr_df = correlations(
        df.filter(F.col("crop").isin(*crops)),
        [(name, TARGET) for name in CLIMATE_COLUMNS],
        ["crop"],
    )
    crop_columns = (
        F.max(F.when(F.col("crop") == crop, F.bround("correlation", 3))).alias(crop)
        for crop in crops
    )
    pivoted_df = corr_df.groupBy(F.col("column_a").alias("column_name")).agg(
        *crop_columns
    )
    variables_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(CLIMATE_COLUMNS))).alias("column_name")
    )
    return variables_df.join(F.broadcast(pivoted_df), "column_name", "left")


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Rank features by absolute correlation with yield and flag the first ``top_n``."""
    corr_df = correlations(df, [(name, TARGET) for name in features]).select(
        F.col("column_a").alias("feature"),
        F.col("correlation").alias("correlation_with_yield"),
        F.abs("correlation").alias("abs_correlation"),
    )
    return rank_features(corr_df, "abs_correlation", "feature_rank").withColumn(
        "in_top", F.col("feature_rank") <= top_n
    )


def means_by_year(df: DataFrame) -> DataFrame:
    """Compute mean climate values and yield per year."""
    valid_df = df.filter(F.isnotnull("year"))
    return valid_df.groupBy("year").agg(
        F.count("*").alias("row_count"), *averages(*SUMMARY_CLIMATE_COLUMNS, TARGET)
    )


def yield_by_year_and_crop(df: DataFrame) -> DataFrame:
    """Compute mean yield per year and crop."""
    valid_df = df.filter("year IS NOT NULL AND crop IS NOT NULL")
    return valid_df.groupBy("year", "crop").agg(
        F.count(TARGET).alias("yield_count"), *averages(TARGET)
    )


def compare_crops(df: DataFrame) -> DataFrame:
    """Compute yield statistics and mean climate values per crop."""
    return (
        df.filter(F.isnotnull("crop"))
        .groupBy("crop")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(TARGET).alias("yield_mean"),
            sample_std(F.col(TARGET)).alias("yield_std"),
            F.min(TARGET).alias("yield_min"),
            F.max(TARGET).alias("yield_max"),
            *averages(*SUMMARY_CLIMATE_COLUMNS),
        )
    )


def compare_countries(df: DataFrame) -> DataFrame:
    """Compute each country's mean yield, mean climate values and ``yield_rank`` (highest first, ties broken by name)."""
    countries_df = (
        df.filter(F.isnotnull("country"))
        .groupBy("country")
        .agg(
            F.avg(TARGET).alias("avg_yield"),
            F.avg("temperature").alias("avg_temp"),
            F.avg("rainfall").alias("avg_rain"),
            F.count(TARGET).alias("records"),
        )
    )
    sortable_df = materialize(
        countries_df.withColumn("_shortfall", -F.round("avg_yield", 9))
    )
    ranked_df = with_row_number(
        sortable_df.withColumn("_unknown", F.isnull("avg_yield")),
        [],
        ["_unknown", "_shortfall", "country"],
        "_position",
    )
    return ranked_df.select(
        *countries_df.columns, (F.col("_position") + 1).alias("yield_rank")
    )


def compute_summary_metrics(df: DataFrame) -> DataFrame:
    """Return one row with counts, year range, means, dispersion and climate deltas from the first year to the last."""

    def compute_change(name: str) -> Column:
        return (
            F.max_by(f"avg_{name}", "year") - F.min_by(f"avg_{name}", "year")
        ).alias(f"{name}_change")

    changes = (
        means_by_year(df)
        .agg(F.struct(compute_change("temperature"), compute_change("rainfall")))
        .scalar()
    )
    metrics_df = df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country").alias("country_count"),
        F.count_distinct("crop").alias("crop_count"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        *averages(*SUMMARY_CLIMATE_COLUMNS, TARGET),
        (F.max("co2_emission") - F.min("co2_emission")).alias("co2_range"),
        sample_std(F.col(TARGET)).alias("yield_std"),
    )
    return metrics_df.withColumn("changes", changes).select(
        *metrics_df.columns, "changes.*"
    )
