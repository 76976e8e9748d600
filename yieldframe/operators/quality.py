"""Data quality reports covering completeness, uniqueness, validity and consistency."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import (
    VALID_RANGES,
    CLIMATE_COLUMNS,
    DATA_COLUMNS,
    KEY_COLUMNS,
    MEASURES,
    ROW_ID,
    TARGET,
)
from yieldframe.functions.numeric import count_true, double, percent, round_half_even
from yieldframe.operators.columns import (
    lookup_by_column_name,
    null_count,
    aggregate_per_column,
    row_count,
    sample_std,
)
from yieldframe.operators.joins import lookup_join, measured
from yieldframe.operators.ordering import GroupSizes, OrderedGroups
from yieldframe.operators.rows import Bounds, between, drop_null_keys
from yieldframe.operators.statistics import skewness
from yieldframe.runtime import materialize

REQUIRED_COLUMNS = (*KEY_COLUMNS, *CLIMATE_COLUMNS, TARGET)
FIRST_VALID_YEAR = 1880
LAST_VALID_YEAR = 2026
# Sources are compared in blocks of this size so that each block's bitmask fits in one bigint.
SOURCES_PER_BLOCK = 64

_SKETCH_MERGE_TASKS = 100

Count = TypeVar("Count", int, Column)


def is_sparse(num_nulls: Count, num_rows: Count) -> bool | Column:
    """Return whether strictly more than half of a column's values are null."""
    return 2 * num_nulls > num_rows


def missing_values(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``missing_pct`` for each column (all columns by default)."""
    counts = aggregate_per_column(
        df, columns or df.columns, row_count=row_count, null_count=null_count
    )
    return counts.withColumn(
        "missing_pct", percent(F.col("null_count"), F.col("row_count"))
    )


def overview(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Return each column's data type and null statistics, plus the table's shape and duplicate row count."""
    distinct_rows = df.select(*columns).distinct().agg(F.count("*")).scalar()
    return missing_values(df, columns).select(
        "column_name",
        lookup_by_column_name(dict(df.dtypes), "string").alias("data_type"),
        "null_count",
        F.col("missing_pct").alias("null_pct"),
        "row_count",
        F.lit(len(columns)).alias("column_count"),
        (F.col("row_count") - distinct_rows).alias("duplicate_rows"),
    )


def approximate_uniqueness(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS
) -> DataFrame:
    """Estimate each column's distinct count to about 1% in a single scan, using fixed-size HyperLogLog sketches."""

    def build_sketch(column: Column) -> Column:
        hashed = F.when(column.isNotNull(), F.xxhash64(column))
        return F.struct(
            F.count(column).alias("present"),
            F.hll_sketch_agg(hashed, 14).alias("sketch"),
        )

    def estimate_distinct(partial_agg: Column) -> Column:
        estimate = F.hll_sketch_estimate(F.hll_union_agg(partial_agg.sketch))
        return F.least(estimate, F.zeroifnull(F.sum(partial_agg.present)))

    # Merge in two stages so that no single task receives the sketches from every input partition.
    partial_aggs = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        F.count("*").alias("_rows"),
        *(build_sketch(df[name]).alias(name) for name in columns),
    )
    counts = aggregate_per_column(
        partial_aggs,
        columns,
        row_count=lambda _: F.zeroifnull(F.sum("_rows")),
        value_count=lambda partial_agg: F.zeroifnull(F.sum(partial_agg.present)),
        distinct_estimate=estimate_distinct,
    )
    return counts.withColumn(
        "uniqueness", F.col("distinct_estimate") / F.greatest("row_count", F.lit(1))
    )


def scorecard(
    df: DataFrame, columns: Sequence[str] = DATA_COLUMNS, bounds: Bounds = VALID_RANGES
) -> DataFrame:
    """Score each column from 0 to 1 for completeness, validity and uniqueness, and add an overall table score.

    Metrics are rounded to four decimals. Scores are computed from the rounded metrics so that they can be
    reproduced from the report alone.
    """

    def round_metric(value: Column) -> Column:
        return round_half_even(value, 4, tolerance=1e-12)

    dtypes = dict(df.dtypes)

    def to_value_struct(name: str) -> Column:
        is_string = dtypes[name] == "string"
        return F.struct(
            F.lit(name).alias("column_name"),
            (df[name] if is_string else F.lit(None)).cast("string").alias("text"),
            (double(None) if is_string else df[name].cast("double")).alias("number"),
            (between(df[name], *bounds[name]) if name in bounds else F.lit(True)).alias(
                "valid"
            ),
        )

    unpivoted = df.select(F.inline(F.array(*map(to_value_struct, columns)))).filter(
        "text IS NOT NULL OR number IS NOT NULL"
    )
    numeric_value = F.col("number")
    statistics = {
        "mean": F.avg(numeric_value),
        "std": sample_std(numeric_value),
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
        "skewness": skewness(numeric_value),
    }
    column_stats = unpivoted.groupBy("column_name").agg(
        F.count("*").alias("present"),
        F.count_if("valid").alias("valid"),
        *(value.alias(name) for name, value in statistics.items()),
    )
    distinct_counts = (
        unpivoted.distinct().groupBy("column_name").agg(F.count("*").alias("distinct"))
    )
    denominator = F.greatest("rows", F.lit(1))
    ratios = {
        "completeness": 1 - (F.col("rows") - F.col("present")) / denominator,
        "uniqueness": F.col("distinct") / denominator,
        "validity": F.when(
            F.col("column_name").isin(*bounds), F.col("valid") / denominator
        ).otherwise(1.0),
    }
    uniqueness_score = F.least(10 * F.col("uniqueness"), F.lit(1.0))
    scored = (
        aggregate_per_column(df, columns, rows=row_count)
        .join(F.broadcast(column_stats), "column_name", "left")
        .join(F.broadcast(distinct_counts), "column_name", "left")
        .fillna(0, ["present", "valid", "distinct"])
        .withColumns(ratios)
        .withColumns(
            {name: round_metric(F.col(name)) for name in (*ratios, *statistics)}
        )
        .withColumn(
            "score",
            round_metric(
                0.5 * F.col("completeness")
                + 0.3 * F.col("validity")
                + 0.2 * uniqueness_score
            ),
        )
    )
    return (
        scored.agg(
            F.collect_list(F.struct("*")).alias("report"),
            round_metric(F.avg("score")).alias("overall_score"),
        )
        .select("overall_score", F.inline("report"))
        .select("column_name", *ratios, "score", "overall_score", *statistics)
    )


def coverage(df: DataFrame) -> DataFrame:
    """Return one row with the row, country and crop counts and the year range. A missing column's count is null."""
    return df.agg(F.count("*").alias("row_count"), *_coverage_aggregates(df.columns))


def panel_quality(
    df: DataFrame, last_valid_year: int = LAST_VALID_YEAR, by: Sequence[str] = ()
) -> DataFrame:
    """Compute coverage and scores from 0 to 100 for completeness, key uniqueness and year validity.

    Returns one row, or one row per ``by`` group. A missing required column is treated as entirely null.
    """
    missing_columns = {
        name: F.lit(None).cast("int")
        for name in REQUIRED_COLUMNS
        if name not in df.columns
    }
    key_counts = (
        df.withColumns(missing_columns)
        .groupBy(*by, *KEY_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.sum(count_true(map(F.isnotnull, REQUIRED_COLUMNS))).alias("cells"),
        )
    )
    total_rows = F.coalesce(F.sum("rows"), F.lit(0))
    valid_year_rows = F.sum(
        F.when(F.col("year").between(FIRST_VALID_YEAR, last_valid_year), F.col("rows"))
    )
    scores = {
        "completeness_score": F.coalesce(
            percent(F.sum("cells"), total_rows * len(REQUIRED_COLUMNS)), F.lit(0.0)
        ),
        "uniqueness_score": F.coalesce(percent(F.count("*"), total_rows), F.lit(100.0)),
        "temporal_validity_score": F.coalesce(
            percent(valid_year_rows, total_rows), F.lit(0.0)
        ),
    }
    scores["quality_score"] = sum(scores.values()) / len(scores)
    summary = key_counts.groupBy(*by).agg(
        total_rows.alias("row_count"),
        *_coverage_aggregates(KEY_COLUMNS),
        (total_rows - F.count("*")).alias("duplicate_keys"),
        *(score.alias(name) for name, score in scores.items()),
    )
    return summary.withColumns(
        {name: round_half_even(F.col(name), 2) for name in scores}
    )


def compute_source_overlap(
    df: DataFrame, source_column: str = "data_source"
) -> DataFrame:
    """Return the row counts and the number of shared keys for every pair of sources.

    Sources are indexed by name and paired block by block, so no task holds them all, however many there are.
    """
    source_keys = df.select(*KEY_COLUMNS, F.col(source_column).alias("source")).filter(
        F.isnotnull("source")
    )
    source_counts = materialize(
        source_keys.groupBy("source").agg(F.count("*").alias("rows"))
    )
    num_sources = source_counts.count()
    indexed = (
        OrderedGroups.of(
            source_counts, [], ["source"], GroupSizes(num_sources, num_sources)
        )
        .numbered("number")
        .result()
    )
    sources = measured(
        indexed.withColumn("block", F.floor(F.col("number") / SOURCES_PER_BLOCK))
    )
    last_block = max(num_sources - 1, 0) // SOURCES_PER_BLOCK
    replicated = _suffix_columns(sources, "a").withColumn(
        "block_b", F.explode(F.sequence("block_a", F.lit(last_block)))
    )
    pairs = replicated.join(_suffix_columns(sources, "b"), "block_b").filter(
        "number_a < number_b"
    )
    overlaps = _count_shared_keys(
        lookup_join(drop_null_keys(source_keys), sources, ["source"]),
        several_blocks=last_block > 0,
    )
    return pairs.join(overlaps, ["number_a", "number_b"], "left").select(
        "source_a",
        "source_b",
        "rows_a",
        "rows_b",
        F.zeroifnull("keys").alias("key_overlap"),
    )


def _count_shared_keys(source_keys: DataFrame, several_blocks: bool) -> DataFrame:
    """Count the ``keys`` shared by each pair of indexed sources.

    Each key's sources are aggregated into one bitmask per block. Keys are then counted per pair of bitmasks, and
    only those aggregated pairs are exploded into pairs of sources.
    """
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        (F.col("number") % SOURCES_PER_BLOCK).cast("int"),
    )
    masks = source_keys.groupBy(*KEY_COLUMNS, "block").agg(F.bit_or(bit).alias("bits"))
    mask_pairs = masks.selectExpr(
        "block AS block_a", "bits AS bits_a", "block AS block_b", "bits AS bits_b"
    )
    if several_blocks:
        cross_block = (
            _suffix_columns(masks, "a", KEY_COLUMNS)
            .join(_suffix_columns(masks, "b", KEY_COLUMNS), list(KEY_COLUMNS))
            .filter("block_a < block_b")
        )
        mask_pairs = mask_pairs.unionByName(cross_block.drop(*KEY_COLUMNS))
    pair_counts = mask_pairs.groupBy(*mask_pairs.columns).count()
    for side in "ab":
        set_bits = F.filter(
            F.sequence(F.lit(0), F.lit(SOURCES_PER_BLOCK - 1)),
            lambda pos: F.getbit(f"bits_{side}", pos) == 1,
        )
        source_index = F.col(f"block_{side}") * SOURCES_PER_BLOCK + F.col("at")
        pair_counts = pair_counts.withColumn("at", F.explode(set_bits)).withColumn(
            f"number_{side}", source_index
        )
    return (
        pair_counts.filter("number_a < number_b")
        .groupBy("number_a", "number_b")
        .agg(F.sum("count").alias("keys"))
    )


def _suffix_columns(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in exclude}
    )


def compute_source_disagreement(
    df: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the spread and the lowest and highest source for each key and measure reported by multiple sources.

    Only each source's first non-null value is used, so duplicates have no effect. Ties go to the first source by name.
    """

    def first_value(name: str) -> Column:
        return F.min_by(
            F.col(name).cast("double"), F.when(F.isnotnull(name), F.col(ROW_ID))
        ).alias(name)

    def compare_sources(name: str) -> Column:
        def argmin_source(value: Column) -> Column:
            return F.min(F.when(value.isNotNull(), F.struct(value, "data_source")))[
                "data_source"
            ]

        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("source_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(name).alias("mean_value"),
            argmin_source(F.col(name)).alias("low_source"),
            argmin_source(-F.col(name)).alias("high_source"),
        )

    by_source = (
        drop_null_keys(df)
        .dropna(subset="data_source")
        .groupBy(*KEY_COLUMNS, "data_source")
        .agg(*map(first_value, columns))
    )
    by_key = by_source.groupBy(*KEY_COLUMNS).agg(
        F.when(F.count("*") > 1, F.array(*map(compare_sources, columns))).alias(
            "measures"
        )
    )
    spread = F.col("max_value") - F.col("min_value")
    spread_pct = F.zeroifnull(
        percent(spread, F.greatest(F.abs("min_value"), F.abs("max_value")))
    )
    multi_source = by_key.select(*KEY_COLUMNS, F.inline("measures")).filter(
        F.col("source_count") > 1
    )
    return multi_source.withColumns(
        {"spread": spread, "spread_pct": F.least(spread_pct, F.lit(200.0))}
    )


def _coverage_aggregates(columns: Sequence[str]) -> list[Column]:
    def count_distinct(name: str) -> Column:
        return (
            F.count_distinct(name) if name in columns else F.lit(None).cast("bigint")
        ).alias(f"{name}_count")

    return [
        count_distinct("country"),
        count_distinct("crop"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    ]
