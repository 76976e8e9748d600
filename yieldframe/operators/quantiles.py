"""Exact, linearly interpolated quantiles, computed without collecting a group's values in a single task.

The built-in ``percentile`` holds every distinct value of a group in one task. Instead, values are
counted in buckets about one percent wide. The counts identify the bucket containing each target rank,
and only those buckets are refined, until each contains a single distinct value. Every pass is a
``groupBy`` with partial aggregation, two or three passes are typical, and the number of buckets per
group is bounded regardless of its row count. NaN and infinite values are treated as missing.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldframe.functions.arrays import vector
from yieldframe.functions.numeric import count_true
from yieldframe.operators.columns import lookup_by_column_name
from yieldframe.operators.joins import broadcast_if_small, lookup_join
from yieldframe.runtime import materialize, create_small_df, union_all

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
CELLS_PER_SPLIT = 20_000

_IS_FINITE = "abs(value) < double('infinity')"
_CELL_SCHEMA = "column int, below bigint, low double, high double, size bigint"


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``; ``below`` counts the column's smaller values."""

    column: int
    below: int
    low: float
    high: float
    size: int


class Quartiles(NamedTuple):
    """A column's quartiles; all None if it has no values."""

    q1: float | None
    median: float | None
    q3: float | None


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Return the global quantiles of each column, with None entries for a column that has no values.

    A positive ``rank_error`` gives approximate quantiles in a single scan, within that relative rank error.
    """
    null_quantiles = [None] * len(probabilities)
    if not columns:
        return {}
    if rank_error:
        estimates = df.approxQuantile(list(columns), list(probabilities), rank_error)
        return {
            name: quantiles or null_quantiles
            for name, quantiles in zip(columns, estimates)
        }

    values = df.select(F.posexplode(vector(columns)).alias("column", "value")).filter(
        _IS_FINITE
    )
    buckets = _ranked(
        (column, 0, *stats)
        for column, *stats in _build_coarse_buckets(values, ["column"]).collect()
    )
    totals = {bucket.column: bucket.below + bucket.size for bucket in buckets}
    positions = {
        column: [p * (total - 1) for p in probabilities]
        for column, total in totals.items()
    }
    target_ranks = {
        (column, round_fn(pos))
        for column in totals
        for pos in positions[column]
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = _values_at_ranks(values, buckets, target_ranks)

    def interpolate(column: int, position: float) -> float:
        lower = value_by_rank[column, math.floor(position)]
        upper = value_by_rank[column, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(column, pos) for pos in positions.get(column, ())]
        or null_quantiles
        for column, name in enumerate(columns)
    }


def column_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, Quartiles]:
    """Return the global quartiles of each column."""
    quantiles = column_quantiles(df, columns, list(QUARTILES.values()), rank_error)
    return {name: Quartiles(*values) for name, values in quantiles.items()}


def with_quartiles(report: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Add ``q1``, ``median`` and ``q3`` to a report with one row per column."""
    by_quartile = zip(Quartiles._fields, zip(*quartiles.values()))
    return report.withColumns(
        {
            name: lookup_by_column_name(dict(zip(quartiles, values)))
            for name, values in by_quartile
        }
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the global median of each column."""
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Return ``value_count`` and each named quantile per group, ignoring rows with a null key or missing value."""
    values = (
        df.select(*keys, F.col(column).cast("double").alias("value"))
        .dropna()
        .filter(_IS_FINITE)
    )
    low, high, size, below, total = map(
        F.col, ("low", "high", "size", "below", "value_count")
    )
    positions = {name: p * (total - 1) for name, p in probabilities.items()}

    def contains_rank(rank: Column) -> Column:
        return (below <= rank) & (rank < below + size)

    def count_preceding(*parent: str) -> Column:
        return F.sum(size).over(Window.partitionBy(*parent).orderBy(low)) - size

    has_target_rank = (
        count_true(
            contains_rank(round_fn(pos))
            for pos in positions.values()
            for round_fn in (F.floor, F.ceil)
        )
        > 0
    )
    buckets = _build_coarse_buckets(values, keys).withColumns(
        {
            "below": count_preceding(*keys),
            "value_count": F.sum(size).over(Window.partitionBy(*keys)),
        }
    )
    resolved, max_bucket_size = [], math.inf
    while max_bucket_size > CELLS_PER_SPLIT:
        buckets = materialize(buckets.filter(has_target_rank))
        resolved.append(buckets.filter(low == high))
        unresolved = buckets.filter(low < high)
        num_unresolved, max_bucket_size = unresolved.agg(
            F.count("*"), F.coalesce(F.max(size), F.lit(0))
        ).first()
        candidates = lookup_join(
            values, broadcast_if_small(unresolved, num_unresolved), keys, "inner"
        )
        refined = _refine_buckets(candidates, [*keys, "below", "value_count"])
        buckets = refined.withColumn("below", below + count_preceding(*keys, "below"))

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(round_fn(position)), low))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position % 1)

    return (
        union_all([*resolved, buckets.filter(has_target_rank)])
        .groupBy(*keys, "value_count")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )


def _values_at_ranks(
    values: DataFrame, cells: list[_Bucket], wanted: set[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    """Find the value at each (column, rank) pair in ``wanted`` by refining the bucket that contains it."""
    resolved = {}
    while True:
        starts = [(bucket.column, bucket.below) for bucket in cells]
        bucket_by_target = {
            target: cells[bisect_right(starts, target) - 1]
            for target in wanted - resolved.keys()
        }
        resolved |= {
            target: bucket.low
            for target, bucket in bucket_by_target.items()
            if bucket.low == bucket.high
        }
        unresolved = {
            bucket for bucket in bucket_by_target.values() if bucket.low < bucket.high
        }
        if not unresolved:
            return resolved
        candidates = values.join(
            F.broadcast(create_small_df(values.sparkSession, unresolved, _CELL_SCHEMA)),
            "column",
        )
        cells = _ranked(_refine_buckets(candidates, ["column", "below"]).collect())


def _build_coarse_buckets(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket values by sign and log magnitude, which requires no prior knowledge of their range."""
    value = F.col("value")
    return _aggregate_buckets(
        values, keys, value > 0, F.floor(100 * F.log(F.abs(value)))
    )


def _refine_buckets(candidates: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Given values joined to their group's unresolved buckets, split each into equal widths, or by value if small."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bucket_index = F.floor((value - low) / (high - low) * CELLS_PER_SPLIT)
    bucket_key = F.when(F.col("size") <= CELLS_PER_SPLIT, value).otherwise(bucket_index)
    return _aggregate_buckets(
        candidates.filter(value.between(low, high)), parent, bucket_key
    )


def _aggregate_buckets(
    values: DataFrame, parent: Sequence[str], *cell: Column
) -> DataFrame:
    aggregates = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    ]
    return (
        values.groupBy(*parent, *cell)
        .agg(*aggregates)
        .select(*parent, "low", "high", "size")
    )


def _ranked(bucket_rows: Iterable[tuple]) -> list[_Bucket]:
    """Sort buckets and compute each one's rank offset (``below``) from its parent's offset."""
    buckets, running_counts = [], defaultdict(int)
    for column, parent_below, low, high, size in sorted(map(tuple, bucket_rows)):
        buckets.append(
            _Bucket(
                column,
                parent_below + running_counts[column, parent_below],
                low,
                high,
                size,
            )
        )
        running_counts[column, parent_below] += size
    return buckets
