"""Null-preserving arithmetic, rounding, binning and deterministic random numbers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences this small are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


def double(value: float | None) -> Column:
    """Create a nullable DOUBLE literal."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clip(value: Column) -> Column:
    """Clip to [0, 1]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)


def clip_lower(value: Column, lower: float) -> Column:
    """Clip to a minimum of ``lower``, preserving nulls."""
    return F.when(value < lower, float(lower)).otherwise(value)


def clip_upper(value: Column, upper: float) -> Column:
    """Clip to a maximum of ``upper``, preserving nulls."""
    return F.when(value > upper, float(upper)).otherwise(value)


def add_up(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms: 0 if there are none, null if any is null."""
    return reduce(operator.add, terms, F.lit(0))


def count_true(flags: Iterable[Column]) -> Column:
    """Count the flags that are true in each row."""
    return add_up(F.when(flag, 1).otherwise(0) for flag in flags)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the columns are non-null."""
    return all_of(F.isnotnull(name) for name in columns)


def sum_of_present(values: Column) -> Column:
    """Return the sum of an array's non-null elements, or null if there are none."""
    return F.aggregate(
        values, double(None), lambda acc, value: F.coalesce(acc + value, acc, value)
    )


def mean_of_present(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    return F.try_divide(sum_of_present(values), F.size(F.array_compact(values)))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def round_half_even(
    value: Column, digits: int, tolerance: float = FLOAT_TOLERANCE
) -> Column:
    """Round half to even at ``digits`` decimals, treating values within ``tolerance`` of a midpoint as ties.

    The tolerance makes results independent of floating-point summation order.
    """
    scale = 10.0**digits
    scaled = value * scale
    nearest_half = F.rint(scaled * 2) / 2
    snapped = F.when(
        F.abs(scaled - nearest_half) <= tolerance * scale, nearest_half
    ).otherwise(scaled)
    return F.rint(snapped) / scale + 0.0


def bin_index(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based equal-width bin index. The last bin includes ``high``; a zero-width range maps to 0."""
    position = F.floor(num_bins * (value - low) / (high - low) + FLOAT_TOLERANCE)
    return (
        F.when(high > low, F.least(position, F.lit(num_bins - 1)))
        .otherwise(0)
        .cast("int")
    )


def bin_edge(bin_no: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the lower edge of an equal-width bin."""
    return low + bin_no * (high - low) / num_bins


def uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the seed and key columns.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / float(
        2**53
    )
