"""Filter, validate and deduplicate panel rows, and report their key coverage."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import (
    VALID_RANGES,
    KEY_COLUMNS,
    REPORTING_YEARS,
    ROW_ID,
    STAPLE_CROPS,
    TARGET,
)
from yieldframe.functions import text
from yieldframe.functions.numeric import all_of, all_not_null
from yieldframe.sources.tables import Table, conform
from yieldframe.sources.versions import version_tag

Bounds = Mapping[str, tuple[float | None, float | None]]

_KEYS = Table("the key table", "country string, crop string, year int", KEY_COLUMNS)


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the panel. An empty list disables that filter, and the year range is inclusive."""

    countries: Sequence[str] = ()
    crops: Sequence[str] = STAPLE_CROPS
    years: tuple[int, int] = REPORTING_YEARS

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the criteria."""
        allowed_values = {"country": self.countries, "crop": self.crops}
        condition = all_of(
            F.col(name).isin(*values)
            for name, values in allowed_values.items()
            if values
        )
        return df.filter(condition & F.col("year").between(*self.years))


def between(value: Column, low: float | None, high: float | None) -> Column:
    """Build an inclusive range check with optional bounds. A null value evaluates to null."""
    return value.between(
        float("-inf") if low is None else low, float("inf") if high is None else high
    )


def within_bounds(columns: Iterable[str], bounds: Bounds = VALID_RANGES) -> Column:
    """Check that each of the columns listed in ``bounds`` is within its valid range. Nulls do not pass."""
    return all_of(
        between(F.col(name), *bounds[name]) for name in columns if name in bounds
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null country, crop or year."""
    return df.filter(all_not_null(KEY_COLUMNS))


def filter_reported_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep rows with a non-null ``reported_at`` before ``cutoff``, to the second. A naive cutoff is treated as UTC."""
    return df.filter(_is_reported_before(cutoff))


def _is_reported_before(cutoff: datetime) -> Column:
    return F.col("reported_at") < F.to_timestamp_ntz(
        F.lit(version_tag(cutoff)), F.lit("yyyyMMdd'T'HHmmss'Z'")
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    order_by: str = ROW_ID,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``extra_aggs`` computed over the key's rows.

    Rows are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_columns), order_by).alias("_first")
    grouped = df.groupBy(*keys).agg(
        first_row, *(value.alias(name) for name, value in extra_aggs.items())
    )
    return grouped.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns),
        *extra_aggs,
    )


@contextmanager
def first_per_key_as_of(
    df: DataFrame,
    moments: Sequence[datetime],
    columns: Sequence[str],
    keys: Sequence[str] = KEY_COLUMNS,
) -> Iterator[list[DataFrame]]:
    """Yield a snapshot of ``columns`` per cutoff in ``moments``: ``filter_reported_before``, then ``first_per_key``.

    All snapshots share one aggregation and one sort: the first row is found per period between consecutive cutoffs,
    and each snapshot takes the first of those up to its cutoff. These rows are cached until the context exits. Unlike
    a checkpoint, a cache preserves partitioning and ordering, so grouping or sorting by ``keys`` needs no shuffle.
    """
    cutoffs = sorted(moments, key=version_tag)
    if not cutoffs:
        yield []
        return
    period = F.coalesce(
        *(
            F.when(_is_reported_before(cutoff), index)
            for index, cutoff in enumerate(cutoffs)
        )
    )
    record = F.struct(
        ROW_ID, *(name for name in columns if name not in (ROW_ID, *keys))
    )
    period_filters = {
        f"_first_{index}": F.col("_period") == index for index in range(len(cutoffs))
    }
    period_aggs = (
        F.min_by(F.when(in_period, record), F.when(in_period, F.col(ROW_ID))).alias(
            name
        )
        for name, in_period in period_filters.items()
    )
    grouped = (
        filter_reported_before(df, cutoffs[-1])
        .withColumn("_period", period)
        .groupBy(*keys)
        .agg(*period_aggs)
    )
    cached = grouped.orderBy(*keys).persist()

    def build_snapshot(cutoff: datetime) -> DataFrame:
        first_row = F.array_min(
            F.array(*list(period_filters)[: cutoffs.index(cutoff) + 1])
        )
        snapshot = cached.withColumn("_first", first_row).filter(F.isnotnull("_first"))
        return snapshot.select(
            *(name if name in keys else f"_first.{name}" for name in columns)
        )

    try:
        cached.count()
        yield [build_snapshot(cutoff) for cutoff in moments]
    finally:
        cached.unpersist()


def deduplicate_rows(
    df: DataFrame, columns: Sequence[str], order_by: str = ROW_ID
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``order_by`` value and adding a ``copy_count``."""
    grouped = df.groupBy(*columns).agg(
        F.min(order_by).alias(order_by), F.count("*").alias("copy_count")
    )
    return grouped.select(order_by, *columns, "copy_count")


def normalise_names(df: DataFrame) -> DataFrame:
    """Trim the country, and trim and lower-case the crop."""
    return df.withColumns(
        {
            "country": text.trim(F.col("country")),
            "crop": F.lower(text.trim(F.col("crop"))),
        }
    )


def distinct_keys(df: DataFrame) -> DataFrame:
    """Return each normalised, complete key with its ``report_count``. Raises if a key column is missing."""
    keys = normalise_names(conform(df, _KEYS)).filter(
        "country != '' AND crop != '' AND year IS NOT NULL"
    )
    return keys.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("report_count"))


def country_crop_grid(df: DataFrame, crops: Sequence[str] = STAPLE_CROPS) -> DataFrame:
    """Return the Cartesian product of the distinct countries in ``df`` and ``crops``."""
    return (
        df.select("country")
        .dropna()
        .distinct()
        .withColumn("crop", F.explode(F.lit(list(crops))))
    )


def densify(
    panel: DataFrame,
    crops: Sequence[str] = STAPLE_CROPS,
    years: tuple[int, int] = REPORTING_YEARS,
) -> DataFrame:
    """Build the full country, crop and year grid, with each key's report count and its first row's ID and yield."""
    grid = country_crop_grid(panel, crops).withColumn(
        "year", F.explode(F.sequence(*map(F.lit, years)))
    )
    reports = (
        Selection(crops=crops, years=years)
        .apply(panel)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("report_count"),
            F.min(ROW_ID).alias("first_row_id"),
            F.min_by(TARGET, ROW_ID).alias(TARGET),
        )
    )
    return grid.join(reports, list(KEY_COLUMNS), "left").fillna({"report_count": 0})
