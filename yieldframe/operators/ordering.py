"""Skew-aware window functions for groups that may be too large for one task.

A standard window processes a whole group in one task. Here group sizes are counted first, and oversized groups
are range-partitioned into roughly equal slices using sampled boundaries. Windows run within each slice, and
cross-slice values come from a summary table whose size is bounded by the number of slices.
Results do not depend on the slice boundaries.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from yieldframe.operators.joins import lookup_join, measured
from yieldframe.runtime import parallelism, create_small_df

MIN_SLICE_ROWS = 25_000
SLICE_ROWS = 2_000_000
MAX_SLICES = 50_000
SAMPLE_PER_SLICE = 20

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


class GroupSizes(NamedTuple):
    """Row counts of a table and of its largest group."""

    total: int
    largest: int


@dataclass(frozen=True)
class OrderedGroups:
    """A table's rows grouped by ``keys`` and ordered by ``order``. Chained steps share a single shuffle.

    ``large`` holds the original rows of the groups that were split into slices, or None if no group was split.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: GroupSizes | None = None,
    ) -> "OrderedGroups":
        """Split oversized groups into slices. Keys must be non-null; empty ``keys`` treats the table as one group.

        The input is scanned more than once, so pass a stored or materialized table. Passing ``sizes`` saves a scan.
        """
        size_aggs = F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        total_rows, max_group_rows = (
            sizes or df.groupBy(*keys).count().agg(*size_aggs).first()
        )
        target_rows = min(SLICE_ROWS, total_rows // (4 * parallelism(df)))
        slice_rows = max(
            target_rows, total_rows // MAX_SLICES, MIN_SLICE_ROWS if keys else 1
        )
        sort_keys = df.select(*keys, *order)
        bounds = (
            _sample_range_bounds(sort_keys, len(keys), slice_rows)
            if max_group_rows > slice_rows
            else []
        )
        if not bounds:
            return cls(df, keys, order, None)

        first_slice = {"_slice": F.lit(0)}
        if keys:
            hot_keys = create_small_df(
                df.sparkSession,
                {bound[: len(keys)] for bound in bounds},
                sort_keys.schema[: len(keys)],
            )
            tagged_dfs = [
                df.join(F.broadcast(hot_keys.withColumns(first_slice)), list(keys), how)
                for how in ("left", "inner")
            ]
        else:
            tagged_dfs = [df.withColumns(first_slice)] * 2
        rows, large = (
            _assign_range_slices(tagged, bounds, sort_keys.schema).select(
                *df.columns, "_slice"
            )
            for tagged in tagged_dfs
        )
        return cls(rows, keys, order, large)

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a zero-based row number within each group."""
        row_index = F.row_number().over(self._window).cast("bigint") - 1
        if self.large is None:
            return self._with(self.rows, {name: row_index})
        slice_sizes = self.large.groupBy(*self._parts).agg(
            F.count("*").alias("_offset")
        )
        running_counts, offsets = Counter(), []
        for *group, slice_id, size in sorted(
            slice_sizes.collect(), key=lambda row: row["_slice"]
        ):
            offsets.append((*group, slice_id, running_counts[tuple(group)]))
            running_counts[tuple(group)] += size
        rows = self.rows.join(
            F.broadcast(
                create_small_df(slice_sizes.sparkSession, offsets, slice_sizes.schema)
            ),
            self._parts,
            "left",
        )
        return self._with(rows, {name: row_index + F.zeroifnull("_offset")})

    def carried(self, columns: Sequence[str]) -> "OrderedGroups":
        """Forward-fill nulls within each group, then backward-fill any leading nulls."""
        rows = self.rows
        running_window = self._window.rowsBetween(*_SO_FAR)
        full_window = self._window.rowsBetween(*_WHOLE)
        fill_exprs = {
            name: [
                F.last(name, True).over(running_window),
                F.first(name, True).over(full_window),
            ]
            for name in columns
        }
        if self.large is not None and columns:
            rows = rows.join(F.broadcast(self._handed_on(columns)), self._parts, "left")
            fill_exprs = {
                name: [ffill, f"_handed_{name}", bfill]
                for name, (ffill, bfill) in fill_exprs.items()
            }
        return self._with(
            rows, {name: F.coalesce(*exprs) for name, exprs in fill_exprs.items()}
        )

    def mean_filled(
        self, columns: Sequence[str], also_by: Sequence[str] = ()
    ) -> "OrderedGroups":
        """Fill nulls with the group mean, using ``also_by`` as additional grouping keys."""
        window = (
            Window.partitionBy(*self._parts, *also_by)
            if also_by
            else self._window.rowsBetween(*_WHOLE)
        )
        rows, fill_exprs = self.rows, {
            name: [F.avg(name).over(window)] for name in columns
        }
        if self.large is not None and columns:
            keys = [*self.keys, *also_by]
            means = self.large.groupBy(*keys).agg(
                *(F.avg(name).alias(f"_mean_{name}") for name in columns)
            )
            rows = lookup_join(rows, measured(means), keys)
            fill_exprs = {
                name: [f"_mean_{name}", *exprs] for name, exprs in fill_exprs.items()
            }
        return self._with(
            rows, {name: F.coalesce(name, *exprs) for name, exprs in fill_exprs.items()}
        )

    def result(self) -> DataFrame:
        """Return the transformed DataFrame without the internal slice column."""
        return self.rows.drop("_slice")

    @property
    def _parts(self) -> list[str]:
        return [*self.keys] if self.large is None else [*self.keys, "_slice"]

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._parts).orderBy(*self.order)

    def _with(self, rows: DataFrame, columns: dict[str, Column]) -> "OrderedGroups":
        return replace(
            self,
            rows=rows.withColumns(columns).select(
                *dict.fromkeys([*self.rows.columns, *columns])
            ),
        )

    def _handed_on(self, columns: Sequence[str]) -> DataFrame:
        """Return fill values per slice: the last non-null in preceding slices, else the group's first non-null."""
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(*_WHOLE)
        boundary_aggs, fill_exprs = [], []
        for name in columns:
            first_col = f"first_{name}"
            last_col = f"last_{name}"
            sort_key = F.when(F.isnotnull(name), F.struct(*self.order))
            boundary_aggs += [
                F.min_by(name, sort_key).alias(first_col),
                F.max_by(name, sort_key).alias(last_col),
            ]
            value = F.coalesce(
                F.last(last_col, True).over(preceding_window),
                F.first(first_col, True).over(full_window),
            )
            fill_exprs.append(value.alias(f"_handed_{name}"))
        return (
            self.large.groupBy(*self._parts)
            .agg(*boundary_aggs)
            .select(*self._parts, *fill_exprs)
        )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order`` ascending."""
    return OrderedGroups.of(df, keys, order).numbered(name).result()


def _sample_range_bounds(
    sort_keys: DataFrame, key_count: int, slice_rows: int
) -> list[Row]:
    """Sample sorted range boundaries that limit each group's slices to roughly ``slice_rows`` rows."""
    step = min(SAMPLE_PER_SLICE, slice_rows)
    sample = sort_keys.sample(step / slice_rows, seed=0).collect()
    rows_by_group = defaultdict(list)
    for row in sorted(
        sample, key=lambda row: [(value is not None, value) for value in row]
    ):
        rows_by_group[row[:key_count]].append(row)
    return [bound for rows in rows_by_group.values() for bound in rows[step::step]]


def _assign_range_slices(
    df: DataFrame, cuts: Sequence[Row], schema: StructType
) -> DataFrame:
    """Update ``_slice`` from 0 to the number of sorted boundaries (``cuts``) at or before the row, by binary search."""
    bounds_array = F.from_json(
        F.lit(json.dumps([bound.asDict() for bound in cuts], default=str)),
        ArrayType(schema),
    )
    sort_key = F.struct(*schema.names)
    slice_id = F.col("_slice")
    for bit in reversed(range(max(1, len(cuts).bit_length()))):
        probe = slice_id + (1 << bit)
        df = df.withColumn(
            "_slice",
            F.when(F.try_element_at(bounds_array, probe) <= sort_key, probe).otherwise(
                slice_id
            ),
        )
    return df
