"""Diff two builds of an integrated table by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import MEASURES, TARGET
from yieldframe.functions.numeric import FLOAT_TOLERANCE, count_true
from yieldframe.operators.integration import DATA_DICTIONARY

_KEYS = ("country", "year", "crop")
_COMPARED_COLUMNS = {
    name: dtype for name, (dtype, _) in DATA_DICTIONARY.items() if name not in _KEYS
}


def compare_builds(
    old_df: DataFrame, new_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compare two ``merge_sources`` outputs, returning one row for each key present in either.

    ``change_type`` is added, removed, changed or unchanged, and ``changed_columns`` lists the differing columns.
    Comparisons are null-safe and tolerate floating-point error. The result includes each build's yield and imputed
    value count. ``needs_review`` is true if a measure came from source data in the old build but not in the new one.
    """
    join_keys = [*within, *_KEYS]
    builds = {"old": old_df, "new": new_df}
    payload = F.struct(*_COMPARED_COLUMNS, *(f"{name}_filled" for name in MEASURES))
    left_df, right_df = (
        df.select(*join_keys, payload.alias(side)) for side, df in builds.items()
    )
    old, new = map(F.col, builds)
    diffs = (
        F.when(_values_differ(old[name], new[name], dtype), name)
        for name, dtype in _COMPARED_COLUMNS.items()
    )
    changed_columns = F.when(
        old.isNotNull() & new.isNotNull(), F.nullif(F.concat_ws("|", *diffs), F.lit(""))
    )
    added_or_removed = F.when(old.isNull(), "added").when(new.isNull(), "removed")
    no_longer_sourced = (
        _is_sourced(old, name) & ~_is_sourced(new, name) for name in MEASURES
    )
    return (
        left_df.join(right_df, join_keys, "full")
        .withColumn("changed_columns", changed_columns)
        .select(
            *join_keys,
            added_or_removed.when(F.isnull("changed_columns"), "unchanged")
            .otherwise("changed")
            .alias("change_type"),
            "changed_columns",
            *(F.col(side)[TARGET].alias(f"{side}_yield") for side in builds),
            *(
                _count_filled_measures(F.col(side)).alias(f"{side}_filled")
                for side in builds
            ),
            F.greatest(*no_longer_sourced).alias("needs_review"),
        )
    )


def _values_differ(old: Column, new: Column, dtype: str) -> Column:
    if dtype not in ("double", "int"):
        return ~old.eqNullSafe(new)
    old, new = old.cast("double"), new.cast("double")
    exceeds_tolerance = F.abs(old - new) > FLOAT_TOLERANCE * F.greatest(
        F.abs(old), F.abs(new), F.lit(1.0)
    )
    return F.coalesce(exceeds_tolerance, old.isNull() != new.isNull())


def _is_sourced(row: Column, measure: str) -> Column:
    return row[measure].isNotNull() & ~row[f"{measure}_filled"]


def _count_filled_measures(row: Column) -> Column:
    return F.when(
        row.isNotNull(), count_true(row[f"{name}_filled"] for name in MEASURES)
    )
