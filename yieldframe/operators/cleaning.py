"""Impute, deduplicate and range-check a raw panel, and report the row counts for each step."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import (
    VALID_RANGES,
    DATA_COLUMNS,
    INPUTS,
    KEY_COLUMNS,
    MEASURES,
    TARGET,
)
from yieldframe.functions.numeric import all_not_null, count_true, double
from yieldframe.operators import impute, outliers
from yieldframe.operators.isolation import flag_isolated
from yieldframe.operators.joins import broadcast_if_small, lookup_join
from yieldframe.operators.neighbours import fill_nearest
from yieldframe.operators.ordering import GroupSizes
from yieldframe.operators.quality import is_sparse
from yieldframe.operators.rows import (
    Bounds,
    first_per_key,
    drop_null_keys,
    within_bounds,
)
from yieldframe.runtime import get_option, run_in_parallel, store

DROP = "drop"

FILL_STRATEGIES = {
    "group_means": impute.fill_group_means,
    "forward_fill": impute.fill_forward,
    "mean": impute.fill_mean,
    "median": impute.fill_median,
    "nearest": fill_nearest,
    "nearest_in_country": partial(fill_nearest, by="country"),
    DROP: lambda df, columns: df.filter(all_not_null(columns)),
}
OUTLIER_METHODS = {
    "iqr": outliers.flag_iqr,
    "zscore": outliers.flag_zscore,
    "isolation_forest": flag_isolated,
}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration. ``bounds`` overrides the default valid ranges of the given measures.

    ``outlier_threshold`` is the IQR multiplier, the number of standard deviations or the fraction of rows to flag,
    depending on the method; None uses the method's default. ``fill_target`` also imputes missing yields,
    which retains more rows but means models train on imputed labels.
    """

    fill_strategy: str = "group_means"
    outlier_method: str = "iqr"
    outlier_threshold: float | None = None
    bounds: Bounds = field(default_factory=dict)
    fill_target: bool = False

    def __post_init__(self) -> None:
        get_option(FILL_STRATEGIES, self.fill_strategy, "fill strategy")
        get_option(OUTLIER_METHODS, self.outlier_method, "outlier method")
        for name in self.bounds:
            get_option(VALID_RANGES, name, "measure")

    @property
    def all_bounds(self) -> Bounds:
        """The valid range of every measure, with overrides applied."""
        return {**VALID_RANGES, **self.bounds}


class CleaningPipeline:
    """Cleans a panel. Each step is evaluated lazily and memoised.

    The steps are: drop null keys, null out sparse columns, impute missing values, drop null yields,
    deduplicate by keeping the first record per key, drop out-of-range rows, and flag outliers. Columns other
    than the panel's data columns are passed through.
    """

    def __init__(self, panel: DataFrame, rules: CleaningRules = CleaningRules()):
        self.rules = rules
        double_columns = [name for name, dtype in panel.dtypes if dtype == "double"]
        self.panel = panel.withColumns(
            {name: F.nanvl(name, double(None)) for name in double_columns}
        )
        descriptive_columns = [
            name for name in DATA_COLUMNS if name not in (*KEY_COLUMNS, *MEASURES)
        ]
        self._treated = [
            *INPUTS,
            *(descriptive_columns if rules.fill_strategy == DROP else ()),
        ]

    @cached_property
    def _counts(self) -> Mapping[str, int]:
        """Counts of all rows, rows with a key and, among those, non-nulls per column and the largest country's rows."""
        has_key = all_not_null(KEY_COLUMNS)
        value_counts = (
            F.count(F.when(has_key, self.panel[name])).alias(name)
            for name in (TARGET, *self._treated)
        )
        row_counts = F.count("*").alias("rows"), F.count_if(has_key).alias("keyed")
        counts_df = self.panel.groupBy("country").agg(*row_counts, *value_counts)
        totals = {name: F.sum(name) for name in counts_df.columns[1:]} | {
            "largest": F.max("keyed")
        }
        return (
            counts_df.agg(
                *(F.zeroifnull(total).alias(name) for name, total in totals.items())
            )
            .first()
            .asDict()
        )

    @cached_property
    def retired(self) -> Sequence[str]:
        """Columns too sparse to impute. They are set to null and skipped by range checks and outlier detection."""
        return [
            name
            for name in self._treated
            if is_sparse(self._nulls(name), self._counts["keyed"])
        ]

    @property
    def _active(self) -> Sequence[str]:
        """The columns that the fill strategy applies to."""
        target = (
            [TARGET]
            if self.rules.fill_target and self.rules.fill_strategy != DROP
            else []
        )
        return [name for name in self._treated if name not in self.retired] + target

    @cached_property
    def usable(self) -> DataFrame:
        """Rows with a non-null key and yield after applying the fill strategy, before deduplication."""
        fill = FILL_STRATEGIES[self.rules.fill_strategy]
        if fill is impute.fill_group_means:
            fill = partial(
                fill, sizes=GroupSizes(self._counts["keyed"], self._counts["largest"])
            )
        filled_df = fill(drop_null_keys(self.panel), self._active)
        dtypes = dict(self.panel.dtypes) if self.rules.fill_strategy == DROP else {}
        null_columns = {
            name: F.lit(None).cast(dtypes.get(name, "double")) for name in self.retired
        }
        return filled_df.withColumns(null_columns).filter(F.isnotnull(TARGET))

    @cached_property
    def _by_key(self) -> DataFrame:
        return store(first_per_key(self.usable, _reports=F.count("*")))

    @property
    def first_reports(self) -> DataFrame:
        """The first usable record for each key."""
        return self._by_key.drop("_reports")

    @cached_property
    def survivors(self) -> DataFrame:
        """Deduplicated records that pass the range checks. A later duplicate never replaces a rejected record."""
        checked_columns = [name for name in MEASURES if name not in self.retired]
        return self.first_reports.filter(
            within_bounds(checked_columns, self.rules.all_bounds)
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """The valid records with their outlier flags and ``outlier_score``."""
        threshold = self.rules.outlier_threshold
        options = {} if threshold is None else {"threshold": threshold}
        return OUTLIER_METHODS[self.rules.outlier_method](
            self.survivors, INPUTS, **options
        )

    def account(self) -> dict[str, int | float]:
        """Count what each step dropped, imputed or flagged. A row is attributed to the first step that drops it."""
        output_stats_df = self.cleaned.agg(
            F.count("*"),
            F.count_if(F.col("outlier_score") > 0),
            F.zeroifnull(F.sum(count_true(map(F.isnull, DATA_COLUMNS)))),
        )
        counts = run_in_parallel(
            output_stats_df.sparkSession, [self._repeats, output_stats_df.first]
        )
        (usable_count, distinct_count, key_count), (
            output_count,
            outlier_count,
            null_count,
        ) = counts
        input_count = self._counts["rows"]
        drop_incomplete = self.rules.fill_strategy == DROP
        return {
            "input_rows": input_count,
            "null_key_rows": input_count - self._counts["keyed"],
            "null_yield_rows": 0 if TARGET in self._active else self._nulls(TARGET),
            **(
                {"incomplete_rows": self._counts[TARGET] - usable_count}
                if drop_incomplete
                else {}
            ),
            "exact_duplicate_rows": usable_count - distinct_count,
            "key_duplicate_rows": distinct_count - key_count,
            "out_of_bounds_rows": key_count - output_count,
            "output_rows": output_count,
            "retained_pct": float(
                round(Fraction(100 * output_count, max(input_count, 1)), 2)
            ),
            "retired_columns": len(self.retired),
            "filled_values": (
                0 if drop_incomplete else sum(map(self._nulls, self._active))
            ),
            "outlier_rows": outlier_count,
            "remaining_nulls": null_count,
        }

    def _repeats(self) -> tuple[int, int, int]:
        """Count usable records, distinct records and distinct keys. Only records with duplicate keys are compared."""
        is_dup = F.col("_reports") > 1
        total, key_count, dup_key_count = self._by_key.agg(
            F.sum("_reports"), F.count("*"), F.count_if(is_dup)
        ).first()
        dup_keys_df = broadcast_if_small(
            self._by_key.filter(is_dup).select(*KEY_COLUMNS), dup_key_count
        )
        distinct_df = lookup_join(
            self.usable.select(*DATA_COLUMNS), dup_keys_df, KEY_COLUMNS, "left_semi"
        ).distinct()
        return (
            total or 0,
            key_count - dup_key_count + (distinct_df.count() if dup_key_count else 0),
            key_count,
        )

    def _nulls(self, name: str) -> int:
        return self._counts["keyed"] - self._counts[name]
