"""Transformations for the streaming queries.

None uses a watermark: reports can arrive years late and must still be counted, so per-key state is kept indefinitely.
All aggregates are independent of arrival order and use partial aggregation before the shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import (
    VALID_RANGES,
    CLIMATE_COLUMNS,
    DATA_COLUMNS,
    KEY_COLUMNS,
    ROW_ID,
    TARGET,
)
from yieldframe.functions.climate import statistical_yield
from yieldframe.operators.joins import salted_lookup_join
from yieldframe.operators.risk import count_by_band, with_risk
from yieldframe.operators.rows import between, first_per_key, within_bounds
from yieldframe.operators.statistics import SUMMARY_CLIMATE_COLUMNS, averages
from yieldframe.operators.whatif import TypicalYields


def rejection_reason() -> Column:
    """Return the reason a panel report fails validation, or null if it is valid."""
    null_checks = (
        F.when(F.isnull(name), f"missing {name}") for name in (*KEY_COLUMNS, TARGET)
    )
    range_checks = (
        F.when(~between(F.col(name), *bounds), f"{name} out of bounds")
        for name, bounds in VALID_RANGES.items()
    )
    return F.coalesce(*null_checks, *range_checks)


def rejected_reports(reports_df: DataFrame) -> DataFrame:
    """Return the invalid reports, each with its rejection ``reason``."""
    return reports_df.withColumn("reason", rejection_reason()).filter(
        F.isnotnull("reason")
    )


def merge_reports(reports_df: DataFrame) -> DataFrame:
    """For each key, count the valid reports and keep the one with the lowest ID, regardless of arrival order."""
    valid_df = reports_df.filter(rejection_reason().isNull()).select(
        ROW_ID, *DATA_COLUMNS
    )
    return first_per_key(valid_df, report_count=F.count("*"))


def yearly_risk(reports_df: DataFrame) -> DataFrame:
    """Aggregate in-range reports by year into counts per risk band and mean risk, climate and yield."""
    return (
        with_risk(
            reports_df.filter(
                F.isnotnull("year") & within_bounds([*CLIMATE_COLUMNS, TARGET])
            )
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("report_count"),
            *count_by_band("reports"),
            *averages("risk_score", *SUMMARY_CLIMATE_COLUMNS, TARGET),
        )
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Emit each request's estimation inputs once, in the micro-batch where the request first arrives.

    On a stream, ``dropDuplicates`` would shuffle all duplicates of a request to one task. An aggregation
    combines them map-side first. The batch timestamps in its state, which are stable across replays,
    distinguish new requests from those already seen.
    """
    aggregated_df = (
        requests_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("request_id")
        .agg(
            F.first(
                F.struct("country", F.lower("crop").alias("crop"), *CLIMATE_COLUMNS)
            ).alias("request"),
            (F.min("batch_time") == F.max("batch_time")).alias("new"),
        )
    )
    return aggregated_df.filter("new").select("request_id", "request.*")


def estimated_requests(asked: DataFrame, typical: TypicalYields) -> DataFrame:
    """Compute the heuristic yield estimate and risk for one micro-batch from ``deduplicate_requests``."""
    enriched_df = typical.attach(
        asked, partial(salted_lookup_join, spread_by="request_id")
    )
    estimate = statistical_yield(F.col("base_yield")).alias("estimated_yield")
    return with_risk(enriched_df).select(
        "request_id", "base_yield", estimate, "risk_score", "risk_band"
    )
