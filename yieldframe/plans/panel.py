"""Enrichment, key coverage, deduplication and sampling jobs for the raw panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import (
    DATA_COLUMNS,
    KEY_COLUMNS,
    REPORTING_YEARS,
    ROW_ID,
    SEED,
    STAPLE_CROPS,
    TARGET,
)
from yieldframe.operators import rows
from yieldframe.operators.profiles import DEFAULT_COUNTRY, DEFAULT_CROP, with_profile
from yieldframe.operators.sampling import sample_rows
from yieldframe.sources.tables import (
    COUNTRY_PROFILES,
    CROP_PROFILES,
    FALLBACK_PANEL,
    read_panel,
    read_table,
)


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to its country and crop profiles, using defaults where no profile matches."""
    reports_df = rows.normalise_names(read_panel(spark, data_dir))
    reports_df = with_profile(
        reports_df,
        read_table(spark, data_dir, COUNTRY_PROFILES),
        "country",
        DEFAULT_COUNTRY,
    )
    reports_df = with_profile(
        reports_df, read_table(spark, data_dir, CROP_PROFILES), "crop", DEFAULT_CROP
    )
    return reports_df.select(
        ROW_ID,
        "country",
        "crop",
        "country_known",
        "crop_known",
        *DEFAULT_COUNTRY,
        *DEFAULT_CROP
    )


def distinct_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's distinct normalised keys, flagging those that exist in the fallback panel."""
    fallback_keys_df = read_table(spark, data_dir, FALLBACK_PANEL).select(
        *KEY_COLUMNS, F.lit(True).alias("in_fallback")
    )
    keys_df = rows.distinct_keys(read_panel(spark, data_dir))
    return keys_df.join(fallback_keys_df, list(KEY_COLUMNS), "left").fillna(
        {"in_fallback": False}
    )


def densify_key_grid(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] = STAPLE_CROPS,
    years: tuple[int, int] = REPORTING_YEARS,
) -> DataFrame:
    """Build the full country-crop-year grid to expose missing reports."""
    return rows.densify(read_panel(spark, data_dir), crops, years)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical reports, keeping the lowest row ID and the number of copies."""
    return rows.deduplicate_rows(read_panel(spark, data_dir), DATA_COLUMNS)


def sample_panel_rows(
    spark: SparkSession, data_dir: str, n: int = 5000, seed: int = SEED
) -> DataFrame:
    """Return a seeded sample of exactly ``n`` panel rows."""
    return sample_rows(
        read_panel(spark, data_dir).select(ROW_ID, *KEY_COLUMNS, TARGET), n, seed
    )
