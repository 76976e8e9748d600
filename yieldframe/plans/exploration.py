"""Profile the raw panel before cleaning, including duplicates and invalid values."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import MEASURES, NUMERIC_COLUMNS
from yieldframe.operators import distributions, outliers, quality, statistics
from yieldframe.operators.quantiles import Quartiles, column_quartiles
from yieldframe.operators.rows import Selection
from yieldframe.plans.workspace import Workspace
from yieldframe.runtime import run_in_parallel
from yieldframe.sources.tables import read_panel


def explore_raw_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration tables as CSV, and return the summary statistics of each numeric column."""
    workspace = Workspace(spark, output_dir)
    panel = read_panel(spark, data_dir)
    quartiles = column_quartiles(panel, NUMERIC_COLUMNS)
    medians = {name: stats.median for name, stats in quartiles.items()}
    table_builders = {
        "dataset_overview": partial(quality.overview, panel),
        "outlier_summary": partial(_outlier_summary, panel, quartiles),
        "correlation_matrix": partial(statistics.correlate_all, panel),
        "yearly_trends": partial(statistics.means_by_year, panel),
        "crop_statistics": partial(statistics.compare_crops, panel),
        "measure_histograms": partial(distributions.histograms, panel, medians=medians),
    }

    def write_summary() -> DataFrame:
        return workspace.save_summary(
            "summary_statistics",
            statistics.summary_statistics(panel, quartiles=quartiles),
        )

    return run_in_parallel(
        spark, [write_summary, partial(workspace.save_csvs, table_builders)]
    )[0]


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's shape, column types, null counts and duplicate row count."""
    return quality.overview(read_panel(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each column on completeness, validity and uniqueness, and compute an overall panel score."""
    return quality.scorecard(read_panel(spark, data_dir))


def approx_column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single scan, for when the exact scorecard is too expensive."""
    return quality.approximate_uniqueness(read_panel(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys shared by each pair of data sources."""
    return quality.compute_source_overlap(read_panel(spark, data_dir))


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value range and the sources of the min and max for each key and measure with multiple sources."""
    return quality.compute_source_disagreement(read_panel(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact IQR bounds and outlier counts for the numeric columns that have outliers."""
    panel = read_panel(spark, data_dir)
    return _outlier_summary(panel, column_quartiles(panel, NUMERIC_COLUMNS))


def approx_quantile_fences(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each measure's quartiles with a single-pass sketch, adding IQR bounds and exact outlier counts."""
    panel = read_panel(spark, data_dir)
    return outliers.iqr_outlier_report(
        panel, column_quartiles(panel, MEASURES, rank_error)
    ).drop("outlier_pct")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns over the rows where both are non-null."""
    return statistics.correlate_all(read_panel(spark, data_dir))


def crop_climate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each climate variable and yield, per staple crop."""
    return statistics.yield_correlations_by_crop(read_panel(spark, data_dir))


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean climate values and yield by year."""
    return statistics.means_by_year(read_panel(spark, data_dir))


def crop_yearly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yield by year and crop."""
    return statistics.yield_by_year_and_crop(read_panel(spark, data_dir))


def crop_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield statistics and mean climate values per crop."""
    return statistics.compare_crops(read_panel(spark, data_dir))


def country_comparison(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Rank countries by mean yield within a selection, including their mean climate values."""
    return statistics.compare_countries(selection.apply(read_panel(spark, data_dir)))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms (50 equal-width bins), means and medians for yield and each climate variable."""
    return distributions.histograms(read_panel(spark, data_dir))


def crop_yield_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of yield per crop."""
    return distributions.yield_boxes(read_panel(spark, data_dir))


def crop_yield_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of yield per crop, for violin plots."""
    return distributions.yield_density(read_panel(spark, data_dir))


def climate_yield_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of climate against yield per crop, in place of row-level scatter plots."""
    return distributions.scatter_bins(read_panel(spark, data_dir))


def _outlier_summary(panel: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    report_df = outliers.iqr_outlier_report(panel, quartiles).filter(
        F.col("outlier_count") > 0
    )
    return report_df.select(
        "column_name", "outlier_count", "outlier_pct", "lower_bound", "upper_bound"
    )
