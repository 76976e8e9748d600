"""The cleaning job, plus standalone jobs for each imputation and outlier detection method."""

from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import DATA_COLUMNS, KEY_COLUMNS, MEASURES, ROW_ID
from yieldframe.operators import impute, outliers, quality
from yieldframe.operators.cleaning import DROP, CleaningPipeline, CleaningRules
from yieldframe.operators.isolation import flag_isolated
from yieldframe.operators.neighbours import compute_knn_imputations
from yieldframe.operators.rows import drop_null_keys
from yieldframe.plans.workspace import CLEANED, Workspace
from yieldframe.runtime import run_in_parallel, create_small_df, union_all
from yieldframe.sources.storage import collect_records
from yieldframe.sources.tables import read_panel


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the row ID and data columns of the raw panel."""
    return read_panel(spark, data_dir).select(ROW_ID, *DATA_COLUMNS)


def load_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows retained by the default cleaning rules, for jobs that do not need outlier flags."""
    return CleaningPipeline(read_raw_reports(spark, data_dir)).survivors


def run_cleaning(
    workspace: Workspace, panel_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Write the cleaned table and its reports. Source overlap is computed before deduplication."""
    spark = workspace.spark
    pipeline = CleaningPipeline(panel_df, rules)
    cleaned_df, _ = run_in_parallel(
        spark,
        [
            lambda: workspace.tables.write_table(CLEANED, pipeline.cleaned),
            lambda: workspace.reports.write_document(
                "source_overlap", quality.compute_source_overlap(panel_df)
            ),
        ],
    )
    metrics, null_stats, scorecard = run_in_parallel(
        spark,
        [
            pipeline.account,
            lambda: collect_records(quality.missing_values(cleaned_df, DATA_COLUMNS)),
            lambda: collect_records(
                quality.scorecard(cleaned_df, bounds=rules.all_bounds)
            ),
        ],
    )
    report = {
        "run_time": datetime.now(timezone.utc).isoformat(),
        "rules": asdict(rules),
        "input_shape": [metrics["input_rows"], len(panel_df.columns)],
        "output_shape": [metrics["output_rows"], len(cleaned_df.columns)],
        "account": metrics,
        "retired": pipeline.retired,
        "remaining_nulls": {
            record["column_name"]: record["null_count"] for record in null_stats
        },
        "scorecard": scorecard,
    }
    workspace.reports.write_document("cleaning_report", report)
    return cleaned_df


def clean_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Clean the raw panel: impute nulls, deduplicate by key, drop out-of-range rows and flag outliers."""
    return run_cleaning(
        Workspace(spark, output_dir), read_raw_reports(spark, data_dir), rules
    )


def cleaning_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Return a one-row reconciliation of the raw rows, counting what each cleaning step removed, imputed or flagged."""
    workspace = Workspace(spark, output_dir)
    run_cleaning(workspace, read_raw_reports(spark, data_dir), rules)
    metrics = workspace.reports.document("cleaning_report")["account"]
    dtypes = {"retained_pct": "double", "retired_columns": "int"}
    return create_small_df(
        spark,
        [metrics.values()],
        ", ".join(f"{name} {dtypes.get(name, 'bigint')}" for name in metrics),
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean without imputation: keep the first complete row per key if it passes the range checks."""
    return CleaningPipeline(
        read_raw_reports(spark, data_dir), CleaningRules(DROP)
    ).survivors


def impute_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with null keys and impute missing values from the same country where possible."""
    return impute.fill_group_means(_read_keyed_measures(spark, data_dir))


def impute_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with null keys, then forward-fill and backfill missing values in time order within each country."""
    return impute.fill_forward(_read_keyed_measures(spark, data_dir))


def impute_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row twice for comparison, imputed once with the global mean and once with the median."""
    measures_df = _read_measures(spark, data_dir)
    imputed_dfs = run_in_parallel(
        spark,
        [
            lambda: impute.fill_mean(measures_df),
            lambda: impute.fill_median(measures_df),
        ],
    )
    return union_all(
        df.select(ROW_ID, F.lit(strategy).alias("strategy"), *MEASURES)
        for strategy, df in zip(("mean", "median"), imputed_dfs)
    )


def impute_nearest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an imputed value for each null, using the five nearest neighbours in the whole panel."""
    return compute_knn_imputations(read_panel(spark, data_dir))


def impute_nearest_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an imputed value for each null, using the five nearest neighbours in the same country."""
    return compute_knn_imputations(read_panel(spark, data_dir), by="country")


def flag_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the input values in each raw row that fall outside the IQR bounds."""
    return outliers.flag_iqr(_read_measures(spark, data_dir)).drop(*MEASURES)


def flag_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the input values in each raw row that are more than three standard deviations from the column mean."""
    return outliers.flag_zscore(_read_measures(spark, data_dir)).drop(*MEASURES)


def flag_outliers_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw row with an isolation forest and flag the most anomalous 5%."""
    return flag_isolated(_read_measures(spark, data_dir)).select(
        ROW_ID, "anomaly_score", "isolation_forest_outlier"
    )


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, data_dir).select(ROW_ID, *MEASURES)


def _read_keyed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_keys(read_panel(spark, data_dir)).select(
        ROW_ID, *KEY_COLUMNS, *MEASURES
    )
