"""Pre-deployment validation checks for a panel and the saved models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import KEY_COLUMNS, ROW_ID, TARGET
from yieldframe.functions.numeric import all_not_null, double
from yieldframe.models import saved
from yieldframe.models.trees import TreeModel
from yieldframe.operators.rows import within_bounds
from yieldframe.plans.cleaning import load_cleaned_rows, read_raw_reports
from yieldframe.runtime import run_in_parallel, create_small_df, spread, union_all

NOT_NULL_COLUMNS = (*KEY_COLUMNS, "temperature", "rainfall", "co2_emission", TARGET)
BOUNDED_COLUMNS = ("temperature", "rainfall", TARGET)
REQUIRED_MODELS = ("random_forest", "sampled_boosting")

_REPORT_SCHEMA = "check_name string, subject string, checked_count bigint, failed_count bigint, first_failed_row_id bigint"


def release_checks(df: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Return failure counts per check and subject, with a ``releasable`` flag that is true if all checks pass.

    Key columns and measures must be non-null and within physical bounds, the required models must exist, and every
    prediction must be in [0, 2 * max yield). All checks run in a single scan and do not stop at the first failure.
    """
    is_scorable = all_not_null(saved.SCORING_INPUTS)
    upper_bound = double(df.filter(is_scorable).agg(2 * F.max(TARGET)).first()[0])
    scored_df, prediction_columns = saved.with_predictions(spread(df), models)
    # Each condition is true if the row passes, false if it fails, and null if the check does not apply.
    conditions = {("not_null", name): F.isnotnull(name) for name in NOT_NULL_COLUMNS}
    conditions |= {
        ("in_bounds", name): within_bounds([name]).eqNullSafe(True)
        for name in BOUNDED_COLUMNS
    }
    for name, column in prediction_columns.items():
        in_range = (F.col(column) >= 0) & (F.col(column) < upper_bound)
        conditions["prediction_range", name] = F.when(
            is_scorable, in_range.eqNullSafe(True)
        )
    agg_exprs = (
        F.struct(
            F.count(passed), F.count_if(~passed), F.min(F.when(~passed, F.col(ROW_ID)))
        )
        for passed in conditions.values()
    )
    report_rows = [
        (*check, *stats)
        for check, stats in zip(conditions, scored_df.agg(*agg_exprs).first())
    ]
    report_rows += [
        ("model_present", name, 1, int(name not in models), None)
        for name in REQUIRED_MODELS
    ]
    is_releasable = not any(failed_count for *_, failed_count, _ in report_rows)
    return create_small_df(df.sparkSession, report_rows, _REPORT_SCHEMA).withColumn(
        "releasable", F.lit(is_releasable)
    )


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release checks with the saved models on the cleaned panel, and on the raw panel for comparison."""
    models = saved.load_saved_models(spark, data_dir, missing_ok=True)

    def validate_dataset(dataset: str, df: DataFrame) -> DataFrame:
        return release_checks(df, models).select(F.lit(dataset).alias("dataset"), "*")

    jobs = [
        lambda: validate_dataset("cleaned", load_cleaned_rows(spark, data_dir)),
        lambda: validate_dataset("raw", read_raw_reports(spark, data_dir)),
    ]
    return union_all(run_in_parallel(spark, jobs))
