"""Output directory for the tables, reports and models consumed by users and downstream jobs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yieldframe.models.store import ModelStore
from yieldframe.runtime import run_in_parallel, scratch_path, create_small_df
from yieldframe.sources.storage import Folder

INTEGRATED = "integrated"
CLEANED = "cleaned"
PROCESSED = "processed"
ENGINEERED = "engineered"


class Workspace:
    """Job output locations under ``root``, which defaults to a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, str(root) if root else scratch_path(spark))
        self.tables = self.root / "tables"
        self.reports = self.root / "reports"
        self.models = self.root / "models"
        self.model_store = ModelStore(self.models / "trained")
        self.published = self.root / "published"
        self.streams = self.root / "streams"

    def save_csvs(self, report_builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute reports of any size concurrently and write each as CSV."""

        def write_report(name: str) -> None:
            self.reports.write_csv(name, report_builders[name]())

        run_in_parallel(
            self.spark, [partial(write_report, name) for name in report_builders]
        )

    def save_summary(
        self, name: str, df: DataFrame, sort_by: str | None = None
    ) -> DataFrame:
        """Collect a small report (one row per column, feature or model), write it as one CSV file and return it."""
        rows = df.collect()
        summary = create_small_df(
            self.spark,
            sorted(rows, key=lambda row: row[sort_by]) if sort_by else rows,
            df.schema,
        )
        self.reports.write_csv(name, summary.coalesce(1))
        return summary
