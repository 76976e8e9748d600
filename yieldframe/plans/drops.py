"""Build and publish integrated tables from users' CSV file drops, for all drops at once or for a single folder."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import OUTPUT_SORT_COLUMNS, STAPLE_CROPS
from yieldframe.functions.numeric import percent
from yieldframe.operators import integration, quality
from yieldframe.operators.changes import compare_builds
from yieldframe.operators.columns import null_count
from yieldframe.operators.joins import lookup_join, measured
from yieldframe.plans.integration import DESCRIPTIONS
from yieldframe.plans.workspace import INTEGRATED, Workspace
from yieldframe.runtime import run_in_parallel, materialize, spread, store, union_all
from yieldframe.sources import anomalies, catalogue, indicators, production, stations
from yieldframe.sources.tables import FALLBACK_PANEL, LANDED_FILES, read_table
from yieldframe.sources.versions import VersionedTable, version_tag

DROPS = "integrated_drops"
REVIEWED = "reviewed_drops"


class Drops(NamedTuple):
    """The file selected for each drop and source, and the standardised rows of those files, keyed by source."""

    choices: DataFrame
    rows: Mapping[str, DataFrame]

    @classmethod
    def read(cls, files_df: DataFrame, crops: Sequence[str] = STAPLE_CROPS) -> "Drops":
        """Select a landed file for each drop and source, then read the five sources in parallel."""
        return cls.read_each(
            files_df, [materialize(catalogue.select_source_files(files_df))], crops
        )[0]

    @classmethod
    def read_each(
        cls,
        files_df: DataFrame,
        selections: Sequence[DataFrame],
        crops: Sequence[str] = STAPLE_CROPS,
    ) -> list["Drops"]:
        """Return one ``Drops`` per materialized file selection. Files shared by several selections are read once."""
        file_refs_df = union_all(
            df.select("file_id", "drop_id", F.lit(i).alias("choice"))
            for i, df in enumerate(selections)
        )
        selected_df = measured(file_refs_df.dropna(subset="file_id"))

        def read_source(
            source_key: str, reader: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            content_columns = [
                name
                for name in ("file_id", "body", "lines_before")
                if name in files_df.columns
            ]
            content_df = files_df.filter(F.col("source_key") == source_key).select(
                *content_columns
            )
            parsed_df = reader(
                spread(content_df).join(selected_df, "file_id", "left_semi")
            )
            return materialize(
                lookup_join(parsed_df, selected_df, ["file_id"]).drop("file_id")
            )

        readers = {
            "fao": lambda df: production.read_production_files(df, crops).rows,
            "world_bank": lambda df: indicators.indicators_by_file(
                indicators.read_indicator_files(df).rows
            ),
            "nasa": lambda df: anomalies.read_anomaly_files(df).rows,
            "noaa": lambda df: stations.read_rainfall_files(df).rows,
            "usgs": lambda df: stations.read_hydrology_files(df).rows,
        }
        source_dfs = run_in_parallel(
            files_df.sparkSession,
            [partial(read_source, *item) for item in readers.items()],
        )
        return [
            cls(
                selection_df,
                {
                    key: df.filter(F.col("choice") == i).drop("choice")
                    for key, df in zip(readers, source_dfs)
                },
            )
            for i, selection_df in enumerate(selections)
        ]

    def merged(self, fallback_df: DataFrame | None = None) -> DataFrame:
        """Merge the sources into an integrated table per ``drop_id``, with a flag for each imputed value.

        A drop without a usable production file produces no rows.
        """
        return integration.merge_sources(
            integration.Sources(*self.rows.values(), fallback_df), within=["drop_id"]
        )

    def integrated(self, fallback_df: DataFrame | None = None) -> DataFrame:
        """Return the result of ``merged`` without the imputation flags."""
        return self.merged(fallback_df).select("drop_id", *integration.DATA_DICTIONARY)

    def lineage(self) -> DataFrame:
        """Return the selected file for each drop and source, with its row count, country count and year range."""

        def compute_coverage(source_key: str, df: DataFrame) -> DataFrame:
            return df.groupBy("drop_id", F.lit(source_key).alias("source_key")).agg(
                (
                    F.sum("line_count") if source_key == "world_bank" else F.count("*")
                ).alias("source_rows"),
                F.count_distinct(
                    "country" if "country" in df.columns else F.lit(None)
                ).alias("source_countries"),
                F.min("year").alias("source_year_min"),
                F.max("year").alias("source_year_max"),
            )

        coverage_df = union_all(
            compute_coverage(*source) for source in self.rows.items()
        )
        country_count = F.when(
            F.col("source_key") != "nasa", F.zeroifnull("source_countries")
        )
        counts = {
            "source_rows": F.zeroifnull("source_rows"),
            "source_countries": country_count,
        }
        return self.choices.join(
            coverage_df, ["drop_id", "source_key"], "left"
        ).withColumns(counts)

    def quality(self, df: DataFrame) -> DataFrame:
        """Return provenance and quality scores for each drop's rows in ``df``, including drops with no rows."""
        null_pcts = (
            percent(null_count(F.col(name)), F.count("*")).alias(name)
            for name in integration.DATA_DICTIONARY
        )
        provenance_df = df.groupBy("drop_id").agg(
            F.max("base_data_source").alias("base_data_source"),
            F.count_if("synthetic_data_used").alias("synthetic_rows"),
            F.struct(*null_pcts).alias("missing_pct"),
        )
        scores_df = quality.panel_quality(df, by=["drop_id"]).join(
            provenance_df, "drop_id"
        )
        defaults = {
            "synthetic_rows": 0,
            **quality.panel_quality(df.limit(0)).first().asDict(),
        }
        all_drops_df = (
            self.choices.select("drop_id").distinct().join(scores_df, "drop_id", "left")
        )
        return all_drops_df.fillna(
            {name: value for name, value in defaults.items() if value is not None}
        )


def integrate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the integrated table for each file drop independently, in a single job."""
    return Drops.read(read_table(spark, data_dir, LANDED_FILES)).integrated(
        _read_fallback_panel(spark, data_dir)
    )


def publish_drop_builds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish each drop's integrated table and reports, and return a summary of its lineage and quality."""
    workspace = Workspace(spark, output_dir)
    drops = Drops.read(read_table(spark, data_dir, LANDED_FILES))
    integrated_df = workspace.tables.write_table(
        DROPS, drops.integrated(_read_fallback_panel(spark, data_dir))
    )
    return _publish(
        VersionedTable(workspace.published / DROPS, ("drop_id", *OUTPUT_SORT_COLUMNS)),
        drops,
        integrated_df,
        run_time,
    )


def reviewed_builds(workspace: Workspace) -> VersionedTable:
    """Return the versioned table of builds published by refresh reviews. Its rows include imputation flags."""
    return VersionedTable(
        workspace.published / REVIEWED, ("drop_id", *OUTPUT_SORT_COLUMNS)
    )


def compare_drop_versions(
    workspace: Workspace, old_tag: str, new_tag: str
) -> DataFrame:
    """Diff two versions of ``reviewed_builds`` by key within each drop."""
    return compare_builds(
        *map(reviewed_builds(workspace).read, (old_tag, new_tag)), within=["drop_id"]
    )


def review_drop_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Diff each drop's build before and after its latest selected file landed, and flag rows that lost observed values.

    Both builds are published with their quality reports, the old one under the run's tag with a ``-before`` suffix.
    The comparison is published with the new build.
    """
    workspace = Workspace(spark, output_dir)
    files_df = read_table(spark, data_dir, LANDED_FILES)
    selection_df = materialize(catalogue.select_source_files(files_df))
    latest_df = (
        selection_df.dropna(subset="file_id")
        .groupBy("drop_id")
        .agg(F.max(F.struct("file_id", "source_key")))
    )
    refreshes_df = measured(latest_df.toDF("drop_id", "refresh"))
    prior_files_df = lookup_join(files_df, refreshes_df, ["drop_id"], "inner").filter(
        F.col("file_id") < F.col("refresh.file_id")
    )
    snapshots = Drops.read_each(
        files_df,
        [materialize(catalogue.select_source_files(prior_files_df)), selection_df],
    )
    old_df, new_df = run_in_parallel(
        spark,
        [
            partial(store, drops.merged(_read_fallback_panel(spark, data_dir)))
            for drops in snapshots
        ],
    )
    changes_df = compare_builds(old_df, new_df, within=["drop_id"])
    columns = (*changes_df.columns[:4], "refresh.*", *changes_df.columns[4:])
    reports = (
        lookup_join(changes_df, refreshes_df, ["drop_id"]).select(*columns),
        *map(Drops.quality, snapshots, (old_df, new_df)),
    )
    review_df, old_quality_df, new_quality_df = run_in_parallel(
        spark, [partial(store, report) for report in reports]
    )
    versioned_table = reviewed_builds(workspace)
    tag = version_tag(run_time or datetime.now(timezone.utc))
    versioned_table.publish(old_df, f"{tag}-before", {"quality_report": old_quality_df})
    versioned_table.publish(
        new_df, tag, {"quality_report": new_quality_df, "comparison": review_df}
    )
    return review_df


def run_folder_build(
    workspace: Workspace, folder: str, run_time: datetime | None = None
) -> DataFrame:
    """Build and publish the integrated table that downstream jobs read, from one folder of exports of any size.

    This is the single-folder equivalent of ``publish_drop_builds``. Without a usable production file, the rows come
    from the folder's fallback panel.
    """
    drops = Drops.read(catalogue.read_drop(workspace.spark, folder))
    source_dfs = [df.drop("drop_id") for df in drops.rows.values()]
    sources = integration.Sources(
        *source_dfs, _read_fallback_panel(workspace.spark, folder)
    )
    integrated_df = workspace.tables.write_table(
        INTEGRATED, integration.integrate(sources)
    )
    return _publish(
        VersionedTable(workspace.published / "folder"), drops, integrated_df, run_time
    )


def _read_fallback_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FALLBACK_PANEL, missing_ok=True)


def _publish(
    versioned_table: VersionedTable,
    drops: Drops,
    df: DataFrame,
    run_time: datetime | None,
) -> DataFrame:
    """Publish ``df`` with its lineage and quality reports, and return a summary of both.

    The reports grow with the number of drops, so the executors write them like any other table.
    """
    run_time = run_time or datetime.now(timezone.utc)
    by_drop_df = (
        df
        if "drop_id" in df.columns
        else df.withColumn("drop_id", F.lit(catalogue.DEFAULT_DROP_ID))
    )
    jobs = [lambda: store(drops.lineage()), lambda: store(drops.quality(by_drop_df))]
    lineage_df, scores_df = run_in_parallel(df.sparkSession, jobs)
    reports = {
        "lineage": lineage_df.withColumn("captured_at", F.lit(run_time.isoformat())),
        "quality_report": scores_df,
    }
    versioned_table.publish(df, version_tag(run_time), DESCRIPTIONS | reports)
    summary_columns = (
        "base_data_source",
        "row_count",
        "synthetic_rows",
        "completeness_score",
        "quality_score",
    )
    return lineage_df.drop("file_name").join(
        scores_df.select("drop_id", *summary_columns), "drop_id"
    )
