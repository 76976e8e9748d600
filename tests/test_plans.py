"""Check the physical plan properties needed to scale, such as shuffle counts, pushdown and join strategies."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe import runtime
from yieldframe.operators import integration, joins
from yieldframe.operators.ordering import OrderedGroups
from yieldframe.operators.rows import Selection, first_per_key, drop_null_keys
from yieldframe.plans import ingestion, panel, whatif
from yieldframe.plans.integration import load_sources
from yieldframe.plans.workspace import Workspace
from yieldframe.sources.tables import FALLBACK_PANEL, read_panel, read_table


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize("job", [whatif.panel_risk_scores])
def test_row_wise_jobs_do_not_shuffle(spark, small_data, job):
    assert "Exchange" not in explain_plan(job(spark, small_data))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = explain_plan(
        Selection(["Aland"]).apply(read_panel(spark, small_data)).select("yield"),
        "formatted",
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(country,Aland\).*In\(crop.*GreaterThanOrEqual\(year,2000\)",
        plan,
    )
    assert (
        "ReadSchema: struct<country:string,crop:string,year:int,yield:double>" in plan
    )
    assert "body" not in explain_plan(
        ingestion.pick_source_files(spark, small_data), "formatted"
    )


def test_deduplication_partially_aggregates_before_shuffle(spark, small_data):
    assert re.search(
        r"Exchange.*\n.*partial_min_by",
        explain_plan(first_per_key(read_panel(spark, small_data))),
    )


def test_group_imputations_share_one_shuffle(spark, small_data):
    country_groups = OrderedGroups.of(
        drop_null_keys(read_panel(spark, small_data)), ["country"], ["year", "row_id"]
    )
    imputed_groups = (
        country_groups.carried(["co2_emission"])
        .mean_filled(["rainfall"])
        .mean_filled(["temperature"], ["year"])
    )
    assert explain_plan(imputed_groups.result()).count("Exchange") == 1


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS value"
    )
    means_df = facts_df.groupBy("key").agg(F.avg("value").alias("mean"))
    result_df = (
        joins.lookup_join(facts_df, means_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("value") - F.col("mean")))
    )
    assert len(result_df.collect()) == 40_001
    assert "skew=true" in explain_plan(result_df)


def test_only_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    facts_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    joined_df = joins.salted_lookup_join(
        facts_df,
        spark.range(3000).selectExpr("id AS key", "-id AS found"),
        ["key"],
        "id",
    )
    rows = joined_df.collect()
    assert len(rows) == 3000 and all(
        row.found == (None if row.key is None else -row.key) for row in rows
    )
    assert re.search(r"SortMergeJoin.*_salt", explain_plan(joined_df))


def test_integration_shuffles_base_table_at_most_twice_without_broadcasts(
    spark, small_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_dfs = [
        source.rows for source in load_sources(Workspace(spark), small_data).values()
    ]
    merged_df = integration.integrate(
        integration.Sources(*source_dfs, read_table(spark, small_data, FALLBACK_PANEL))
    )
    plan_above_base_scan = explain_plan(merged_df).partition("Scan ")[0]
    assert plan_above_base_scan.count("Exchange hashpartitioning") == 2


def test_single_row_group_file_is_repartitioned_regardless_of_split_count(
    spark, small_data, configure
):
    file_size = Path(small_data, "crop_panel.parquet").stat().st_size
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(
                file_size // spark.sparkContext.defaultParallelism
            )
        }
    )
    partition_sizes_df = (
        runtime.spread(read_panel(spark, small_data))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.count() == spark.sparkContext.defaultParallelism


def test_lookups_are_broadcast_only_when_measured_within_limits(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    plans = [
        explain_plan(
            joins.lookup_join(
                spark.range(9), joins.measured(spark.range(num_rows)), ["id"]
            )
        )
        for num_rows in (5, 6)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]

    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", 100)
    long_text_lookup = joins.measured(
        spark.range(2).withColumn("name", F.lit("x" * 51))
    )
    assert "BroadcastHashJoin" not in explain_plan(
        joins.lookup_join(spark.range(9), long_text_lookup, ["id"])
    )


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub of a cluster SparkSession whose context has no checkpoint directory yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_materialize_checkpoints_to_shared_directory(spark):
    checkpoint_dir = Path(urlparse(runtime.shared_folder(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    unscoped_df = runtime.store(spark.range(2))
    with runtime.scratch_tables(spark) as store:
        scratch_df = store(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        assert scratch_df.count() == 3
    assert not any(path.exists() for path in files) and unscoped_df.count() == 2


def test_cluster_requires_configured_checkpoint_directory():
    assert runtime.scratch_path(
        fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(fake_cluster_session({}))
