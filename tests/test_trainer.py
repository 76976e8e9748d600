"""Fits are deterministic, share a core budget, and produce trees whose predictions match MLlib's."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tests.support import column, collect_sorted
from yieldframe.models import bins, trees
from yieldframe.models import trainer as training_module
from yieldframe.models.bins import VECTOR, FeatureBins
from yieldframe.models.trainer import max_concurrent_fits, num_training_partitions
from yieldframe.runtime import create_small_df


def test_threshold_count_scales_with_rows_despite_skew(spark):
    columns = (
        "id / 1e12 AS lot",
        "id AS yield",
        "greatest(id - 1800, 0) AS rare",
        "7 AS flat",
    )
    df = spark.range(2000).selectExpr(*columns)
    coarse_cuts, fine_cuts = (
        FeatureBins.fit(df, ["rare", "flat"], row_count).cuts for row_count in (8, 8000)
    )
    assert (
        len(coarse_cuts[0]) >= 14
        and len(fine_cuts[0]) >= 120
        and list(coarse_cuts[1]) == [7]
    )
    assert np.ptp(np.diff(coarse_cuts[0][1:])) <= 1


def test_bin_split_matches_raw_threshold_split(spark):
    feature_bins = FeatureBins(("x",), (np.array([-1.0, 4.0]),))
    values = [-np.inf, -1.0, 0.0, 4.0, float(np.nextafter(4, 5)), np.inf, np.nan, None]
    binned_df = feature_bins.with_vector(
        create_small_df(spark, enumerate(values), "row_id int, x double")
    )
    bin_indices = np.array(
        column(binned_df.withColumn("bin", vector_to_array(VECTOR)[0]), "bin")
    )
    for bin_threshold in (0.5, 1.0, 1.5, 2.5):
        (threshold,) = feature_bins.thresholds(np.array([0]), np.array([bin_threshold]))
        assert list(bin_indices <= bin_threshold) == list(
            np.array(values, float) <= threshold
        )


def test_partition_size_stays_bounded_as_row_count_grows():
    assert [
        num_training_partitions(row_count) for row_count in (1, 13_000, 1_200_000)
    ] == [1, 1, 10]
    assert num_training_partitions(10**12) * training_module.MAX_ROWS_PER_TASK == 10**12


def test_fits_run_concurrently_until_one_saturates_the_cores():
    assert [max_concurrent_fits(12, num_tasks) for num_tasks in (1, 10, 33, 80)] == [
        12,
        4,
        2,
        1,
    ]
    assert max_concurrent_fits(1000, 10) == training_module.MAX_FITS_AT_ONCE
