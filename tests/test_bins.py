"""Tests for batched feature binning."""

import numpy as np
from pyspark.ml.functions import vector_to_array

from tests.support import column
from tests.test_plans import explain_plan
from yieldframe.models.bins import VECTOR, FeatureBins
from yieldframe.runtime import create_small_df


def test_all_features_are_binned_in_one_udf_call(spark):
    bins = FeatureBins(("x", "n"), (np.array([-1.0, 4.0]), np.array([1.5])))
    rows = [(1, -1.0, 2), (2, 4.5, None), (3, np.nan, 1), (4, -np.inf, 0)]
    binned_df = bins.with_vector(
        create_small_df(spark, rows, "row_id int, x double, n int")
    )
    assert column(binned_df.withColumn("bins", vector_to_array(VECTOR)), "bins") == [
        [0, 1],
        [2, 2],
        [3, 0],
        [0, 0],
    ]
    assert explain_plan(binned_df).count("ArrowEvalPython") == 1
