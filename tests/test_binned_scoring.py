"""Test that validation scoring gives the same results on binned and raw features."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import column
from yieldframe.models.bins import BINS, FeatureBins
from yieldframe.models.validation import CrossValidation
from yieldframe.runtime import create_small_df


def test_bin_representatives_preserve_threshold_comparisons(spark):
    bins = FeatureBins(("x",), (np.array([-1.0, 4.0]),))
    values = [-np.inf, -1.0, 0.0, 4.0, 4.5, np.inf, np.nan, None]
    binned = column(
        bins.with_bins(
            create_small_df(spark, enumerate(values), "row_id int, x double")
        ),
        BINS,
    )
    for threshold in (-1.0, 4.0, np.inf):
        assert list(bins.stand_ins(np.array(binned))[:, 0] <= threshold) == list(
            np.array(values, float) <= threshold
        )
