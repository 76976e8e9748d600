import inspect
import math
from dataclasses import replace

import numpy as np
import pytest

from tests.support import column, collect_sorted
from yieldframe.models import metrics
from yieldframe.plans import training
from yieldframe.sources.tables import WHATIF_REQUESTS, read_panel, read_table

COUNTRY_COLUMNS = ("row_id", "country_yield_baseline", "country_yield_trend")
TRAINING_JOBS = {
    "random_forest": training.train_random_forest,
    "gradient_boosting": training.train_gradient_boosting,
    "sampled_boosting": training.train_sampled_boosting,
}


def test_blend_weights_ignore_negative_or_null_scores_and_fall_back_to_uniform():
    assert metrics.blend_weights({"a": 0.75, "b": 0.25, "c": -2.0, "d": None}) == {
        "a": 0.75,
        "b": 0.25,
        "c": 0,
        "d": 0,
    }
    assert metrics.blend_weights({"a": -1.0, "b": None}) == {"a": 0.5, "b": 0.5}
