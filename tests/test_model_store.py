"""The model store retrains only what has changed, and never modifies or partially loads a version."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import collect_sorted
from yieldframe.models.regressors import MODELS
from yieldframe.models.store import content_fingerprint
from yieldframe.runtime import create_small_df
from yieldframe.sources.tables import CROP_PANEL

BOOSTED = MODELS["sampled_boosting"].limited(2, 3)
FOREST = MODELS["random_forest"].limited(2, 3)


def start_of_year(year: int) -> datetime:
    return datetime(year, 1, 1)


def read_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_fingerprint_depends_on_values_not_row_order(spark):
    def compute_digest(*rows: tuple) -> str:
        return content_fingerprint(create_small_df(spark, rows, "a int, b int"))[0]

    assert compute_digest((1, 2), (3, None)) == compute_digest((3, None), (1, 2))
    distinct_datasets = [
        (),
        [(1, 2)],
        [(2, 1)],
        [(1, 2)] * 2,
        [(1, 2)] * 3,
        [(1, None)],
        [(None, 1)],
    ]
    assert len({compute_digest(*rows) for rows in distinct_datasets}) == len(
        distinct_datasets
    )
