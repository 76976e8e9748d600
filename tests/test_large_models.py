"""Tests for block storage and large-batch scoring of models that do not fit in worker memory."""

import numpy as np
import pyarrow as pa

from tests.support import collect_sorted
from yieldframe.functions.arrays import vector
from yieldframe.models import trees


def one_leaf_trees(spark, num_trees: int) -> trees.TreeModel:
    null_columns = {
        name: pa.array([None], pa.int32())
        for name in ("feature", "left_node", "right_node")
    }
    nodes = pa.table(
        {**null_columns, "threshold": [0.0], "leaf_value": [1.0], "cover": [1]}
    )
    blocks = [
        trees.TreeEnsemble.of(["id"], nodes, np.array([1]), np.array([1.0]), offset)
        for offset in range(num_trees)
    ]
    return trees.TreeModel(
        ("id",), [trees.Block.of(spark, block) for block in blocks].copy
    )


def test_arrow_batches_are_combined_when_blocks_must_be_reloaded(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(trees, "RESIDENT_NODES", 0)
    monkeypatch.setattr(trees, "LARGE_BATCH_ROWS", 40)
    batch_size_col = one_leaf_trees(spark, 1).add_up(
        lambda _, batch: np.full(len(batch), float(len(batch))), vector(["id"])
    )
    assert (
        collect_sorted(spark.range(55, numPartitions=1).select(batch_size_col))
        == [(15,)] * 15 + [(40,)] * 40
    )
