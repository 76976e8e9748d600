"""Level-wise, histogram-based training of boosted trees and shallow forests on large datasets.

Each level is one Spark job over cached blocks of binned rows, shared by models that differ only in their training rows.
Only the smaller sibling's histogram is built; the other is derived by subtracting it from the parent's (Ke et al.,
2017). Every node still picks the best split over all thresholds of its tree's features and all of its sampled rows.
Sums are exact, so the trees do not depend on row order or partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import TARGET
from yieldframe.functions.arrays import group_batches
from yieldframe.models import histograms
from yieldframe.models.bins import BINS, as_feature_major
from yieldframe.models.splits import Splitter, make_leaf_nodes, quantize
from yieldframe.models.trees import LEAF
from yieldframe.runtime import hadoop_path, parallelism, shared_folder

# Sized so that a block's working arrays fit in a core's cache and a task amortises its startup overhead.
BLOCK_ROWS, TASK_ROWS = 30_000, 300_000
FOREST_TREES_PER_BATCH = 5
# The boosted trees built since the last checkpoint are serialised into every task.
TREES_PER_CHECKPOINT = 15
# Above this size, a level's histograms are merged on the executors before being collected.
MAX_COLLECT_BYTES = 96 << 20
# Serialised blocks would be compressed, and decompressing at every level costs about as much as building histograms.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


class TrainingSubsets(NamedTuple):
    """Binned rows, a filter per model, the approximate selected row count, and their ``exact_quantization_step``."""

    rows: DataFrame
    chosen: Sequence[Column]
    size: float
    step: float


class _Tree:
    """A partially built tree. ``wanted`` holds the leaves whose histograms are needed for the next level."""

    def __init__(self, splitter: Splitter, features: list[int], model: int, salt: int):
        self.splitter = splitter
        self.features = features
        self.model = model
        self.salt = salt
        self.nodes = make_leaf_nodes(1)
        self.wanted = np.zeros(1, int)
        self._siblings = self._parents = None

    def deepen(self, leaf_histograms: np.ndarray) -> None:
        """Split the ``wanted`` leaves using ``leaf_histograms``, and their siblings using histogram subtraction."""
        cumulative = self.splitter.running(leaf_histograms, self.features)
        node_ids = self.wanted
        if self._parents is None:
            self.nodes["cover"] = cumulative[0, -1].imag
            self.nodes["value"] = cumulative[0, -1].real / max(
                cumulative[0, -1].imag, 1
            )
        else:
            cumulative = np.vstack([cumulative, self._parents - cumulative])
            node_ids = np.concatenate([node_ids, self._siblings])
        depth = self.nodes["depth"][-1]
        split_features, split_bins, left_stats = self.splitter.splits(
            cumulative, self.features, depth
        )
        split_idx = np.flatnonzero(split_features != LEAF)
        child_stats = np.column_stack(
            [left_stats[split_idx], cumulative[split_idx, -1] - left_stats[split_idx]]
        )
        left_ids = len(self.nodes) + 2 * np.arange(len(split_idx))
        for name, values in {
            "feature": split_features[split_idx],
            "bin": split_bins[split_idx],
            "left": left_ids,
        }.items():
            self.nodes[name][node_ids[split_idx]] = values
        sums = child_stats.real.ravel()
        counts = child_stats.imag.ravel()
        self.nodes = np.concatenate(
            [
                self.nodes,
                make_leaf_nodes(
                    child_stats.size, depth=depth + 1, value=sums / counts, cover=counts
                ),
            ]
        )
        can_split = self.splitter.may_split(child_stats.imag.max(axis=1), depth + 1)
        left_ids = left_ids[can_split]
        smaller = child_stats.imag[can_split].argmin(axis=1)
        self.wanted, self._siblings, self._parents = (
            left_ids + smaller,
            left_ids + 1 - smaller,
            cumulative[split_idx[can_split]],
        )


@dataclass(frozen=True)
class ShallowTreeTrainer:
    """Trains one model per subset. ``seed`` determines feature sampling and, with the ``lot`` column, row sampling."""

    splitter: Splitter
    row_share: float
    feature_share: float
    seed: int

    def forests(
        self, subsets: TrainingSubsets, num_trees: int
    ) -> list[list[np.ndarray]]:
        """Fit a forest of ``num_trees`` trees to each subset's yields and return their node arrays."""
        num_models, trees = len(subsets.chosen), []
        tree_keys = [
            (model, tree_index)
            for tree_index in range(num_trees)
            for model in range(num_models)
        ]
        with _cached_blocks(subsets) as blocks:
            for start in range(0, len(tree_keys), FOREST_TREES_PER_BATCH):
                trees += self._grow(
                    blocks, tree_keys[start : start + FOREST_TREES_PER_BATCH]
                )
        return [trees[model::num_models] for model in range(num_models)]

    def boosted(
        self, subsets: TrainingSubsets, weights: Sequence[float]
    ) -> list[list[np.ndarray]]:
        """For each subset, fit one tree per weight to the current residuals and return the node arrays."""
        spark, num_models, trees = subsets.rows.sparkSession, len(subsets.chosen), []
        shared_folder(spark)
        with _cached_blocks(subsets) as residuals:
            previous_residuals = checkpoint_path = None
            try:
                for tree_index, weight in enumerate(weights):
                    trees += self._grow(
                        residuals, [(model, tree_index) for model in range(num_models)]
                    )
                    if previous_residuals is not None:
                        previous_residuals.unpersist()
                    if residuals.isCheckpointed():
                        _delete_checkpoint(spark, checkpoint_path)
                        checkpoint_path = residuals.getCheckpointFile()
                    update_residuals = partial(
                        histograms.corrected, trees[-num_models:], weight, subsets.step
                    )
                    previous_residuals, residuals = residuals, residuals.map(
                        update_residuals
                    ).persist(BLOCK_STORAGE)
                    if (tree_index + 1) % TREES_PER_CHECKPOINT == 0:
                        residuals.checkpoint()
            finally:
                for cached_rdd in filter(None, (previous_residuals, residuals)):
                    cached_rdd.unpersist()
                _delete_checkpoint(spark, checkpoint_path)
        return [trees[model::num_models] for model in range(num_models)]

    def _grow(
        self, blocks: RDD, tree_keys: Sequence[tuple[int, int]]
    ) -> list[np.ndarray]:
        """Train a tree for each (model index, tree index) pair, sharing one Spark job per level."""
        trees = [self._planted(*key) for key in tree_keys]
        widths = self.splitter.widths
        while active_trees := [tree for tree in trees if len(tree.wanted)]:
            requests = [
                (tree.nodes, tree.wanted, tree.features, tree.model, tree.salt)
                for tree in active_trees
            ]
            partials = blocks.mapPartitions(
                partial(histograms.count, widths, self.row_share, requests)
            )
            num_bytes = (
                16
                * sum(widths)
                * sum(len(tree.wanted) for tree in active_trees)
                * blocks.getNumPartitions()
            )
            totals = (
                partials.treeReduce(_merge_histograms)
                if num_bytes > MAX_COLLECT_BYTES
                else partials.reduce(_merge_histograms)
            )
            for tree, leaf_histograms in zip(active_trees, totals):
                tree.deepen(leaf_histograms)
        return [tree.nodes for tree in trees]

    def _planted(self, model: int, tree_index: int) -> _Tree:
        rng = np.random.default_rng([self.seed % 2**64, tree_index])
        num_features = len(self.splitter.widths)
        features = rng.permutation(num_features)[
            : math.ceil(self.feature_share * num_features)
        ]
        return _Tree(
            self.splitter, sorted(features.tolist()), model, int(rng.integers(2**32))
        )


@contextmanager
def _cached_blocks(subsets: TrainingSubsets) -> Iterator[RDD]:
    """Yield the union of the subsets as a cached RDD of blocks, coalescing input partitions evenly across tasks."""
    df = subsets.rows
    num_partitions = subsets.rows.rdd.getNumPartitions()
    max_tasks = max(2, min(parallelism(df), math.ceil(subsets.size / TASK_ROWS)))
    targets = {
        f"target_{model}": F.when(in_subset, F.col(TARGET).cast("double"))
        for model, in_subset in enumerate(subsets.chosen)
    }
    selected_df = (
        df.withColumns(targets)
        .dropna("all", subset=list(targets))
        .select(BINS, "lot", *targets)
    )
    coalesced_df = selected_df.coalesce(
        math.ceil(num_partitions / math.ceil(num_partitions / max_tasks))
    )
    packed_df = coalesced_df.mapInArrow(
        partial(_pack, subsets.step),
        "bins binary, kind string, targets binary, lots binary",
    )
    blocks = packed_df.rdd.map(_unpack).persist(BLOCK_STORAGE)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _pack(step: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in map(pa.Table.from_batches, group_batches(batches, BLOCK_ROWS)):
        bins = as_feature_major(table[BINS])
        targets = quantize(
            np.array([column.to_numpy() for column in table.columns[2:]]), step
        )
        # Learning curves sample rows by the high bits of ``lot``, so per-tree sampling uses the low bits.
        sampling_keys = (
            (table["lot"].to_numpy() * 2**53).astype(np.uint64).astype(np.uint32)
        )
        record = {
            "bins": bins.tobytes(),
            "kind": bins.dtype.name,
            "targets": targets.tobytes(),
            "lots": sampling_keys.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([record])


def _unpack(packed: Row) -> histograms.RowArrays:
    sampling_keys = np.frombuffer(packed.lots, np.uint32)
    bins = np.frombuffer(packed.bins, packed.kind)
    targets = np.frombuffer(packed.targets)
    return (
        bins.reshape(-1, len(sampling_keys)),
        targets.reshape(-1, len(sampling_keys)),
        sampling_keys,
    )


def _merge_histograms(
    some: list[np.ndarray], others: list[np.ndarray]
) -> list[np.ndarray]:
    return [left + right for left, right in zip(some, others)]


def _delete_checkpoint(spark: SparkSession, checkpoint_path: str | None) -> None:
    """Delete a checkpoint that this fit created and no longer needs."""
    if checkpoint_path:
        file_system, path = hadoop_path(spark, checkpoint_path)
        file_system.delete(path, True)
