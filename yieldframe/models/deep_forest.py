"""Train forests of deep trees on large datasets, one subtree per task (Panda, Herbach, Basu and Bayardo, 2009).

In MLlib, every task shuffles a histogram for every node, and a deep tree has a node for every few rows. Here,
aggregated histograms are used only to split nodes with too many rows for a single task. The rows are then partitioned
by the subtrees below those nodes, and each subtree is trained locally in its own task. Every node still uses the best
split over all features, all thresholds and all of its rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import TARGET
from yieldframe.functions.arrays import group_batches
from yieldframe.models.bins import BINS, as_feature_major
from yieldframe.models.splits import NODE, Splitter, make_leaf_nodes
from yieldframe.models.trees import LEAF
from yieldframe.runtime import scratch_folder
from yieldframe.sources.storage import Folder

BRANCH_ROWS = 120_000

_SPLITS = "node long, feature long, bin long, value double, cover long, left_cover long"


@dataclass(frozen=True)
class DeepForest:
    """Trains the trees with ids in ``trees``. Per-tree sampling depends only on a row's ``lot`` and the ``seed``."""

    splitter: Splitter
    trees: range
    row_share: float
    seed: int

    def grow(self, rows: DataFrame, nodes_per_block: int) -> Iterator[list[np.ndarray]]:
        """Train on binned rows and yield one node array per tree, in blocks of about ``nodes_per_block`` nodes."""
        spark = rows.sparkSession
        blocks = (
            rows.select(TARGET, "lot", BINS)
            .mapInArrow(self._pack, "rows binary, lots binary")
            .persist()
        )
        try:
            top, subtree_roots = self._grow_top(blocks)
            chunks_df = blocks.mapInArrow(
                partial(self._deal, top, subtree_roots),
                "task int, size long, rows binary",
            )
            by_subtree = chunks_df.repartitionById(
                max(len(subtree_roots), 1), "task"
            ).groupBy("task")
            subtrees_df = by_subtree.applyInArrow(
                lambda group: self._finish(top[subtree_roots], group),
                "task int, nodes binary",
            )
            with scratch_folder(spark) as path:
                staged_df = Folder(spark, path).write_table(
                    "branches", subtrees_df.withColumn("bytes", F.length("nodes"))
                )
                n_nodes = (
                    len(top)
                    + (staged_df.agg(F.sum("bytes")).first()[0] or 0) // NODE.itemsize
                )
                trees_per_block = max(1, len(self.trees) * nodes_per_block // n_nodes)
                for tree_ids in (
                    self.trees[start : start + trees_per_block]
                    for start in range(0, len(self.trees), trees_per_block)
                ):
                    task_ids = np.flatnonzero(
                        np.isin(top["tree"][subtree_roots], tree_ids)
                    ).tolist()
                    subtree_rows = (
                        staged_df.filter(F.col("task").isin(task_ids))
                        .toArrow()
                        .to_pylist()
                    )
                    subtrees = {
                        subtree_roots[row["task"]]: np.frombuffer(row["nodes"], NODE)
                        for row in subtree_rows
                    }
                    yield [_merge_subtrees(top, tree, subtrees) for tree in tree_ids]
        finally:
            blocks.unpersist()

    def _grow_top(self, blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Grow the top levels of all trees, one data pass per level. Return the nodes and the subtree root indices."""
        top, subtree_roots = make_leaf_nodes(len(self.trees), tree=self.trees), []
        frontier = np.arange(len(top))
        while len(frontier):
            histograms_df = blocks.mapInArrow(
                partial(self._count, top, frontier), "node long, histogram binary"
            )
            splits_df = histograms_df.groupBy("node").applyInArrow(
                lambda group: self._split(top, group), _SPLITS
            )
            splits = splits_df.toArrow().sort_by("node")
            for name in ("feature", "bin", "value", "cover"):
                top[name][splits["node"].to_numpy()] = splits[name].to_numpy()
            internal_nodes = splits.filter(splits["feature"].to_numpy() != LEAF)
            parent_ids = internal_nodes["node"].to_numpy()
            left_covers = internal_nodes["left_cover"].to_numpy()
            covers = np.column_stack(
                [left_covers, top["cover"][parent_ids] - left_covers]
            ).ravel()
            parents = top[parent_ids].repeat(2)
            child_ids = len(top) + np.arange(len(covers))
            top["left"][parent_ids] = child_ids[::2]
            top = np.concatenate(
                [
                    top,
                    make_leaf_nodes(
                        len(covers), tree=parents["tree"], depth=parents["depth"] + 1
                    ),
                ]
            )
            frontier = child_ids[covers > BRANCH_ROWS]
            subtree_roots.append(child_ids[covers <= BRANCH_ROWS])
        return top, np.concatenate(subtree_roots)

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, group_batches(batches, BRANCH_ROWS)):
            bins = as_feature_major(table[BINS]).astype(self.splitter.bin_type)
            compressed = _compress_rows(bins, table[TARGET].to_numpy().astype(float))
            yield pa.record_batch(
                {"rows": [compressed], "lots": [table["lot"].to_numpy().tobytes()]}
            )

    def _count(
        self, top: np.ndarray, nodes: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for node_groups in self._rows_at(top, nodes, blocks):
            histograms = [
                self.splitter.histogram(bins, yields).tobytes()
                for _, bins, yields in node_groups
            ]
            yield pa.record_batch(
                {
                    "node": [nodes[position] for position, *_ in node_groups],
                    "histogram": histograms,
                }
            )

    def _split(self, top: np.ndarray, histograms: pa.Table) -> pa.Table:
        node = histograms["node"][0].as_py()
        buffers = sorted(histograms["histogram"].to_pylist())
        histogram = sum(np.frombuffer(buffer) for buffer in buffers).reshape(2, -1)
        return pa.Table.from_pylist(
            [{"node": node, **self.splitter.split(histogram, top["depth"][node])}]
        )

    def _deal(
        self, top: np.ndarray, nodes: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for node_groups in self._rows_at(top, nodes, blocks):
            task_ids, sizes, rows = zip(
                *(
                    (task_id, len(yields), _compress_rows(bins, yields))
                    for task_id, bins, yields in node_groups
                )
            )
            yield pa.record_batch(
                {"task": pa.array(task_ids, pa.int32()), "size": sizes, "rows": rows}
            )

    def _finish(self, root_nodes: np.ndarray, chunks: pa.Table) -> pa.Table:
        """Train one subtree. Chunks are sorted so that sums, and therefore split ties, do not depend on shuffle order."""
        bins, yields = zip(
            *(
                self._unpack(row["rows"], row["size"])
                for row in chunks.sort_by("rows").to_pylist()
            )
        )
        nodes = self.splitter.branch(
            np.hstack(bins),
            np.concatenate(yields),
            root_nodes[chunks["task"][0].as_py()],
        )
        return pa.table({"task": chunks["task"][:1], "nodes": [nodes.tobytes()]})

    def _rows_at(
        self, top: np.ndarray, nodes: np.ndarray, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[list[tuple]]:
        """Route sampled rows to ``nodes``, yielding a list of ``(position in nodes, bins, yields)`` per block and tree."""
        positions = dict(zip(nodes.tolist(), range(len(nodes))))
        splits = {}
        for node, (feature, split_bin, left) in reversed(
            list(enumerate(top[["feature", "bin", "left"]].tolist()))
        ):
            if feature != LEAF and any(
                child in positions or child in splits for child in (left, left + 1)
            ):
                splits[node] = feature, split_bin, left
        for block in (block for batch in blocks for block in batch.to_pylist()):
            sampling_keys = np.frombuffer(block["lots"], np.uint64)
            bins, yields = self._unpack(block["rows"], len(sampling_keys))
            for root, tree in enumerate(self.trees):
                if root not in positions and root not in splits:
                    continue
                node_groups = []
                stack = [(root, np.flatnonzero(self._drawn(sampling_keys, tree)))]
                while stack:
                    node, row_ids = stack.pop()
                    if len(row_ids) and node in positions:
                        node_groups.append(
                            (
                                positions[node],
                                bins.take(row_ids, axis=1),
                                yields.take(row_ids),
                            )
                        )
                    elif len(row_ids) and node in splits:
                        feature, split_bin, left = splits[node]
                        right_mask = bins[feature].take(row_ids) > split_bin
                        stack += [
                            (left, row_ids.compress(~right_mask)),
                            (left + 1, row_ids.compress(right_mask)),
                        ]
                if node_groups:
                    yield node_groups

    def _drawn(self, lots: np.ndarray, tree: int) -> np.ndarray:
        """Return a mask of the rows sampled for ``tree``, using a SplitMix64 hash of their sampling keys (``lots``)."""
        hashes = lots + np.uint64(
            ((self.seed << 32) + tree) * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
        return (hashes >> 11) / 2**53 < self.row_share

    def _unpack(self, compressed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
        dtype = self.splitter.bin_type
        buffer = pa.decompress(
            compressed, size * (8 + dtype.itemsize * len(self.splitter.widths)), "zstd"
        )
        return np.frombuffer(buffer, dtype, offset=8 * size).reshape(
            -1, size
        ), np.frombuffer(buffer, float, size)


def _compress_rows(bins: np.ndarray, yields: np.ndarray) -> bytes:
    return pa.compress(yields.tobytes() + bins.tobytes(), "zstd", asbytes=True)


def _merge_subtrees(
    top: np.ndarray, tree: int, below: dict[int, np.ndarray]
) -> np.ndarray:
    """Assemble a full tree: replace placeholder top nodes with their subtree roots, then append the descendants."""
    node_ids = np.flatnonzero(top["tree"] == tree)
    top_nodes = top[node_ids]
    descendants = []
    n_nodes = len(node_ids)
    top_nodes["left"] = np.searchsorted(node_ids, top_nodes["left"])
    for position, node in enumerate(node_ids):
        if node in below:
            subtree = below[node].copy()
            subtree["left"] += n_nodes - 1
            top_nodes[position] = subtree[0]
            descendants.append(subtree[1:])
            n_nodes += len(subtree) - 1
    return np.concatenate([top_nodes, *descendants])
