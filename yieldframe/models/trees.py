"""Trainer-independent, array-backed tree ensembles and batch inference on DataFrames."""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.functions.arrays import as_matrix, as_vectors, group_batches
from yieldframe.runtime import run_in_parallel
from yieldframe.sources.tables import SAVED_TREES

# Approximate nodes per broadcast block (at least one tree), and deserialized nodes cached per worker, at 48 bytes each.
BLOCK_NODES, RESIDENT_NODES = 2_000_000, 4_000_000
# Batch size for models that exceed the worker cache, since uncached blocks are reloaded for every batch.
LARGE_BATCH_ROWS = 100_000
BLOCKS_READ_AT_ONCE = 3
LEAF = -1
# Up to this depth, evaluating every split on all rows is faster than looking up each row's current node.
_TESTED_LEVELS = 4


class Cut(NamedTuple):
    """A submodel of a trained ensemble: its first ``trees`` trees, truncated by ``max_depth`` and ``min_split``.

    Tree weights are multiplied by ``scale``, since each tree carries more weight in a smaller forest.
    """

    trees: int
    max_depth: int | None
    min_split: int
    scale: float


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of binary trees that predicts the weighted sum of their leaf values.

    The nodes of all trees are concatenated. ``feature`` is an index into ``features``, or ``LEAF``. A row goes to the
    first of a node's two ``children`` if its feature value is at most the threshold; a leaf points to itself.
    ``first_tree`` is the id of the first tree within the full model.
    """

    features: tuple[str, ...]
    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    first_tree: int = 0

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        nodes: pa.Table,
        sizes: np.ndarray,
        weights: np.ndarray,
        first_tree: int,
    ) -> "TreeEnsemble":
        """Build trees of the given ``sizes`` from a node table with feature indices and tree-relative child indices."""
        roots = np.cumsum(sizes) - sizes
        feature = nodes["feature"].fill_null(LEAF).to_numpy().astype(np.int64)
        local_children = np.column_stack(
            [
                nodes[side].fill_null(0).to_numpy()
                for side in ("left_node", "right_node")
            ]
        )
        node_ids = np.arange(len(nodes))[:, None]
        offset = np.repeat(roots, sizes)[:, None]
        threshold, value, cover = (
            nodes[name].to_numpy() for name in ("threshold", "leaf_value", "cover")
        )
        children = np.where(feature[:, None] == LEAF, node_ids, local_children + offset)
        return cls(
            tuple(features),
            roots,
            weights,
            feature,
            threshold,
            children,
            value,
            cover,
            first_tree,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of nodes in each tree."""
        return np.diff(self.roots, append=len(self.feature))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the prediction for each row in a batch."""
        total = np.zeros(len(rows))
        for node, weight in zip(self._leaves(rows), self.weights):
            total += weight * self.value.take(node)
        return total

    def predict_cuts(self, rows: np.ndarray, cuts: Sequence[Cut]) -> np.ndarray:
        """Return these trees' contribution to the prediction for each row and submodel.

        Every node must store the mean target of its rows, as in models trained by this package. All cuts share one
        traversal and differ only in where they stop. If none stops before a leaf, the decision paths are not stored.
        """
        totals = np.zeros((len(cuts), len(rows)))
        row_ids = np.arange(len(rows))
        if all(cut.max_depth is None and cut.min_split <= 2 for cut in cuts):
            for tree, (node, weight) in enumerate(
                zip(self._leaves(rows), self.weights), self.first_tree
            ):
                values = self.value.take(node)
                for total, cut in zip(totals, cuts):
                    if tree < cut.trees:
                        total += weight * cut.scale * values
            return totals.T
        for tree, (path, weight) in enumerate(
            zip(self._paths(rows), self.weights), self.first_tree
        ):
            nodes, active = np.array(path), [
                (total, cut) for total, cut in zip(totals, cuts) if tree < cut.trees
            ]
            covers = self.cover.take(nodes[:-1])
            steps = {
                min_split: (covers >= min_split).sum(axis=0)
                for min_split in {cut.min_split for _, cut in active}
            }
            values = {
                (depth, min_split): self.value.take(
                    nodes[steps[min_split].clip(0, depth), row_ids]
                )
                for depth, min_split in {
                    (cut.max_depth, cut.min_split) for _, cut in active
                }
            }
            for total, cut in active:
                total += weight * cut.scale * values[cut.max_depth, cut.min_split]
        return totals.T

    def pruned(self, min_split: int) -> "TreeEnsemble":
        """Return a pruned copy in which nodes with fewer than ``min_split`` rows become leaves."""
        is_split = (self.feature != LEAF) & (self.cover >= min_split)
        # Cover never increases with depth, so only the roots and the children of the remaining splits are reachable.
        retained = np.sort(
            np.concatenate([self.roots, self.children[is_split].ravel()])
        )
        return replace(
            self,
            roots=np.searchsorted(retained, self.roots),
            feature=np.where(is_split, self.feature, LEAF)[retained],
            children=np.searchsorted(
                retained,
                np.where(
                    is_split[retained, None], self.children[retained], retained[:, None]
                ),
            ),
            **{
                name: getattr(self, name)[retained]
                for name in ("threshold", "value", "cover")
            },
        )

    def rows(self, model: str) -> pa.RecordBatch:
        """Serialize the ensemble to one row per tree, using the ``SAVED_TREES`` schema."""
        is_leaf = self.feature == LEAF
        left, right = (self.children.T - np.repeat(self.roots, self.sizes)).astype(
            np.int32, order="C"
        )
        fields = {
            "feature": pa.array(self.features).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold, mask=is_leaf),
            "left_node": pa.array(left, mask=is_leaf),
            "right_node": pa.array(right, mask=is_leaf),
            "leaf_value": pa.array(self.value),
            "cover": pa.array(self.cover),
        }
        nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.record_batch(
            {
                "tree_id": self.first_tree + np.arange(len(self.roots)),
                "model": [model] * len(self.roots),
                "weight": self.weights,
                "nodes": pa.ListArray.from_arrays(
                    np.append(self.roots, len(nodes)).astype(np.int32), nodes
                ),
            }
        )

    def _leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time."""
        columns = np.ascontiguousarray(rows.T)
        cells = rows.ravel()
        offsets = np.arange(len(rows)) * rows.shape[1]
        for root in self.roots.tolist():
            frontier = []
            frontier_idx = np.broadcast_to(
                self._tested(root, columns, _TESTED_LEVELS, frontier), len(rows)
            )
            yield from deque(
                self._descent(np.take(frontier, frontier_idx), cells, offsets), 1
            )

    def _paths(self, rows: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield each tree's decision paths as one node array per level. Rows that reach a leaf stay there."""
        cells = rows.ravel()
        offsets = np.arange(len(rows)) * rows.shape[1]
        for root in self.roots:
            yield list(self._descent(np.full(len(rows), root), cells, offsets))

    def _descent(
        self, node: np.ndarray, cells: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each row's node at every level, starting from ``node``.

        ``cells`` is the flattened feature matrix, and ``offsets`` gives the start of each row in it.
        """
        yield node
        while (feature := self.feature.take(node)).max(initial=LEAF) != LEAF:
            feature += offsets
            child = node + node
            child += ~(cells.take(feature) <= self.threshold.take(node))
            yield (node := self.children.take(child))

    def _tested(
        self, node: int, lines: np.ndarray, levels: int, frontier: list[int]
    ) -> np.ndarray | int:
        """Descend up to ``levels`` levels, append the end nodes to ``frontier`` and return each row's index in it."""
        if not levels or self.feature[node] == LEAF:
            frontier.append(node)
            return len(frontier) - 1
        right, left = (
            self._tested(child, lines, levels - 1, frontier)
            for child in self.children[node].tolist()[::-1]
        )
        return (lines[self.feature[node]] <= self.threshold[node]).view(np.uint8) * (
            left - right
        ) + right


class Block(NamedTuple):
    """A subset of a model's trees, broadcast once to each executor and then reused."""

    trees: Broadcast
    nodes: int

    @classmethod
    def of(cls, spark: SparkSession, ensemble: TreeEnsemble) -> "Block":
        """Broadcast the ensemble's arrays. Broadcasts are disk-backed, so the driver need not hold the full model."""
        return cls(spark.sparkContext.broadcast(vars(ensemble)), len(ensemble.feature))


@dataclass(frozen=True)
class TreeModel:
    """A model of any size, split into blocks of trees whose outputs are summed. Blocks load lazily from ``source``."""

    features: tuple[str, ...]
    source: Callable[[], Iterable[Block]]

    @cached_property
    def shipped(self) -> list[Block]:
        """The broadcast blocks."""
        return list(self.source())

    @property
    def nodes(self) -> int:
        """The total number of nodes across all trees."""
        return sum(block.nodes for block in self.shipped)

    def blocks(self) -> Iterator[TreeEnsemble]:
        """Iterate over the deserialized blocks."""
        return _deserialize_blocks(self.shipped, RESIDENT_NODES)

    def with_prediction(
        self, df: DataFrame, vectors: Column, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a prediction column computed from each row's feature vector. Null vectors produce null predictions."""
        return df.withColumn(output_col, self.add_up(TreeEnsemble.predict, vectors))

    def add_up(
        self,
        score_block: Callable[[TreeEnsemble, np.ndarray], np.ndarray],
        vectors: Column,
        kind: str = "double",
        min_batch_rows: int = 1,
    ) -> Column:
        """Sum the scalar or array output of ``score_block`` over all blocks for each row. Null vectors produce null.

        Each batch is scored against every block before the next is read, so the table is scanned only once. Every
        batch except a task's last has at least ``min_batch_rows`` rows.
        """
        blocks = self.shipped
        num_features = len(self.features)
        min_batch_rows = max(
            min_batch_rows, LARGE_BATCH_ROWS if self.nodes > RESIDENT_NODES else 1
        )

        @F.arrow_udf(kind)
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in map(pa.concat_arrays, group_batches(batches, min_batch_rows)):
                rows, is_valid = as_matrix(
                    batch, num_features
                ), batch.is_valid().to_numpy(zero_copy_only=False)
                total = sum(
                    score_block(block, rows)
                    for block in _deserialize_blocks(blocks, RESIDENT_NODES)
                )
                result = as_vectors(total) if total.ndim > 1 else pa.array(total)
                yield (
                    result
                    if is_valid.all()
                    else result.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
                )

        return score(vectors)

    def table(self, spark: SparkSession, model: str) -> DataFrame:
        """Return the model as a ``SAVED_TREES`` DataFrame, built on the executors with one partition per block."""
        blocks = self.shipped

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_blocks = [
                blocks[block_id]
                for batch in batches
                for block_id in batch["id"].to_pylist()
            ]
            return (
                block.rows(model)
                for block in _deserialize_blocks(partition_blocks, resident=0)
            )

        return spark.range(len(blocks), numPartitions=len(blocks)).mapInArrow(
            unpack, SAVED_TREES.schema
        )


def load_models(trees: DataFrame, features: Sequence[str]) -> dict[str, TreeModel]:
    """Load models, keyed by name, from a stored table with one tree per row. ``features`` are matched by name.

    A small table is collected eagerly. Otherwise, each model is loaded block by block on first use.
    """
    sizes = sorted(trees.select("model", "tree_id", F.size("nodes.cover")).collect())
    collected = (
        trees.toArrow() if sum(size for *_, size in sizes) <= BLOCK_NODES else None
    )

    def read_block(model: str, ids: list[int]) -> Block:
        if collected is None:
            rows = trees.filter(
                (F.col("model") == model) & F.col("tree_id").between(ids[0], ids[-1])
            ).toArrow()
        else:
            rows = collected.filter(pc.equal(collected["model"], model))
        return Block.of(trees.sparkSession, to_ensemble(rows, features))

    def read_blocks(model: str, blocks: list[list[int]]) -> list[Block]:
        return run_in_parallel(
            trees.sparkSession,
            [partial(read_block, model, ids) for ids in blocks],
            BLOCKS_READ_AT_ONCE,
        )

    blocks, block_size = defaultdict(list), 0
    for model, tree_id, size in sizes:
        if not blocks[model] or block_size + size > BLOCK_NODES:
            blocks[model].append([])
            block_size = 0
        blocks[model][-1].append(tree_id)
        block_size += size
    return {
        model: TreeModel(tuple(features), partial(read_blocks, model, ids))
        for model, ids in blocks.items()
    }


def to_ensemble(trees: pa.Table, features: Sequence[str]) -> TreeEnsemble:
    """Build an ensemble from one model's rows, with columns ``tree_id``, ``weight`` and ``nodes``."""
    trees = trees.sort_by("tree_id")
    nodes = pa.Table.from_struct_array(pc.list_flatten(trees["nodes"]))
    unknown = set(pc.unique(nodes["feature"]).to_pylist()) - {None, *features}
    if unknown:
        raise ValueError(
            f"The model tests features that are not available: {sorted(unknown)}."
        )
    indexed = nodes.drop_columns("feature").append_column(
        "feature", pc.index_in(nodes["feature"], pa.array(features))
    )
    sizes = pc.list_value_length(trees["nodes"]).to_numpy()
    return TreeEnsemble.of(
        features,
        indexed,
        sizes,
        trees["weight"].to_numpy(),
        trees["tree_id"][0].as_py(),
    )


def _deserialize_blocks(
    blocks: Iterable[Block], resident: int
) -> Iterator[TreeEnsemble]:
    """Yield each block as an ensemble, caching at most ``resident`` nodes in memory.

    Blocks beyond that limit are evicted after use and reloaded from the executor's copy when next needed.
    """
    for block in blocks:
        yield TreeEnsemble(**block.trees.value)
        resident -= block.nodes
        if resident < 0:
            vars(block.trees).pop("_value", None)
