"""Configure, train and persist the three yield regressors."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.domain import SEED, TARGET
from yieldframe.functions.arrays import vector
from yieldframe.models.bins import BINS, VECTOR, FeatureBins
from yieldframe.models.deep_forest import DeepForest
from yieldframe.models.shallow_trees import ShallowTreeTrainer, TrainingSubsets
from yieldframe.models.splits import Splitter
from yieldframe.models.trees import (
    BLOCK_NODES,
    LEAF,
    Block,
    Cut,
    TreeEnsemble,
    TreeModel,
    load_models,
)
from yieldframe.runtime import get_option, scratch_folder
from yieldframe.sources.storage import Folder
from yieldframe.sources.tables import SAVED_TREES

FOREST, BOOSTING = "forest", "boosting"
# MLlib's maximum tree depth, used when the requested depth is unlimited.
DEEPEST_TREE = 30
FEWEST_TREES_PER_FIT = 10
# Expected fraction of distinct rows in a bootstrap sample. Forests sample it without replacement, because MLlib counts
# a row sampled twice as two rows, which would let it satisfy a two-row leaf minimum on its own.
BOOTSTRAP_SHARE = 0.632
# The boosted trees, or forest split levels, built since MLlib's last checkpoint are serialised into every task.
CHECKPOINT_INTERVAL = 4
# Above this depth and row count, MLlib spends far longer on a forest's node histograms than on the rows.
DEEP_FOREST_DEPTH, DEEP_FOREST_ROWS = 10, 25_000
# Up to this depth, the histograms for an entire tree level take only a few megabytes.
SHALLOW_DEPTH = 10

_ESTIMATORS = {FOREST: RandomForestRegressor, BOOSTING: GBTRegressor}
# Read schema for the node table of a saved MLlib ensemble.
_SAVED_NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, rawCount: bigint, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters. None means not applicable to the ``family`` or, for ``max_depth``, unlimited."""

    family: str
    trees: int
    max_depth: int | None
    min_split: int | None = None
    min_leaf: int | None = None
    learning_rate: float | None = None
    row_share: float | None = None
    feature_share: float | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        get_option(_ESTIMATORS, self.family, "model family")

    @property
    def depth(self) -> int:
        """The effective maximum tree depth."""
        return DEEPEST_TREE if self.max_depth is None else self.max_depth

    @property
    def steps(self) -> int:
        """The number of sequential passes over the data. A forest trains one level of all its trees per pass."""
        return self.depth * (1 if self.family == FOREST else self.trees)

    @property
    def drawn_share(self) -> float:
        """The fraction of rows sampled for each tree."""
        return self.row_share or (BOOTSTRAP_SHARE if self.family == FOREST else 1.0)

    @property
    def shallow(self) -> bool:
        """Whether level-wise training applies. It samples features per tree, whereas forests sample them per split."""
        return self.depth <= SHALLOW_DEPTH and (
            self.family == BOOSTING or self.feature_share in (None, 1)
        )

    def limited(self, trees: int, max_depth: int | None = None) -> "Settings":
        """Return a copy with the tree count capped at ``trees`` and the depth capped at ``max_depth``, if given."""
        depth = self.max_depth if max_depth is None else min(self.depth, max_depth)
        return replace(self, trees=min(self.trees, trees), max_depth=depth)

    def parts(self) -> list[range]:
        """Return the tree index range of each fit. MLlib holds a fit in memory, so deep forests need several."""
        batch_size = (
            max(FEWEST_TREES_PER_FIT, BLOCK_NODES >> (self.depth + 1))
            if self.family == FOREST
            else self.trees
        )
        return [
            range(start, min(start + batch_size, self.trees))
            for start in range(0, self.trees, batch_size)
        ]

    def widened(self, others: Sequence["Settings"]) -> "Settings":
        """Return the smallest settings that cover these and any ``others`` that differ only in stopping criteria.

        Each boosted tree depends on the full trees before it, so boosting can only be truncated by tree count.
        """
        limit_fields = (
            ("trees", "max_depth", "min_split") if self.family == FOREST else ("trees",)
        )
        limits = {name: getattr(self, name) for name in limit_fields}
        compatible = [
            self,
            *(other for other in others if replace(other, **limits) == self),
        ]
        depths = [config.max_depth for config in compatible]
        min_splits = [config.min_split for config in compatible]
        return replace(
            self,
            trees=max(config.trees for config in compatible),
            max_depth=None if None in depths else max(depths),
            min_split=None if None in min_splits else min(min_splits),
        )

    def splitter(self, bins: FeatureBins) -> Splitter:
        """Create a node splitter for ``bins`` with this model's stopping criteria."""
        return Splitter(
            tuple(len(cuts) + 2 for cuts in bins.cuts),
            self.depth,
            self.min_split or 0,
            self.min_leaf or 1,
        )

    def estimator(
        self, part: range, bins: FeatureBins
    ) -> RandomForestRegressor | GBTRegressor:
        """Create the MLlib estimator for one of the ``parts``."""
        common_params = {
            "featuresCol": VECTOR,
            "labelCol": TARGET,
            "maxBins": bins.most_bins,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf or 1,
            "subsamplingRate": self.drawn_share,
            "featureSubsetStrategy": (
                "all" if self.feature_share in (None, 1) else str(self.feature_share)
            ),
            "checkpointInterval": CHECKPOINT_INTERVAL,
            "seed": self.seed + part.start,
        }
        if self.family == FOREST:
            # Cache each row's node ID to avoid sending the partial trees with every task.
            return RandomForestRegressor(
                numTrees=len(part), bootstrap=False, cacheNodeIds=True, **common_params
            )
        # MLlib fits each tree to twice the residual, so halve the step size to get the usual learning rate.
        return GBTRegressor(
            maxIter=len(part), stepSize=self.learning_rate / 2, **common_params
        )


MODELS = {
    "random_forest": Settings(FOREST, 200, 20, min_split=2, min_leaf=2),
    "gradient_boosting": Settings(
        BOOSTING, 200, 5, learning_rate=0.1, row_share=0.8, feature_share=1.0
    ),
    "sampled_boosting": Settings(
        BOOSTING, 150, 10, learning_rate=0.1, row_share=0.8, feature_share=0.8
    ),
}


class FittedTrees(NamedTuple):
    """The fitted trees for one part of a model, plus each tree's depth if ``max_depth`` was unlimited."""

    blocks: Sequence[Block]
    depths: Sequence[int]


def grow(
    rows: DataFrame, bins: FeatureBins, settings: Settings, part: range
) -> FittedTrees:
    """Fit one part of a model to rows that have a binned feature vector."""
    is_deep = (
        settings.family == FOREST
        and settings.depth > DEEP_FOREST_DEPTH
        and settings.feature_share in (None, 1)
    )
    fit_fn = (
        _fit_by_branch
        if is_deep and rows.count() > DEEP_FOREST_ROWS
        else _fit_with_mllib
    )
    return fit_fn(rows, bins, settings, part)


def fit_by_level(
    subsets: TrainingSubsets, bins: FeatureBins, settings: Settings
) -> list[FittedTrees]:
    """Fit a complete model of ``shallow`` trees to each subset using level-wise training."""
    trainer = ShallowTreeTrainer(
        settings.splitter(bins),
        settings.drawn_share,
        settings.feature_share or 1.0,
        settings.seed,
    )
    if settings.family == FOREST:
        weights = np.full(settings.trees, 1 / settings.trees)
        models = trainer.forests(subsets, settings.trees)
    else:
        # As in MLlib, the first tree has full weight.
        weights = np.array([1.0, *[settings.learning_rate] * (settings.trees - 1)])
        models = trainer.boosted(subsets, weights)
    spark = subsets.rows.sparkSession
    trees_per_block = max(1, BLOCK_NODES >> (settings.depth + 1))
    spans = [
        slice(start, start + trees_per_block)
        for start in range(0, settings.trees, trees_per_block)
    ]
    return [
        FittedTrees(
            [
                _build_tree_block(spark, bins, trees[span], weights[span], span.start)
                for span in spans
            ],
            [],
        )
        for trees in models
    ]


def _fit_by_branch(
    rows: DataFrame, bins: FeatureBins, settings: Settings, part: range
) -> FittedTrees:
    forest = DeepForest(
        settings.splitter(bins), part, settings.drawn_share, settings.seed
    )
    blocks = []
    depths = []
    for trees in forest.grow(rows, BLOCK_NODES):
        weights = np.full(len(trees), 1 / settings.trees)
        blocks.append(
            _build_tree_block(
                rows.sparkSession, bins, trees, weights, part[len(depths)]
            )
        )
        depths += [int(tree["depth"].max()) for tree in trees]
    return FittedTrees(blocks, depths if settings.max_depth is None else [])


def _build_tree_block(
    spark: SparkSession,
    bins: FeatureBins,
    trees: list[np.ndarray],
    weights: np.ndarray,
    first: int,
) -> Block:
    """Build a block from trees, converting their split bins to raw feature thresholds."""
    nodes = np.concatenate(trees)
    sizes = np.array([len(tree) for tree in trees])
    fields = {
        "feature": pa.array(nodes["feature"], mask=nodes["feature"] == LEAF),
        "threshold": bins.thresholds(nodes["feature"], nodes["bin"]),
        "left_node": nodes["left"],
        "right_node": nodes["left"] + 1,
        "leaf_value": nodes["value"],
        "cover": nodes["cover"],
    }
    return Block.of(
        spark, TreeEnsemble.of(bins.features, pa.table(fields), sizes, weights, first)
    )


def _fit_with_mllib(
    rows: DataFrame, bins: FeatureBins, settings: Settings, part: range
) -> FittedTrees:
    spark = rows.sparkSession
    model = settings.estimator(part, bins).fit(rows)
    weights = np.array(
        [1 / settings.trees] * len(part)
        if settings.family == FOREST
        else model.treeWeights
    )
    trees_per_block = max(1, len(part) * BLOCK_NODES // model.totalNumNodes)
    blocks = []
    with scratch_folder(spark) as path:
        model.save(path)
        saved_df = (
            spark.read.schema(_SAVED_NODES)
            .parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
        )
        for start in range(0, len(part), trees_per_block):
            block_weights = weights[start : start + trees_per_block]
            nodes, sizes = _convert_mllib_nodes(
                saved_df.filter(
                    F.col("treeID").between(start, start + len(block_weights) - 1)
                ),
                bins,
            )
            ensemble = TreeEnsemble.of(
                bins.features, nodes, sizes, block_weights, part[start]
            )
            # MLlib's minimum split size is fixed at twice the minimum leaf size; post-pruning gives equivalent trees.
            blocks.append(Block.of(spark, ensemble.pruned(settings.min_split or 0)))
    return FittedTrees(
        blocks,
        [tree.depth for tree in model.trees] if settings.max_depth is None else [],
    )


def _convert_mllib_nodes(
    saved_df: DataFrame, bins: FeatureBins
) -> tuple[pa.Table, np.ndarray]:
    """Return MLlib nodes as a sorted Arrow table with raw feature thresholds, plus each tree's node count."""
    nodes_df = saved_df.selectExpr(
        *("treeID", "id", "leftChild AS left_node", "rightChild AS right_node"),
        *(
            "prediction AS leaf_value",
            "rawCount AS cover",
            "if(leftChild < 0, NULL, split.featureIndex) AS feature",
        ),
        "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS bin",
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    thresholds = bins.thresholds(
        table["feature"].fill_null(0).to_numpy(), table["bin"].to_numpy()
    )
    return (
        table.append_column("threshold", [thresholds]),
        np.unique(table["treeID"], return_counts=True)[1],
    )


@dataclass(frozen=True)
class YieldModel:
    """A trained regressor: its trees, including their ordered feature list, and its training settings.

    If the depth was unlimited, ``depth_reached`` is the depth of the deepest tree. Undefined feature values,
    such as the logarithm of zero CO2, follow the right branch of a split.
    """

    trees: TreeModel
    settings: Settings
    depth_reached: int | None = None

    @classmethod
    def of(
        cls, parts: Sequence[FittedTrees], features: Sequence[str], settings: Settings
    ) -> "YieldModel":
        """Assemble a model from its fitted parts."""
        blocks = [block for part in parts for block in part.blocks]
        depths = [depth for part in parts for depth in part.depths]
        if DEEPEST_TREE in depths:
            logging.getLogger(__name__).warning(
                "Trees of unlimited depth were stopped at depth %d.", DEEPEST_TREE
            )
        return cls(
            TreeModel(tuple(features), blocks.copy), settings, max(depths, default=None)
        )

    def prediction(self) -> Column:
        """Return the yield predicted from a row's feature columns, clipped to be non-negative."""
        return F.greatest(
            self.trees.add_up(TreeEnsemble.predict, vector(self.trees.features)),
            F.lit(0.0),
        )

    def predict(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add the prediction to ``df`` as ``output_column``."""
        return df.withColumn(output_column, self.prediction())

    def predictions_within(
        self, submodels: Sequence[Settings], bins: FeatureBins | None = None
    ) -> Column:
        """Return an array with a prediction for each of the ``submodels``, which must be truncations of this model.

        If the training ``bins`` are given, read each row's bin indices, which is far cheaper than reading its features.
        """
        if any(
            config.widened([self.settings]) != self.settings for config in submodels
        ):
            raise ValueError(
                "Only models that stop growing earlier than this one can be read off it."
            )

        def to_cut(config: Settings) -> Cut:
            scale = (
                self.settings.trees / config.trees if config.family == FOREST else 1.0
            )
            depth = (
                None
                if config.max_depth == self.settings.max_depth
                else config.max_depth
            )
            min_split = (
                0
                if config.min_split == self.settings.min_split
                else config.min_split or 0
            )
            return Cut(config.trees, depth, min_split, scale)

        staged_predict = partial(
            TreeEnsemble.predict_cuts, cuts=[to_cut(config) for config in submodels]
        )
        if bins is None:
            predict_block = staged_predict
            inputs = vector(self.trees.features)
        else:
            predict_block = lambda block, rows: staged_predict(
                block, bins.stand_ins(rows)
            )
            inputs = F.col(BINS)
        raw_predictions = self.trees.add_up(predict_block, inputs, "array<double>")
        return F.transform(raw_predictions, lambda value: F.greatest(value, F.lit(0.0)))

    def save(self, folder: Folder) -> None:
        """Write the trees using the schema of externally trained models, then the features and settings."""
        folder.write_table(
            "trees", self.trees.table(folder.spark, self.settings.family)
        )
        metadata = {
            "features": list(self.trees.features),
            "depth_reached": self.depth_reached,
        }
        folder.write_document("model", {**metadata, "settings": asdict(self.settings)})

    @classmethod
    def load(cls, folder: Folder) -> "YieldModel":
        """Load a model written by ``save``."""
        metadata = folder.document("model")
        settings = Settings(**metadata["settings"])
        models = load_models(
            folder.table("trees", SAVED_TREES.schema), metadata["features"]
        )
        return cls(models[settings.family], settings, metadata["depth_reached"])
