"""Isolation forest (Liu, Ting and Zhou, 2008): detect anomalies as rows isolated by few random splits."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from yieldframe.domain import INPUTS, ROW_ID, SEED
from yieldframe.functions.arrays import as_matrix, vector
from yieldframe.functions.numeric import double, uniform
from yieldframe.models.trees import Block, TreeEnsemble, TreeModel, to_ensemble
from yieldframe.operators.outliers import with_outlier_flags
from yieldframe.operators.quantiles import column_quantiles
from yieldframe.operators.sampling import oversampling_fraction
from yieldframe.runtime import materialize, spread
from yieldframe.sources.tables import SAVED_TREES

CONTAMINATION = 0.05


def flag_isolated(
    df: DataFrame, columns: Sequence[str] = INPUTS, threshold: float = CONTAMINATION
) -> DataFrame:
    """Add ``anomaly_score`` and flag the top ``threshold`` fraction of rows by score."""
    scored = materialize(with_anomaly_score(df, columns))
    (cutoff,) = column_quantiles(scored, ["anomaly_score"], [1 - threshold])[
        "anomaly_score"
    ]
    return with_outlier_flags(
        scored, {"isolation_forest": F.col("anomaly_score") > double(cutoff)}
    )


def with_anomaly_score(
    df: DataFrame,
    columns: Sequence[str],
    num_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``anomaly_score`` from 0 (normal) to 1 (anomalous). Null features are treated as 0."""
    total_rows = df.count()
    sample_size = min(rows_per_tree, total_rows)
    if sample_size < 2:
        return df.withColumn("anomaly_score", F.lit(0.5))
    features = vector(F.coalesce(name, F.lit(0)) for name in columns)

    # Downsample first to avoid generating a random number for every (row, tree) pair.
    sample_pool = df.where(
        uniform(seed, ROW_ID)
        < oversampling_fraction(num_trees * sample_size, total_rows)
    )
    samples = (
        sample_pool.select(
            ROW_ID,
            features.alias("point"),
            F.explode(F.sequence(F.lit(1), F.lit(num_trees))).alias("tree_id"),
        )
        .withColumn("lot", uniform(seed, "tree_id", ROW_ID))
        .where(
            F.col("lot")
            < oversampling_fraction(
                sample_size, min(total_rows, num_trees * sample_size)
            )
        )
    )
    forest = _fit_isolation_forest(samples, columns, sample_size, num_trees, seed)
    model = TreeModel(forest.features, lambda: [Block.of(df.sparkSession, forest)])
    mean_depth = model.add_up(TreeEnsemble.predict, features)
    return spread(df).withColumn(
        "anomaly_score", F.pow(2.0, -mean_depth / _expected_depth(sample_size))
    )


def _fit_isolation_forest(
    samples: DataFrame,
    columns: Sequence[str],
    sample_size: int,
    num_trees: int,
    seed: int,
) -> TreeEnsemble:
    """Fit the trees in parallel. The resulting ensemble predicts a row's mean path length."""
    schema = to_arrow_schema(SAVED_TREES.schema)

    def fit_tree(rows: pa.Table) -> pa.Table:
        tree_id = rows["tree_id"][0].as_py()
        points = as_matrix(rows.sort_by("lot")["point"][:sample_size], len(columns))
        nodes = _fit_isolation_tree(
            points, columns, np.random.default_rng([seed, tree_id])
        )
        return pa.Table.from_pylist(
            [
                {
                    "tree_id": tree_id,
                    "model": "",
                    "weight": 1 / num_trees,
                    "nodes": nodes,
                }
            ],
            schema,
        )

    return to_ensemble(
        samples.groupBy("tree_id").applyInArrow(fit_tree, SAVED_TREES.schema).toArrow(),
        columns,
    )


def _fit_isolation_tree(
    sample: np.ndarray, columns: Sequence[str], rng: np.random.Generator
) -> list[dict]:
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    for points, depth in queue:
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_axes = np.flatnonzero(low < high)
        if depth == max_depth or not splittable_axes.size:
            nodes.append(
                {
                    "leaf_value": depth + _expected_depth(len(points)),
                    "cover": len(points),
                }
            )
            continue
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        split_value = min(
            rng.uniform(low[axis], high[axis]), np.nextafter(high[axis], -np.inf)
        )
        children = {"left_node": len(queue), "right_node": len(queue) + 1}
        nodes.append(
            {
                "feature": columns[axis],
                "threshold": split_value,
                **children,
                "cover": len(points),
            }
        )
        left_mask = points[:, axis] <= split_value
        queue += [(points[left_mask], depth + 1), (points[~left_mask], depth + 1)]
    return nodes


def _expected_depth(n: int) -> float:
    """Return the average path length needed to isolate one of ``n`` points with random splits."""
    return (
        n - 1.0 if n <= 2 else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    )
