"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Negatives that score at least as high as the positive are often mislabelled, and those far below it give no training
signal, so each positive defines a score window. Vectors are quantized to integers by rounding down, which makes scores
and ties deterministic across machines.

Rows are hash-partitioned into shards by id, which avoids skew from common labels or duplicate vectors, and anchors are
partitioned into blocks. Each task indexes one shard and runs an exact search for one block; the per-shard results are
then merged into a global top-k. The search runs once for positives and once for the negatives in their score windows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldframe.llm.documents import EMBEDDINGS_SCHEMA, select_and_cast
from yieldframe.llm.multi_index import (
    HIGHEST,
    LOWEST,
    Codebooks,
    MultiIndex,
    LabelledVectors,
    ScoreWindows,
    fit_codebooks,
)
from yieldframe.runtime import parallelism, scratch_tables, create_small_df, store

# Approximate limits on the vector components in a task's shard and block, and the target rows per index cell.
SHARD_COMPONENTS = 1 << 22
BLOCK_COMPONENTS = 1 << 21
CELL_ROWS = 128
# The inner product of two vectors with squared norms below this limit cannot overflow a bigint.
_MAX_SQUARE = 2.0**62
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"
_TRIPLETS = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class _ShardedSearch:
    """Distributed search over materialized ``rows`` split into ``shards``, with anchors split into ``blocks``."""

    rows: DataFrame
    codebooks: Codebooks
    shards: int
    blocks: int

    def best(self, anchors: DataFrame, size: int, same_label: bool) -> DataFrame:
        """Return the top ``size`` rows by ``rank`` in each of the anchors' score ``windows``."""
        codebooks = self.codebooks

        def explode_buckets(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        def hash_bucket(count: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), F.lit(count))

        corpus = self.rows.withColumn("shard", hash_bucket(self.shards)).withColumn(
            "block", explode_buckets(self.blocks)
        )
        queries = anchors.withColumn("block", hash_bucket(self.blocks)).withColumn(
            "shard", explode_buckets(self.shards)
        )
        combined = corpus.unionByName(queries, allowMissingColumns=True)
        tasks = combined.withColumn(
            "task", (F.col("block") * self.shards + F.col("shard")).cast("int")
        )
        by_task = tasks.repartitionById(self.shards * self.blocks, "task").groupBy(
            "task"
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "found_id"
        )
        matches = by_task.applyInArrow(
            lambda table: _search_shard(table, codebooks, size, same_label), _FOUND
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= size
        )


@dataclass(frozen=True)
class NegativeMiner:
    """Mines hard negatives that score within a percentage range of a positive's score.

    Each anchor gets up to ``positives`` positives, each with up to ``negatives`` negatives. Components are multiplied
    by ``scale`` and rounded down, and the score is the inner product with the anchor. Codebooks are fitted on at most
    ``max_examples`` rows; they affect only search cost, not results.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256.0
    max_examples: int = 8192

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.max_examples) < 1:
            raise ValueError(
                "positives, negatives and max_examples must be at least 1."
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The percentages must be in order and from 0 to 100.")

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id`` and both scores for each triplet.

        ``is_anchor`` is a predicate on ``vec_id`` and ``label``. Positives are the top-scoring other rows with the
        anchor's label; negatives are the top-scoring rows with a different label in the positive's score window. Ties
        are broken by lowest id. A positive with an empty window, such as one scoring below 0, produces no rows. Empty
        input returns no rows.

        Rows are dropped if they have a null id, label or vector, a null or non-finite component, or values so large
        that a score could overflow a bigint. Rows are deduplicated by id, keeping the greatest (vector, label). Short
        and empty vectors are zero-padded. Other columns are ignored, regardless of name.
        """
        spark = embeddings.sparkSession
        with scratch_tables(spark) as store_step:
            rows = store_step(
                self._integer_rows(embeddings).withColumn("is_anchor", is_anchor)
            )
            counts = F.count("*"), F.count_distinct("vec_id"), F.count_if("is_anchor")
            n_rows, n_ids, n_anchors, width = rows.agg(
                *counts, F.greatest(F.max(F.size("vector")), F.lit(2))
            ).first()
            if not n_anchors:
                return create_small_df(spark, [], _TRIPLETS)
            if n_ids < n_rows:
                deduplicated = rows.groupBy("vec_id").agg(
                    F.max(F.struct("vector", "label", "is_anchor")).alias("row")
                )
                rows = store_step(deduplicated.select("vec_id", "row.*"))
            search = self._plan(rows, n_ids, n_anchors, width)
            anchors = rows.filter("is_anchor")
            unbounded = _window(*map(F.lit, (None, None, LOWEST + 1, HIGHEST)))
            positives = search.best(
                anchors.withColumn("windows", F.array(unbounded)),
                self.positives,
                same_label=True,
            )
            negatives = search.best(
                anchors.join(self._windows(positives), "vec_id"),
                self.negatives,
                same_label=False,
            )
            triplets = negatives.withColumnsRenamed(
                {"found_id": "negative_id", "score": "negative_score"}
            )
            return store(
                triplets.select(*(field.split()[0] for field in _TRIPLETS.split(", ")))
            )

    def _integer_rows(self, embeddings: DataFrame) -> DataFrame:
        # A null or non-finite component makes the squared norm null or non-finite, so the filter drops that row too.
        sq_norm = F.aggregate(
            "embedding",
            F.lit(0.0),
            lambda acc, x: acc + F.pow(F.abs(x * self.scale) + 1, 2),
        )
        valid = (
            select_and_cast(embeddings, EMBEDDINGS_SCHEMA)
            .dropna(subset=["vec_id", "label"])
            .filter(sq_norm < _MAX_SQUARE)
        )
        quantized = F.transform(
            "embedding", lambda x: F.floor(x * self.scale).cast("int")
        )
        return valid.select("vec_id", "label", quantized.alias("vector"))

    def _plan(
        self, rows: DataFrame, count: int, n_anchors: int, width: int
    ) -> _ShardedSearch:
        """Plan the largest shards that fit in a task (they prune best) and enough blocks to keep all cores busy."""
        n_shards = math.ceil(count * width / SHARD_COMPONENTS)
        min_blocks = min(n_anchors, math.ceil(parallelism(rows) / n_shards))
        sample_size = max(1, min(self.max_examples, SHARD_COMPONENTS // width))
        sample = (
            rows.orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .select("vector")
            .toArrow()
        )
        n_centroids = max(2, round(math.sqrt(count / n_shards / CELL_ROWS)))
        codebooks = fit_codebooks(_to_matrix(sample["vector"], width), n_centroids)
        return _ShardedSearch(
            rows,
            codebooks,
            n_shards,
            max(min_blocks, math.ceil(n_anchors * width / BLOCK_COMPONENTS)),
        )

    def _windows(self, positives: DataFrame) -> DataFrame:
        """Collect each anchor's non-empty ``windows``: integer ranges set by percentages of each positive's score."""
        score = F.col("score").cast("decimal(20, 0)")
        bounds = F.ceil(score * self.min_percent / 100), F.floor(
            score * self.max_percent / 100
        )
        window = _window(F.col("found_id"), F.col("score"), *bounds)
        by_anchor = positives.filter(bounds[0] <= bounds[1]).groupBy(
            F.col("anchor_id").alias("vec_id")
        )
        return by_anchor.agg(F.collect_list(window).alias("windows"))


def _window(*fields: Column) -> Column:
    return F.struct(*fields).cast(
        "struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>"
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int32)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(
    table: pa.Table, codebooks: Codebooks, size: int, same_label: bool
) -> pa.Table:
    """Return a shard's top matches for the anchors in ``table``, which are the rows with non-null ``windows``."""
    width = sum(centroids.shape[1] for centroids in codebooks)
    shard, anchors = (
        table.filter(predicate(table["windows"]))
        for predicate in (pc.is_null, pc.is_valid)
    )
    rows, queries = (
        LabelledVectors(
            part["vec_id"].to_numpy(),
            part["label"].to_numpy(),
            _to_matrix(part["vector"], width),
        )
        for part in (shard, anchors)
    )
    counts = pc.list_value_length(anchors["windows"]).to_numpy()
    flat_windows = pc.list_flatten(anchors["windows"])
    positive_ids, positive_scores, lows, highs = flat_windows.combine_chunks().flatten()
    windows = ScoreWindows(counts, lows.to_numpy(), highs.to_numpy(), size)
    MultiIndex(rows, codebooks).search(queries, windows, same_label)
    window_idx, match_idx = np.nonzero(windows.scores > LOWEST)
    return pa.table(
        {
            "anchor_id": queries.ids.repeat(counts)[window_idx],
            "positive_id": positive_ids.take(window_idx),
            "positive_score": positive_scores.take(window_idx),
            "found_id": windows.ids[window_idx, match_idx],
            "score": windows.scores[window_idx, match_idx],
        }
    )
