"""Exact k-nearest-neighbour (KNN) imputation without an all-pairs comparison.

Rows are partitioned into cells by a k-d tree built on a bounded sample. Each missing value is a query that first
searches the sample for an upper bound on the distance to its k-th nearest donor, then searches all cells within
that radius. Skewed cells are split across tasks, and duplicate rows are capped to limit the search cost.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from yieldframe.domain import INPUTS, ROW_ID, TARGET
from yieldframe.functions.arrays import as_matrix, as_vectors, group_batches, vector
from yieldframe.functions.numeric import add_up, double, uniform
from yieldframe.operators.cell_search import CANDIDATE_SCHEMA, search_cell, search_radii
from yieldframe.operators.columns import summarise
from yieldframe.operators.joins import lookup_join, measured
from yieldframe.operators.split_tree import GROUP_AXIS, SplitTree
from yieldframe.runtime import materialize, parallelism, create_small_df, union_all

NEIGHBOURS = 5
CELL_ROWS = 100_000
MAX_CELLS = 20_000
SAMPLE_PER_CELL = 50
# Size of the sample used to bound the search radius: rows per cell and measure, and the cap per measure.
BOUNDING_PER_CELL = 500
MAX_BOUNDING_ROWS = 250_000
# A visit to a cell costs about as much as shuffling and indexing this many donors.
DONORS_PER_VISIT = 8

_GAP = [ROW_ID, "wanted"]


def compute_knn_imputations(
    df: DataFrame,
    columns: Sequence[str] = INPUTS,
    extra_features: Sequence[str] = ("year", TARGET),
    by: str | None = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Return one row per null value in ``columns``, with its ``filled_value`` and ``donor_count``.

    Distance is Euclidean over the unscaled features present in both rows, scaled up to compensate for missing
    features. The ``k`` nearest rows that have the measure (and the same ``by`` value, if given) are averaged
    with inverse-distance weighting, breaking ties by lowest row ID. If any donors are at distance 0, only those
    are averaged. Values without donors fall back to the column mean.
    """
    features = list(dict.fromkeys([*columns, *extra_features]))
    group_columns = [by] if by else []
    group = F.col(by).cast("string") if by else F.lit("")
    rows = df.select(ROW_ID, *group_columns, *features, group.alias("group"))
    eligible_rows = (
        rows.dropna(subset="group").dropna("all", subset=features).drop(*group_columns)
    )
    point = vector([F.shiftright(F.xxhash64("group"), 12), *features])
    stats = summarise(df, [ROW_ID, *columns], rows=F.count, mean=F.avg)
    counts = [stats[name].rows for name in (ROW_ID, *columns)]

    capped_rows = _limit_duplicates(eligible_rows, k)
    donors = capped_rows.withColumn("point", point)
    nearest = _nearest_donors(
        _explode_missing_cells(donors, len(columns)),
        donors,
        1 + len(features),
        counts,
        k,
    )
    imputations = materialize(_average_donor_values(nearest))
    imputations = imputations.unionByName(
        _propagate_to_duplicates(
            imputations, capped_rows.filter(F.col("copy_no") == k), eligible_rows
        )
    )

    means = F.array(*(double(stats[name].mean) for name in columns))
    return (
        _explode_missing_cells(rows.withColumn("point", point), len(columns))
        .join(imputations, _GAP, "left")
        .select(
            ROW_ID,
            *group_columns,
            F.element_at(F.lit(list(columns)), F.col("wanted")).alias("column_name"),
            F.coalesce("filled_value", F.element_at(means, F.col("wanted"))).alias(
                "filled_value"
            ),
            F.zeroifnull("donor_count").alias("donor_count"),
        )
    )


def fill_nearest(
    df: DataFrame, columns: Sequence[str] = INPUTS, by: str | None = None
) -> DataFrame:
    """Fill nulls in ``columns`` with the values from ``compute_knn_imputations``."""
    if not columns:
        return df
    imputations = compute_knn_imputations(df, columns, by=by)
    fill_values = imputations.groupBy(ROW_ID).agg(
        *(
            F.max(
                F.when(imputations.column_name == name, imputations.filled_value)
            ).alias(f"_fill_{name}")
            for name in columns
        )
    )
    filled = df.join(fill_values, ROW_ID, "left").withColumns(
        {name: F.coalesce(name, f"_fill_{name}") for name in columns}
    )
    return materialize(filled.select(*df.columns))


def _limit_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` of each set of duplicates, numbered by ``copy_no``. Later ones can never be donors."""
    dedup_columns = [name for name in rows.columns if name != ROW_ID]
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64(*dedup_columns), *dedup_columns).orderBy(ROW_ID)
    )
    return materialize(
        rows.withColumn("copy_no", duplicate_rank).filter(F.col("copy_no") <= k)
    )


def _propagate_to_duplicates(
    imputations: DataFrame, last_retained: DataFrame, rows: DataFrame
) -> DataFrame:
    """Copy imputations from the last retained duplicate to the duplicates excluded from the search."""
    dedup_key = F.struct(*(name for name in rows.columns if name != ROW_ID)).alias(
        "content"
    )
    lookup = measured(
        last_retained.select(ROW_ID, dedup_key)
        .join(imputations, ROW_ID)
        .withColumnRenamed(ROW_ID, "last_id")
    )
    duplicates = lookup_join(
        rows.select(ROW_ID, dedup_key), lookup, ["content"], "inner"
    )
    return duplicates.filter(F.col(ROW_ID) > F.col("last_id")).select(
        *imputations.columns
    )


def _average_donor_values(nearest: DataFrame) -> DataFrame:
    distance = F.col("distance")
    value = F.col("value")
    weight = F.try_divide(F.lit(1.0), distance)
    mean = F.coalesce(
        F.avg(F.when(distance == 0, value)),
        F.try_divide(F.sum(weight * value), F.sum(weight)),
    )
    return nearest.groupBy(*_GAP).agg(
        mean.alias("filled_value"), F.count("*").cast("int").alias("donor_count")
    )


def _explode_missing_cells(rows: DataFrame, num_measures: int) -> DataFrame:
    """Return one row per null in a point's first ``num_measures`` features, with its axis index in ``wanted``."""
    axes = F.explode(F.sequence(F.lit(1), F.lit(num_measures)))
    return rows.withColumn("wanted", axes).filter(F.get("point", "wanted").isNull())


def _nearest_donors(
    queries: DataFrame, donors: DataFrame, width: int, counts: Sequence[int], k: int
) -> DataFrame:
    """Find each query's ``k`` nearest donors. ``counts`` holds the row count, then each measure's non-null count.

    A query with nulls on the tree's main split axes has to visit many cells. If those visits would cost
    more than reshuffling the donors, such queries use a dedicated tree that excludes those axes.
    """
    num_cells = min(MAX_CELLS, max(parallelism(donors), counts[0] // CELL_ROWS))
    task_rows = 2 * min(CELL_ROWS, max(SAMPLE_PER_CELL, counts[0] // num_cells))
    # Target the same sample size for each measure, so that sparse measures get equally tight distance bounds.
    fractions = [
        min(num_cells * BOUNDING_PER_CELL, MAX_BOUNDING_ROWS) / max(count, 1)
        for count in counts
    ]
    sample_prob = F.array_max(
        F.array(
            *(
                F.when(F.get("point", axis).isNotNull(), fraction)
                for axis, fraction in enumerate(fractions)
            )
        )
    )
    in_uniform_sample = (
        random_value := uniform(0, ROW_ID)
    ) < num_cells * SAMPLE_PER_CELL / max(counts[0], 1)
    donor_sample = (
        donors.filter(in_uniform_sample | (random_value < sample_prob))
        .select(ROW_ID, "group", "point", in_uniform_sample.alias("even"))
        .toArrow()
    )
    tree_sample = as_matrix(donor_sample.filter(donor_sample["even"])["point"], width)

    default_tree = SplitTree(tree_sample, SAMPLE_PER_CELL)
    query_indices, _ = default_tree.visits(
        tree_sample, np.full(len(tree_sample), GROUP_AXIS), None
    )
    masks, visit_counts = np.unique(
        default_tree.blind_spots(tree_sample)[query_indices], return_counts=True
    )
    dedicated_masks = [
        int(mask)
        for mask in masks[visit_counts * DONORS_PER_VISIT > len(tree_sample)]
        if mask
    ]

    null_mask = F.bitwise_not(_non_null_mask(width)).bitwiseAND(default_tree.main_axes)
    query_filters = [
        ~null_mask.isin(dedicated_masks),
        *(null_mask == mask for mask in dedicated_masks),
    ]
    trees = [
        default_tree,
        *(SplitTree(tree_sample, SAMPLE_PER_CELL, mask) for mask in dedicated_masks),
    ]
    broadcast_sample = donors.sparkSession.sparkContext.broadcast(donor_sample)
    donor_indexes = _DonorCells.of(donors, trees, width, task_rows)
    return _top_k_candidates(
        union_all(
            index.candidates(queries.filter(condition), broadcast_sample, k)
            for index, condition in zip(donor_indexes, query_filters)
        ),
        k,
    )


def _non_null_mask(width: int) -> Column:
    return add_up(
        F.when(F.get("point", axis).isNull(), 0).otherwise(1 << axis)
        for axis in range(width)
    )


@dataclass(frozen=True)
class _DonorCells:
    """Spatial index of donors, labelled by their leaf cell in ``tree``, with the donor count per cell."""

    donors: DataFrame
    tree: SplitTree
    sizes: dict[int, int]
    width: int
    task_rows: int

    @classmethod
    def of(
        cls, donors: DataFrame, trees: Sequence[SplitTree], width: int, task_rows: int
    ) -> Iterator["_DonorCells"]:
        """Assign donors to cells for all trees in one pass, and record each cell's available measures in its tree."""

        @F.arrow_udf("array<long>")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            points = as_matrix(vectors, width)
            return as_vectors(np.column_stack([tree.locate(points) for tree in trees]))

        indexed_donors = materialize(
            donors.select(
                ROW_ID, "group", "point", assign_cells("point").alias("cells")
            )
        )
        assignments = indexed_donors.select(
            _non_null_mask(width).alias("offer"),
            F.posexplode("cells").alias("tree", "cell"),
        )
        stats_rows = (
            assignments.groupBy("tree", "cell")
            .agg(F.count("*"), F.bit_or("offer"))
            .collect()
        )
        cell_stats = np.array(stats_rows, dtype=np.int64).reshape(-1, 4)
        for tree_id, tree in enumerate(trees):
            _, cell_ids, sizes, non_null_masks = cell_stats[
                cell_stats[:, 0] == tree_id
            ].T
            tree.record_offers(cell_ids, non_null_masks)
            tree_donors = indexed_donors.withColumn(
                "cell", F.col("cells")[tree_id]
            ).drop("cells")
            yield cls(
                tree_donors,
                tree,
                dict(zip(cell_ids.tolist(), sizes.tolist())),
                width,
                task_rows,
            )

    def candidates(self, queries: DataFrame, sample: Broadcast, k: int) -> DataFrame:
        """Find ``k`` candidates per cell within each query's radius: the distance to its ``k``-th sampled donor."""
        tree, width = self.tree, self.width

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_table in map(
                pa.Table.from_batches, group_batches(batches, CELL_ROWS)
            ):
                radii = search_radii(query_table, sample.value, width, k)
                for batch in query_table.append_column("radius", [radii]).to_batches():
                    points = as_matrix(batch["point"], width)
                    target_axes = batch["wanted"].to_numpy()
                    for max_distances in (None, batch["radius"].to_numpy()):
                        query_indices, cell_ids = tree.visits(
                            points, target_axes, max_distances
                        )
                        yield batch.take(query_indices).append_column(
                            "cell", pa.array(cell_ids)
                        )

        query_points = queries.select(*_GAP, "group", "point")
        routed_queries = materialize(
            query_points.mapInArrow(
                route_queries,
                f"{query_points.schema.toDDL()}, radius double, cell long",
            )
        )
        task_plan, num_tasks = [], 0
        for cell_id, query_count in routed_queries.groupBy("cell").count().collect():
            query_partitions, donor_partitions = (
                math.ceil(count / self.task_rows)
                for count in (query_count, self.sizes[cell_id])
            )
            task_plan.append((cell_id, num_tasks, query_partitions, donor_partitions))
            num_tasks += query_partitions * donor_partitions

        def group_by_task(rows: DataFrame, side: str, other_side: str) -> GroupedData:
            """Hash-partition one side of each cell and replicate its rows for every partition of the other side."""
            plan_df = create_small_df(
                rows.sparkSession,
                task_plan,
                "cell long, first_task int, gap_parts int, donor_parts int",
            )
            task_id = (
                F.col("first_task")
                + F.col("gap_part") * F.col("donor_parts")
                + F.col("donor_part")
            )
            # Both sides derive from the same DataFrame; alias the columns to avoid ambiguous references.
            columns = [F.col(name).alias(name) for name in rows.columns]
            return (
                rows.join(F.broadcast(plan_df), "cell")
                .withColumn(f"{side}_part", F.pmod(F.hash(ROW_ID), f"{side}_parts"))
                .withColumn(
                    f"{other_side}_part",
                    F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
                )
                .select(*columns, task_id.alias("task"))
                .repartitionById(max(num_tasks, 1), "task")
                .groupBy("task")
            )

        return (
            group_by_task(routed_queries, "gap", "donor")
            .cogroup(group_by_task(self.donors, "donor", "gap"))
            .applyInArrow(
                lambda query_table, donor_table: search_cell(
                    query_table, donor_table, width, k
                ),
                CANDIDATE_SCHEMA,
            )
        )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*_GAP).orderBy("distance", "donor"))
    return (
        candidates.withColumn("place", rank).filter(F.col("place") <= k).drop("place")
    )
