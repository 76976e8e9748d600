"""Partition a corpus into contiguous id ranges with roughly equal amounts of text.

Spark's range partitioner balances rows rather than bytes and samples different boundaries on each run. These
boundaries depend only on the data, so reruns and task retries group the same documents together.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.expressions import count_below
from yieldframe.operators.ordering import OrderedGroups, with_row_number
from yieldframe.runtime import Store, scratch_tables, store

# Maximum number of boundaries inlined in the query plan. Above this they stay in a table; the ranges are identical.
MAX_LISTED_RANGES = 50_000
# Fixed per-row overhead, counted even when the text is empty.
ROW_BYTES = 64
MARKS_PER_RANGE = 32


@dataclass(frozen=True)
class IdRanges:
    """``docs`` in ``count`` ranges, with a zero-based ``range`` and an ``opens_range`` flag on each range's first id."""

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, range_bytes: int) -> "IdRanges":
        """Build as many ranges as needed, each with about ``range_bytes`` of text excluding its first document.

        Each document gets sample points (``marks``) in proportion to its size, rounded using the hash of its id. With
        the samples sorted by id, a range starts at the lowest id and after every ``MARKS_PER_RANGE`` samples. Ids
        must be unique and non-null. Empty input produces one empty range.
        """
        doc_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
        )
        rounding_offset = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
        sample_count = F.floor(
            doc_bytes * MARKS_PER_RANGE / range_bytes + rounding_offset
        )
        with scratch_tables(docs.sparkSession) as scratch:
            marks = scratch(docs.select("doc_id", sample_count.alias("marks")))
            total_samples, min_id = marks.agg(
                F.zeroifnull(F.sum("marks")), F.zeroifnull(F.min("doc_id"))
            ).first()
            if total_samples <= MAX_LISTED_RANGES * MARKS_PER_RANGE:
                return cls(*_assign_ranges_by_search(docs, marks, min_id))
            return cls(*_assign_ranges_by_join(docs, marks, min_id, scratch))


def _assign_ranges_by_search(
    docs: DataFrame, marks: DataFrame, lowest: int
) -> tuple[DataFrame, int]:
    """Collect the sampled ids and look up each document's range in the boundary list. No text is shuffled."""
    sampled = marks.filter(F.col("marks") > 0).toArrow().sort_by("doc_id")
    sample_ids = sampled["doc_id"].to_numpy().repeat(sampled["marks"].to_numpy())
    starts = np.union1d([lowest], sample_ids[MARKS_PER_RANGE::MARKS_PER_RANGE])
    range_id = count_below(
        _bigint_array_lit(np.append(starts[1:] - 1, 2**63 - 1)), F.col("doc_id")
    )
    is_range_start = _bigint_array_lit(starts)[F.col("range")] == F.col("doc_id")
    return docs.withColumn("range", range_id).withColumn(
        "opens_range", is_range_start
    ), len(starts)


def _assign_ranges_by_join(
    docs: DataFrame, marks: DataFrame, lowest: int, scratch: Store
) -> tuple[DataFrame, int]:
    """Number the samples and boundaries in Spark, forward-fill the range numbers in id order, and join on id."""
    sampled_df = marks.filter(F.col("marks") > 0)
    exploded_df = scratch(
        sampled_df.select(
            "doc_id", F.explode(F.sequence(F.lit(1), "marks")).alias("mark")
        )
    )
    bounds_df = with_row_number(exploded_df, [], ["doc_id", "mark"], "position").filter(
        F.col("position") % MARKS_PER_RANGE == 0
    )
    start_id = F.when(F.col("position") == 0, lowest).otherwise(F.col("doc_id"))
    starts_df = scratch(bounds_df.select(start_id.alias("doc_id")).distinct())
    ids_df = marks.join(
        with_row_number(starts_df, [], ["doc_id"], "range"), "doc_id", "left"
    )
    flagged_df = scratch(
        ids_df.select(
            "doc_id",
            F.col("range").cast("int"),
            F.isnotnull("range").alias("opens_range"),
        )
    )
    assignments_df = store(
        OrderedGroups.of(flagged_df, [], ["doc_id"]).carried(["range"]).result()
    )
    return docs.join(assignments_df, "doc_id"), starts_df.count()


def _bigint_array_lit(ids: np.ndarray) -> Column:
    return F.split(F.lit(",".join(map(str, ids))), ",").cast("array<bigint>")
