"""Deterministic sampling based on a seed and row IDs, independent of partitioning and row order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.domain import ROW_ID, SEED
from yieldframe.functions.numeric import uniform
from yieldframe.operators.ordering import with_row_number
from yieldframe.runtime import materialize


def oversampling_fraction(min_rows: int, total: int) -> float:
    """Return a sampling fraction that yields at least ``min_rows`` of ``total`` rows, with failure rate below 1e-20."""
    return (min_rows + 10 * math.sqrt(min_rows) + 100) / max(total, 1)


def sample_rows(
    df: DataFrame, n: int, seed: int = SEED, row_id: str = ROW_ID
) -> DataFrame:
    """Return a uniform random sample of exactly ``n`` rows, numbered by ``draw_no``.

    With fewer than ``n`` rows, include each once and sample the rest with replacement. Empty input returns no rows.
    """
    if n <= 0:
        raise ValueError(f"The sample size must be positive, not {n}.")
    total = df.count()
    candidates = df.withColumn("_lot", uniform(seed, row_id)).filter(
        F.col("_lot") < oversampling_fraction(n, total)
    )
    shuffled = with_row_number(
        materialize(candidates), [], ["_lot", row_id], "_position"
    )
    sampled = shuffled.select(
        (F.col("_position") + 1).alias("draw_no"), *df.columns
    ).filter(F.col("draw_no") <= n)
    if total >= n:
        return sampled
    extra_draws = df.sparkSession.range(total + 1, n + 1).select(
        F.col("id").alias("draw_no"),
        F.floor(uniform(seed, F.lit("repeat"), "id") * total).alias("_position"),
    )
    return sampled.unionByName(
        extra_draws.join(shuffled, "_position").select(*sampled.columns)
    )
