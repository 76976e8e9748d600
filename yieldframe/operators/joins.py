"""Skew-aware joins between fact tables and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.functions.numeric import all_not_null
from yieldframe.runtime import materialize

BROADCAST_ROWS = 500_000
BROADCAST_TEXT_BYTES = 64 << 20
ROWS_PER_SALT = 200_000
MAX_SALTS = 10_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``facts`` on ``keys``. Null keys never match.

    Spark broadcasts the lookup if it is small enough; otherwise adaptive query execution (AQE) splits skewed
    partitions. This requires that both sides are shuffled for the join and that no downstream step relies on
    its partitioning, which rules out the usual aggregate-and-join-back. Joining on a temporary struct key
    meets both conditions and adds no stage to a broadcast join.
    """
    join_key = F.struct(*keys)
    attributes = (
        lookup.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    )
    return facts.withColumn("_key", join_key).join(attributes, "_key", how).drop("_key")


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count, ``rows``, is at most ``BROADCAST_ROWS``."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def measured(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and broadcast it if its row count and string size allow, to avoid shuffling the facts."""
    materialized = materialize(lookup)
    text = F.concat_ws(
        "", *(name for name, dtype in materialized.dtypes if dtype == "string")
    )
    row_count, text_bytes = materialized.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text)))
    ).first()
    return (
        broadcast_if_small(materialized, row_count)
        if text_bytes <= BROADCAST_TEXT_BYTES
        else materialized
    )


def salted_lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Salted ``lookup_join`` for stateful streaming micro-batches, where AQE skew handling is unavailable.

    A small lookup is broadcast. Otherwise the facts are counted by key, and only keys above the per-task row limit
    are salted: their facts are distributed by a hash of ``spread_by`` across replicas of the lookup row. There are
    fewer than ``MAX_SALTS`` such keys. Pass stored or materialized tables, since both are read more than once.
    """
    keys = list(keys)
    if lookup.count() <= BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), keys, "left")
    rows_per_salt = max(ROWS_PER_SALT, facts.count() / MAX_SALTS)
    hot_keys = (
        facts.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    hot_keys = F.broadcast(materialize(hot_keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Null keys never match, so those rows can be spread across all partitions.
    salt = F.when(
        all_not_null(keys), F.pmod(F.xxhash64(spread_by), num_salts)
    ).otherwise(F.xxhash64(spread_by))
    salted_facts = (
        facts.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    return salted_facts.join(
        salted_lookup.drop("_salts").hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")
