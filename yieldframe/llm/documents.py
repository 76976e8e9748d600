"""Schemas and helpers for reading, casting, deduplicating and sampling corpus tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.operators.joins import broadcast_if_small, lookup_join
from yieldframe.runtime import materialize, parallelism

TEXTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCUMENTS_SCHEMA = {
    **TEXTS_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
EMBEDDINGS_SCHEMA = {
    "vec_id": "bigint",
    "embedding": "array<double>",
    "label": "bigint",
}

_TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return select_and_cast(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), _TABLE_SCHEMAS[table]
    )


def select_and_cast(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``. For duplicate column names, use the leftmost exact match."""
    if missing := [name for name in schema if name not in df.columns]:
        raise ValueError(f"The table lacks the columns {missing}; it has {df.columns}.")
    positional = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return positional.select(
        *(
            positional[df.columns.index(name)].cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators that need a unique key to compare documents.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. The ids are checked
    first to avoid shuffling the text when there are no duplicates.
    """
    valid_docs = docs.filter(F.isnotnull("doc_id"))
    if valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return valid_docs
    fields = ["text", *(name for name in docs.columns if name not in TEXTS_SCHEMA)]
    deduplicated = valid_docs.groupBy("doc_id").agg(
        F.max(F.struct(*fields)).alias("row")
    )
    return deduplicated.select("doc_id", "row.*").select(*docs.columns)


def training_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``(text, label)`` rows, approximately balanced across labels.

    Rows with null or empty text or a null label are dropped. Sampling is deterministic for the same content, and
    shuffles only hashes to select the rows.
    """
    keyed = examples.filter(F.isnotnull("label") & (F.col("text") != "")).withColumn(
        "key", F.xxhash64("text", "label")
    )
    keys = materialize(keyed.select("key", "label").distinct())
    sort_key = F.shiftrightunsigned("key", 1).cast("double") * F.col("count")
    sampled_keys = (
        lookup_join(keys, keys.groupBy("label").count(), ["label"])
        .orderBy(sort_key, "key")
        .limit(max_rows)
    )
    sample = keyed.join(
        broadcast_if_small(sampled_keys.select("key"), max_rows), "key", "left_semi"
    )
    return materialize(
        sample.select("text", "label").distinct().repartition(parallelism(examples))
    )
