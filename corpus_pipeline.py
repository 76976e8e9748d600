"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one, and its result is written as Parquet to the shared directory
before the next starts. All stages except the last return the ``documents`` schema. Every stage ignores extra columns,
returns an empty result for empty input, drops rows with a null id, and deduplicates by id.
Texts of any length are processed in full: no stage truncates or drops a document because of its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.llm.cli import run_job
from yieldframe.llm.decontamination import TemplateMatcher
from yieldframe.llm.documents import (
    DOCUMENTS_SCHEMA,
    deduplicate_by_id,
    select_and_cast,
    read,
)
from yieldframe.llm.jaccard import JaccardJoin
from yieldframe.llm.jobs import pack_documents
from yieldframe.llm.language import LanguageModel
from yieldframe.llm.lines import drop_duplicate_lines
from yieldframe.operators.joins import measured
from yieldframe.runtime import get_option, spread, store

# Low enough to accept an even mix of several known languages; text in an unknown script scores near 0.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, including null texts and those with no letters.

    A null ``lang`` is filled with the prediction. If no document is labelled, keep all that contain a letter.
    """
    docs = deduplicate_by_id(select_and_cast(docs, DOCUMENTS_SCHEMA))
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # The generator blocks predicate pushdown, which would evaluate the prediction twice.
    predictions = spread(docs).select(
        "*", F.inline(F.array(model.prediction(spark, F.col("text"))))
    )
    accepted = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENTS_SCHEMA
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop documents whose text is null, empty or blank."""
    deduplicated = drop_duplicate_lines(docs, columns=DOCUMENTS_SCHEMA)
    # The generator blocks predicate pushdown, which would rebuild the text twice.
    rebuilt = deduplicated.select(F.inline(F.array(F.struct(*DOCUMENTS_SCHEMA))))
    return rebuilt.filter(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of near duplicates. Null and blank texts are never grouped and are kept."""
    duplicates = (
        JaccardJoin().components(docs).filter(F.col("component_id") != F.col("doc_id"))
    )
    return _exclude_documents(docs, duplicates)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``data_dir``. Null and empty texts are kept."""
    return _exclude_documents(
        docs, TemplateMatcher().occurrences(docs, read(spark, data_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, one row per chunk with its ids. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the chunks of the packed sequences."""
    return run_stages(spark, sf_dir, [name for name, _ in STAGES])


def run_copies_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``run``, but remove near duplicates before deduplicating lines.

    Line deduplication strips the lines a near duplicate shares with its original, so under ``run`` the two no longer
    match and the edited lines remain as a separate document. This order drops the whole duplicate but compares more text.
    """
    return run_stages(
        spark,
        data_dir,
        ["language_id", "near_duplicates", "line_dedup", "decontamination", "packing"],
    )


def run_stages(
    spark: SparkSession, data_dir: str, stage_names: Sequence[str]
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for stage in [get_option(dict(STAGES), name, "stage") for name in stage_names]:
        docs = store(stage(spark, docs, data_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(select_and_cast(docs, DOCUMENTS_SCHEMA)).join(
        measured(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    )


if __name__ == "__main__":
    run_job([run, run_copies_first])
