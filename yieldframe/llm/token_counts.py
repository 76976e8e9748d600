"""Count tokens per document section or field, using the tokenization of the full document.

Encoding sections separately produces different tokens, so their counts would not sum to the document total. Instead,
each document is encoded once and its token character spans are joined to its section spans. Both are sorted, so the
interval join is a binary search within each row and needs no shuffle.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.batches import offsets, concat_ranges, slice_batches
from yieldframe.llm.documents import TEXTS_SCHEMA, select_and_cast
from yieldframe.llm.tokens import BYTE_BPE_PATTERN, OffsetEncoder, broadcast_vocabulary
from yieldframe.runtime import get_option, spread

_COUNTS_SCHEMA = (
    "doc_id bigint, section_no bigint, label string, start bigint, end bigint, n_tokens bigint, n_crossing bigint, "
    "doc_tokens bigint"
)

# Ranking functions for tokens that cross a boundary. The token is assigned to the lowest-ranked section it overlaps.
ALLOCATION_RULES: Mapping[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "majority": lambda section, overlap: -overlap,
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
}


def paragraphs(docs: DataFrame) -> DataFrame:
    """Split each ``text`` into lines labelled ``blank``, ``table`` or ``prose``, preserving line endings."""

    def build_section(line: Column) -> Column:
        label = (
            F.when(~line.rlike(r"\S"), "blank")
            .when(line.contains(" | "), "table")
            .otherwise("prose")
        )
        return F.struct(label.alias("label"), line.alias("text"))

    lines = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"[^\n]*\n|[^\n]+|\A\z"), 0
    )
    return spread(select_and_cast(docs, TEXTS_SCHEMA)).select(
        "doc_id", F.transform(lines, build_section).alias("sections")
    )


def fields(records: DataFrame, *column_names: str, separator: str = "\n") -> DataFrame:
    """Combine text columns (e.g. prompt and answer) into a document. Each separator belongs to the preceding field."""
    suffixes = [separator] * (len(column_names) - 1) + [""]
    sections = [
        F.struct(
            F.lit(name).alias("label"),
            F.concat_ws("", F.col(name), F.lit(suffix)).alias("text"),
        )
        for name, suffix in zip(column_names, suffixes)
    ]
    selected_df = select_and_cast(
        records, {"doc_id": "bigint", **dict.fromkeys(column_names, "string")}
    )
    return spread(selected_df).select("doc_id", F.array(*sections).alias("sections"))


def count_section_tokens(
    sections_df: DataFrame,
    rank_file: str,
    rule: str = "majority",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Return one row of token counts per section in the output of ``paragraphs`` or ``fields``.

    Output columns are ``doc_id``, ``section_no``, ``label``, ``start`` and ``end`` (code point offsets), ``n_tokens``,
    ``n_crossing`` (how many of those tokens cross a boundary) and ``doc_tokens`` (the total over all sections).
    ``rule`` assigns a crossing token to the ``first`` or ``last`` section it overlaps, or to the section containing
    most of its characters (``majority``, with ties going to the earlier section).

    Null or empty text produces one section with zero tokens. Texts are never truncated. Duplicate rows and rows with
    a null id are counted normally. Empty input returns no rows. Extra columns are ignored regardless of name.
    """
    rank_fn = get_option(ALLOCATION_RULES, rule, "rule")
    vocabulary = broadcast_vocabulary(sections_df.sparkSession, rank_file)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = OffsetEncoder(vocabulary.value, pattern)
        for batch in slice_batches(batches):
            doc_results = []
            for text, lengths in zip(
                batch["text"].to_pylist(), batch["lengths"].to_pylist()
            ):
                bounds, (starts, ends) = offsets(lengths), encoder.spans(text)
                section_ids = np.arange(len(lengths))
                doc_tokens = np.full(len(lengths), len(starts))
                doc_results.append(
                    [
                        section_ids,
                        bounds[:-1],
                        bounds[1:],
                        *allocate_tokens(starts, ends, bounds, rank_fn),
                        doc_tokens,
                    ]
                )
            section_ids, *metrics = map(np.concatenate, zip(*doc_results))
            doc_ids = batch["doc_id"].take(
                np.repeat(
                    np.arange(len(batch)), [len(result[0]) for result in doc_results]
                )
            )
            column_names = [field.split()[0] for field in _COUNTS_SCHEMA.split(",")]
            yield pa.record_batch(
                [doc_ids, section_ids, batch["labels"].flatten(), *metrics],
                column_names,
            )

    full_text_df = sections_df.select(
        "doc_id",
        F.array_join("sections.text", "").alias("text"),
        F.transform("sections.text", lambda text: F.length(text)).alias("lengths"),
        F.col("sections.label").alias("labels"),
    )
    return full_text_df.mapInArrow(count_partition, _COUNTS_SCHEMA)


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rank_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and boundary-crossing token counts assigned to each section delimited by ``bounds``."""
    assignments = np.searchsorted(bounds, starts, "right") - 1
    last_sections = np.searchsorted(bounds, ends, "left") - 1
    crossing = np.flatnonzero(last_sections > assignments)
    if crossing.size:
        section_counts = last_sections[crossing] - assignments[crossing] + 1
        token = np.repeat(crossing, section_counts)
        section = concat_ranges(assignments[crossing], section_counts)
        overlap = np.minimum(ends[token], bounds[section + 1]) - np.maximum(
            starts[token], bounds[section]
        )
        assignments[crossing] = section[np.lexsort((rank_fn(section, overlap), token))][
            offsets(section_counts)[:-1]
        ]
    return np.bincount(assignments, minlength=len(bounds) - 1), np.bincount(
        assignments[crossing], minlength=len(bounds) - 1
    )
