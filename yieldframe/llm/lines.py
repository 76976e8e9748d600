"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are one insertion, deletion or substitution apart only if their deletion neighbourhoods intersect, that is,
if deleting at most one unit from each gives the same variant (Bocek, Hunt and Stiller, 2007). A unit is either a word,
which covers a changed name, date or number, or a character, which covers split words and scripts without spaces.
Variants are hashed and joined, candidate pairs are verified by edit distance, and the earliest line is kept.

A line has as many variants as units, and nearly all of them have no match. A blocking pass therefore first joins on
each line with a whole quarter (a segment) deleted, and variants are generated only for segments whose blocking key is
shared with another line. This misses no pairs. Each key is aggregated to its earliest line, so no group is ever
expanded into all its pairs.

Each additional allowed edit adds an ``edit_search`` pass for the lines that are still unmatched.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.batches import (
    code_points,
    mix64,
    offsets,
    concat_ranges,
    slice_batches,
    iter_strings,
    use_small_batches,
)
from yieldframe.llm.documents import TEXTS_SCHEMA, deduplicate_by_id, select_and_cast
from yieldframe.llm.edit_search import (
    CHARS,
    LOCATION_FIELD,
    WORDS,
    find_duplicates_at_distance,
    within_edit_distance,
    hash_words,
    words_of,
)
from yieldframe.operators.joins import broadcast_if_small, lookup_join
from yieldframe.runtime import Store, materialize, scratch_tables

SEGMENTS = 4
# Lengths are rounded down to a step per unit type, so that lines of similar length share segment boundaries.
LENGTH_STEPS = (8, 4)
_NO_DELETION = -1
_TRIM_CHARS = " \t\r"
# A pseudorandom hash per byte value. Spaces and tabs map to 0, so that sums of these do not depend on spacing.
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)) * ~np.isin(
    np.arange(256), list(b" \t")
)


@dataclass(frozen=True)
class LineDedupRules:
    """Lines are duplicates if equal, or if both have at least ``min_near_chars`` and are at most ``max_edits`` apart.

    Edits insert, delete or substitute either characters or whole words. Words are delimited by runs of spaces and
    tabs. A line's edited words must be shorter than its other words combined, or the lines would have little in
    common. Each line needs 8 to 16 blocking keys for one edit, 360 more for a second and 2,160 more for a third.
    """

    max_edits: int = 1
    min_near_chars: int = 20

    def __post_init__(self) -> None:
        if self.max_edits < 0:
            raise ValueError("max_edits must not be negative.")


def drop_duplicate_lines(
    docs: DataFrame,
    rules: LineDedupRules = LineDedupRules(),
    columns: Mapping[str, str] = TEXTS_SCHEMA,
) -> DataFrame:
    """Remove lines that duplicate an earlier line, within or across documents.

    Returns ``columns`` with the updated ``text``, plus ``n_lines`` (before deduplication), ``n_exact_repeats`` and
    ``n_near_repeats``. Lines are ordered by ``doc_id``, then line number; an earlier line counts even if it is itself
    removed. Lines of any length are compared in full, after trimming spaces, tabs and carriage returns.
    Blank lines are kept. A null text, or one with all its lines removed, becomes empty. Rows with a null id are
    dropped, and the rest are deduplicated by id. Empty input returns no rows. Columns other than ``columns``
    are ignored, regardless of their names.
    """
    docs = deduplicate_by_id(select_and_cast(docs, columns))
    duplicates_by_doc = (
        _repeats(docs, rules)
        .groupBy("doc_id")
        .agg(
            F.collect_list("line_no").alias("_dropped"),
            F.count_if(F.col("edits") == 0).alias("n_exact_repeats"),
            F.count_if(F.col("edits") > 0).alias("n_near_repeats"),
        )
    )
    # Most documents have a duplicate line, so the right side grows with the corpus and always uses a shuffle join.
    joined = docs.join(duplicates_by_doc, "doc_id", "left").withColumn(
        "_lines", _lines()
    )
    lines = F.col("_lines")
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("_dropped", F.array())
    )
    return joined.withColumn(
        "text", F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")
    ).select(
        *columns,
        F.size(lines).cast("bigint").alias("n_lines"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_exact_repeats", "n_near_repeats")
        ),
    )


def find_duplicate_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each line that ``drop_duplicate_lines`` removes.

    ``first_doc_id`` and ``first_line_no`` identify the earliest exact match, with ``edits`` 0, or otherwise the
    earliest match with the fewest ``edits``.
    """
    return _repeats(deduplicate_by_id(select_and_cast(docs, TEXTS_SCHEMA)), rules)


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _repeats(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    use_small_batches(docs.sparkSession)
    schema = f"{LOCATION_FIELD}, digest binary, keys array<array<bigint>>"
    with scratch_tables(docs.sparkSession) as store:
        fingerprints = store(
            docs.select(*TEXTS_SCHEMA).mapInArrow(
                partial(_fingerprint_lines, rules), schema
            )
        )
        earliest = fingerprints.groupBy("digest").agg(
            F.min(F.struct("place", "keys")).alias("line"), F.count("*")
        )
        distinct_lines = store(
            earliest.toDF("digest", "line", "copies").select(
                "digest", "line.*", "copies"
            )
        )
        originals = distinct_lines.filter(F.col("copies") > 1).select(
            "digest", F.col("place").alias("first")
        )
        exact = lookup_join(fingerprints, originals, ["digest"], "inner").filter(
            F.col("first") < F.col("place")
        )
        duplicates = exact.select("place", "first", F.lit(0).alias("edits"))
        if rules.max_edits:
            duplicates = duplicates.unionByName(
                _find_near_duplicates(
                    _find_candidates(docs, distinct_lines, store), store
                )
            )
        for edits in range(2, rules.max_edits + 1):
            duplicates = store(duplicates)
            duplicates = duplicates.unionByName(
                find_duplicates_at_distance(
                    store(_distinct_lines(docs, duplicates, rules)), edits, store
                )
            )
        flattened = duplicates.select("place.*", "first.*", "edits")
        return materialize(
            flattened.toDF(
                "doc_id", "line_no", "first_doc_id", "first_line_no", "edits"
            )
        )


def _distinct_lines(
    docs: DataFrame, duplicates: DataFrame, rules: LineDedupRules
) -> DataFrame:
    """The earliest of each line that is long enough to be near another, and whether it is still ``unmatched``."""
    exploded = docs.select("doc_id", F.posexplode(_lines()).alias("line_no", "line"))
    lines = exploded.select(
        F.struct("doc_id", "line_no").alias("place"),
        _trim_line(F.col("line")).alias("line"),
    )
    joined = lines.filter(F.length("line") >= max(rules.min_near_chars, 1)).join(
        duplicates, "place", "left"
    )
    return joined.filter(~F.col("edits").eqNullSafe(0)).select(
        "place", "line", F.isnull("edits").alias("unmatched")
    )


def _fingerprint_lines(
    rules: LineDedupRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``place``, ``digest`` and blocking ``keys`` (per unit type) of every non-blank line."""
    for batch in slice_batches(batches):
        doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        trimmed = pc.ascii_trim(doc_lines.flatten(), _TRIM_CHARS)
        counts = doc_lines.value_lengths().to_numpy()
        non_blank = pc.binary_length(trimmed).to_numpy() > 0
        locations = [
            batch["doc_id"].to_numpy().repeat(counts),
            concat_ranges(0 * counts, counts).astype(np.int32),
        ]
        lines = (
            trimmed.filter(non_blank).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch(
            {
                "place": pa.StructArray.from_arrays(
                    [values[non_blank] for values in locations], ["doc_id", "line_no"]
                ),
                "digest": pa.array(map(xxhash.xxh3_128_digest, lines), pa.binary()),
                "keys": _segment_keys(
                    lines, rules.min_near_chars if rules.max_edits else np.inf
                ),
            }
        )


def _segment_bounds(
    step: np.ndarray, length: np.ndarray, index: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each segment, the rounded line length and the number of units before and after the segment.

    Indices of ``SEGMENTS`` and above use the boundaries of a line that is one unit shorter.
    """
    rounded = (length - index // SEGMENTS) // step * step
    width = rounded // SEGMENTS
    return (
        rounded,
        width * (index % SEGMENTS),
        width * (SEGMENTS - 1 - index % SEGMENTS),
    )


def _segment_keys(lines: Sequence[bytes], min_chars: float) -> pa.Array:
    """Compute blocking keys per line and unit type by hashing the line with each segment deleted in turn.

    Lines shorter than ``min_chars`` get no keys. The text before and after a segment is hashed as a sum of byte
    hashes, which prefix sums give for any range. Anagrams collide, but this only costs extra deletion variants.
    """
    data = np.frombuffer(b"".join(lines) + b".", np.uint8)
    bounds = offsets([len(line) for line in lines])
    prefix_sums = np.zeros(len(data), np.uint64)
    is_space = (data == ord(" ")) | (data == ord("\t"))
    np.cumsum(_BYTE_HASHES.take(data[:-1]), out=prefix_sums[1:])
    is_word_start = ~is_space & np.roll(is_space, 1)
    is_word_start[bounds] = True
    # Byte offsets of character starts, followed by those of word starts.
    by_unit = np.flatnonzero(data & 0xC0 != 0x80), np.flatnonzero(is_word_start)
    edges = np.column_stack([np.searchsorted(starts, bounds) for starts in by_unit]) + [
        0,
        len(by_unit[CHARS]),
    ]
    starts = np.concatenate(by_unit)
    lengths = np.diff(edges, axis=0)
    counts = (
        SEGMENTS
        * (1 + (lengths % LENGTH_STEPS == 0))
        * (lengths[:, [CHARS]] >= min_chars)
    ).ravel()
    steps = np.broadcast_to(LENGTH_STEPS, lengths.shape)
    step, first, end = (
        values.ravel().repeat(counts) for values in (steps, edges[:-1], edges[1:])
    )
    rounded, before, after = _segment_bounds(
        step, end - first, concat_ranges(0 * counts, counts)
    )
    head, tail = (
        prefix_sums[starts[b]] - prefix_sums[starts[a]]
        for a, b in ((first, first + before), (end - after, end))
    )
    keys = np.zeros(len(step), np.uint64)
    for component in (step, rounded, before, head, tail):
        keys = mix64(keys + component.astype(np.uint64))
    key_lists = pa.ListArray.from_arrays(
        offsets(counts).astype(np.int32), keys.view(np.int64)
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(key_lists) + 1, len(LENGTH_STEPS), dtype=np.int32), key_lists
    )


def _find_candidates(
    docs: DataFrame, distinct_lines: DataFrame, store: Store
) -> DataFrame:
    """Return the ``place``, ``line`` and matched ``segments`` of lines that share a blocking key with another line."""
    by_unit = distinct_lines.select("place", F.posexplode("keys").alias("unit", "keys"))
    keyed = by_unit.select("place", "unit", F.posexplode("keys").alias("number", "key"))
    shared_keys = store(
        keyed.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    matched = keyed.join(
        broadcast_if_small(shared_keys, shared_keys.count()), "key", "left_semi"
    )
    segments = store(
        matched.groupBy("place").agg(
            F.collect_list(F.array("unit", "number")).alias("segments")
        )
    )
    by_doc = segments.groupBy("place.doc_id").agg(
        F.collect_list(F.struct("place", "segments")).alias("wanted")
    )
    candidate_docs = docs.select(*TEXTS_SCHEMA).join(
        broadcast_if_small(by_doc, segments.count()), "doc_id"
    )
    exploded = candidate_docs.select("wanted", _lines().alias("lines")).select(
        F.inline("wanted"), "lines"
    )
    return store(
        exploded.select(
            "place",
            "segments",
            _trim_line(F.col("lines")[F.col("place.line_no")]).alias("line"),
        )
    )


def _find_near_duplicates(candidates: DataFrame, store: Store) -> DataFrame:
    """Match each candidate line to the earliest preceding line at edit distance 1, if there is one.

    Among lines that share a variant, those with the same deletion position differ by a substitution, and the line
    with no deletion differs from all others by a deletion. Lines with different deletion positions need not be compared.
    """
    variants = store(
        candidates.mapInArrow(
            _generate_deletion_variants, f"{LOCATION_FIELD}, variant bigint, cut int"
        )
    )
    shared_variants = store(
        variants.groupBy("variant").count().filter(F.col("count") > 1).select("variant")
    )
    matched = store(
        variants.join(
            broadcast_if_small(shared_variants, shared_variants.count()),
            "variant",
            "left_semi",
        )
    )
    is_unmodified = F.col("cut") == _NO_DELETION
    by_position = matched.groupBy("variant", "cut").agg(
        F.min("place").alias("same_cut")
    )
    by_variant = matched.groupBy("variant").agg(
        F.min("place").alias("any_cut"),
        F.min(F.when(is_unmodified, F.col("place"))).alias("whole"),
    )
    with_earliest = lookup_join(
        lookup_join(matched, by_position, ["variant", "cut"]), by_variant, ["variant"]
    )
    first = F.when(is_unmodified, F.col("any_cut")).otherwise(
        F.least("same_cut", "whole")
    )
    pairs = (
        with_earliest.select("place", first.alias("first"))
        .filter(F.col("first") < F.col("place"))
        .distinct()
    )
    texts = candidates.select("place", "line")
    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["place"]),
        texts.toDF("first", "first_line"),
        ["first"],
    )
    verified = text_pairs.filter(
        within_edit_distance(F.col("line"), F.col("first_line"), 1)
    )
    return verified.groupBy("place").agg(
        F.min("first").alias("first"), F.lit(1).alias("edits")
    )


def _generate_deletion_variants(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "line"):
        rows, hashes, deletion_positions = [], [], []
        for row, (line, segments) in enumerate(
            zip(iter_strings(batch["line"]), batch["segments"].to_pylist())
        ):
            for unit in {segment_unit for segment_unit, _ in segments}:
                variants, allowed = (
                    _word_deletion_hashes(line)
                    if unit == WORDS
                    else (char_deletion_hashes(line), True)
                )
                mask = np.zeros(len(variants), bool)
                mask[0] = True
                for index in (
                    index for segment_unit, index in segments if segment_unit == unit
                ):
                    _, before, after = _segment_bounds(
                        LENGTH_STEPS[unit], len(variants) - 1, index
                    )
                    mask[before + 1 : len(variants) - after] = True
                mask &= allowed
                rows.append(row)
                hashes.append(variants[mask])
                deletion_positions.append(
                    np.flatnonzero(mask).astype(np.int32) + _NO_DELETION
                )
        row_indices = np.repeat(
            rows, [len(positions) for positions in deletion_positions]
        )
        yield pa.record_batch(
            {
                "place": batch["place"].take(row_indices),
                "variant": np.concatenate(hashes),
                "cut": np.concatenate(deletion_positions),
            }
        )


def char_deletion_hashes(line: str) -> np.ndarray:
    """Return the hash of a line, followed by the hash of each single-character deletion variant."""
    return _deletion_hashes(code_points(line).astype(np.uint64))


def _word_deletion_hashes(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of a line's words and each single-word deletion, plus a mask of those keeping most of the line."""
    words = words_of(line)
    deleted_lengths = np.array([0, *map(len, words)])
    return (
        _deletion_hashes(hash_words(words)),
        2 * deleted_lengths < deleted_lengths.sum(),
    )


def _deletion_hashes(codes: np.ndarray) -> np.ndarray:
    """Return the hash of a sequence, followed by the hash of each single-unit deletion variant, in linear time.

    The hash is the sum of a pseudorandom value per unit and position, so a deletion leaves the terms before it
    unchanged and shifts those after it down by one position.
    """
    positional_codes = codes + (np.arange(1, len(codes) + 1, dtype=np.uint64) << 32)
    unshifted = mix64(positional_codes)
    shifted = mix64(positional_codes - np.uint64(1 << 32))
    prefix_sums = np.cumsum(unshifted)
    variant_hashes = prefix_sums - unshifted + (shifted.sum() - np.cumsum(shifted))
    return np.concatenate([prefix_sums[-1:], variant_hashes]).view(np.int64)
