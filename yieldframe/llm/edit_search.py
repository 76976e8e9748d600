"""Deletion-neighbourhood join for near-duplicate lines that are several edits apart.

An edit script lists each operation (insert, substitute or delete a character or word) and its position in the earlier
line. Two lines differ by a script if and only if deleting its units from both gives the same variant. With two edits,
a 200-character line has 180,000 scripts, so the search is coarse-to-fine. Each edit is first assigned to a cell
covering a quarter of the line, and the whole cell is deleted. Scripts whose variant matches that of another line are
refined by splitting their cells into quarters again, down to single units. There are no false negatives, and both the
iteration count and the keys per pair are logarithmic in line length. Each join key is aggregated to its first and last
line, so groups are never expanded into all pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.batches import code_points, mix64, offsets, iter_strings
from yieldframe.operators.joins import lookup_join
from yieldframe.runtime import Store, union_all

CHARS, WORDS = range(2)
LOCATION_FIELD = "place struct<doc_id: bigint, line_no: int>"
FAN_OUT = 4
KEYS_PER_BATCH = 50_000
# Deletion, substitution and insertion, encoded as the change in length of the earlier line.
_LEAVE_OUT, _REPLACE, _PUT_IN = -1, 0, 1
# Edit script layout: the unit type, a flag for the later line, the operation of each edit, then the cell of each edit.
_KEYED_SCHEMA = f"{LOCATION_FIELD}, script array<int>, key bigint, exact boolean"


class _Variants(NamedTuple):
    """A line's edit ``scripts``, the hash of each deletion variant, and whether it deletes only single units."""

    scripts: np.ndarray
    keys: np.ndarray
    exact: np.ndarray


def words_of(line: str) -> list[str]:
    """Split a line into words on runs of spaces and tabs."""
    return [word for word in line.replace("\t", " ").split(" ") if word]


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in words], np.uint64
    )


def find_duplicates_at_distance(
    lines: DataFrame, num_edits: int, store: Store
) -> DataFrame:
    """For each ``unmatched`` line, find the ``first`` earlier line at an edit distance of exactly ``num_edits``.

    ``lines`` must contain distinct lines, as ``place`` and ``line``, and is read on every iteration. Lines with an
    earlier match at a smaller distance must not be flagged as ``unmatched``.
    """
    location = F.col("place")
    first = F.col("first")
    last = F.col("last")
    is_later = F.col("script")[1] == 1
    active_lines = lines.withColumn("scripts", _initial_edit_scripts(num_edits))
    cells = 1
    candidate_dfs = []
    while True:
        cells *= FAN_OUT
        keyed = store(
            active_lines.mapInArrow(partial(_generate_join_keys, cells), _KEYED_SCHEMA)
        )
        key_bounds = keyed.groupBy("key").agg(
            F.min(F.when(~is_later, location)), F.max(F.when(is_later, location))
        )
        shared_keys = key_bounds.toDF("key", "first", "last").filter(first < last)
        has_match = F.when(is_later, first < location).otherwise(location < last)
        matches = store(
            lookup_join(keyed, shared_keys, ["key"], "inner").filter(has_match)
        )
        candidate_dfs.append(
            matches.filter(F.col("exact") & is_later).select(location, first)
        )
        if (coarse_matches := matches.filter(~F.col("exact"))).isEmpty():
            break
        active_lines = lines.join(
            coarse_matches.groupBy(location).agg(
                F.collect_list("script").alias("scripts")
            ),
            "place",
        )
    texts = lines.select("place", "line")
    pairs = lookup_join(union_all(candidate_dfs).distinct(), texts, ["place"])
    text_pairs = lookup_join(pairs, texts.toDF("first", "first_line"), ["first"])
    verified = text_pairs.filter(
        within_edit_distance(F.col("line"), F.col("first_line"), num_edits)
    )
    return verified.groupBy(location).agg(
        F.min(first).alias("first"), F.lit(num_edits).alias("edits")
    )


def within_edit_distance(line: Column, other: Column, max_edits: int) -> Column:
    """Check whether two lines are within ``max_edits`` of each other at the character or word level.

    Runs in linear time in the line length, whereas Spark's ``levenshtein`` is quadratic even with a threshold.
    """

    def check(lines: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(iter_strings(lines), iter_strings(others))
        return pa.array(
            (
                _within_distance(*pair, max_edits)
                or _within_distance(*map(words_of, pair), max_edits)
                for pair in pairs
            ),
            pa.bool_(),
        )

    return F.arrow_udf(check, "boolean")(line, other)


def _within_distance(left: Sequence[str], right: Sequence[str], max_edits: int) -> bool:
    if not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    skips = (1, 1), (1, 0), (0, 1)
    return any(
        _within_distance(
            left[prefix_len + left_skip :],
            right[prefix_len + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in skips
    )


def _initial_edit_scripts(num_edits: int) -> Column:
    """Build the initial scripts, with every edit in a single cell spanning the line.

    Any line can be the earlier side of a pair, but only unmatched lines can be the later side.
    """

    def build_scripts(*sides: int) -> Column:
        rows = product(
            (CHARS, WORDS),
            sides,
            *[(_LEAVE_OUT, _REPLACE, _PUT_IN)] * num_edits,
            *[(0,)] * num_edits,
        )
        return F.from_json(F.lit(str([*map(list, rows)])), "array<array<int>>")

    return F.when(F.col("unmatched"), build_scripts(0, 1)).otherwise(build_scripts(0))


def _generate_join_keys(
    cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, buffer, num_keys = [], [], 0
        for row_index, (line, script_list) in enumerate(
            zip(iter_strings(batch["line"]), batch["scripts"])
        ):
            scripts = (
                script_list.values.flatten()
                .to_numpy()
                .astype(np.int64)
                .reshape(len(script_list), -1)
            )
            for unit in np.unique(scripts[:, 0]):
                row_indices.append(row_index)
                buffer.append(
                    _generate_variants(
                        line,
                        unit,
                        _refine_scripts(scripts[scripts[:, 0] == unit]),
                        cells,
                    )
                )
                num_keys += len(buffer[-1].keys)
            if num_keys >= KEYS_PER_BATCH or row_index == len(batch) - 1:
                refined, keys, is_exact = map(np.concatenate, zip(*buffer))
                bounds = np.arange(
                    0, refined.size + 1, refined.shape[1], dtype=np.int32
                )
                locations = batch["place"].take(
                    np.repeat(row_indices, [len(variants.keys) for variants in buffer])
                )
                script_array = pa.ListArray.from_arrays(
                    bounds, refined.ravel().astype(np.int32)
                )
                yield pa.record_batch(
                    {
                        "place": locations,
                        "script": script_array,
                        "key": keys,
                        "exact": is_exact,
                    }
                )
                row_indices, buffer, num_keys = [], [], 0


def _refine_scripts(scripts: np.ndarray) -> np.ndarray:
    """Split each cell into ``FAN_OUT`` subcells and enumerate all order-preserving placements of the edits."""
    num_edits = scripts.shape[1] // 2 - 1
    subcells = np.indices([FAN_OUT] * num_edits).reshape(num_edits, -1).T
    refined = scripts.repeat(len(subcells), axis=0)
    refined[:, -num_edits:] = refined[:, -num_edits:] * FAN_OUT + np.tile(
        subcells, (len(scripts), 1)
    )
    return refined[(np.diff(refined[:, -num_edits:]) >= 0).all(axis=1)]


def _generate_variants(
    line: str, unit: int, scripts: np.ndarray, cells: int
) -> _Variants:
    """Hash the deletion variant of each valid script.

    The earlier line, plus the insertion point at its end, is divided into ``cells`` segments.
    """
    words = words_of(line) if unit == WORDS else []
    codes = hash_words(words) if unit == WORDS else code_points(line).astype(np.uint64)
    is_later, (ops, cell_indices) = scripts[:, [1]], np.hsplit(scripts[:, 2:], 2)
    num_edits, zeros = ops.shape[1], 0 * is_later
    # Offset of each retained segment from its position in the earlier line, which has ``length`` units.
    shifts = is_later * np.hstack([zeros, ops.cumsum(axis=1)])
    length = len(codes) - shifts[:, [-1]]
    start = cell_indices * (length + 1) // cells
    stop = (cell_indices + 1) * (length + 1) // cells
    lower, upper = np.hstack([zeros, stop - (ops == _PUT_IN)]), np.hstack(
        [start, length]
    )
    is_exact = cells > length[:, 0]
    is_feasible = (lower <= upper).all(axis=1)
    lower, upper = (
        (bound + shifts).clip(0, len(codes))
        for bound in (lower, np.maximum(lower, upper))
    )
    if unit == WORDS:
        char_offsets = offsets([len(word) for word in words])
        is_feasible &= (
            2 * (char_offsets[upper] - char_offsets[lower]).sum(axis=1)
            > char_offsets[-1]
        )

    # Deleting any unit from a run of identical units gives the same variant, so only try those near the run's end.
    run_ids = offsets(np.append(codes[:-1] != codes[1:], True))
    inside_run = run_ids.take(start - num_edits, mode="clip") == run_ids.take(
        stop + 2 * num_edits, mode="clip"
    )
    is_redundant = inside_run & (ops == np.where(is_later, _PUT_IN, _LEAVE_OUT))
    is_valid = ((start < stop) & ~is_redundant).all(axis=1) & (is_feasible | ~is_exact)

    # A variant's hash is the sum of its (unit, position) hashes, so prefix sums give the hash of any segment.
    positions = np.arange(len(codes)) - np.arange(-num_edits, num_edits + 1)[:, None]
    prefix_sums = np.zeros((len(positions), len(codes) + 1), np.uint64)
    np.cumsum(
        mix64(codes + (positions.astype(np.uint64) << 32)),
        axis=1,
        out=prefix_sums[:, 1:],
    )
    keys = (
        prefix_sums[shifts + num_edits, upper] - prefix_sums[shifts + num_edits, lower]
    ).sum(axis=1)
    for key_part in np.hstack([length, scripts[:, [0]], ops, cell_indices]).T:
        keys = mix64(keys + key_part.astype(np.uint64))
    return _Variants(
        scripts[is_valid], keys.view(np.int64)[is_valid], is_exact[is_valid]
    )
