"""Compute exact counts of all frequent phrases using the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

The corpus is partitioned into shards. A phrase that meets the global support threshold must meet the proportionally
lower local threshold in at least one shard, so each shard is mined exhaustively at that threshold. The union of the
results contains every frequent phrase, and a final pass counts these candidates over the whole corpus.

If the shard count reached the support threshold, every phrase would be a candidate. Shards are therefore few and
large, and each is processed in turn by all tasks. Mining shuffles only hashes, one shard at a time; hash collisions
can cause false positives but never false negatives. The final pass counts the actual words.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.batches import mix64, offsets, slice_batches, use_small_batches
from yieldframe.llm.documents import select_and_cast
from yieldframe.llm.language import UNDETERMINED
from yieldframe.runtime import scratch_tables, spread, union_all

# Segment delimiters, which phrases never cross. Words are split on these, spaces and tabs.
PIECE_ENDS = ".,;:!?\n\v\f\r"
# Bytes of text per mining group, and the number of hashes a task buffers and merges before emitting them.
GROUP_BYTES, HELD_HASHES = 2 << 20, 4_000_000
BITS_PER_CANDIDATE = 16

_FOLDING = bytes.maketrans(
    f"{ascii_uppercase}\t{PIECE_ENDS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(PIECE_ENDS),
)
_SPACE, _END = b" \n"


class _Words(NamedTuple):
    """A batch's words in order: each word's text, language, and whether its segment continues (``goes_on``)."""

    spellings: pa.DictionaryArray
    languages: pa.DictionaryArray
    goes_on: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Words":
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        normalised = b"\n".join([b"", *texts, b""]).translate(_FOLDING)
        text_bytes = np.frombuffer(normalised, np.uint8)
        is_delimiter = text_bytes == _END
        edges = np.flatnonzero(np.diff(is_delimiter | (text_bytes == _SPACE))) + 1
        starts = edges[::2]
        # Using the word edges as Arrow offsets gives alternating words and separators.
        buffers = [
            None,
            pa.py_buffer(np.append(edges, len(normalised))),
            pa.py_buffer(normalised),
        ]
        words = pa.Array.from_buffers(pa.large_string(), len(edges), buffers).take(
            np.arange(0, len(edges), 2)
        )
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = True
        word_counts = np.diff(
            np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
        )
        languages = (
            batch["lang"]
            .dictionary_encode()
            .take(np.arange(len(texts)).repeat(word_counts))
        )
        return cls(words.dictionary_encode(), languages, ~is_segment_start[1:])

    def phrases(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram start positions and (language, n-gram) hashes for each n from 1 to ``max_words``."""
        word_hashes = _hash_values(self.spellings)
        starts = np.arange(len(self.goes_on))
        hashes = _hash_values(self.languages)
        for offset in range(max_words):
            hashes = mix64(hashes + word_hashes[starts + offset])
            yield starts, hashes
            can_extend = self.goes_on[starts + offset]
            starts = starts[can_extend]
            hashes = hashes[can_extend]


@dataclass(frozen=True)
class PhraseCounter:
    """Counts phrases of up to ``max_words`` words that occur at least ``support`` times in a language.

    ``shards`` and ``max_filter_bits`` affect only performance. Candidates are broadcast as a bitset of at most
    ``max_filter_bits`` bits. A fuller bitset admits more false positives, which are counted and then filtered out.
    """

    support: int = 10
    max_words: int = 3
    shards: int = 3
    max_filter_bits: int = 1 << 28

    def __post_init__(self) -> None:
        if (
            min(self.support, self.max_words, self.shards) < 1
            or self.max_filter_bits < 64
        ):
            raise ValueError(
                "support, max_words and shards must be at least 1, and max_filter_bits at least 64."
            )

    @property
    def local_support(self) -> int:
        """Per-shard support threshold. A frequent phrase meets it in at least one shard under any partitioning."""
        return math.ceil(self.support / self.shards)

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``lang``, ``phrase`` and ``count`` for every frequent phrase.

        The empty phrase holds each language's total word count. ASCII letters are lowercased, words are joined by
        single spaces, and overlapping occurrences all count. Only ``text`` and ``lang`` are read; rows are not
        deduplicated and text is not truncated. Null text is treated as empty and a null language as ``und``.
        Input with no words returns no rows.
        """
        spark = docs.sparkSession
        use_small_batches(spark)
        input_df = select_and_cast(docs, {"text": "string", "lang": "string"}).fillna(
            {"lang": UNDETERMINED}
        )
        texts_df = input_df.filter(F.col("text") != "")
        groups = math.ceil(
            (texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / self.shards
            / GROUP_BYTES
        )
        texts_df, shard_id = spread(texts_df), F.pmod(
            F.xxhash64("text"), F.lit(self.shards)
        )
        with scratch_tables(spark) as scratch:
            candidate_dfs = [
                scratch(self.mine_shard(texts_df.filter(shard_id == i), groups))
                for i in range(self.shards)
            ]
            candidate_filter = spark.sparkContext.broadcast(
                self._bit_set(union_all(candidate_dfs))
            )
        counts_df = texts_df.mapInArrow(
            partial(self._tally, candidate_filter),
            "lang string, phrase string, count bigint",
        )
        totals_df = counts_df.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        return totals_df.filter(
            (F.col("count") >= self.support) | (F.col("phrase") == "")
        )

    def mine_shard(self, texts_df: DataFrame, groups: int) -> DataFrame:
        """Return the ``hash`` of every phrase that meets ``local_support``, using at least ``groups`` hash groups."""
        groups = max(
            groups,
            4 * int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

        def find_frequent_hashes(group: pa.Table) -> pa.Table:
            hashes = np.sort(
                np.frombuffer(b"".join(group["hashes"].to_pylist()), np.int64)
            )
            shifted = hashes[self.local_support - 1 :]
            return pa.table(
                {
                    "hash": _limit_duplicates(
                        1, shifted[shifted == hashes[: len(shifted)]]
                    )
                }
            )

        packed_df = texts_df.mapInArrow(
            partial(self._packed_hashes, groups), "group bigint, hashes binary"
        )
        return packed_df.groupBy("group").applyInArrow(
            find_frequent_hashes, "hash bigint"
        )

    def _packed_hashes(
        self, groups: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of phrase hashes, one row per group, with at most ``local_support`` copies of each hash."""

        def pack_hashes(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
            hashes = _limit_duplicates(
                self.local_support, np.sort(np.concatenate(hash_arrays))
            )
            group_ids = ((hashes >> 32) * groups >> 32).view(np.int64)
            starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
            buffers = [
                None,
                pa.py_buffer(8 * np.append(starts, len(hashes)).astype(np.int32)),
                pa.py_buffer(hashes),
            ]
            return pa.record_batch(
                {
                    "group": group_ids[starts],
                    "hashes": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
                }
            )

        pending = []
        for batch in slice_batches(batches):
            pending += (
                hashes for _, hashes in _Words.of(batch).phrases(self.max_words)
            )
            if sum(map(len, pending)) >= HELD_HASHES:
                yield pack_hashes(pending)
                pending = []
        if pending:
            yield pack_hashes(pending)

    def _bit_set(self, candidates_df: DataFrame) -> np.ndarray:
        """Build a bitset of the candidate hashes, aggregating the bits on the executors."""
        size = min(
            candidates_df.count() * BITS_PER_CANDIDATE // 64 + 1,
            self.max_filter_bits // 64,
        )
        bit_mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.col("hash").bitwiseAND(63).cast("int"),
        )
        bitset_words = (
            candidates_df.groupBy(F.shiftrightunsigned("hash", 6) % size)
            .agg(F.bit_or(bit_mask))
            .toArrow()
        )
        bitset = np.zeros(size, np.int64)
        bitset[bitset_words[0].to_numpy()] = bitset_words[1].to_numpy()
        return bitset.view(np.uint64)

    def _tally(
        self, candidate_filter: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate phrase counts and total word counts for each batch slice."""
        bitset = candidate_filter.value
        for batch in slice_batches(batches):
            words = _Words.of(batch)
            yield from _count_phrases(words, np.arange(len(words.goes_on)), 0)
            for length, (starts, hashes) in enumerate(words.phrases(self.max_words), 1):
                is_candidate = bitset[(hashes >> 6) % len(bitset)] >> (hashes & 63) & 1
                yield from _count_phrases(words, starts[is_candidate > 0], length)


def _count_phrases(
    words: _Words, starts: np.ndarray, length: int
) -> list[pa.RecordBatch]:
    """Count the phrases of ``length`` words at ``starts``, grouping by dictionary code before decoding to strings."""
    codes = words.spellings.indices.to_numpy()
    keys = {"lang": words.languages.indices.take(starts)} | {
        str(i): codes[starts + i] for i in range(length)
    }
    counts = (
        pa.table(keys)
        .group_by(list(keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    decoded = (
        words.spellings.dictionary.cast(pa.string()).take(counts[str(i)])
        for i in range(length)
    )
    phrases = (
        pc.binary_join_element_wise(*decoded, " ")
        if length
        else pa.repeat("", len(counts))
    )
    columns = {
        "lang": words.languages.dictionary.take(counts["lang"]),
        "phrase": phrases,
        "count": counts["count_all"],
    }
    return pa.table(columns).to_batches()


def _hash_values(values: pa.DictionaryArray) -> np.ndarray:
    distinct = values.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[values.indices.to_numpy()]


def _limit_duplicates(max_copies: int, sorted_values: np.ndarray) -> np.ndarray:
    """Keep at most ``max_copies`` of each value in a sorted array."""
    keep_mask = np.ones(len(sorted_values), bool)
    keep_mask[max_copies:] = sorted_values[max_copies:] != sorted_values[:-max_copies]
    return sorted_values[keep_mask]
