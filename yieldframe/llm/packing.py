"""Pack tokenised documents into fixed-length training sequences, preserving document order.

Consecutive documents form a token stream. Cutting it is free at document boundaries, incurs a small penalty at
sentence boundaries, and a large one inside a long sentence. Dynamic programming finds the cuts that minimise padding
plus penalties. Each cut's best predecessor lies in a sliding window, so a monotonic queue makes the search linear.
A trainer may also accept some shorter lengths unpadded; each adds one more transition per cut.

The stream is optimised in independent blocks. Each task tokenises and packs one id range in a single pass, so the
text is shuffled once and the tokens are never shuffled. Compared with a global search, a block of a few hundred
sequences adds padding only in its last sequence.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.batches import offsets, release_memory, use_small_batches
from yieldframe.llm.documents import TEXTS_SCHEMA, deduplicate_by_id, select_and_cast
from yieldframe.llm.ranges import ROW_BYTES, IdRanges
from yieldframe.llm.tokens import Encoded, Encoder, broadcast_vocabulary

ID_BYTES = 4
# A task buffers about this much text and encodes each distinct word in it once.
ENCODED_BYTES = 10 << 20
# Number of evenly spaced mid-sentence cut candidates per window.
INNER_CUTS = 64
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences of at most ``window`` tokens, appending ``end_id`` to each document.

    A sequence is padded to ``window`` unless its length is in ``unpadded``. The penalties are the cost, in padding
    tokens, of cutting at a sentence boundary or mid-sentence. Each task processes about ``range_bytes`` of text and
    optimises ``block_bytes`` at a time.
    """

    tokenizer_file: str
    end_id: int
    window: int = 4096
    unpadded: Sequence[int] = ()
    sentence_penalty: int = 32
    inner_penalty: int = 128
    block_bytes: int = 2 << 20
    range_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not all(
            1 <= length <= self.window for length in (self.window, *self.unpadded)
        ):
            raise ValueError(
                "window must be at least 1, and unpadded lengths from 1 to the window."
            )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece (the part of a document in one sequence). Every token is in exactly one piece.

        Columns: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, ``sequence_id``, ``offset``
        within the sequence, and ``token_ids`` as little-endian 32-bit integers. Sequence ids increase with ``doc_id``
        but are not contiguous. Null or empty text produces only ``end_id``, and long text spans as many sequences as
        needed. Ties go to the later cut. Rows with a null id are dropped and the rest are deduplicated by id.
        Empty input returns no rows. Other columns are ignored, regardless of name.
        """
        use_small_batches(docs.sparkSession)
        ranges = IdRanges.of(
            deduplicate_by_id(select_and_cast(docs, TEXTS_SCHEMA)), self.range_bytes
        )
        vocabulary = broadcast_vocabulary(docs.sparkSession, self.tokenizer_file)

        def pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(vocabulary.value)
            num_sequences = 0
            sentence_ends = encoder.sentence_ends()
            for block, (ids, bounds) in self._encoded_blocks(batches, encoder):
                is_sentence_end = np.insert(sentence_ends[ids], bounds[1:], False)
                ids = np.insert(ids, bounds[1:], self.end_id)
                bounds = bounds + np.arange(len(bounds))
                cuts = np.array(
                    find_optimal_cuts(
                        *self._candidates(is_sentence_end, bounds),
                        self.window,
                        self.unpadded,
                    )
                )
                first_sequence_id = (block["range"][0].as_py() << 32) + num_sequences
                yield _build_pieces_batch(
                    block["doc_id"].to_numpy(), ids, bounds, cuts, first_sequence_id
                )
                num_sequences += len(cuts) - 1
            release_memory()

        partitioned_df = ranges.docs.select(*TEXTS_SCHEMA, "range").repartitionById(
            ranges.count, "range"
        )
        return partitioned_df.sortWithinPartitions("doc_id").mapInArrow(
            pack_range, _PIECES
        )

    def _encoded_blocks(
        self, batches: Iterator[pa.RecordBatch], encoder: Encoder
    ) -> Iterator[tuple[pa.RecordBatch, Encoded]]:
        blocks = _rebatch_by_bytes(batches, self.block_bytes)
        while buffered_blocks := list(
            islice(blocks, ENCODED_BYTES // self.block_bytes + 1)
        ):
            yield from zip(
                buffered_blocks,
                encoder.encode_blocks([block["text"] for block in buffered_blocks]),
            )

    def _candidates(
        self, is_sentence_end: np.ndarray, bounds: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return a block's candidate cut positions, as token offsets, and their penalties."""
        penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
        penalties[:: max(self.window // INNER_CUTS, 1)] = self.inner_penalty
        # Avoid separating a document's last sentence from its end-of-document token.
        is_sentence_end[np.maximum(bounds[1:] - 2, 0)] = False
        penalties[1:][is_sentence_end] = self.sentence_penalty
        penalties[bounds] = 0
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()


def find_optimal_cuts(
    positions: Sequence[int],
    penalties: Sequence[int],
    window: int,
    unpadded: Sequence[int] = (),
) -> list[int]:
    """Choose cuts at most ``window`` apart, including both endpoints, that minimise padding plus penalties.

    Padding equals the total size of all sequences minus a constant, so each cut costs its penalty plus ``window`` or
    an ``unpadded`` length. The queue holds the reachable predecessors not dominated by a later, cheaper cut.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    cut_by_position = {position: cut for cut, position in enumerate(positions)}
    for cut, position in enumerate(positions[1:], 1):
        while positions[queue[0]] < position - window:
            queue.popleft()
        predecessor = queue[0]
        cost = costs[queue[0]] + window
        for length in unpadded:
            if (
                exact_cut := cut_by_position.get(position - length)
            ) is not None and costs[exact_cut] + length < cost:
                predecessor = exact_cut
                cost = costs[exact_cut] + length
        cost += penalties[cut]
        costs.append(cost)
        predecessors.append(predecessor)
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def assemble_sequences(
    pieces_df: DataFrame, window: int, pad_id: int = 0, unpadded: Sequence[int] = ()
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``n_tokens``, ordered ``doc_ids`` and ``token_ids``.

    Token ids are padded to ``window`` unless the sequence length is in ``unpadded``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    concatenated = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    target_length = F.when(
        F.col("n_tokens").isin(window, *unpadded), F.col("n_tokens").cast("int")
    ).otherwise(window)
    padded = F.rpad(
        concatenated,
        target_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    ).alias("token_ids")
    return sequences_df.select(
        "sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), padded
    )


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by cumulative byte offset, so blocks are independent of Spark's batch boundaries."""
    pending, current_block, total_bytes = [], 0, 0
    for batch in batches:
        byte_offsets = total_bytes + offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        block_ids = byte_offsets[:-1] // block_bytes
        total_bytes = byte_offsets[-1]
        start = 0
        for end in np.flatnonzero(np.diff(block_ids, prepend=current_block)).tolist():
            yield pa.concat_batches([*pending, batch.slice(start, end - start)])
            pending = []
            current_block = block_ids[end]
            start = end
        pending.append(batch.slice(start))
    if pending:
        yield pa.concat_batches(pending)


def _build_pieces_batch(
    doc_ids: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    edges = np.union1d(bounds, cuts)
    starts = edges[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(boundaries, starts, side="right") - 1
        for boundaries in (bounds, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((edges * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_idx],
            "start": starts - bounds[doc_idx],
            "length": np.diff(edges),
            "doc_tokens": np.diff(bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
