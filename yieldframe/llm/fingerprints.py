"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019) using only native Spark expressions.

Standard MinHash ignores order, so a shuffled or repeated text looks like the original. Order MinHash tags each k-mer
with its occurrence number, selects a few minimal k-mers per signature slot, and hashes them in text order. The smaller
the edit distance between two texts, the more slots of their signatures match.

Slots are assigned round-robin to several hash rings, each of which sorts the k-mers by a different bit range of their
hash. A slot's minimal k-mers are the successors of its anchor on its ring, so each ring needs only one sort and short
texts have no empty slots. With a single ring, a short text would produce the same few tuples repeatedly.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.documents import TEXTS_SCHEMA, select_and_cast
from yieldframe.llm.expressions import count_below, let
from yieldframe.runtime import spread

# Pack the hash and position into one bigint so that arrays can be sorted numerically.
_POSITION_BITS, _HASH_BITS = 28, 36
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Each ring shifts the hash left by RING_BITS more bits than the previous ring.
RINGS, RING_BITS = 4, 4


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of ``slots`` hashes, each covering ``tuple_size`` k-mers of ``k`` lowercased tokens.

    ``separator`` is the regular expression used to split tokens; an empty pattern splits into characters.
    """

    k: int = 5
    tuple_size: int = 2
    slots: int = 64
    separator: str = r"\s+"
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be at least 1.")

    def signature(self, text: Column) -> Column:
        """Compute the full text's signature. Fewer than ``k`` tokens form one k-mer; null is treated as empty."""
        tokens = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), self.separator), ""
        )
        kmers = let(F.transform(tokens, lambda token: F.xxhash64(token)), self._kmers)
        return let(
            kmers,
            lambda hashes: let(
                _hash_kmer_occurrences(hashes), partial(self._slots, hashes)
            ),
        )

    def _kmers(self, tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - (self.k - 1), F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.lit(self.seed), F.slice(tokens, start, self.k)),
        )

    def _slots(self, kmers: Column, entries: Column) -> Column:
        def hash_ring_slots(ring_id: int) -> Column:
            keys = (
                F.transform(
                    entries, lambda entry: F.shiftleft(entry, ring_id * RING_BITS)
                )
                if ring_id
                else entries
            )
            return let(F.sort_array(keys), partial(self._tuples, kmers, ring_id))

        return F.concat(*map(hash_ring_slots, range(min(RINGS, self.slots))))

    def _tuples(self, kmers: Column, ring_id: int, ring: Column) -> Column:
        slot_ids = range(ring_id, self.slots, RINGS)
        anchors = F.lit(
            [(slot << 64) // self.slots - (1 << 63) for slot in slot_ids]
        ).cast("array<bigint>")

        def get_occurrence_key(entry: Column) -> Column:
            """Combine the ring's remaining hash bits, which distinguish occurrences, with the full k-mer hash."""
            return F.shiftleft(entry, _POSITION_BITS).bitwiseXOR(
                kmers[F.shiftrightunsigned(entry, _HASH_BITS)]
            )

        def hash_tuple_at(start: Column) -> Column:
            successors = (
                ring[(start + step) % F.size(ring)] for step in range(self.tuple_size)
            )
            minimal = F.array(
                *(
                    F.shiftrightunsigned(entry, ring_id * RING_BITS)
                    for entry in successors
                )
            )
            return F.hash(
                F.transform(
                    F.sort_array(F.transform(minimal, _position_first)),
                    get_occurrence_key,
                )
            )

        return F.transform(
            F.transform(anchors, lambda anchor: count_below(ring, anchor)),
            hash_tuple_at,
        )


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Pack each k-mer's hash with its position, rehashing duplicates with their occurrence number."""

    def rehash(entries: Column) -> Column:
        def rehash_if_duplicate(entry: Column, index: Column) -> Column:
            kmer = entry.bitwiseAND(~_POSITION_MASK)
            rehashed = _pack(
                F.xxhash64(kmer, index - count_below(entries, kmer)),
                entry.bitwiseAND(_POSITION_MASK),
            )
            return F.when(F.get(entries, index - 1) >= kmer, rehashed).otherwise(entry)

        return F.transform(entries, rehash_if_duplicate)

    return let(F.sort_array(F.transform(kmers, _pack)), rehash)


def _pack(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position.cast("bigint"))


def _position_first(entry: Column) -> Column:
    return F.shiftleft(entry, _HASH_BITS).bitwiseOR(
        F.shiftrightunsigned(entry, _POSITION_BITS)
    )


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of slots, from 0 to 1, in which two signatures match."""
    matches = F.array_remove(
        F.zip_with(signature, other, lambda left, right: left == right), False
    )
    return F.size(matches) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as eight lowercase hex digits per slot."""
    digits = F.transform(
        signature,
        lambda slot: F.lpad(F.hex(slot.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``signature`` for every row, including duplicates and rows with a null id.

    Identical texts get the same signature, as do all null, empty and blank texts. Texts are never truncated.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    return spread(select_and_cast(docs, TEXTS_SCHEMA)).select(
        "doc_id", hasher.signature(F.col("text")).alias("signature")
    )
