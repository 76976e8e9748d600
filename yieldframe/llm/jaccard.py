"""Find near-duplicate document pairs (links) and clusters by exact Jaccard similarity of word shingles.

The join is size-aware (Deng, Tao and Li, 2018). With shingles sorted by ascending frequency, two similar sets must
share two shingles in their prefixes. Small sets enumerate those pairs and use them as join keys; large sets, which
would have too many pairs, scan the posting lists of single shingles. The size boundary minimizes the estimated cost.

Three additional steps keep clustering close to linear without introducing false negatives:

1. A prefilter drops documents with too few shingles that occur elsewhere, and deduplicates identical sets.
2. Members of a posting list are compared with only two pivots, which connects most of a near-duplicate cluster.
3. Members still outside a list's largest component probe only those size bands where a match is possible.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldframe.llm.batches import offsets, slice_batches, use_small_batches
from yieldframe.llm.components import connected_components
from yieldframe.llm.documents import TEXTS_SCHEMA, deduplicate_by_id, select_and_cast
from yieldframe.llm.shingles import shingle_sets
from yieldframe.operators.joins import broadcast_if_small, lookup_join
from yieldframe.runtime import (
    Store,
    materialize,
    scratch_tables,
    create_small_df,
    spread,
)

# The prefilter probes one extra shingle, and requires one more match, per SCREEN_RATIO shingles of required overlap.
SCREEN_RATIO = 12
# Shuffling one key costs about as much as applying the size filter to this many pairs of posting list members.
CHECKS_PER_KEY = 200
# Set sizes within a band differ by less than a factor of BAND_WIDTH. Tasks get blocks of about BLOCK_MEMBERS members.
BAND_WIDTH, BLOCK_MEMBERS = 1.01, 500
MAX_BOUNDARY = 128


class SimilarityGraph(NamedTuple):
    """All links in a corpus, stored between equivalence classes of identical sets to avoid expanding duplicates.

    ``members`` has every ``doc_id`` with its ``n_shingles`` and ``class_id``, the lowest id in its class. ``pairs`` has
    one row per pair of linked classes: ``class_id``, the higher ``other_class_id``, and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other matching documents, including exact duplicates."""
        sizes = self.members.groupBy("class_id").agg(F.count("*").alias("documents"))
        symmetric = self.pairs.selectExpr(
            "stack(2, class_id, other_class_id, other_class_id, class_id)"
        )
        linked = lookup_join(
            symmetric.toDF("own", "class_id"), sizes, ["class_id"]
        ).select("own", "documents")
        link_counts = sizes.withColumn("documents", F.col("documents") - 1).union(
            linked
        )
        totals = link_counts.groupBy("class_id").agg(
            F.sum("documents").alias("n_links")
        )
        return lookup_join(self.members, totals, ["class_id"])

    def groups(self) -> DataFrame:
        """Return the same result as ``JaccardJoin.components``, plus each document's ``n_links``."""
        with scratch_tables(self.members.sparkSession) as store:
            roots = connected_components(self.pairs.drop("similarity"), store).toDF(
                "class_id", "root"
            )
            with_roots = lookup_join(self.counts(), roots, ["class_id"])
            component = F.coalesce("root", "class_id").alias("component_id")
            return materialize(
                with_roots.select("doc_id", "n_shingles", component, "n_links")
            )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Sets with fewer than ``boundary`` shingles are treated as small. The boundary affects only performance and is
    chosen automatically if omitted.
    """

    width: int = 5
    percent: int = 75
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1 and percent from 1 to 100.")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        Texts are never truncated. Null, empty and blank texts have no shingles and match nothing. Rows with a null id
        are dropped, and the rest are deduplicated by id.
        Empty input returns no rows. Other columns are ignored, regardless of name.
        """
        with scratch_tables(docs.sparkSession) as store:
            doc_stats, classes, sets = self._prepare(docs, store)
            with_roots = lookup_join(
                doc_stats,
                lookup_join(classes, self._connect(sets, store), ["node"]),
                ["digest"],
            )
            component = F.coalesce("root", "node", "doc_id").alias("component_id")
            return materialize(with_roots.select("doc_id", "n_shingles", component))

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Build the full similarity graph, handling edge cases as ``components`` does.

        A text without shingles forms its own class. Identical sets add no cost, but the number of links is quadratic
        in the number of distinct near-duplicates of a text. That work is distributed across tasks in blocks; use
        ``components`` to avoid it when only the clusters are needed.
        """
        with scratch_tables(docs.sparkSession) as store:
            doc_stats, classes, sets = self._prepare(docs, store)
            class_id = F.coalesce("node", "doc_id").alias("class_id")
            members = lookup_join(doc_stats, classes, ["digest"]).select(
                "doc_id", "n_shingles", class_id
            )
            empty_roots = create_small_df(
                docs.sparkSession, [], "node bigint, root bigint"
            )
            candidates = _candidates(
                _across_components(self._list_entries(sets), empty_roots, store)
            )
            pairs = self._verified(candidates, sets).toDF(
                "class_id", "other_class_id", "similarity"
            )
            return SimilarityGraph(materialize(members), materialize(pairs))

    def _prepare(
        self, docs: DataFrame, store: Store
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the prefilter stats, a representative ``node`` per candidate ``digest``, and those nodes' sets."""
        use_small_batches(docs.sparkSession)
        docs = deduplicate_by_id(select_and_cast(docs, TEXTS_SCHEMA))
        doc_stats = store(self._screen(docs))
        classes = store(
            doc_stats.filter("suspect")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"))
        )
        representatives = broadcast_if_small(
            classes.select(F.col("node").alias("doc_id")), classes.count()
        )
        texts = docs.join(representatives, "doc_id", "left_semi")
        sets = store(
            texts.mapInArrow(
                self._sets, "node bigint, size bigint, shingles array<bigint>"
            )
        )
        return doc_stats, classes, store(self._rarest_first(sets))

    def _screen(self, docs: DataFrame) -> DataFrame:
        """Compute each document's set size and digest, and flag it if enough of its lowest hashes occur elsewhere.

        If a match requires ``n`` common shingles, the lowest ``q`` of these are among the lowest ``size - n + q`` of
        either set. A document cannot match anything if fewer than ``q`` of these probes occur in other documents.
        """
        schema = "probe bigint, doc_id bigint, own struct<size: bigint, high: bigint, low: bigint>"
        probes = spread(docs).mapInArrow(self._probes, schema).groupBy("probe", "own")
        # Only unique probes keep their doc_id, so frequent probes can be aggregated before the shuffle.
        unique = probes.agg(
            F.when(F.count("*") == 1, F.max("doc_id")).alias("doc_id")
        ).filter(F.isnotnull("doc_id"))
        size = F.max("own.size")
        return unique.groupBy("doc_id").agg(
            size.alias("n_shingles"),
            F.struct(
                F.max("own.high").alias("high"), F.max("own.low").alias("low")
            ).alias("digest"),
            (
                (F.count_if(F.isnull("own")) <= size - self._needed(size)) & (size > 0)
            ).alias("suspect"),
        )

    def _probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a row per document and per distinct probe in each slice. Repeated probes get a null ``doc_id``."""
        for batch in slice_batches(batches):
            sets, ids = (
                shingle_sets(batch["text"], self.width),
                batch["doc_id"].to_numpy(),
            )
            sizes = np.array([len(hashes) for hashes in sets])
            min_overlap = -(-sizes * self.percent // 100)
            lengths = sizes - min_overlap - (-min_overlap // SCREEN_RATIO)
            probes = pa.array(
                np.concatenate([hashes[:n] for hashes, n in zip(sets, lengths)])
            ).dictionary_encode()
            codes = probes.indices.to_numpy()
            repeated = np.bincount(codes) > 1
            probe_doc_ids = np.empty(len(repeated), np.int64)
            probe_doc_ids[codes] = ids.repeat(lengths)
            digests = np.frombuffer(
                b"".join(xxhash.xxh3_128_digest(hashes) for hashes in sets), np.int64
            )
            stats = pa.StructArray.from_arrays(
                [sizes, digests[::2], digests[1::2]], ["size", "high", "low"]
            )
            names = ["probe", "doc_id", "own"]
            yield pa.record_batch([ids, ids, stats], names)
            yield pa.record_batch(
                [
                    probes.dictionary,
                    pa.array(probe_doc_ids, mask=repeated),
                    pa.nulls(len(repeated), stats.type),
                ],
                names,
            )

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            sizes = np.array([len(hashes) for hashes in sets])
            shingles = pa.ListArray.from_arrays(
                offsets(sizes).astype(np.int32), np.concatenate(sets)
            )
            yield pa.record_batch(
                {"node": batch["doc_id"], "size": sizes, "shingles": shingles}
            )

    def _needed(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs for any match."""
        return F.ceil(size * self.percent / 100).cast("int")

    def _spare(self) -> Column:
        """Return the number of shared shingles a set has beyond its minimum overlap."""
        return F.size("shared") - self._needed(F.col("size"))

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``shared`` (non-unique) shingles, rarest first, and its prefix's ``scan`` cost."""
        postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").count().filter(F.col("count") > 1)
        by_node = lookup_join(postings, frequencies, ["shingle"], "inner").groupBy(
            "node", "size"
        )
        ranked = by_node.agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared")
        )
        lengths = F.slice(F.col("shared.count"), 1, self._spare() + 1)
        scan_cost = F.aggregate(lengths, F.lit(0.0), lambda acc, length: acc + length)
        return ranked.filter(self._spare() >= 0).select(
            "node",
            "size",
            F.col("shared.shingle").alias("shared"),
            scan_cost.alias("scan"),
        )

    def _cheapest_boundary(self, sets: DataFrame) -> int:
        """Estimate the size below which enumerating shingle pairs is cheaper overall than scanning posting lists."""
        prefix_length = self._spare() + 1.0
        saving = (
            prefix_length
            + F.col("scan") / CHECKS_PER_KEY
            - prefix_length * (prefix_length + 1) / 2
        )
        by_size = (
            sets.filter(F.col("size") < MAX_BOUNDARY).groupBy("size").agg(F.sum(saving))
        )
        savings = np.zeros(MAX_BOUNDARY + 1)
        for size, total_saving in by_size.collect():
            savings[size + 1] = total_saving
        return int(np.cumsum(savings).argmax())

    def _list_entries(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index: one row per posting list ``key`` and ``member`` set, including its ``reach``.

        ``reach`` is the size of the largest set the member can match if this is the first key they share.
        """
        boundary = (
            self._cheapest_boundary(sets) if self.boundary is None else self.boundary
        )
        shared = F.col("shared")
        size = F.col("size")
        slack = self._spare()

        def build_entry(key: Column, skipped: Column) -> Column:
            return F.struct(
                key.alias("key"),
                self._reach(F.size(shared) - skipped, size).alias("reach"),
            )

        def build_pair_entries(last: Column) -> Column:
            starts = F.sequence(F.lit(0), last - 1)
            return F.transform(
                starts,
                lambda first: build_entry(
                    F.xxhash64(shared[first], shared[last]), last - 1
                ),
            )

        ends = F.sequence(F.lit(1), F.least(slack + 1, F.size(shared) - 1))
        pairs = F.when(
            (size < boundary) & (F.size(shared) > 1),
            F.flatten(F.transform(ends, build_pair_entries)),
        )
        # Also index small sets by single shingle if they can match a large set or need an overlap of only one.
        needs_singles = (size >= math.ceil(boundary * self.percent / 100)) | (
            self._needed(size) < 2
        )
        singles = F.when(
            needs_singles, F.transform(F.slice(shared, 1, slack + 1), build_entry)
        )
        entries = sets.select(
            "node",
            "size",
            F.inline(F.flatten(F.array_compact(F.array(pairs, singles)))),
        )
        return entries.select("key", F.struct("node", "size", "reach").alias("member"))

    def _reach(self, overlap: Column, size: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` shingles with the given overlap."""
        return (
            F.floor(overlap.cast("bigint") * (100 + self.percent) / self.percent) - size
        )

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``similarity``."""
        node_sets = sets.select("node", "size", "shared")
        with_node_set = lookup_join(candidates, node_sets, ["node"])
        with_both_sets = lookup_join(
            with_node_set,
            node_sets.toDF("other", "other_size", "other_shared"),
            ["other"],
        )
        overlap = F.size(F.array_intersect("shared", "other_shared"))
        similarity = (overlap / (F.col("size") + F.col("other_size") - overlap)).alias(
            "similarity"
        )
        matches = with_both_sets.filter(
            self._reach(overlap, F.col("size")) >= F.col("other_size")
        )
        return matches.select("node", "other", similarity)

    def _links(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        return self._verified(candidates, sets).drop("similarity")

    def _connect(self, sets: DataFrame, store: Store) -> DataFrame:
        """Return the component ``root`` of every set connected to a set with a lower id."""
        entries = store(self._list_entries(sets))
        # One pivot has the greatest reach, as the source of many near-duplicates would; the other is pseudorandom.
        node_hash = F.xxhash64("member.node")
        pivots = F.array(
            F.max_by("member", F.struct("member.reach", node_hash)),
            F.max_by("member", node_hash),
        )
        list_stats = entries.groupBy("key").agg(
            F.count("*").alias("length"), pivots.alias("leaders")
        )
        with_pivots = store(
            lookup_join(
                entries, list_stats.filter(F.col("length") > 1), ["key"], "inner"
            )
        )
        pivot_pairs = store(
            _candidates(
                with_pivots.select("member", F.explode("leaders").alias("other"))
            )
        )
        roots = connected_components(self._links(pivot_pairs, sets), store)
        cross_component_pairs = _candidates(
            _across_components(with_pivots.filter(F.col("length") > 2), roots, store)
        )
        unverified_pairs = cross_component_pairs.join(
            pivot_pairs, ["node", "other"], "left_anti"
        )
        new_links = store(self._links(unverified_pairs, sets))
        return (
            roots
            if new_links.isEmpty()
            else connected_components(roots.union(new_links).distinct(), store)
        )


def _passes_size_filter(member: Column, other: Column) -> Column:
    return (member["reach"] >= other["size"]) & (other["reach"] >= member["size"])


def _candidates(met: DataFrame) -> DataFrame:
    """Return the distinct ``member`` and ``other`` node pairs that pass the size filter, excluding self-pairs."""
    nodes = F.col("member.node"), F.col("other.node")
    pairs = met.filter(
        _passes_size_filter(F.col("member"), F.col("other")) & (nodes[0] != nodes[1])
    )
    return pairs.select(
        F.least(*nodes).alias("node"), F.greatest(*nodes).alias("other")
    ).distinct()


def _across_components(entries: DataFrame, roots: DataFrame, store: Store) -> DataFrame:
    """Pair each member outside its posting list's largest component with the list's members in other components.

    A size band is probed only if its minimum size and maximum reach allow a match. This avoids generating pairs for
    the many documents that share a template but fall below the similarity threshold.
    """
    with_roots = lookup_join(
        entries.select("key", "member", "member.node"), roots, ["node"]
    )
    band = F.floor(F.log(BAND_WIDTH, "member.size")).alias("band")
    banded = store(
        with_roots.select(
            "key", "member", band, F.coalesce("root", "node").alias("component")
        )
    )
    counts = banded.groupBy("key", "component").count().groupBy("key")
    largest = counts.agg(
        F.when(
            F.count("*") > 1, F.max(F.struct("count", "component"))["component"]
        ).alias("main")
    )
    bounds = F.struct(
        F.min("member.size").alias("size"),
        F.max("member.reach").alias("reach"),
        F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"),
    )
    by_band = banded.groupBy("key", "band").agg(bounds.alias("limits")).groupBy("key")
    bands = by_band.agg(
        F.map_from_entries(F.collect_list(F.struct("band", "limits"))).alias("bands")
    )
    candidate_bands = F.map_filter(
        "bands", lambda _, other: _passes_size_filter(F.col("member"), other)
    )
    members = store(
        lookup_join(
            banded, largest.dropna().join(bands, "key"), ["key"], "inner"
        ).select(
            *banded.columns,
            F.pmod(
                F.xxhash64("member.node"), F.col("bands")[F.col("band")]["blocks"]
            ).alias("block"),
            F.when(F.col("component") != F.col("main"), candidate_bands).alias(
                "visits"
            ),
        )
    )
    probes = members.selectExpr(
        "key",
        "member AS other",
        "component AS origin",
        "explode(visits) AS (band, limits)",
    )
    block_probes = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("limits.blocks") - 1))
    )
    return members.join(block_probes, ["key", "band", "block"]).filter(
        F.col("component") != F.col("origin")
    )
