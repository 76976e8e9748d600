"""Extract and rank collocations per language, such as names, terms and boilerplate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.phrases import PhraseCounter
from yieldframe.operators.joins import lookup_join, measured
from yieldframe.runtime import scratch_tables, store

SCORE_SCALE = 1_000_000
# Each bucket of the top-k aggregation reduces about FAN_IN * k phrases to k.
FAN_IN = 16


@dataclass(frozen=True)
class CollocationMiner:
    """Find the ``top`` collocations per language among the frequent multi-word phrases from ``counter``.

    A phrase with count ``a`` splits into left and right parts with counts ``l`` and ``r``. Its score is the minimum of
    ``floor(SCORE_SCALE * a * a / (l * r))`` over all splits. A phrase is dropped as a fragment if a longer frequent
    phrase containing it has at least ``fragment_percent`` percent of its count, even if that phrase is also dropped.
    """

    counter: PhraseCounter = PhraseCounter()
    top: int = 2000
    fragment_percent: int = 50

    def __post_init__(self) -> None:
        if self.top < 1 or self.counter.max_words < 2:
            raise ValueError(
                "top must be at least 1, and phrases must be allowed two words."
            )

    def mine(self, docs: DataFrame) -> DataFrame:
        """Return the ranked collocations for each language.

        Columns: ``lang``, ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's word count) and
        ``score``.

        Ties between splits go to the leftmost. Phrases are ranked by score, then count, then UTF-8 byte order. All
        arithmetic is exact. Texts are neither truncated nor deduplicated. Null text is treated as empty and a null
        language as ``und``. Empty input returns no rows. Other columns are ignored regardless of name.
        """
        with scratch_tables(docs.sparkSession) as store_step:
            counts = store_step(self.counter.count(docs))
            phrases = counts.filter(F.col("phrase").contains(" ")).withColumnRenamed(
                "count", "a"
            )
            scored = store_step(
                _min_score_splits(self._without_fragments(phrases), counts)
            )
            totals = counts.filter(F.col("phrase") == "").select(
                "lang", F.col("count").alias("n")
            )
            lang_stats = measured(
                scored.groupBy("lang")
                .agg(F.count("*").alias("size"))
                .join(totals, "lang")
            )
            return store(self._ranked(scored, lang_stats))

    def _without_fragments(self, phrases: DataFrame) -> DataFrame:
        """Filter out fragments of longer phrases.

        Checking one-word extensions is enough, because extending a phrase never increases its count.
        """
        length = _phrase_length()
        subphrase = F.explode(
            F.when(
                length > 2,
                F.array(_slice_phrase(length - 1), _slice_phrase(1 - length)),
            )
        ).alias("phrase")
        extension_counts = (
            phrases.select("lang", subphrase, "a")
            .groupBy("lang", "phrase")
            .agg(F.max("a").alias("around"))
        )
        is_fragment = 100 * F.col("around") >= self.fragment_percent * F.col("a")
        return (
            lookup_join(phrases, extension_counts, ["lang", "phrase"])
            .filter(~is_fragment.eqNullSafe(True))
            .drop("around")
        )

    def _ranked(self, scored: DataFrame, lang_stats: DataFrame) -> DataFrame:
        """Rank phrases by repeatedly taking the top k of bounded hash buckets until each language has one bucket."""
        entry = F.struct(
            (-F.col("score")).alias("by_score"),
            (-F.col("a")).alias("by_count"),
            *scored.columns[1:],
        )
        candidates = lookup_join(scored, lang_stats, ["lang"]).select(
            "lang", "n", "size", entry.alias("entry")
        )
        max_candidates = lang_stats.agg(F.max("size")).first()[0] or 0
        bucket_size = FAN_IN * self.top
        while True:
            num_buckets = F.ceil(F.col("size") / bucket_size)
            bucket = F.pmod(F.xxhash64("entry.phrase", "size"), num_buckets)
            top_entries = F.slice(
                F.sort_array(F.collect_list("entry")), 1, self.top
            ).alias("best")
            top_per_bucket = candidates.groupBy("lang", "n", "size", bucket).agg(
                top_entries
            )
            ranked_entry = F.posexplode("best").alias("at", "entry")
            candidates = top_per_bucket.select(
                "lang", "n", (num_buckets * self.top).alias("size"), ranked_entry
            )
            if max_candidates <= bucket_size:
                fields = (f"entry.{name}" for name in ("phrase", "a", "l", "r"))
                return candidates.select(
                    "lang",
                    (F.col("at") + 1).cast("bigint").alias("rank"),
                    *fields,
                    "n",
                    "entry.score",
                )
            max_candidates = -(-max_candidates // bucket_size) * self.top


def _min_score_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``score``, ``l`` and ``r`` of each phrase's lowest-scoring split.

    Both parts of a frequent phrase are also frequent, so the inner joins drop no rows.
    """
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), _phrase_length() - 1))
    )
    for name, part in {
        "l": _slice_phrase(F.col("cut")),
        "r": _slice_phrase(F.col("cut") - _phrase_length()),
    }.items():
        part_counts = counts.toDF("lang", "part", name)
        splits = lookup_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"], "inner"
        ).drop("part")
    phrase_count, left_count, right_count = (
        F.col(name).cast("decimal(38, 0)") for name in "alr"
    )
    score = F.call_function(
        "div", phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    ).alias("score")
    min_splits = splits.groupBy(*phrases.columns).agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_splits.select(*phrases.columns, "weakest.*").drop("cut")


def _phrase_length() -> Column:
    return F.size(F.split("phrase", " "))


def _slice_phrase(count: Column) -> Column:
    """Return the first ``count`` words of the phrase, or the last ``-count`` if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)
