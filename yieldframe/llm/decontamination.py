"""Detect benchmark contamination, even with changed numbers, names and units, using only native Spark expressions.

Items and documents are converted to templates that replace those three token types with typed placeholders. Sliding
windows over the templates are hashed and joined. Aligned windows form an occurrence of an item, whose slots are then
validated: a real re-parameterisation replaces each value consistently and keeps distinct names distinct.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldframe.llm.documents import (
    BENCHMARK_SCHEMA,
    TEXTS_SCHEMA,
    deduplicate_by_id,
    select_and_cast,
)
from yieldframe.operators.joins import lookup_join
from yieldframe.runtime import spread, store

# Measurement and currency units. Abbreviations that are also common words, such as "in", are excluded.
UNITS = (
    *(
        "%",
        "percent",
        "$",
        "dollar",
        "dollars",
        "€",
        "euro",
        "euros",
        "£",
        "cent",
        "cents",
        "¥",
        "yen",
    ),
    *(
        "mm",
        "cm",
        "km",
        "meter",
        "meters",
        "metre",
        "metres",
        "kilometer",
        "kilometers",
        "kilometre",
        "kilometres",
    ),
    *(
        "centimeter",
        "centimeters",
        "inch",
        "inches",
        "foot",
        "feet",
        "ft",
        "yard",
        "yards",
        "mile",
        "miles",
        "mph",
    ),
    *(
        "mg",
        "kg",
        "gram",
        "grams",
        "kilogram",
        "kilograms",
        "ounce",
        "ounces",
        "oz",
        "pound",
        "pounds",
        "lb",
        "lbs",
    ),
    *(
        "ton",
        "tons",
        "ml",
        "liter",
        "liters",
        "litre",
        "litres",
        "gallon",
        "gallons",
        "cup",
        "cups",
        "°",
        "degrees",
    ),
    *(
        "seconds",
        "minute",
        "minutes",
        "hour",
        "hours",
        "day",
        "days",
        "week",
        "weeks",
        "month",
        "months",
    ),
    *("year", "years"),
)

# English number words.
_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_SCALES = "dozen hundred thousand million billion".split()
NUMBER_WORDS = ("zero", *_ONES, *_TEENS, *_TENS, *_SCALES)
# Words never treated as names, even when capitalised: English function words and instruction verbs.
STOP_WORDS = (
    *"a an the this that these those all any both each either every neither no none some such".split(),
    *"he she it we you they his her its my our your their there here".split(),
    *"how what when where which who whom whose why".split(),
    *"about after among at before between by during for from in of on over to under with without".split(),
    *"also and as because but if not now once only or since so then though unless until while yes".split(),
    *"are can could did do does had has have is must should was were would".split(),
    *"answer assume calculate choose compute consider describe determine estimate evaluate explain find".split(),
    *"give given identify let list name prove select show simplify solve state suppose write".split(),
)

_LETTER_PATTERN = r"[a-zA-Z[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]]"
_CAPITALISED_PATTERN = r"\p{Lu}\p{M}*\p{Ll}"
_NAME_PATTERN = rf"(?={_CAPITALISED_PATTERN})(?!(?i:{'|'.join((*STOP_WORDS, *NUMBER_WORDS))})(?!{_LETTER_PATTERN})){_LETTER_PATTERN}++"
_NUMBER_PATTERN = rf"(?i:(?:{'|'.join(_TENS)})[ -](?:{'|'.join(_ONES)})|{'|'.join(NUMBER_WORDS)})(?!{_LETTER_PATTERN})"
# Matches a name of up to three words, a spelled-out number, a word, a number with separators, one Chinese or Japanese
# character, or a unit symbol next to a number. The first branch is a fast path that lets plain words skip the long
# alternations in the next two.
_TOKEN_PATTERN = "|".join(
    [
        rf"[a-z]++{_LETTER_PATTERN}*+(?!(?<=[tT][yY])[ -]| (?=[bdhmtBDHMT])(?i:{'|'.join(_SCALES)}))",
        rf"{_NAME_PATTERN}(?:\s++{_NAME_PATTERN}){{0,2}}",
        rf"(?=[a-zA-Z]){_NUMBER_PATTERN}(?: (?i:{'|'.join(_SCALES)})(?!{_LETTER_PATTERN})(?: {_NUMBER_PATTERN})?){{0,4}}",
        rf"{_LETTER_PATTERN}+|\d[\d.,]*(?<=\d)|[\x{{3040}}-\x{{9FFF}}]|[%$€£¥°](?:(?<=\d ?.)|(?= ?\d))",
    ]
)
# Maximum number of 64-bit rows in the pre-join bitmap filter, regardless of benchmark size.
FILTER_ROWS = 1 << 19
_AS_WRITTEN, _LOWER_CASE, _TITLE_CASE = range(3)
# Case variants of an item with the same token count align with each other, so they share a key.
_ITEM_KEY_COLUMNS = ("item_id", "item_tokens")


@dataclass(frozen=True)
class TemplateMatcher:
    """Find occurrences of benchmark items in documents by template matching.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item, or all of a shorter item.
    ``min_consistency`` is the minimum fraction of repeated slots that must get the same replacement, and of the item's
    names that must remain distinct. Items with fewer than ``min_item_tokens`` tokens only match verbatim. Those with
    fewer than ``min_item_chars`` alphanumeric characters would match by chance and are skipped (see ``too_short``).

    A window containing a plain word is anchored and matches by template. A window of only placeholders and single
    letters matches by value, and is not required for a full match. False positives are filtered per occurrence: if
    any values are replaced, at least two distinct tokens must be unchanged. At least ``min_kept_tokens`` must also be
    unchanged in total, unless half the tokens are plain words or the occurrence is a full match of at least one window.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.75
    units: Sequence[str] = UNITS
    min_kept_tokens: int = 4
    min_item_chars: int = 12

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document with a ``contaminated`` flag, the matching ``item_ids`` and match metrics.

        ``coverage`` is the largest matched fraction of any item, and ``changed_slots`` counts the replaced values.
        Texts are never truncated. Null and empty texts are not flagged, and an empty benchmark flags nothing.
        Documents and items are deduplicated by id, and rows with a null id are dropped. An empty documents table
        returns no rows. Other columns are ignored regardless of name.
        """
        docs = deduplicate_by_id(select_and_cast(docs, TEXTS_SCHEMA))
        matches_by_doc = self._occurrences(docs, benchmark).groupBy("doc_id")
        summary = matches_by_doc.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.sum("changed_slots").alias("changed_slots"),
        )
        return docs.join(summary, "doc_id", "left").select(
            "doc_id",
            F.isnotnull("item_ids").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("changed_slots", F.lit(0)).alias("changed_slots"),
        )

    def occurrences(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the matches that ``flag`` aggregates, with one row per occurrence of an item in a document.

        Columns: ``doc_id``, ``item_id``, ``first_token`` (0-based), ``n_tokens``, ``coverage`` of the item,
        ``changed_slots`` and ``consistency``. Among nearby alignments, the one with the most matching windows is
        chosen. Ties are broken by the most verbatim matches, then by the earliest position.
        """
        return self._occurrences(
            deduplicate_by_id(select_and_cast(docs, TEXTS_SCHEMA)), benchmark
        )

    def too_short(self, benchmark: DataFrame) -> DataFrame:
        """Return the ``item_id`` and ``text`` of items too short to search for, including null and empty ones."""
        return _deduplicate_items(benchmark).filter(~self._is_searchable())

    def _is_searchable(self) -> Column:
        return (
            F.zeroifnull(F.regexp_count("text", F.lit(r"[\p{L}\p{N}]")))
            >= self.min_item_chars
        )

    def _placeholder(self, token: Column) -> Column:
        """Map a token to its placeholder or lowercase form. Names start with an uppercase, then a lowercase letter."""
        lowered = F.lower(token)
        is_single_word = ~token.contains(" ") & ~token.contains("-")
        return (
            F.when(
                token.between("a", "{")
                & ~token.isin(*self.units, *NUMBER_WORDS)
                & is_single_word,
                lowered,
            )
            .when(
                token.between("0", ":") | token.rlike(f"^{_NUMBER_PATTERN}"), "<number>"
            )
            .when(
                token.rlike(f"^{_CAPITALISED_PATTERN}") & ~lowered.isin(*STOP_WORDS),
                "<name>",
            )
            .when(lowered.isin(*self.units), "<unit>")
            .otherwise(lowered)
        )

    def _templates(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Tokenise each text into ``tokens`` and ``template`` arrays."""
        tokens = F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
        )

        def with_template(token_array: Column) -> Column:
            return F.struct(
                token_array.alias("tokens"),
                F.transform(token_array, self._placeholder).alias("template"),
            )

        # The generator blocks predicate pushdown, which would otherwise tokenise the text a second time.
        return texts.select(
            *keys, F.inline(F.transform(F.array(tokens), with_template))
        )

    def _item_windows(self, benchmark: DataFrame) -> DataFrame:
        """Build windows for the original, lowercase and title-case variants of each item, whose templates differ.

        The title-case variant matches by value because most of its words look like names. ``item_anchored`` counts the
        tokens of the original variant that are covered by an anchored window.
        """
        items = _deduplicate_items(benchmark)
        if num_skipped := items.filter(~self._is_searchable()).count():
            logging.getLogger(__name__).warning(
                "%d benchmark items are too short to be searched for.", num_skipped
            )
        case_variant = F.posexplode(
            F.array("text", F.lower("text"), F.initcap("text"))
        ).alias("spelling", "text")
        is_short = (
            F.regexp_count("text", F.lit(_TOKEN_PATTERN)) < self.min_item_tokens
        ).alias("short")
        variants = items.filter(self._is_searchable()).select(
            "item_id", is_short, case_variant
        )
        templates = self._templates(
            variants, "item_id", "spelling", "short"
        ).withColumns(
            {
                "item_tokens": F.size("tokens"),
                "width": F.least(F.size("tokens"), F.lit(self.window)),
            }
        )
        keyed = _with_join_keys(
            _windows(
                templates.filter(F.col("width") > 0), F.col("width"), F.col("width")
            )
        )
        template_key = F.when(
            ~F.col("short") & (F.col("spelling") != _TITLE_CASE), F.col("shape_key")
        )
        windows = store(
            keyed.withColumn("key", F.coalesce(template_key, "values_key")).drop(
                "shape_key", "values_key"
            )
        )
        anchored_positions = windows.filter(
            F.col("anchored") & (F.col("spelling") == _AS_WRITTEN)
        ).select(*_ITEM_KEY_COLUMNS, _explode_positions())
        anchored_counts = anchored_positions.groupBy(*_ITEM_KEY_COLUMNS).agg(
            F.count_distinct("at").alias("item_anchored")
        )
        flagged = self._with_stock(
            lookup_join(
                windows.drop("spelling", "short").distinct(),
                anchored_counts,
                _ITEM_KEY_COLUMNS,
            )
        )
        return store(
            flagged.withColumnsRenamed({"start": "item_start", "values": "item_values"})
        )

    def _with_stock(self, windows: DataFrame) -> DataFrame:
        """Flag the most widely shared windows as boilerplate (``stock``), provided they cannot form a match alone.

        Every occurrence then has a non-boilerplate window. This avoids join fan-out, where a document with a common
        opening phrase would be paired with every item that uses it.
        """
        item_counts = windows.groupBy("key").agg(
            F.count_distinct("item_id").alias("sharing")
        )
        with_counts = lookup_join(windows, item_counts, ["key"])
        required_tokens = (
            F.least(F.lit(self.min_tokens), "item_tokens", "item_anchored")
            .cast("int")
            .alias("needed")
        )
        by_token = with_counts.select(
            *_ITEM_KEY_COLUMNS, required_tokens, "sharing", _explode_positions()
        ).groupBy(*_ITEM_KEY_COLUMNS, "needed", "at")
        threshold = F.element_at(
            F.sort_array(F.collect_list("sharing"), asc=False), F.max("needed")
        )
        thresholds = (
            by_token.agg(F.max("sharing").alias("sharing"))
            .groupBy(*_ITEM_KEY_COLUMNS)
            .agg(threshold.alias("limit"))
        )
        is_boilerplate = F.col("sharing") > F.col("limit")
        return lookup_join(with_counts, thresholds, _ITEM_KEY_COLUMNS).select(
            *windows.columns, is_boilerplate.alias("stock")
        )

    def _hits(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Join document windows to matching item windows, skipping document-item pairs that share only boilerplate."""
        item_windows = self._item_windows(benchmark)
        widths = item_windows.agg(F.collect_set("width")).first()[0] or [self.window]
        doc_windows = _windows(
            self._templates(spread(docs), "doc_id"),
            F.lit(min(widths)),
            F.lit(max(widths)),
        )
        prefix_matches = _prefilter_windows(
            doc_windows, item_windows, F.xxhash64(F.slice("shape", 1, min(widths)))
        )
        exploded = prefix_matches.withColumn("width", F.explode(F.lit(widths))).filter(
            F.col("width") <= F.size("shape")
        )
        sliced = exploded.withColumns(
            {name: F.slice(name, 1, F.col("width")) for name in ("values", "shape")}
        )
        join_key = F.explode(F.array_compact(F.array("shape_key", "values_key"))).alias(
            "key"
        )
        keyed = _with_join_keys(
            _prefilter_windows(sliced, item_windows, F.xxhash64("shape"))
        ).select("doc_id", "start", "values", join_key)
        candidates = store(_prefilter_windows(keyed, item_windows, F.col("key")))
        specific_hits = lookup_join(
            candidates, item_windows.filter(~F.col("stock")), ["key"], "inner"
        )
        boilerplate = lookup_join(
            specific_hits.select("doc_id", "item_id").distinct(),
            item_windows.filter("stock"),
            ["item_id"],
            "inner",
        )
        return specific_hits.unionByName(
            boilerplate.join(candidates, ["doc_id", "key"])
        )

    def _occurrences(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        keys = ["doc_id", "item_id", "occurrence", "item_tokens", "item_anchored"]
        aligned_tokens = _align_tokens(self._hits(docs, benchmark), keys)
        replacement_stats = aligned_tokens.groupBy(*keys, "value", "replacement").agg(
            F.min("position").alias("first_token"),
            F.count("*").alias("n_tokens"),
            F.count_if("anchored").alias("anchored"),
            F.count_if(F.col("kind").startswith("<")).alias("n"),
            F.bool_or(F.col("kind") == "<name>").alias("is_name"),
        )
        value_stats = replacement_stats.groupBy(*keys, "value").agg(
            F.min("first_token").alias("first_token"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("anchored").alias("anchored"),
            F.sum("n").alias("slots"),
            F.bool_or(F.col("value") == F.col("replacement")).alias("kept"),
            F.sum(
                F.when(F.col("value") != F.col("replacement"), F.col("n")).otherwise(0)
            ).alias("changed"),
            F.greatest(F.sum("n") - 1, F.lit(0)).alias("repeats"),
            F.greatest(F.max("n") - 1, F.lit(0)).alias("agreeing"),
            F.max(F.when(F.col("is_name"), F.struct("n", "replacement")))[
                "replacement"
            ].alias("new_name"),
        )
        repeat_consistency = F.try_divide(F.sum("agreeing"), F.sum("repeats"))
        distinct_name_ratio = F.try_divide(
            F.size(F.collect_set("new_name")), F.count("new_name")
        )
        candidates = value_stats.groupBy(*keys).agg(
            F.min("first_token").alias("first_token"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_tokens") / F.col("item_tokens")).alias("coverage"),
            F.sum("changed").alias("changed_slots"),
            F.least(repeat_consistency, distinct_name_ratio, F.lit(1.0)).alias(
                "consistency"
            ),
            F.coalesce(F.sum("anchored") >= F.col("item_anchored"), F.lit(False)).alias(
                "whole"
            ),
            F.sum("slots").alias("slots"),
            F.count_if("kept").alias("kept_values"),
        )
        num_tokens = F.col("n_tokens")
        num_changed = F.col("changed_slots")
        is_full_match = F.col("whole")
        is_long_enough = is_full_match | (
            num_tokens >= F.least("item_tokens", F.lit(self.min_tokens))
        )
        has_enough_unchanged = (num_tokens - num_changed >= self.min_kept_tokens) | (
            2 * F.col("slots") <= num_tokens
        )
        is_significant = (num_changed == 0) | (
            (F.col("kept_values") > 1)
            & (has_enough_unchanged | (is_full_match & (num_tokens >= self.window)))
        )
        is_accepted = (
            is_long_enough
            & is_significant
            & (F.col("consistency") >= self.min_consistency)
        ).alias("accepted")
        metrics = F.struct(
            "first_token",
            "n_tokens",
            "coverage",
            "changed_slots",
            "consistency",
            is_accepted,
        )
        best_variant = F.max_by(
            metrics, F.struct("coverage", is_accepted, "item_tokens")
        ).alias("form")
        best_matches = (
            candidates.groupBy(*keys[:3])
            .agg(best_variant)
            .select("doc_id", "item_id", "form.*")
        )
        return best_matches.filter("accepted").drop("accepted")


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        select_and_cast(benchmark, BENCHMARK_SCHEMA).toDF(*TEXTS_SCHEMA)
    ).toDF(*BENCHMARK_SCHEMA)


def _prefilter_windows(
    windows: DataFrame, item_windows: DataFrame, hash_expr: Column
) -> DataFrame:
    """Keep windows whose hash may match an item window. A bounded bitmap drops most others before the shuffle."""
    row_index = F.shiftrightunsigned("hash", 6).bitwiseAND(FILTER_ROWS - 1).alias("row")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("hash").bitwiseAND(63).cast("int")
    )
    bitmap = (
        item_windows.withColumn("hash", hash_expr)
        .groupBy(row_index)
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    probed = (
        windows.withColumn("hash", hash_expr)
        .withColumn("row", row_index)
        .join(F.broadcast(bitmap), "row")
    )
    return probed.filter(bit_mask.bitwiseAND(F.col("bits")) != 0).select(
        *windows.columns
    )


def _align_tokens(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign ``occurrence`` ids and align item tokens one-to-one with document tokens.

    A repetitive template also matches at incorrect offsets, so the shift with the most matching windows is preferred.
    """
    with_shift = hits.withColumn("shift", F.col("start") - F.col("item_start"))
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    same_shift = by_shift.rangeBetween(0, 0)
    # Windows belong to the same occurrence if only a few tokens were inserted or deleted between them.
    with_boundaries = with_shift.withColumns(
        {
            "jump": F.col("shift") - F.lag("shift").over(by_shift) >= F.col("width"),
            "windows": F.count("*").over(same_shift),
            "verbatim": F.count_if(F.col("values") == F.col("item_values")).over(
                same_shift
            ),
        }
    )
    numbered = with_boundaries.withColumn(
        "occurrence", F.count_if("jump").over(by_shift)
    )
    exploded = numbered.select(
        "*",
        F.posexplode(F.arrays_zip("values", "item_values", "shape")).alias("at", "t"),
    )
    item_value = F.col("t.item_values")
    doc_value = F.col("t.values")
    item_position = F.col("item_start") + F.col("at")
    # A name at either end of the item may have been tokenised together with an adjacent capitalised word.
    is_merged_name = (item_position == 0) & doc_value.endswith(
        F.concat(F.lit(" "), item_value)
    )
    is_merged_name |= (
        item_position == F.col("item_tokens") - 1
    ) & doc_value.startswith(F.concat(item_value, F.lit(" ")))
    pair = F.struct(
        *("windows", "verbatim", (-F.col("shift")).alias("lead")),
        (F.col("start") + F.col("at")).alias("position"),
        item_value.alias("value"),
        F.when(is_merged_name, item_value).otherwise(doc_value).alias("replacement"),
        *(F.col("t.shape").alias("kind"), "anchored"),
    )
    best_per_item_token = exploded.groupBy(*keys, item_position).agg(
        F.max(pair).alias("pair")
    )
    return (
        best_per_item_token.groupBy(*keys, "pair.position")
        .agg(F.max("pair").alias("pair"))
        .select(*keys, "pair.*")
    )


def _windows(templates: DataFrame, min_width: Column, max_width: Column) -> DataFrame:
    """Generate sliding windows as ``start``, ``values`` and template ``shape``. Only trailing ones may be shorter."""
    last_start = F.size("tokens") - min_width
    starts = templates.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    values, shape = (
        F.slice(column, F.col("start") + 1, max_width)
        for column in ("tokens", "template")
    )
    return starts.withColumns({"values": values, "shape": shape}).drop(
        "tokens", "template"
    )


def _explode_positions() -> Column:
    return F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias(
        "at"
    )


def _with_join_keys(windows: DataFrame) -> DataFrame:
    """Add a value-based join key to every window, and a template-only key to those anchored by a plain word."""
    values = F.transform(
        "values", lambda value: F.regexp_replace(F.lower(value), r"\s+", " ")
    )
    # Single letters do not count as anchors because they are often initials or variables.
    is_anchored = F.exists("shape", lambda token: ~token.rlike("^(<|[a-z]$)"))
    join_keys = {
        "shape_key": F.when(F.col("anchored"), F.xxhash64("shape")),
        "values_key": F.xxhash64("shape", "values"),
    }
    return windows.withColumns({"values": values, "anchored": is_anchored}).withColumns(
        join_keys
    )
