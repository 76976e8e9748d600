"""Score text toxicity with a weighted lexicon that can be extended and reweighted from labelled examples.

A text's raw score is the total weight of its matches divided by the square root of its length, so that neither a
single match in a long document nor a very short text skews the result. The final score is sigmoid(raw score + bias).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.batches import iter_strings
from yieldframe.llm.documents import TEXTS_SCHEMA, select_and_cast, training_sample
from yieldframe.llm.lexicon import TextNormaliser, TermMatcher
from yieldframe.runtime import spread

# Common English insults and abusive terms, followed by an allowlist of benign phrases that contain some of them.
INSULTS = (
    *(
        "asshole*",
        "bastard*",
        "bitch*",
        "clown",
        "clowns",
        "disgusting",
        "dumbass*",
        "fuck*",
        "go to hell",
        "idiot*",
    ),
    *(
        "imbecile*",
        "kill yourself",
        "loser*",
        "moron*",
        "pathetic",
        "piece of shit",
        "scum*",
        "shut up",
        "stupid*",
    ),
    *("trash", "worthless"),
)
ALLOWLISTED_PHRASES = (
    *(
        "circus clown",
        "clown fish",
        "idiot proof",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
    ),
    *(
        "trash bag*",
        "trash bin*",
        "trash can*",
        "trash collection",
        "winners and losers",
    ),
)
INSULT_WEIGHT = 100.0
# Added to every word count so that very short texts do not get disproportionately high scores.
LENGTH_SMOOTHING_WORDS = 50

MAX_EXAMPLES = 8000
STEM_LENGTHS = range(3, 10)
# Candidate weight updates for each coordinate descent step, and the scale of the Gaussian prior on the weights.
_STEP_SIZES = (-64.0, -16.0, -4.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0)
_WEIGHT_PRIOR_SCALE = 40.0


@dataclass(frozen=True)
class Lexicon:
    """A set of weighted terms. A trailing ``*`` marks a stem; matches inside ``exceptions`` are ignored."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT)
    )
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    bias: float = -4.0

    def assessment(self, text: Column) -> Column:
        """Return a struct column of ``score`` (0 to 1), ``n_matches`` and ``n_words``.

        Texts are never truncated. Null or empty text has no matches, so its score depends only on the bias.
        """
        terms = list(self.weights)
        weights = list(self.weights.values())
        exceptions = self.exceptions
        bias = self.bias
        result_type = pa.struct(
            {"score": pa.float64(), "n_matches": pa.int64(), "n_words": pa.int64()}
        )

        def assess_text(
            matcher: TermMatcher, normalised: str
        ) -> tuple[float, int, int]:
            counts = matcher.count(normalised)
            n_words = _word_count(normalised)
            raw_score = sum(
                weights[term] * count for term, count in counts.items()
            ) / math.sqrt(n_words + LENGTH_SMOOTHING_WORDS)
            return (1 + math.tanh((bias + raw_score) / 2)) / 2, counts.total(), n_words

        @F.arrow_udf("score double, n_matches bigint, n_words bigint")
        def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = TermMatcher(terms, exceptions)
            for texts in batches:
                yield pa.array(
                    [
                        assess_text(matcher, matcher.fold(raw_text))
                        for raw_text in iter_strings(texts)
                    ],
                    result_type,
                )

        return assess(text)

    def fit(
        self,
        examples: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_candidates: int = 1000,
        min_gain: float = 8.0,
        label_counts: Mapping[bool, int] | None = None,
    ) -> "Lexicon":
        """Return a lexicon fitted to the ``text`` and ``toxic`` (0 or 1) columns of up to ``max_examples`` rows.

        Spark selects the ``max_candidates`` words and stems most associated with toxic rows and counts them per
        example. Weights are fitted to those counts, and a new term is added only if it improves the log-likelihood
        by ``min_gain``. Rows with a missing label or text are dropped, and the rest are deduplicated. The lexicon is
        returned unchanged unless both classes are present.

        The sample is class-balanced, so the bias is corrected to the true class prior. The prior is computed from
        all ``examples``; pass ``label_counts`` instead if the examples were themselves sampled from a larger table.
        """
        labelled_df = select_and_cast(
            examples, {"text": "string", "toxic": "boolean"}
        ).toDF("text", "label")
        sample_df = training_sample(labelled_df, max_examples)
        sample_counts = dict(sample_df.groupBy("label").count().collect())
        if len(sample_counts) < 2:
            return self
        normalise = TextNormaliser()
        existing_terms = {
            normalise(term).strip() + "*" * term.endswith("*") for term in self.weights
        }
        terms = [
            *self.weights,
            *(
                term
                for term in _select_discriminative_terms(
                    sample_df, sample_counts, max_candidates
                )
                if term not in existing_terms
            ),
        ]
        initial_weights = np.array([self.weights.get(term, 0.0) for term in terms])
        weights, bias = _fit_weights(
            _count_terms(sample_df, terms, self.exceptions), initial_weights, min_gain
        )
        total_counts = label_counts or _label_counts(labelled_df)
        bias += math.log(total_counts[True] / sample_counts[True]) - math.log(
            total_counts[False] / sample_counts[False]
        )
        return replace(
            self,
            weights={term: float(w) for term, w in zip(terms, weights) if w > 0},
            bias=bias,
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5), ``n_matches`` and ``n_words`` for each row.

    Duplicate rows and rows with a null id are scored normally. Scoring requires no shuffle.
    Empty input returns no rows. Extra columns are ignored regardless of name.
    """
    scored_df = spread(select_and_cast(docs, TEXTS_SCHEMA)).select(
        "doc_id", lexicon.assessment(F.col("text")).alias("found")
    )
    predicted = (F.col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", "found.score", predicted, "found.n_matches", "found.n_words"
    )


def _word_count(normalised: str) -> int:
    return 0 if normalised.isspace() else normalised.count(" ") - 1


def _label_counts(labelled_df: DataFrame) -> dict[bool, int]:
    """Count distinct non-empty texts per label."""
    by_label = labelled_df.filter(F.col("text") != "").groupBy("label")
    return dict(by_label.agg(F.count_distinct(F.xxhash64("text"))).collect())


def _select_discriminative_terms(
    sample_df: DataFrame, sizes: Mapping[bool, int], limit: int
) -> list[str]:
    """Return words and stems that are frequent in toxic examples and rare in non-toxic ones."""

    @F.arrow_udf("array<string>")
    def extract_distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalise = TextNormaliser()
        for texts in batches:
            yield pa.array(
                (list(set(normalise(text).split())) for text in iter_strings(texts)),
                pa.list_(pa.string()),
            )

    by_word = sample_df.select(
        "label", F.explode(extract_distinct_words("text")).alias("word")
    ).groupBy("word")
    word_counts_df = by_word.agg(
        F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("clean")
    )
    stems = [
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    by_term = word_counts_df.withColumn(
        "term", F.explode(F.array_compact(F.array("word", *stems)))
    ).groupBy("term")
    term_counts_df = by_term.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).filter(F.col("toxic") >= 3)
    ratio = F.col("toxic") / (F.col("clean") + 2 + sizes[False] / 100)
    return [
        row.term
        for row in term_counts_df.orderBy(ratio.desc(), F.length("term").desc(), "term")
        .limit(limit)
        .collect()
    ]


def _count_terms(
    sample_df: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Collect each example's ``label``, matched ``terms`` and length-normalised ``rates`` in deterministic order."""
    schema = pa.schema(
        {
            "key": pa.int64(),
            "label": pa.bool_(),
            "terms": pa.list_(pa.int32()),
            "rates": pa.list_(pa.float64()),
        }
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions)
        for batch in batches:
            term_ids, rates = [], []
            for normalised in map(matcher.fold, iter_strings(batch["text"])):
                counts, scale = matcher.count(normalised), math.sqrt(
                    _word_count(normalised) + LENGTH_SMOOTHING_WORDS
                )
                term_ids.append(list(counts))
                rates.append([count / scale for count in counts.values()])
            yield pa.record_batch(
                [batch["key"], batch["label"], term_ids, rates], schema
            )

    keyed_df = sample_df.withColumn("key", F.xxhash64("text", "label"))
    counts_df = keyed_df.mapInArrow(
        count_partition,
        "key bigint, label boolean, terms array<int>, rates array<double>",
    )
    return counts_df.toArrow().sort_by("key")


def _fit_weights(
    counts: pa.Table, initial_weights: np.ndarray, min_gain: float
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression by greedy coordinate descent, which keeps the lexicon sparse.

    Weights are regularised toward ``initial_weights``, so terms absent from the examples keep their initial weight.
    """
    labels = counts["label"].to_numpy()
    term_lists = counts["terms"].combine_chunks()
    row_ids = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    rates = counts["rates"].combine_chunks().flatten().to_numpy()
    signs = np.where(labels, -1.0, 1.0)[row_ids]
    steps = np.array(_STEP_SIZES)[:, None]
    weights = initial_weights.copy()

    def compute_term_losses(margins: np.ndarray) -> np.ndarray:
        return np.bincount(term_ids, np.logaddexp(0, signs * margins), len(weights))

    while True:
        raw_scores = np.bincount(row_ids, rates * weights[term_ids], len(labels))
        bias = _fit_bias(raw_scores, labels.sum())
        margins = (raw_scores + bias)[row_ids]
        gains = compute_term_losses(margins) - np.array(
            [compute_term_losses(margins + step * rates) for step in _STEP_SIZES]
        )
        gains = (
            gains
            - steps
            * (2 * (weights - initial_weights) + steps)
            / (2 * _WEIGHT_PRIOR_SCALE**2)
            - min_gain * (weights == 0)
        )
        gains[weights + steps < 0] = 0
        if gains.max(initial=0) < 0.1:
            return weights, bias
        best_step, best_term = np.unravel_index(gains.argmax(), gains.shape)
        weights[best_term] += _STEP_SIZES[best_step]


def _fit_bias(raw_scores: np.ndarray, n_toxic: int) -> float:
    """Bisect for the maximum-likelihood bias, at which the predicted probabilities sum to ``n_toxic``."""
    low, high = -30.0, 30.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if (1 + np.tanh((raw_scores + mid) / 2)).sum() < 2 * n_toxic
            else (low, mid)
        )
    return low
