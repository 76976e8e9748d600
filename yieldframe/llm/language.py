"""Identify the language of texts with a string kernel (Popescu and Ionescu, 2013).

The kernel counts the character n-grams of several lengths that two texts share. A one-versus-rest kernel ridge
regression is fitted over Nyström landmarks: the normal equations are summed across partitions, which leaves a small
system with one row per landmark. The landmark features are then multiplied by their coefficients once, so that
scoring a batch of texts is a single matrix product and needs no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldframe.llm.batches import code_points, iter_strings, use_small_batches
from yieldframe.llm.documents import TEXTS_SCHEMA, select_and_cast, training_sample
from yieldframe.runtime import spread

UNDETERMINED = "und"
BATCH_TEXTS = 32
# Number of passages hashed per chunk of a long text.
PASSAGES_AT_ONCE = 256
# Each training text is augmented with an excerpt of each of these lengths, to improve accuracy on short texts.
EXCERPT_CHARS = (24, 300)
_SPACE = 32


@dataclass(frozen=True)
class SpectrumKernel:
    """Cosine similarity between sets of character n-grams of the given ``lengths``, hashed to ``bits`` bits.

    Case is ignored and non-letters are treated as spaces. Longer texts are averaged over passages of about
    ``passage_chars``; with a single n-gram set, a short foreign quotation would outweigh pages in the main language.
    """

    lengths: tuple[int, ...] = (2, 3, 4)
    bits: int = 15
    passage_chars: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.bits <= 24:
            raise ValueError("bits must be from 1 to 24.")

    def features(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield feature matrices of up to ``BATCH_TEXTS`` rows, whose dot products are kernel values.

        A text without letters gets a zero vector.
        """
        letter_table = np.zeros(0, np.uint32)
        texts = iter(texts)
        while batch := list(islice(texts, BATCH_TEXTS)):
            matrix = np.zeros((len(batch), 1 << self.bits), np.float32)
            for row, text in zip(matrix, batch):
                points = code_points(f" {text.lower()} ")
                if points.max() >= len(letter_table):
                    letter_table = _letter_table(int(points.max()))
                if (normalised := letter_table.take(points)).max() > _SPACE:
                    self._add_passages(normalised, row)
            yield matrix

    def _add_passages(self, points: np.ndarray, row: np.ndarray) -> None:
        width = math.ceil(len(points) / math.ceil(len(points) / self.passage_chars))
        n_passages = math.ceil(len(points) / width)
        step = width * PASSAGES_AT_ONCE
        for start in range(0, len(points), step):
            chunk = points[start : start + step + max(self.lengths)]
            keys = []
            passage_prefixes = (
                np.arange(min(len(chunk), step), dtype=np.uint32) // width << self.bits
            )
            ngram_hashes = np.ones(len(chunk) + 1, np.uint32)
            for length in range(1, max(self.lengths) + 1):
                ngram_hashes = (ngram_hashes[:-1] ^ chunk[length - 1 :]) * np.uint32(
                    0x9E3779B1
                )
                if length in self.lengths:
                    keys.append(
                        passage_prefixes[: len(ngram_hashes)]
                        | ngram_hashes[:step] >> (32 - self.bits)
                    )
            sorted_keys = np.sort(np.concatenate(keys))
            unique_keys = sorted_keys[
                np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
            ]
            ngram_counts = np.diff(
                np.searchsorted(unique_keys, passage_prefixes[::width]),
                append=len(unique_keys),
            )
            weights = np.repeat(
                (np.maximum(ngram_counts, 1) ** -0.5 / n_passages).astype(np.float32),
                ngram_counts,
            )
            np.add.at(row, unique_keys & (len(row) - 1), weights)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A linear classifier with a weight per n-gram and language. ``languages`` is empty if fitted on no examples."""

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 4000,
        landmarks: int = 256,
        ridge: float = 0.1,
        kernel: SpectrumKernel = SpectrumKernel(),
    ) -> "LanguageModel":
        """Fit a model on ``text`` and ``lang`` of at most ``max_examples`` rows, sampled evenly across languages.

        Rows without a language or a text are dropped, and duplicates count once.
        """
        labelled = select_and_cast(examples, {"text": "string", "lang": "string"}).toDF(
            "text", "label"
        )
        sample = _with_excerpts(training_sample(labelled, max_examples))
        languages = tuple(
            sorted(row.label for row in sample.select("label").distinct().collect())
        )
        if not languages:
            return cls(kernel, (), np.zeros((1 << kernel.bits, 0), np.float32))
        short_examples = sample.filter(F.length("text") <= max(EXCERPT_CHARS))
        landmark_texts = [
            row.text
            for row in short_examples.orderBy(F.xxhash64("text"))
            .limit(landmarks)
            .collect()
        ]
        basis = np.vstack(list(kernel.features(landmark_texts)))
        moments = _normal_equations(sample, kernel, landmark_texts, languages)
        penalty = ridge * (basis @ basis.T).astype(float)
        coefficients = np.linalg.lstsq(
            moments[:, : len(basis)] + penalty, moments[:, len(basis) :], rcond=1e-9
        )[0]
        return cls(kernel, languages, basis.T @ coefficients.astype(np.float32))

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the top language's regression output clipped to 0..1.

        Texts are never truncated. Null texts and texts without letters get ``und`` with score 0, as does every
        text if the model has no languages. Ties are broken alphabetically by language.
        """
        use_small_batches(spark)
        kernel = self.kernel
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        weights = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            label_indices = [np.zeros(0, int)]
            scores = [np.zeros(0)]
            for features in kernel.features(iter_strings(texts)):
                undetermined = np.where(features.max(axis=1) > 0, -np.inf, np.inf)
                outputs = features @ weights.value
                label_indices.append(
                    np.column_stack([outputs, undetermined]).argmax(axis=1)
                )
                scores.append(outputs.max(axis=1, initial=0).clip(0, 1))
            fields = [
                labels.take(np.concatenate(label_indices)),
                np.concatenate(scores).round(4),
            ]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates and rows with a null id.

    See ``LanguageModel.prediction`` for the handling of ties and of null, empty and long texts.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    prediction = model.prediction(docs.sparkSession, F.col("text"))
    return (
        spread(select_and_cast(docs, TEXTS_SCHEMA))
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", "found.*")
    )


def _letter_table(highest: int) -> np.ndarray:
    """Build a code point lookup table, at least up to ``highest``, that keeps letters and maps the rest to a space."""
    size = min(max(256, 2 * highest), 0x110000)
    return np.array(
        [point if chr(point).isalpha() else _SPACE for point in range(size)], np.uint32
    )


def _with_excerpts(sample: DataFrame) -> DataFrame:
    def extract_excerpt(n_chars: int) -> Column:
        start = F.pmod(
            F.hash("text", F.lit(n_chars)),
            F.greatest(F.length("text") - n_chars, F.lit(1)),
        )
        return F.substr("text", start + 1, F.lit(n_chars))

    return sample.select(
        F.explode(F.array("text", *map(extract_excerpt, EXCERPT_CHARS))).alias("text"),
        "label",
    )


def _normal_equations(
    sample: DataFrame,
    kernel: SpectrumKernel,
    landmarks: list[str],
    languages: tuple[str, ...],
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` for the example-by-landmark kernel matrix ``K`` and the one-hot labels ``Y``."""
    shape = len(landmarks), len(landmarks) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = list(kernel.features(landmarks))
        total = np.zeros(shape)
        for batch in batches:
            blocks = [
                [rows @ chunk.T for chunk in basis]
                for rows in kernel.features(iter_strings(batch["text"]))
            ]
            similarities = np.block(blocks).astype(float)
            one_hot = [
                [label == language for language in languages]
                for label in iter_strings(batch["label"])
            ]
            total += similarities.T @ np.hstack([similarities, one_hot])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    sums = (
        sample.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)
