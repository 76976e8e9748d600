"""Small test corpora. All texts, names, numbers and secrets in this directory are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.runtime import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "TEXT",
        "Doc_Id",
        "count",
        "key",
        "label",
        "line",
        "lines",
        "node",
        "range",
        "row",
        "score",
        "size",
        "start",
    ),
    *(
        "spans",
        "tokens",
        "found",
        "layout",
        "signature",
        "n_lines",
        "component_id",
        "_key",
        "_lines",
        "_0",
        "a.b",
    ),
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung ein keit ich ge be ver zu au ü".split(),
    "fr": "eau oi que ment ou é elle aux le ç".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}


def make_corpus(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return make_corpus_with_ids(spark, enumerate(texts))


def make_corpus_with_ids(
    spark, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def cluttered(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the existing columns and with the operators' internal columns."""
    return df.select(
        "*",
        *(F.lit("clutter").alias(name) for name in (*CONFLICTING_COLUMNS, *df.columns))
    )


def generate_words(n_words: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def generate_prose(n_words: int, seed: int, language: str = "en") -> str:
    """Generate ``n_words`` synthetic words, grouped into nine-word sentences."""
    return " ".join(
        word + "." * (i % 9 == 8)
        for i, word in enumerate(generate_words(n_words, seed, language))
    )
