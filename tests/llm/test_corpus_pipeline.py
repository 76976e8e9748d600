"""Test that each pipeline stage drops the rows it targets and keeps the rest."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import cluttered, generate_prose
from tests.support import collect_sorted
from yieldframe.llm.documents import DOCUMENTS_SCHEMA
from yieldframe.runtime import create_small_df, store

BENCHMARK_ITEM = generate_prose(30, -1)
NOTICE = "The notice that stands in the heading."


def make_documents(spark, rows):
    schema = ", ".join(f"{name} {dtype}" for name, dtype in DOCUMENTS_SCHEMA.items())
    return create_small_df(
        spark,
        [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows],
        schema,
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_its_target_rows(spark, data_dir):
    clean_rows = [
        (n, f"{NOTICE}\n{generate_prose(200, n, lang)}", lang)
        for n, lang in enumerate(["en", "de"] * 15, 2)
    ]
    clean_rows += [
        (40, generate_prose(60_000, 40), "en"),
        (41, generate_prose(100, 41, "de"), None),
    ]
    dropped_by_stage = {
        "language_id": [
            (50, None, "en"),
            (51, "", None),
            (52, "1234 5678", "en"),
            (53, generate_prose(50, 53, "ru"), None),
        ],
        "line_dedup": [(60, clean_rows[0][1], "en"), (61, f"{NOTICE}!", "en")],
        "near_duplicates": [
            (70, f"{generate_prose(200, 4)} {generate_prose(9, 70)}", "en")
        ],
        "decontamination": [(80, f"{generate_prose(99, 80)} {BENCHMARK_ITEM}", "en")],
    }
    rows = clean_rows + [row for cases in dropped_by_stage.values() for row in cases]
    docs, expected_ids = make_documents(
        spark, [*rows, clean_rows[5], (None, generate_prose(50, 90), "en")]
    ), {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, cluttered(docs), data_dir))
        expected_ids -= {row[0] for row in dropped_by_stage[name]}
        assert dict(docs.dtypes) == DOCUMENTS_SCHEMA and collect_sorted(
            docs, "doc_id"
        ) == [(n,) for n in sorted(expected_ids)], name
    assert collect_sorted(docs.filter(docs.text.contains(NOTICE)), "doc_id") == [(2,)]
    assert collect_sorted(docs.filter("doc_id = 41"), "lang") == [("de",)]
    assert docs.filter(docs.n_chars != F.length("text")).isEmpty()
    chunks = corpus_pipeline.pack_sequences(spark, cluttered(docs), data_dir)
    assert {row.doc_id for row in chunks.collect()} == expected_ids


@pytest.mark.parametrize(
    "stage, kept", list(zip(dict(corpus_pipeline.STAGES), [[3], [3], *[[1, 2, 3]] * 3]))
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, data_dir, stage, kept
):
    docs = make_documents(
        spark,
        [(1, None, None), (2, "", None), (3, "some words", None), (None, "other", None)]
        * 2,
    )
    assert collect_sorted(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir), "doc_id"
    ) == [(n,) for n in kept]


def test_run_copies_first_drops_entire_near_duplicate_with_edited_line(spark, tmp_path):
    lines = [generate_prose(60, seed) for seed in range(6)]
    edited_lines = [*lines[:5], f"{generate_prose(4, 9)} {lines[5]}"]
    rows = [
        (1, "\n".join(lines), "en"),
        (2, "\n".join(edited_lines), "en"),
        (3, generate_prose(99, 10), "en"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted(
        corpus_pipeline.run_copies_first(spark, str(tmp_path))
        .select("doc_id")
        .distinct()
    ) == [(1,), (3,)]
    line_dedup_first = corpus_pipeline.run_stages(
        spark, str(tmp_path), ["line_dedup", "near_duplicates"]
    )
    assert collect_sorted(line_dedup_first.filter("doc_id = 2"), "text") == [
        (edited_lines[5],)
    ]


def test_empty_corpus_returns_empty_result(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
