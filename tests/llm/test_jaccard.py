"""Near-duplicate links and clusters match a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    cluttered,
    make_corpus,
    make_corpus_with_ids,
    generate_prose,
    generate_words,
)
from tests.support import collect_sorted
from yieldframe.llm import components, jaccard
from yieldframe.llm.jaccard import JaccardJoin
from yieldframe.llm.jobs import near_duplicate_groups
from yieldframe.operators import joins
from yieldframe.runtime import create_small_df, store


def reference_components(nodes, edges) -> dict[int, int]:
    clusters = {node: {node} for node in nodes}
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {node: min(cluster) for node, cluster in clusters.items()}


def brute_force_edges(
    texts: list[str], shingle_size: int, threshold_percent: int
) -> tuple[list[set], list[tuple[int, int]]]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_clusters(
    texts: list[str], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets, edges = brute_force_edges(texts, shingle_size, threshold_percent)
    return [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def near_duplicate_texts() -> list[str]:
    """Generate clusters of varying size by chaining random edits, so many pairs are near the similarity threshold."""
    rng = random.Random(4)
    shared_prefix = generate_words(25, 0)
    texts = [
        generate_words(length, seed)
        for seed, length in enumerate(
            [1, 3, 5, 7, 8, 9, 12, 20, 30, 45, 70, 120, 300] * 2, 1
        )
    ]
    texts += [shared_prefix + text for text in texts[:13]]
    for seed in range(100, 500):
        text = rng.choice(texts)
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        texts.append(
            text[:pos]
            + generate_words(rng.randint(0, 1 + len(text) // 7), seed)
            + text[pos + rng.randint(0, 2) :]
        )
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(boundary=0),
        JaccardJoin(boundary=40),
        JaccardJoin(width=2, percent=40, boundary=10),
    ],
    ids=["by cost", "lists only", "subsets below 40", "pairs of words"],
)
def test_clusters_match_brute_force(spark, monkeypatch, join):
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 4)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    texts = near_duplicate_texts()
    expected = brute_force_clusters(texts, join.width, join.percent)
    assert 20 < len({root for *_, root in expected}) < len(texts) - 100
    assert collect_sorted(join.components(make_corpus(spark, texts))) == expected


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(2, 40, boundary=20)],
    ids=["by cost", "subsets below 20"],
)
def test_links_and_counts_match_brute_force(spark, monkeypatch, join):
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 4)
    texts = near_duplicate_texts()
    shingle_sets, edges = brute_force_edges(texts, join.width, join.percent)
    class_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    degrees = Counter(node for edge in edges for node in edge)
    class_edges = [(a, b) for a, b in edges if (class_ids[a], class_ids[b]) == (a, b)]
    assert 100 < len(class_edges) < len(edges)
    result = join.links(make_corpus(spark, texts))
    assert collect_sorted(result.pairs) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in class_edges
    ]
    assert collect_sorted(result.counts()) == [
        (n, len(shingles), class_ids[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]


def write_corpus(spark, texts: list[str], data_dir) -> str:
    docs = make_corpus(spark, texts).withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.length("text")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_job_assigns_clusters_and_link_groups_include_degrees(spark, tmp_path):
    texts = [*near_duplicate_texts(), "", ""]
    expected = brute_force_clusters(texts, 5, 75)
    degrees = Counter(
        node for edge in brute_force_edges(texts, 5, 75)[1] for node in edge
    )
    assert (
        collect_sorted(
            near_duplicate_groups(spark, write_corpus(spark, texts, tmp_path))
        )
        == expected
    )
    assert collect_sorted(JaccardJoin().links(make_corpus(spark, texts)).groups()) == [
        (*row, degrees[row[0]]) for row in expected
    ]


def test_joined_row_count_scales_linearly_with_near_duplicates(
    spark, tmp_path, monkeypatch
):
    joined_counts = Counter()
    original_candidates = jaccard._candidates
    base_words = generate_words(400, 0)

    def spy_candidates(joined):
        joined_counts[size] += joined.count()
        return original_candidates(joined)

    monkeypatch.setattr(jaccard, "_candidates", spy_candidates)
    for size in (500, 1000):
        texts = [
            " ".join([*base_words[: n % 400], f"edit{n}", *base_words[n % 400 + 1 :]])
            for n in range(size)
        ]
        clusters = near_duplicate_groups(
            spark, write_corpus(spark, texts, tmp_path / str(size))
        )
        assert collect_sorted(clusters.groupBy("component_id").count()) == [(0, size)]
    assert joined_counts[1000] < 2.2 * joined_counts[500]


def test_links_handle_edge_cases_and_count_exact_duplicates_without_pairing(spark):
    duplicates = [(n, "a b c d e f g") for n in range(10, 3010)]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "A B C D E F G H"),
        (4, "A B C D E F G H"),
        (None, "a b c d e f g"),
    ]
    result = JaccardJoin().links(
        cluttered(make_corpus_with_ids(spark, duplicates + edge_cases))
    )
    assert collect_sorted(result.pairs) == [(4, 10, 0.75)]
    by_class = result.counts().groupBy("class_id", "n_links").count()
    assert collect_sorted(by_class) == [
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 1),
        (4, 3000, 1),
        (10, 3000, 3000),
    ]


def test_components_handle_edge_case_rows(spark):
    long_text = generate_prose(60_000, 1)
    rows = [
        *[(-3, "a b c d e f g")] * 2,
        (1, "A  B\tC\nD\x0bE\x0cF\rG H"),
        (2, "a b c d e f g h i j"),
        *[(3, None), (4, ""), (5, " \n"), (6, " \n")],
        *[(7, "É b"), (8, "é b"), (9, "É B"), (10, "É b")],
        *[
            (11, long_text),
            (12, f"{long_text} {generate_prose(20_000, 2)}"),
            (13, generate_prose(1000, 3) + long_text[5000:]),
        ],
        (None, "a b c d e f g"),
    ]
    assert collect_sorted(
        JaccardJoin().components(cluttered(make_corpus_with_ids(spark, rows))),
        "doc_id",
        "component_id",
    ) == [
        *[(-3, -3), (1, -3), (2, 2)],
        *[(3, 3), (4, 4), (5, 5), (6, 6)],
        *[(7, 7), (8, 8), (9, 7), (10, 10)],
        *[(11, 11), (12, 12), (13, 11)],
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = JaccardJoin._links
    base_words = generate_words(150, 0)
    texts = [
        " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]])
        for n in range(1500)
    ]

    def spy_links(self, candidates, shingle_sets):
        candidate_counts.append(candidates.count())
        return original_links(self, candidates, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    clusters = JaccardJoin().components(make_corpus(spark, texts + texts[:1] * 500))
    assert collect_sorted(clusters.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(candidate_counts) < 20 * len(texts)


def test_shared_template_below_threshold_produces_no_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_across_components = jaccard._across_components

    def spy_across_components(*args):
        pairs = original_across_components(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard, "_across_components", spy_across_components)
    clusters = JaccardJoin().components(
        make_corpus(
            spark,
            [
                f"{generate_prose(84, 0)} {generate_prose(20, seed)}"
                for seed in range(1, 1000)
            ],
        )
    )
    assert clusters.filter("doc_id != component_id").isEmpty() and pair_counts == [0]


def test_cost_model_picks_subsets_only_for_small_sets_with_long_posting_lists(spark):
    set_stats = create_small_df(
        spark,
        [(8, 90_000.0), (30, 90_000.0), (60, 32.0), (900, 9e6)],
        "size bigint, scan double",
    )
    assert (
        JaccardJoin()._cheapest_boundary(
            set_stats.withColumn("shared", F.sequence(F.lit(1), "size"))
        )
        == 31
    )


def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(components, "LOCAL_LINKS", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    ids = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:150], ids[1:151]),
        *((ids[200], neighbor) for neighbor in ids[200:300]),
        (ids[398], ids[399]),
    ]
    result = components.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint").repartition(4), store
    )
    assert collect_sorted(result) == sorted(
        (node, root)
        for node, root in reference_components(ids, edges).items()
        if node != root
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().components(make_corpus(spark, [])).isEmpty()
    assert JaccardJoin().links(make_corpus(spark, [])).counts().isEmpty()
