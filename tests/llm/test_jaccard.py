from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tapledger.llm import minhash
from tapledger.llm.jaccard import LSHForestConfig, drop_near_duplicates, jaccard_join
from tapledger.llm.queries import similarity_classes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    collect_filtered_rows,
    sorted_tuples,
    random_text,
)


def brute_force_clusters(rows):
    """Return (doc ID, cluster ID, degree) for each row, and the first row of each cluster."""
    rows = sorted_tuples(rows)
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    shingle_sets = [
        set(map(hash, zip(*(words[offset:] for offset in range(5)))))
        or {hash(tuple(words))}
        for words in tokenized_docs
    ]
    labels, degrees = list(range(len(rows))), [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if 5 * min_size >= 4 * max_size and 9 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= 4 * (min_size + max_size):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted([labels[i], labels[j]])
            labels = (
                labels
                if low == high
                else [low if label == high else label for label in labels]
            )
    assignments = sorted_tuples(
        (row[0], rows[root][0], degree)
        for row, root, degree in zip(rows, labels, degrees)
    )
    return assignments, [rows[root] for root in sorted(set(labels))]


def make_large_cluster():
    """Build a partially connected cluster of hundreds of documents, with exact duplicates, plus a long chain."""
    rows = [(n, replace_words(random_text(1, 150), n, n % 5)) for n in range(300)]
    chain_words = random_text(2, 500).split()
    return rows + [
        (1000 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(40)
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    assert (
        sorted_tuples(similarity_classes(spark, sample_dir).collect())
        == brute_force_clusters(sample_rows)[0]
    )


def test_finds_all_pairs_at_threshold_and_none_below(spark):
    texts = [random_text(100 + n, 104).split() for n in range(1000)]
    rows = list(
        enumerate(
            " ".join(words[:length])
            for n, words in enumerate(texts)
            for length in (104, 84 - n % 2)
        )
    )
    expected = [
        (doc_id, doc_id, 0) if doc_id // 2 % 2 else (doc_id, doc_id // 2 * 2, 1)
        for doc_id, _ in rows
    ]
    assert (
        sorted_tuples(
            jaccard_join(make_corpus(spark, rows), LSHForestConfig(depth=14)).collect()
        )
        == expected
    )


def test_high_similarity_cluster_does_not_stop_search_for_threshold_pairs(spark):
    config = LSHForestConfig()
    texts = [
        " ".join(random_text(100 + n, 104).split()[:length])
        for n in range(2000)
        for length in (104, 84)
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(texts), 5), config.trees, config.depth
    )
    non_colliding_pairs = np.flatnonzero(
        ~(signatures[0::2] == signatures[1::2]).all(axis=2).any(axis=1)
    ).tolist()
    assert non_colliding_pairs
    rows = [
        (doc_id, texts[doc_id])
        for pair in non_colliding_pairs
        for doc_id in (2 * pair, 2 * pair + 1)
    ]
    rows += [(5000 + n, replace_words(random_text(1, 400), n, 1)) for n in range(60)]
    assignments = sorted_tuples(
        jaccard_join(make_corpus(spark, rows), config).collect()
    )
    assert sum(degree for doc_id, _, degree in assignments if doc_id < 5000) == 2 * len(
        non_colliding_pairs
    )
    assert assignments == brute_force_clusters(rows)[0]
    assert (
        collect_filtered_rows(drop_near_duplicates(make_corpus(spark, rows), config))
        == brute_force_clusters(rows)[1]
    )


def test_oversized_bucket_is_compared_in_blocks_and_counts_each_edge_once(
    spark, tiny_tasks
):
    assert (
        sorted_tuples(
            jaccard_join(
                make_corpus(spark, make_large_cluster()), LSHForestConfig(block_sets=20)
            ).collect()
        )
        == brute_force_clusters(make_large_cluster())[0]
    )


def test_filter_finds_same_clusters_without_intra_cluster_comparisons(spark):
    assert (
        collect_filtered_rows(
            drop_near_duplicates(
                make_corpus(spark, make_large_cluster()), LSHForestConfig(block_sets=10)
            )
        )
        == brute_force_clusters(make_large_cluster())[1]
    )


def test_prunes_templated_page_comparisons_without_losing_edges(spark, monkeypatch):
    rows = [
        (n, f"{random_text(1, 100)} {random_text(1000 + n, 28)}") for n in range(600)
    ]
    rows += [(-1 - n, replace_words(text, n, 2)) for n, text in rows[:10]]
    compared_count = spark.sparkContext.accumulator(0)
    original_overlaps = minhash.overlaps

    def counting_overlaps(sets, *args):
        compared_count.add(len(sets))
        return original_overlaps(sets, *args)

    monkeypatch.setattr(minhash, "overlaps", counting_overlaps)
    assert (
        sorted_tuples(
            jaccard_join(
                make_corpus(spark, rows), LSHForestConfig(block_sets=8)
            ).collect()
        )
        == brute_force_clusters(rows)[0]
    )
    assert 0 < compared_count.value < 5 * len(rows)


def test_edge_cases_match_brute_force(spark):
    rows = [*EDGE_CASE_ROWS, (20, " one\n"), (21, "One")]
    rows += [
        (22, replace_words(random_text(5, 60_000), 1, 500)),
        (23, f"{random_text(10, 90)} more"),
    ]
    docs_df, (assignments, representatives) = make_corpus(
        spark, rows
    ), brute_force_clusters(rows)
    assert (
        sorted_tuples(
            jaccard_join(docs_df, LSHForestConfig(block_shingles=10_000)).collect()
        )
        == assignments
    )
    assert collect_filtered_rows(drop_near_duplicates(docs_df)) == representatives


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_corpus(spark, [])).collect() == []


def test_prefix_depth_is_reduced_only_as_needed_for_observed_similarities():
    config = LSHForestConfig()
    assert (
        config.recall(0.8, config.least_depth + 1)
        < config.target_recall
        <= config.recall(0.8, config.least_depth)
    )
    assert config.depth_needed({80: 1000}, searched=8) == config.least_depth == 5
    assert config.depth_needed({85: 1000}, searched=8) == 7
    assert config.depth_needed({97: 1000}, searched=8) == 8


def test_prefix_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(random_text(n, 104).split()[:length])
        for n in range(300)
        for length in (104, 84)
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(texts), 5), trees=32, depth=8
    )
    collision_rates = np.logical_and.accumulate(
        signatures[0::2] == signatures[1::2], axis=2
    ).mean(axis=(0, 1))
    assert collision_rates == pytest.approx(0.8 ** np.arange(1, 9), abs=0.02)
