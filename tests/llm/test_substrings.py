import random
from itertools import pairwise

import pytest

from tapledger.llm import substrings
from tapledger.llm.queries import repeated_passages
from tapledger.llm.substrings import (
    find_chunk_boundaries,
    deduplicate_passages_and_drop_emptied,
    remove_duplicate_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    collect_filtered_rows,
    sorted_tuples,
    random_text,
)


def split_into_chunks(text):
    return [text[start:end] for start, end in pairwise(find_chunk_boundaries(text)[0])]


def surround_passage(seed, passage):
    return f"{random_text(seed, 5 + seed % 40)} a{seed} {passage} z{seed} {random_text(-seed - 0.5, 30)}"


def count_repeated_words(rows, min_words=50):
    """Count the words in each document covered by a previously seen n-gram of ``min_words`` words."""
    seen, counts = set(), {}
    for doc_id, text in sorted(rows):
        words, covered = text.split(), set()
        for start in range(len(words) - min_words + 1):
            ngram_hash = hash(tuple(words[start : start + min_words]))
            if ngram_hash in seen:
                covered.update(range(start, start + min_words))
            seen.add(ngram_hash)
        counts[doc_id] = len(covered)
    return counts


def test_chunk_boundaries_are_local_minima_of_rolling_gear_hash():
    text = random_text(1, 500).encode()
    rolling_hash = 0
    boundary_hashes = []
    for offset, byte in enumerate(text):
        rolling_hash = (
            (rolling_hash << 1) + int(substrings._GEAR_HASH_TABLE[byte])
        ) % 2**16
        if byte == ord(" "):
            boundary_hashes.append((rolling_hash, offset + 1))
    window_size = substrings._CUT_WINDOW_WORDS
    minima = {
        min(boundary_hashes[start : start + window_size])[1]
        for start in range(len(boundary_hashes) - window_size + 1)
    }
    boundaries = set(find_chunk_boundaries(text)[0][1:-1])
    assert boundaries <= minima and len(boundaries) > 0.6 * len(minima)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(2, 2000).encode()
    before = split_into_chunks(text)
    after = split_into_chunks(text[:3000] + b"put in here" + text[3000:])
    assert b"".join(before) == text and len(set(before) - set(after)) <= 4


def test_removes_only_duplicate_spans_of_at_least_fifty_words(spark):
    rows, expected = [], []
    for n in range(300):
        length = random.Random(n).choice([20, 49, 50, 51, 200])
        passage = random_text(1000 + n, length)
        first_text = surround_passage(2 * n, passage)
        later_text = surround_passage(2 * n + 1, passage)
        rows += [(2 * n, first_text), (2 * n + 1, later_text)]
        start = later_text.encode().index(passage.encode())
        deduplicated = (
            later_text.replace(passage, ""),
            [(start, start + len(passage.encode()))],
            length,
        )
        expected += [
            (2 * n, first_text, [], 0),
            (2 * n + 1, *(deduplicated if length >= 50 else (later_text, [], 0))),
        ]
    assert (
        sorted_tuples(remove_duplicate_passages(make_corpus(spark, rows)).collect())
        == expected
    )


def test_keeps_first_occurrence_of_frequent_passage(spark, tiny_tasks):
    passage = random_text(5000, 60)
    excerpt = " ".join(passage.split()[15:45])
    rows = [
        (0, surround_passage(0, excerpt)),
        *((n, surround_passage(n, passage)) for n in range(1, 400)),
    ]
    expected = rows[:2] + [
        (doc_id, text.replace(passage, "")) for doc_id, text in rows[2:]
    ]
    assert (
        collect_filtered_rows(
            deduplicate_passages_and_drop_emptied(make_corpus(spark, rows))
        )
        == expected
    )


def test_detects_duplicate_passage_despite_earlier_excerpts_and_frequent_lines(spark):
    rows = []
    for n in range(40):
        words = random_text(7000 + n, 60).split()
        excerpts = (
            [words[:45], words[15:]]
            if n % 2
            else [words[start : start + 30] for start in range(0, 31, 5)] * 2
        )
        rows += [
            (20 * n + k, surround_passage(20 * n + k, " ".join(part)))
            for k, part in enumerate([*excerpts, *[words] * 3])
        ]
    removed_counts = dict(
        remove_duplicate_passages(make_corpus(spark, rows))
        .select("doc_id", "removed_words")
        .collect()
    )
    assert sum(removed_counts.values()) == 40 * 2 * 60
    assert removed_counts == count_repeated_words(rows)


def test_reordered_lines_from_earlier_document_are_not_a_duplicate_passage(spark):
    words = random_text(7500, 200).split()
    lines = [
        " ".join([*words[start : start + 45], f"end{start}"])
        for start in range(155, -1, -5)
    ]
    rows = [(0, "\n".join(lines)), (1, " ".join(words))]
    assert count_repeated_words(rows) == {0: 0, 1: 0}
    assert dict(
        remove_duplicate_passages(make_corpus(spark, rows))
        .select("doc_id", "removed_words")
        .collect()
    ) == {0: 0, 1: 0}


@pytest.mark.parametrize("min_words", [5, 30, 50])
def test_mixed_prose_and_periodic_text_matches_brute_force(spark, min_words):
    rng = random.Random(1)
    sources = [random_text(8000 + n, 300).split() for n in range(20)] + [
        rng.choices("ab", k=300) for _ in range(10)
    ]
    sources += [
        (random_text(period, period).split() * 300)[:300] for period in range(1, 11)
    ]

    def sample_excerpt():
        start = rng.randrange(240)
        return " ".join(rng.choice(sources)[start : start + rng.randint(1, 90)])

    rows = [
        (n, " ".join(sample_excerpt() for _ in range(rng.randint(1, 5))))
        for n in range(400)
    ]
    removed_counts_df = remove_duplicate_passages(
        make_corpus(spark, rows), min_words
    ).select("doc_id", "removed_words")
    assert dict(removed_counts_df.collect()) == count_repeated_words(rows, min_words)


def test_handles_edge_cases_and_duplicates_within_a_document(spark):
    passage = random_text(6000, 55)
    docs_df = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, f"{passage} and\n{passage}"),
            (21, f"{random_text(10, 90)} more"),
        ],
    )
    trimmed_rows = [(20, f"{passage} and\n"), (21, " more")]
    deduplicated_df = remove_duplicate_passages(docs_df).select("doc_id", "text")
    assert sorted_tuples(deduplicated_df.collect()) == sorted_tuples(
        [*EDGE_CASE_ROWS[:-1], (2**62, ""), *trimmed_rows]
    )
    assert collect_filtered_rows(
        deduplicate_passages_and_drop_emptied(docs_df)
    ) == sorted_tuples([*EDGE_CASE_ROWS[:-1], *trimmed_rows])


def test_query_matches_brute_force_within_tolerance(spark, sample_dir, sample_rows):
    removed_counts = dict(
        repeated_passages(spark, sample_dir).select("doc_id", "removed_words").collect()
    )
    expected = count_repeated_words(sample_rows)
    assert {doc_id for doc_id in removed_counts if removed_counts[doc_id]} == {
        doc_id for doc_id in expected if expected[doc_id]
    }
    assert sum(
        abs(removed_counts[doc_id] - expected[doc_id]) for doc_id in expected
    ) < 0.01 * sum(expected.values())


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_filtered_rows(
            deduplicate_passages_and_drop_emptied(make_corpus(spark, []))
        )
        == []
    )
