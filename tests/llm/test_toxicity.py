"""Tests for toxicity scoring. The insults and their deliberately obfuscated spellings are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tapledger.llm.lexicon import Lexicon, LexiconMatcher, normalize_text
from tapledger.llm.queries import read_table, toxicity_scores
from tapledger.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    collect_filtered_rows,
    sorted_tuples,
    random_text,
)
from tests.support.frames import make_stored_df, get_physical_plan

LEXICON = Lexicon(
    {"slopit": 8.0, "grub*": 8.0, "wet sock": 3.0},
    exceptions=("grub screw", "grubstake"),
)
LABELS_SCHEMA = "doc_id long, toxic int"


def find_lexicon_matches(text):
    return [
        entry
        for entry, _ in LexiconMatcher(LEXICON.weights, LEXICON.exceptions).hits(
            normalize_text(text)
        )
    ]


@pytest.mark.parametrize(
    "spelling",
    [
        "SLOPIT!!",
        "!slopit$$$",
        "5l0p17",
        "$1op!t",
        "sl\N{CYRILLIC SMALL LETTER O}\N{CYRILLIC CAPITAL LETTER ER}\N{GREEK SMALL LETTER IOTA}t",
        "\N{FULLWIDTH LATIN SMALL LETTER S}lo\N{ZERO WIDTH SPACE}pit",
        "_slopit_",
    ],
)
def test_matches_obfuscated_spellings(spelling):
    assert (
        find_lexicon_matches(spelling)
        == find_lexicon_matches(f"you {spelling}, you")
        == ["slopit"]
    )


def test_matches_whole_words_stems_and_phrases_excluding_exceptions():
    assert find_lexicon_matches("slopit slopit slopits unslopit") == [
        "slopit",
        "slopit",
    ]
    assert find_lexicon_matches("grubby wet,\nsock") == ["grub*", "wet sock"]
    assert find_lexicon_matches("a Grub-screw, a grubstake") == []
    assert find_lexicon_matches("grub grub screw grub screws") == ["grub*", "grub*"]
    assert normalize_text("Room 404, 50$") == " room 404 50 "


def test_score_is_length_normalized_and_counts_matches_in_full_text(spark):
    rows = [
        (20, "slopit"),
        (21, f"slopit {random_text(1, 2000)}"),
        (22, random_text(2, 50_000) + " slopit" * 1000),
    ]
    docs_df = make_corpus(spark, EDGE_CASE_ROWS + rows)
    scored_df = score_toxicity(docs_df, LEXICON)
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = sorted_tuples(scored_df.collect())
    assert [row for row in scores if not row[2]] == sorted_tuples(
        (doc_id, LEXICON.score([], 0), 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [(row[0], round(row[1], 1), row[2]) for row in scores if row[2]] == [
        (20, 1, 1),
        (21, 0, 1),
        (22, 1, 1000),
    ]
    assert collect_filtered_rows(drop_toxic(docs_df, LEXICON)) == sorted_tuples(
        [*EDGE_CASE_ROWS, rows[1]]
    )


def test_learns_stems_and_exceptions_from_bounded_sample(spark):
    def make_text(n):
        insults = [
            f"grub{suffix}"
            for suffix in random.Random(n).choices(["ling", "ber", "by", "s"], k=3)
        ]
        injected_terms = (
            insults if n % 5 == 0 else ["grub screw"] if n % 25 == 1 else [""]
        )
        return " ".join(
            f"{random_text(10 * n + i, 30)} {term}"
            for i, term in enumerate(injected_terms)
        )

    docs_df = make_corpus(
        spark,
        [(n, make_text(n)) for n in range(500)] + [(None, "grub"), (0, make_text(0))],
    )
    labels_df = make_stored_df(
        spark,
        [(n, int(n % 5 == 0)) for n in range(500)] + [(None, 1), (3, None), (5, 0)],
        LABELS_SCHEMA,
    )
    lexicon = learn_lexicon(docs_df, labels_df, max_examples=300)
    unseen_rows = [
        (1, f"grubface {random_text(1, 60)} gru8let"),
        (2, f"grub screw {random_text(2, 60)} grub screw"),
        (3, random_text(3, 60)),
    ]
    assert (
        collect_filtered_rows(drop_toxic(make_corpus(spark, unseen_rows), lexicon))
        == unseen_rows[1:]
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 0)], [(1, 1), (2, 1)], [(7, 1), (2**62, 1)]]
)
def test_scores_are_valid_with_insufficient_labels(spark, labels):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    scores = score_toxicity(
        docs_df, learn_lexicon(docs_df, make_stored_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, [])
    assert (
        collect_filtered_rows(
            drop_toxic(
                docs_df,
                learn_lexicon(docs_df, make_stored_df(spark, [(1, 1)], LABELS_SCHEMA)),
            )
        )
        == []
    )


# About 5% of documents labeled toxic are junk text with no toxic terms, so no lexicon can detect them.
@pytest.mark.parametrize(
    ("scale", "precision", "recall"), [("sf0.01", 0.8, 0.8), ("sf0.1", 0.95, 0.9)]
)
def test_held_out_predictions_meet_precision_and_recall_targets(
    spark, samples, scale, precision, recall
):
    data_dir = str(samples / scale)
    labeled_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = labeled_df.agg(
        F.expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= precision * predicted_positives
        and true_positives >= recall * actual_positives
    )
