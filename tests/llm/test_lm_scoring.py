import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapledger.llm.documents import is_held_out
from tapledger.llm.gru import LayerSizes
from tapledger.llm.lm_scoring import TrainingConfig, score_documents
from tapledger.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sorted_tuples


def expected_base_scores(rows):
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    docs = [
        (doc_id, doc_id in held_out_ids, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, held_out, tokens in docs:
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            counts[token] > 0 for token in tokens
        ), counts.total(), base_score


def assert_base_scores_match(scored_rows, rows):
    actual = sorted_tuples(row[:6] for row in scored_rows)
    expected = sorted_tuples(expected_base_scores(rows))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    scored_rows = language_model_scores(spark, sample_dir).collect()
    assert_base_scores_match(scored_rows, sample_rows)
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [], [(1, None)]], ids=["odd", "empty", "no words"]
)
def test_base_scores_match_brute_force_on_edge_cases(spark, rows):
    assert_base_scores_match(
        score_documents(make_corpus(spark, rows), is_held_out(5)).collect(), rows
    )


def test_empty_training_set_gives_uniform_distribution(spark):
    (row,) = score_documents(
        make_corpus(spark, [(1, "a b")]), F.lit(True), LayerSizes(classes=5, members=2)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score == pytest.approx(-3)


def test_word_order_changes_model_score_but_not_base_score(spark):
    sentences = [
        "the cat sat on a mat",
        "a dog ran in the park",
        "one bird sang at dawn",
    ]
    rows = [
        (n, " ".join(random.Random(n).choices(sentences, k=10))) for n in range(400)
    ]
    rows += [(-1, sentences[0]), (-2, " ".join(reversed(sentences[0].split())))]
    scored_df = score_documents(
        make_corpus(spark, rows),
        F.col("doc_id") < 0,
        training=TrainingConfig(tokens_per_task=2000),
    )
    reversed_doc, original_doc = (
        scored_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert reversed_doc.base_score == pytest.approx(original_doc.base_score)
    assert reversed_doc.score < reversed_doc.base_score < original_doc.score - 2
