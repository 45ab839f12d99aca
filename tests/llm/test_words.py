from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tapledger.llm import tasks, words
from tapledger.llm.words import WordBlocks
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sorted_tuples, random_text

ROWS = EDGE_CASE_ROWS + [(100 + n, f"the {random_text(n, 40)} the") for n in range(200)]


def split_words(text):
    return (text or "").encode().split()


def test_translates_each_distinct_word_once_and_replaces_all_occurrences(
    spark, monkeypatch
):
    monkeypatch.setattr(words, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 1000)
    translated_count = spark.sparkContext.accumulator(0)

    def wrap_in_brackets(distinct_words):
        translated_count.add(len(distinct_words))
        return [f"<{word}>".encode() for word in distinct_words]

    result_df = WordBlocks(make_corpus(spark, ROWS), tasks.split_words).translate(
        lambda: wrap_in_brackets,
        lambda ids, texts: pa.record_batch({"doc_id": ids, "text": texts}),
        "doc_id long, text binary",
    )
    expected = [
        (doc_id, b"".join(b"<%s>" % word for word in split_words(text)))
        for doc_id, text in ROWS
    ]
    assert sorted_tuples(result_df.collect()) == sorted_tuples(expected)
    assert translated_count.value == len(
        {word for _, text in ROWS for word in split_words(text)}
    )


def test_word_counts_include_only_rows_matching_predicate(spark, monkeypatch):
    monkeypatch.setattr(words, "_WORDS_PER_TOTAL", 100)
    counts_df = WordBlocks(
        make_corpus(spark, ROWS), tasks.split_words, counted=F.col("doc_id") > 5
    ).word_counts()
    expected = Counter(
        word.decode()
        for doc_id, text in ROWS
        if (doc_id or 0) > 5
        for word in split_words(text)
    )
    assert sorted_tuples(counts_df.collect()) == sorted_tuples(expected.items())
