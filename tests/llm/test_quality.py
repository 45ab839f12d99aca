import re
from collections import Counter

import duckdb

from tapledger.llm.quality import QualityRules, assess_quality, filter_by_quality
from tapledger.llm.queries import quality_verdicts, read_table
from tapledger.plain_sql import plain_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    collect_filtered_rows,
    sorted_tuples,
    random_text,
)
from tests.support.compare import assert_tables_equal
from tests.support.frames import get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    distinct_words = [f"w{n}" for n in range(100)]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "a b\n\n\na b\na b \n#*$%&|<>\na b"),
        (22, "ab c d a bc d"),
        (23, " ".join(distinct_words[:49])),
        (24, " ".join(distinct_words[:50])),
        (25, " ".join(distinct_words[:75] + distinct_words[:25])),
        (26, " ".join(distinct_words[:74] + distinct_words[:25])),
        (27, "spam and eggs\n" * 30_000),
    ]
    metrics_df = assess_quality(make_corpus(spark, rows)).select(BASE_COLUMNS)
    assert sorted_tuples(metrics_df.collect()) == sorted_tuples(
        expected_base_metrics(*row) for row in rows
    )


def test_filters_lines_then_drops_documents_over_max_lost_percent(spark):
    first_line = f"{random_text(1, 60)}."
    last_line = f'"{random_text(2, 60)}?" '
    boilerplate_lines = [
        "Home | News | Shop.",
        "Read more",
        "WIN!! NOW!!",
        "This site uses cookies.",
        "",
    ]
    rows = [
        (1, "\n".join([first_line, *boilerplate_lines, last_line])),
        (2, f"{first_line}\n{random_text(3, 60)}"),
        (3, "Too short."),
    ]
    docs_df = make_corpus(spark, rows)
    failure_columns = [
        f"n_{rule}_lines" for rule in ("punctuation", "navigation", "boilerplate")
    ]
    quality_df = assess_quality(docs_df).select("doc_id", "kept", *failure_columns)
    assert sorted_tuples(quality_df.collect()) == [
        (1, True, 2, 1, 1),
        (2, False, 1, 0, 0),
        (3, False, 0, 0, 0),
    ]
    assert collect_filtered_rows(filter_by_quality(docs_df)) == [
        (1, f"{first_line}\n{last_line}")
    ]
    lenient_rules = QualityRules(max_lost_percent=60, min_words=2, boilerplate=())
    assert [
        row[0]
        for row in collect_filtered_rows(filter_by_quality(docs_df, lenient_rules))
    ] == [1, 2, 3]


def test_query_matches_reference_sql_and_labels(spark, sample_dir):
    quality_df = quality_verdicts(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(quality_df))
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert_tables_equal(
        quality_df, connection.sql(plain_sql("quality_verdicts")).to_arrow_table()
    )
    labeled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_empty_input_returns_no_rows(spark):
    assert collect_filtered_rows(filter_by_quality(make_corpus(spark, []))) == []
