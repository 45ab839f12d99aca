import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tapledger.llm.exact_dedup import (
    ExactDedupStream,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tapledger.llm.queries import exact_copies
from tapledger.plain_sql import plain_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    collect_filtered_rows,
    sorted_tuples,
)
from tests.support.compare import assert_tables_equal

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted_tuples(rows):
        groups[text or ""].append(doc_id)
    return sorted_tuples(
        (
            doc_id,
            ids[-1],
            len(ids),
            rank == len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids, 1)
    )


def deliver(spark, input_dir, rows, parts=1):
    make_corpus(spark, rows).repartition(parts).write.mode("append").parquet(input_dir)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "in box 100%")


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert_tables_equal(
        exact_copies(spark, sample_dir),
        connection.sql(plain_sql("exact_copies")).to_arrow_table(),
    )


def test_groups_edge_cases_and_hot_key_across_batches(spark, inbox, tiny_tasks):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "One"),
        (21, "one "),
        *((100 + n, "the same") for n in range(600)),
    ]
    deliver(spark, inbox, rows, parts=4)
    assert sorted_tuples(
        group_exact_duplicates(spark, inbox).select(*DEDUP_COLUMNS, "digest").collect()
    ) == expected_dedup_rows(rows)


def test_state_survives_restart_and_hash_collisions_keep_distinct_texts(
    spark, inbox, output_dir
):
    def append_and_process(rows):
        deliver(spark, inbox, rows)
        stream = ExactDedupStream(
            spark, inbox, output_dir, digest=lambda text: F.substring(text, 1, 1)
        )
        query = stream.start()
        query.awaitTermination()
        assert (
            "rocksdbGetCount"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
        return stream

    first_batch = [(5, "apple"), (6, "avocado"), (7, "bean")]
    second_batch = [(1, "apple"), (2, "avocado"), (9, "bean"), (3, "corn")]
    append_and_process(first_batch)
    stream = append_and_process(second_batch)
    assert sorted_tuples(stream.arrivals().drop("digest").collect()) == [
        (1, 5, False),
        (2, 5, True),
        (3, 3, True),
        (5, 5, True),
        (6, 5, True),
        (7, 7, True),
        (9, 7, False),
    ]
    assert sorted_tuples(stream.groups().select(DEDUP_COLUMNS).collect()) == [
        row[:4] for row in expected_dedup_rows(first_batch + second_batch)
    ]


def test_batch_retry_after_write_is_idempotent(spark, inbox, output_dir):
    class FailAfterWriteStream(ExactDedupStream):
        def _record(self, batch_df, batch_id):
            super()._record(batch_df, batch_id)
            raise RuntimeError("lost")

    deliver(spark, inbox, [(1, "a"), (2, "a")])
    with pytest.raises(Exception, match="lost"):
        FailAfterWriteStream(spark, inbox, output_dir).start().awaitTermination()
    stream = ExactDedupStream(spark, inbox, output_dir)
    stream.start().awaitTermination()
    assert sorted_tuples(stream.groups().select(DEDUP_COLUMNS).collect()) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]


def test_filter_keeps_one_full_row_per_text(spark):
    rows = [
        (1, ""),
        (2, None),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
    ]
    assert collect_filtered_rows(drop_exact_duplicates(make_corpus(spark, rows))) == [
        (None, "c"),
        (2, None),
        (3, "a"),
        (3, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_filtered_rows(drop_exact_duplicates(make_corpus(spark, []))) == []
