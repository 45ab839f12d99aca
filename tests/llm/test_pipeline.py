import pytest

import corpus_pipeline
from tapledger.llm.queries import read_table
from tapledger.sources.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    sorted_tuples,
    random_text,
)
from tests.support.frames import make_stored_df

PASSAGE = random_text(50, 60)
# The insult is made up for the test.
TOXIC_ROWS = [(200 + n, f"slopit {random_text(200 + n, 60)} slopit") for n in range(30)]
CLEAN_ROWS = [(300 + n, random_text(300 + n, 100)) for n in range(90)]
INJECTED_ROWS = [
    (20, random_text(20, 100)),
    (21, random_text(20, 100)),
    (22, random_text(22, 200)),
    (23, replace_words(random_text(22, 200), 1, 2)),
    (24, f"{random_text(24, 100)} {PASSAGE}"),
    (25, f"{random_text(25, 100)} {PASSAGE}"),
    (26, f"{random_text(26, 60)} 5lop1t, SLOPIT!"),
]


def write_data_folder(spark, folder, rows, labels):
    make_corpus(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{folder}/documents.parquet")
    make_stored_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, 1) for doc_id, _ in TOXIC_ROWS] + [
        (doc_id, 0) for doc_id, _ in CLEAN_ROWS
    ]
    return write_data_folder(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + TOXIC_ROWS + CLEAN_ROWS + INJECTED_ROWS,
        labels,
    )


def test_each_stage_removes_only_expected_rows(spark, folder):
    removed_by_stage = {
        "toxicity": [*TOXIC_ROWS, INJECTED_ROWS[6]],
        "exact_dedup": [
            INJECTED_ROWS[0],
            (1, None),
            (None, None),
            (7, random_text(7, 80)),
            (7, random_text(7, 80)),
        ],
        "jaccard_join": [INJECTED_ROWS[3], EDGE_CASE_ROWS[2]],
        "substring_dedup": [INJECTED_ROWS[5]],
    }
    docs_df = read_table(spark, folder)
    input_dtypes, expected = (
        docs_df.dtypes,
        EDGE_CASE_ROWS + TOXIC_ROWS + CLEAN_ROWS + INJECTED_ROWS,
    )
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, folder), stage_name)
        for row in removed_by_stage[stage_name]:
            expected.remove(row)
        expected += (
            [(25, f"{random_text(25, 100)} ")]
            if stage_name == "substring_dedup"
            else []
        )
        assert docs_df.dtypes == input_dtypes
        assert sorted_tuples(
            docs_df.select("doc_id", "text").collect()
        ) == sorted_tuples(expected), stage_name
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    packed_df = corpus_pipeline.run(spark, folder).filter("piece = 0")
    assert sorted_tuples(packed_df.select("doc_id").collect()) == sorted_tuples(
        row[:1] for row in expected
    )


def test_cli_writes_no_sequences_for_empty_corpus(spark, tmp_path, output_dir):
    corpus_pipeline.main(
        ["--data", write_data_folder(spark, tmp_path, [], []), "--output", output_dir]
    )
    sequences_df = spark.read.parquet(output_dir)
    assert (
        sequences_df.columns == ["sequence_id", "offsets", "id_bytes"]
        and sequences_df.isEmpty()
    )
