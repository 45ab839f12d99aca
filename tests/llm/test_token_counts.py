import numpy as np
import pytest

from tapledger.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpora import sorted_tuples
from tests.support.frames import make_stored_df, get_physical_plan

SEPARATOR = 7
FILES = {
    "random": np.random.default_rng(1).integers(0, 12, 3000).tolist(),
    "long 100%": [1] * 500 + [7] + [7 * 256] * 300 + [7],
    "only separators": [7] * 9,
    "unterminated": [7, 1, 2, 7, 3, 4, 5],
    "without separator": [1] * 20,
    "empty": [],
}


def expected_documents(name, token_ids):
    ends = [offset for offset, token in enumerate(token_ids) if token == SEPARATOR]
    ends += [len(token_ids)] if token_ids[-1:] not in ([], [SEPARATOR]) else []
    for doc_index, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
        yield f"{name}.bin", doc_index, prev_end + 1, end - prev_end - 1, end < len(
            token_ids
        )


def collect_with_file_names(counts_df):
    return sorted_tuples(
        (row.path.rsplit("/", 1)[1], *row[1:]) for row in counts_df.collect()
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 64), ("<u4", 3), (">u2", 10**6)]
)
def test_documents_are_merged_across_blocks(
    spark, tmp_path, tiny_tasks, dtype, block_tokens
):
    for name, token_ids in FILES.items():
        np.array(token_ids, dtype).tofile(tmp_path / f"{name}.bin")
    counts_df = count_tokens(
        list_token_files(spark, tmp_path), SEPARATOR, dtype, block_tokens
    )
    assert collect_with_file_names(counts_df) == sorted_tuples(
        row
        for name, token_ids in FILES.items()
        for row in expected_documents(name, token_ids)
    )


def test_ignores_nulls_duplicate_paths_and_trailing_byte(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x07\x00\x09")
    path = f"file:{tmp_path}/cut.bin"
    rows = [(path, 5, 1), (path, 5, 2), (None, 5, 3), (f"{path}.gone", None, 4)]
    counts_df = count_tokens(
        make_stored_df(spark, rows, "path string, length long, block_start int"),
        SEPARATOR,
    )
    assert collect_with_file_names(counts_df) == [("cut.bin", 0, 0, 1, True)]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_token_files(spark, tmp_path), SEPARATOR).collect() == []


def test_blocks_are_merged_without_broadcast(spark, tmp_path):
    np.array(FILES["random"], "<u2").tofile(tmp_path / "random.bin")
    counts_df = count_tokens(
        list_token_files(spark, tmp_path), SEPARATOR, block_tokens=64
    )
    assert collect_with_file_names(counts_df) == sorted_tuples(
        expected_documents("random", FILES["random"])
    )
    assert "Broadcast" not in get_physical_plan(counts_df)
