import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapledger.llm import packing
from tapledger.llm.queries import packed_sequences, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sorted_tuples
from tests.support.frames import make_stored_df

WORD_BPE_FILE = "word_bpe_49k.json"


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def check_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels):
        return sum(
            count**2
            for level, count in Counter(fill_levels.values()).items()
            if level < 12
        )

    fill_levels = Counter()
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_by_sum_of_squares(lengths, 12)
    ):
        candidates = [
            i for i in range(len(fill_levels) + 1) if fill_levels[i] + length <= 12
        ]
        costs = {
            i: (sum_of_squares(fill_levels + Counter({i: length})), -fill_levels[i])
            for i in candidates
        }
        assert (
            costs[sequence_id] == min(costs.values())
            and offset == fill_levels[sequence_id]
        )
        fill_levels[sequence_id] += length


def test_query_packs_token_ids_near_optimally(spark, sample_dir, sample_rows):
    packed_rows = packed_sequences(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(sample_rows, 4096)
    ]
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(expected)
    assert len(check_contiguous_sequences(packed_rows, 4096)) <= 1.01 * math.ceil(
        sum(row.length for row in packed_rows) / 4096
    )


def test_edge_case_texts_are_split_packed_in_shards_and_assembled(spark):
    rows = [*EDGE_CASE_ROWS, (20, "one " * 511), (21, "one " * 512)]
    chunks_df = packing.tokenize_and_split(
        make_corpus(spark, rows),
        get_tokenizer_path(WORD_BPE_FILE),
        end_id=1,
        capacity=512,
    )
    packed_df = packing.pack_pieces(chunks_df, capacity=512, pieces_per_shard=40)
    packed_rows = packed_df.collect()
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(
        expected_chunks(rows, 512)
    )
    expected = [
        (
            sequence_id,
            [row.offset for row in sequence_rows],
            b"".join(row.id_bytes for row in sequence_rows),
        )
        for sequence_id, sequence_rows in check_contiguous_sequences(
            packed_rows, 512
        ).items()
    ]
    assert sorted_tuples(
        packing.assemble_sequences(packed_df).collect()
    ) == sorted_tuples(expected)


def test_identical_rows_are_distributed_across_shards_and_keep_extra_columns(spark):
    chunks_df = make_stored_df(
        spark,
        [(5, "a", "b", 9)] * 400,
        "length int, shard string, row string, offset int",
    )
    packed_rows = packing.pack_pieces(
        chunks_df, capacity=10, pieces_per_shard=100
    ).collect()
    assert {row[:3] for row in packed_rows} == {(5, "a", "b")} and len(
        packed_rows
    ) == 400
    assert {
        sequence_id % 4 for sequence_id in check_contiguous_sequences(packed_rows, 10)
    } == {0, 1, 2, 3}


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(
                make_corpus(spark, []), get_tokenizer_path(WORD_BPE_FILE), 1
            )
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(Exception, match="between 1 and 10"):
        packing.pack_pieces(
            make_stored_df(spark, [(length,)], "length int"), capacity=10
        )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize_and_split(
            make_corpus(spark, []), get_tokenizer_path("byte_bpe_50k.json"), 1
        )
