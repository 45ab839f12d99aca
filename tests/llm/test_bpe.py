import hashlib
import struct

import pytest
import tiktoken

from tapledger.llm import bpe
from tapledger.llm.queries import bpe_round_trip, get_tokenizer_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sorted_tuples,
)
from tests.support.frames import get_physical_plan


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode_whole(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, encode_whole):
    encoded = bpe.encode(make_corpus(spark, EDGE_CASE_ROWS), ranks)
    expected = [
        (doc_id, encode_whole(text), as_bytes(encode_whole(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_tuples(encoded.collect()) == sorted_tuples(expected)
    decoded = bpe.decode(encoded.drop("id_bytes"), ranks)
    assert sorted_tuples(decoded.collect()) == sorted_tuples(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, sample_dir, sample_rows, encode_whole
):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(as_bytes(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_rows
        for ids in [encode_whole(text)]
    ]
    assert sorted_tuples(bpe_round_trip(spark, sample_dir).collect()) == sorted_tuples(
        expected
    )


def test_decode_replaces_unknown_ids_and_preserves_other_columns_without_shuffle(
    spark, ranks
):
    hi_id = ranks[b"hi"]
    rows = [
        (1, None),
        (2, []),
        (3, [hi_id, None, -1, hi_id]),
        (4, [ranks[b"\xc3"]]),
        (4, [ranks[b"\xc3"]]),
    ]
    encoded = (
        make_corpus(spark, rows, schema="doc_id long, id array<int>")
        .drop("ids")
        .withColumnRenamed("id", "ids")
    )
    decoded = bpe.decode(encoded, ranks)
    assert decoded.columns == [
        "doc_id",
        *(name for name in CONFLICTING_COLUMNS if name != "ids"),
        "decoded",
    ]
    assert "BroadcastHashJoin" in get_physical_plan(
        decoded
    ) and "Exchange hashpartitioning" not in get_physical_plan(decoded)
    assert sorted_tuples(decoded.select("doc_id", "decoded").collect()) == [
        (1, b""),
        (2, b""),
        (3, b"hi\xef\xbf\xbd\xef\xbf\xbdhi"),
        (4, b"\xc3"),
        (4, b"\xc3"),
    ]


def test_decode_handles_multiple_output_batches(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_OUTPUT_BATCH_BYTES", 1000)
    encoded = spark.range(3, numPartitions=1).selectExpr(
        f"array_repeat({ranks[b'hi']}, 25000) AS ids"
    )
    assert [row.decoded for row in bpe.decode(encoded, ranks).collect()] == [
        b"hi" * 25_000
    ] * 3


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_corpus_and_null_text(spark, ranks, rows):
    decoded = bpe.decode(bpe.encode(make_corpus(spark, rows), ranks), ranks)
    assert sorted_tuples(decoded.collect()) == [(1, b"", b"")] * len(rows)


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_corpus(spark, []), {b"a": 0})
