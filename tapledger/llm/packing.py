"""Pack tokenized documents into fixed-length training sequences, splitting only documents that exceed that length.

Uses the Sum of Squares heuristic (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006): if N(g) is
the number of open sequences with a gap of g free tokens, each piece is placed to minimize the sum of N(g)^2. This
keeps gaps of all sizes available, so later pieces can find an exact fit.
"""

import math
import os
from array import array
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapledger.llm.staging import stage
from tapledger.llm.tasks import split_words
from tapledger.llm.words import TranslateFn, WordBlocks
from tapledger.sources.sizing import shuffle_partitions

SEQUENCE_TOKENS = 4096

# Each shard produces thousands of sequences and leaves about one of them partially filled.
PIECES_PER_SHARD = 20_000

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, id_bytes binary"
_PIECE_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "id_bytes": pa.binary(),
    }
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and ``id_bytes`` (32-bit
    little-endian token ids). Each distinct word is tokenized once, so the tokenizer must discard whitespace.

    A null or empty text yields one piece containing only ``end_id``. Null ids and duplicate rows are processed
    normally, extra columns are ignored, and empty input returns an empty result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoded_text, *encoded_words = _make_word_encoder(definition)(
        [" one\ttwo \n three ", "one", "two", "three"]
    )
    if encoded_text != b"".join(encoded_words):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so words cannot be tokenized one by one"
        )
    split_fn = partial(_split_into_pieces, end_id=end_id, capacity=capacity)
    return WordBlocks(docs, split_words).translate(
        partial(_make_word_encoder, definition), split_fn, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` by ``length``, so the pieces in a sequence are contiguous.

    Rows are distributed evenly across shards regardless of content, and each shard is packed independently, longest
    piece first. Ties go to the smallest gap. Duplicate rows are placed separately. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others pass through. A length outside 1 to ``capacity`` raises an error.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    length = length.otherwise(
        F.raise_error(f"the length of a piece must be between 1 and {capacity}")
    )
    validated_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), length.alias("length")
    )
    # Materialize the generated row ids so they stay stable across task retries.
    numbered_df = stage(
        validated_df.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    n_shards = max(1, math.ceil(numbered_df.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        local_ids, offsets = pack_by_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        sequence_ids = local_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments_df = (
        numbered_df.select(
            "number",
            "length",
            F.pmod(F.xxhash64("number"), F.lit(n_shards)).alias("shard"),
        )
        .repartition(shuffle_partitions(pieces.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    return numbered_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, piece ``offsets`` and ``id_bytes``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "id_bytes")))
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("all"))
    id_bytes = F.aggregate(
        "all.id_bytes", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return grouped_df.select(
        "sequence_id", F.col("all.offset").alias("offsets"), id_bytes.alias("id_bytes")
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces in input order and return each piece's zero-based sequence id and offset."""
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap = defaultdict(list)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for index, length in enumerate(lengths):
        # A gap equal to the capacity represents a new sequence. Empty and full sequences are excluded from the sum.
        gaps = np.append(
            np.flatnonzero(gap_counts[length:capacity] > 0) + length, capacity
        )
        old_gap_delta = (1 - 2 * gap_counts[gaps]) * (gaps < capacity)
        new_gap_delta = (1 + 2 * gap_counts[gaps - length]) * (gaps > length)
        gap = int(gaps[np.argmin(old_gap_delta + new_gap_delta)])
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        sequences_by_gap[gap - length].append(sequence_id)
        gap_counts[gap - length] += 1
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _make_word_encoder(definition: str) -> TranslateFn:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(words: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return encode


def _split_into_pieces(
    doc_ids: pa.Array, texts: pa.BinaryArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    pieces = []
    for doc_id, id_bytes in zip(doc_ids.to_pylist(), texts.to_pylist()):
        id_bytes += end_id.to_bytes(_ID_BYTES, "little")
        for piece_index, start in enumerate(
            range(0, len(id_bytes) // _ID_BYTES, capacity)
        ):
            piece_bytes = id_bytes[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
            pieces.append(
                (doc_id, piece_index, start, len(piece_bytes) // _ID_BYTES, piece_bytes)
            )
    return pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_ARROW_TYPE))
