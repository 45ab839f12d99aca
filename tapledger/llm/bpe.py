"""Byte-level BPE: encode text by shuffling distinct pre-tokens, and decode token ids with a broadcast join."""

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm.tasks import concat_binary_ranges, lengths_to_offsets
from tapledger.llm.words import TranslateFn, WordBlocks

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BYTES = 4
_OUTPUT_BATCH_BYTES = 32 << 20
_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a ``.tiktoken`` vocabulary as a mapping from token bytes to merge rank, which is also the token id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` and ``id_bytes`` (the ids as little-endian 32-bit integers).

    Each match of ``pattern`` is a pre-token. BPE merges run once per distinct pre-token in the corpus, and the ids are
    joined back to every occurrence (see :mod:`tapledger.llm.words`). There are no special tokens.

    Null or empty text produces no token ids. Null document ids and duplicate rows are encoded normally, text is never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    blocks = WordBlocks(docs, partial(_pre_tokenize, pattern=pattern))
    return blocks.translate(
        partial(_make_bpe_encoder, dict(ranks)),
        _build_token_id_batch,
        "doc_id long, ids array<int>, id_bytes binary",
    )


def build_token_table(spark: SparkSession, ranks: Mapping[bytes, int]) -> DataFrame:
    """Build a vocabulary lookup table with ``id`` and binary ``token`` columns."""
    columns = {
        "id": pa.array(ranks.values(), pa.int32()),
        "token": pa.array(ranks.keys(), pa.binary()),
    }
    return spark.createDataFrame(pa.table(columns))


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated token bytes (not necessarily valid UTF-8).

    The ids are exploded and joined to the token table. The table is only vocabulary-sized and is broadcast, which
    avoids a shuffle and keeps each row's tokens contiguous and in order.

    Null or empty ``ids`` decode to empty bytes, and a null or unknown id decodes to U+FFFD. Duplicate rows are
    preserved. Other columns of any JSON-serializable type pass through; an existing ``decoded`` is overwritten.
    """
    template_df = encoded.drop("ids", "decoded").withColumn("decoded", F.lit(b""))
    quoted_columns = (
        f"`{name.replace('`', '``')}`" for name in template_df.columns[:-1]
    )
    row = F.struct(*quoted_columns, F.lit(b"").alias("decoded"))
    # Each column adds per-token overhead, so serialize the passthrough columns into one, set only on the first token.
    tokens = (
        encoded.select(F.to_json(row, _PRECISE_TIMESTAMP_OPTIONS).alias("row"), "ids")
        .select("row", F.posexplode_outer("ids").alias("position", "id"))
        .join(F.broadcast(build_token_table(encoded.sparkSession, ranks)), "id", "left")
        .select(
            F.when(F.zeroifnull("position") == 0, F.col("row")).alias("row"),
            F.coalesce(
                "token",
                F.when(F.col("position").isNull(), b"").otherwise(_REPLACEMENT_BYTES),
            ).alias("token"),
        )
    )
    decoded_df = tokens.mapInArrow(_join_tokens, "row string, decoded binary")
    output_row = F.from_json(
        "row", template_df.schema, _PRECISE_TIMESTAMP_OPTIONS
    ).withField("decoded", F.col("decoded"))
    return decoded_df.select(F.inline(F.array(output_row)))


def _pre_tokenize(texts: pa.Array, pattern: str) -> pa.ListArray:
    find_all = regex.compile(pattern).findall
    return pa.array(
        [find_all(text, concurrent=False) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _make_bpe_encoder(ranks: dict[bytes, int]) -> TranslateFn:
    # Match the entire pre-token so that tiktoken applies the merges without splitting it again.
    encoding = tiktoken.Encoding(
        "merges", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    return lambda pre_tokens: [
        array("I", encoding.encode_ordinary(pre_token)).tobytes()
        for pre_token in pre_tokens
    ]


def _build_token_id_batch(
    doc_ids: pa.Array, id_bytes: pa.BinaryArray
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(pc.binary_length(id_bytes).to_numpy() // _ID_BYTES)
    ids = pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(id_bytes.to_pylist()), "<i4")
    )
    return pa.record_batch({"doc_id": doc_ids, "ids": ids, "id_bytes": id_bytes})


def _join_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate tokens from each non-null ``row`` up to the next. A row's tokens may span multiple batches."""
    rows, decoded, buffered_bytes = [], [], 0
    for batch in batches:
        starts = np.flatnonzero(batch["row"].is_valid().to_numpy(zero_copy_only=False))
        continuation, *new_values = concat_binary_ranges(
            batch["token"], np.concatenate([[0], starts, [len(batch)]])
        ).to_pylist()
        if continuation:
            decoded[-1] += continuation
        if new_values and buffered_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.record_batch({"row": rows, "decoded": decoded})
            rows, decoded, buffered_bytes = [], [], 0
        rows += batch["row"].take(starts).to_pylist()
        decoded += map(bytearray, new_values)
        buffered_bytes += batch.nbytes
    if rows:
        yield pa.record_batch({"row": rows, "decoded": decoded})
