"""Run an expensive transformation once per distinct word in a corpus and map the result to every occurrence.

1. Each task splits *blocks* of its texts into words. Blocks are dictionary-encoded: every word position stores an
   index (slot) into the block's vocabulary, so even the most frequent word is shuffled only once per block.
2. The vocabularies are shuffled by word hash *bucket*, as one compressed *vocabulary shard* (``parcel``) per block
   and bucket. Every occurrence of a word in the corpus thus reaches the same task, which translates it once.
3. The translations are joined back to their blocks and reassembled in the original word order.

A task holds one block or one bucket's vocabulary in memory, and the bucket count scales with the input. No
vocabulary is collected or broadcast.
"""

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.documents import document_id, valid_utf8_text
from tapledger.llm.staging import stage
from tapledger.llm.tasks import (
    binary_array,
    iter_rows,
    with_memory_release,
    concat_binary_ranges,
    lengths_to_offsets,
    iter_text_slices,
)
from tapledger.sources.sizing import shuffle_partitions, estimate_source_bytes

SplitFn = Callable[[pa.Array], pa.ListArray]
TranslateFn = Callable[[list[str]], Iterable[bytes]]
FinalizeFn = Callable[[pa.Array, pa.BinaryArray], pa.RecordBatch]

_BLOCK_BYTES = 32 << 20
# A prime larger than any partition count, so block ids are unique and evenly distributed modulo that count.
_BLOCK_ID_STEP = (1 << 31) - 1
_INPUT_BYTES_PER_BUCKET = 16 << 20
_MAX_BUCKETS = 1 << 16
_WORDS_PER_TOTAL = 1 << 16

# A row holds either a vocabulary shard (bucket through counts) or a block's word positions (frequencies and slices).
_SLICE_ARROW_TYPE = pa.struct(
    {
        "doc_ids": pa.list_(pa.int64()),
        "n_words": pa.list_(pa.int32()),
        "slots": pa.binary(),
    }
)
_VOCAB_SHARD_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "data": pa.binary(),
        "lengths": pa.binary(),
        "counts": pa.binary(),
    }
)
_ROW_ARROW_SCHEMA = pa.schema(
    [
        *_VOCAB_SHARD_ARROW_SCHEMA,
        ("frequencies", pa.binary()),
        ("slices", pa.list_(_SLICE_ARROW_TYPE)),
    ]
)
_VOCAB_SHARD_SCHEMA = (
    "block long, bucket int, data binary, lengths binary, counts binary"
)
_ROW_SCHEMA = (
    f"{_VOCAB_SHARD_SCHEMA}, frequencies binary, "
    "slices array<struct<doc_ids: array<long>, n_words: array<int>, slots: binary>>"
)


class WordBlocks:
    """A corpus tokenized by ``split`` into words with positions. Word counts include only rows matching ``counted``."""

    def __init__(self, docs: DataFrame, split: SplitFn, counted: Column | None = None):
        self._partitions = shuffle_partitions(docs.sparkSession)
        buckets = max(
            self._partitions,
            min(estimate_source_bytes(docs) // _INPUT_BYTES_PER_BUCKET, _MAX_BUCKETS),
        )
        counted = F.lit(False) if counted is None else counted.eqNullSafe(True)
        texts = docs.select(document_id(), valid_utf8_text(), counted.alias("counted"))
        # Stage the output because vocabulary shards and positions must come from the same task attempt.
        explode_partition = with_memory_release(
            partial(_explode_words, split=split, buckets=buckets)
        )
        block_rows = stage(
            texts.mapInArrow(explode_partition, _ROW_SCHEMA), "word-blocks"
        )
        self._parcels = block_rows.filter("bucket IS NOT NULL").select(
            *_VOCAB_SHARD_ARROW_SCHEMA.names
        )
        self._positions = block_rows.filter("bucket IS NULL").select(
            "block", "frequencies", "slices"
        )

    def word_counts(self) -> DataFrame:
        """Return each ``word`` in the counted rows with its ``count``."""
        return self._totals.mapInArrow(_as_word_rows, "word string, count long")

    def translate(
        self,
        make_translator: Callable[[], TranslateFn],
        finish: FinalizeFn,
        schema: str,
        with_counts: bool = False,
    ) -> DataFrame:
        """Translate each word to bytes, prefixed with its 64-bit count if ``with_counts`` is set.

        ``finish`` converts a batch of ``doc_id`` values and their concatenated translations into rows of ``schema``.
        """
        shards = (
            self._parcels.unionByName(self._totals) if with_counts else self._parcels
        )
        translate_shards = partial(
            _translate_vocab_shards,
            make_translator=make_translator,
            with_counts=with_counts,
        )
        translations = (
            self._by_block(
                self._by_bucket(shards).mapInArrow(
                    translate_shards, _VOCAB_SHARD_SCHEMA
                )
            )
            .groupBy("task", "block")
            .agg(F.collect_list(F.struct("bucket", "data", "lengths")).alias("answers"))
        )
        blocks = (
            self._by_block(self._positions)
            .hint("merge")
            .join(translations, ["task", "block"], "left")
        )
        return blocks.mapInArrow(
            with_memory_release(partial(_reassemble_documents, finish=finish)), schema
        )

    @cached_property
    def _totals(self) -> DataFrame:
        return stage(
            self._by_bucket(self._parcels).mapInArrow(
                _sum_word_counts, _VOCAB_SHARD_SCHEMA
            ),
            "word-counts",
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        """Partition blocks round-robin. They are few and large, so hashing would leave many partitions empty."""
        partition_id = (F.col("block") % self._partitions).cast("int")
        return df.withColumn("task", partition_id).repartitionById(
            self._partitions, "task"
        )

    def _by_bucket(self, shards: DataFrame) -> DataFrame:
        """Partition and sort vocabulary shards by bucket. Totals have a null block, so they sort first."""
        return shards.repartitionById(self._partitions, "bucket").sortWithinPartitions(
            "bucket", "block"
        )


def _explode_words(
    batches: Iterable[pa.RecordBatch], split: SplitFn, buckets: int
) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId()
    slices = []
    block_bytes = 0
    for batch in iter_text_slices(batches):
        words = split(batch["text"])
        n_words = pc.list_value_length(words).to_numpy()
        is_counted = batch["counted"].to_numpy(zero_copy_only=False)
        slices.append(
            (
                batch["doc_id"].to_pylist(),
                n_words,
                is_counted,
                words.flatten().dictionary_encode(),
            )
        )
        block_bytes += batch.nbytes
        if block_bytes >= _BLOCK_BYTES:
            yield _build_block_rows(block, slices, buckets)
            block = block + _BLOCK_ID_STEP
            slices = []
            block_bytes = 0
    if slices:
        yield _build_block_rows(block, slices, buckets)


def _build_block_rows(
    block: int, slices: Sequence[tuple], buckets: int
) -> pa.RecordBatch:
    """Merge the dictionaries of a block's slices and return the block's vocabulary shards and word positions."""
    merged = (
        pa.concat_arrays([words.dictionary for *_, words in slices])
        .cast(pa.binary())
        .dictionary_encode()
    )
    vocab = merged.dictionary
    index_maps = np.split(
        merged.indices.to_numpy(),
        np.cumsum([len(words.dictionary) for *_, words in slices])[:-1],
    )
    frequencies, counts = np.zeros((2, len(vocab)), np.int64)
    for (_, n_words, is_counted, words), index_map in zip(slices, index_maps):
        word_indices = words.indices.to_numpy()
        frequencies[index_map] += np.bincount(word_indices, minlength=len(index_map))
        counts[index_map] += np.bincount(
            word_indices[np.repeat(is_counted, n_words)], minlength=len(index_map)
        )

    word_buckets = (
        np.fromiter(map(zlib.crc32, vocab.to_numpy(zero_copy_only=False)), np.int64)
        % buckets
    )
    sort_keys = [("bucket", "ascending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.record_batch({"bucket": word_buckets, "word": vocab}), sort_keys
    ).to_numpy()
    bucket_ids, bucket_offsets = np.unique(word_buckets[order], return_index=True)
    rows = [
        {
            "block": block,
            "bucket": bucket,
            **_compress_strings(vocab.take(indices)),
            "counts": _compress_integers(counts[indices]),
        }
        for bucket, indices in zip(
            bucket_ids.tolist(), np.split(order, bucket_offsets[1:])
        )
    ]

    word_slots = np.empty(len(vocab), np.uint32)
    word_slots[order[_slot_order(frequencies[order])]] = np.arange(len(vocab))
    positions = [
        {
            "doc_ids": doc_ids,
            "n_words": n_words,
            "slots": _compress_integers(
                word_slots[index_map][words.indices.to_numpy()]
            ),
        }
        for (doc_ids, n_words, _, words), index_map in zip(slices, index_maps)
    ]
    rows.append(
        {
            "block": block,
            "frequencies": _compress_integers(frequencies[order]),
            "slices": positions,
        }
    )
    return pa.RecordBatch.from_pylist(rows, _ROW_ARROW_SCHEMA)


def _slot_order(frequencies: np.ndarray) -> np.ndarray:
    """Return the vocabulary index for each slot. Frequent words get low slot numbers, which compress best."""
    return np.argsort(-frequencies, kind="stable")


def _sum_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, shards in groupby(iter_rows(batches), itemgetter("bucket")):
        totals = Counter()
        for shard in shards:
            totals.update(_unpack_word_counts(shard))
        word_iter = iter(totals)
        while words := list(islice(word_iter, _WORDS_PER_TOTAL)):
            counts = _compress_integers(np.array([totals[word] for word in words]))
            row = {
                "bucket": bucket,
                **_compress_strings(pa.array(words, pa.binary())),
                "counts": counts,
            }
            yield pa.RecordBatch.from_pylist([row], _VOCAB_SHARD_ARROW_SCHEMA)


def _as_word_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        yield pa.record_batch(
            {
                "word": _decompress_strings(shard).cast(pa.string()),
                "count": _decompress_integers(shard["counts"]),
            }
        )


def _translate_vocab_shards(
    batches: Iterable[pa.RecordBatch],
    make_translator: Callable[[], TranslateFn],
    with_counts: bool,
) -> Iterator[pa.RecordBatch]:
    translate = None
    for bucket, shards in groupby(iter_rows(batches), itemgetter("bucket")):
        translate = translate or make_translator()
        totals, cache = {}, {}
        for shard in shards:
            if shard["block"] is None:
                totals.update(_unpack_word_counts(shard))
                continue
            words = _decompress_strings(shard).to_numpy(zero_copy_only=False).tolist()
            uncached = [word for word in words if word not in cache]
            translations = translate([word.decode() for word in uncached])
            if with_counts:
                translations = (
                    totals.get(word, 0).to_bytes(8, "little") + translation
                    for word, translation in zip(uncached, translations)
                )
            cache.update(zip(uncached, translations))
            compressed = _compress_strings(
                pa.array([cache[word] for word in words], pa.binary())
            )
            yield pa.RecordBatch.from_pylist(
                [{"block": shard["block"], "bucket": bucket, **compressed}],
                _VOCAB_SHARD_ARROW_SCHEMA,
            )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], finish: FinalizeFn
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        translated_shards = sorted(block["answers"] or [], key=itemgetter("bucket"))
        translations = pa.concat_arrays(
            [pa.array([], pa.binary()), *map(_decompress_strings, translated_shards)]
        )
        translations = translations.take(
            _slot_order(_decompress_integers(block["frequencies"]))
        )
        for text_slice in block["slices"]:
            texts = concat_binary_ranges(
                translations.take(_decompress_integers(text_slice["slots"])),
                lengths_to_offsets(text_slice["n_words"]),
            )
            yield finish(pa.array(text_slice["doc_ids"], pa.int64()), texts)


def _unpack_word_counts(parcel: dict) -> dict[bytes, int]:
    counts = _decompress_integers(parcel["counts"])
    words = (
        _decompress_strings(parcel).filter(counts > 0).to_numpy(zero_copy_only=False)
    )
    return dict(zip(words.tolist(), counts[counts > 0].tolist()))


def _compress_strings(strings: pa.BinaryArray) -> dict[str, bytes]:
    concatenated = concat_binary_ranges(strings, np.array([0, len(strings)]))[0].as_py()
    return {
        "data": zstandard.compress(concatenated),
        "lengths": _compress_integers(pc.binary_length(strings).to_numpy()),
    }


def _decompress_strings(parcel: dict) -> pa.BinaryArray:
    return binary_array(
        zstandard.decompress(parcel["data"]),
        lengths_to_offsets(_decompress_integers(parcel["lengths"])),
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, flushing a zstd block per plane so each is coded separately."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(values)
    )
    planes = (
        (values >> 8 * byte_index).astype(np.uint8) for byte_index in range(byte_width)
    )
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *chunks, compressor.flush()])


def _decompress_integers(compressed: bytes) -> np.ndarray:
    planes = np.split(
        np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8), compressed[0]
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )
