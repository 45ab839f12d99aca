"""Exact substring deduplication across a corpus, using content-defined chunking.

1. Compute a rolling gear hash over the bytes of each text. A word starts a chunk if the preceding hash is the minimum
   over some 12 consecutive words. Boundaries depend only on local content, so an insertion shifts only nearby ones.
2. Group chunks by a digest that includes their *context*, the bytes that determine their boundaries. A *window* is a
   run of ``min_words`` consecutive words. A window that contains a unique chunk with its context is itself unique.
3. Group the remaining candidate windows, in and around runs of duplicate chunks, by a 128-bit digest of their
   bytes. Keep the first occurrence in each group, ordered by ``doc_id`` and position, and remove the rest.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.documents import (
    DOC_KEY_TYPE,
    WORD_PATTERN,
    document_key,
    text_or_empty,
)
from tapledger.llm.staging import stage, stage_result
from tapledger.llm.tasks import iter_rows, lengths_to_offsets, iter_text_slices
from tapledger.operators.grouping import salted_join
from tapledger.sources.sizing import is_small, prefilter_by_keys

MIN_PASSAGE_WORDS = 50

# One random value per byte value. The 16-bit hash shifts one bit per byte, so it depends only on the last 16 bytes.
_GEAR_HASH_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")
_HASHED_BYTES = 16
_CUT_WINDOW_WORDS = 12
# Shorter chunks would match by chance, so they are merged into the next chunk.
_MIN_CHUNK_WORDS = 4

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# A half-open range of windows, each identified by the index of its first word.
_WORD_RANGE_FIELDS = "first: int, stop: int"
_WORD_RANGES_ARROW_TYPE = pa.list_(pa.struct({"first": pa.int32(), "stop": pa.int32()}))
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.binary(), "removed": _SPANS_ARROW_TYPE, "removed_words": pa.int64()}
)


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that are byte-identical to an earlier passage.

    Passages are ordered by ``doc_id`` (nulls first), then by position in the text. Returns one row per input row
    with ``doc_id``, the remaining ``text``, the ``removed`` spans (``start`` and ``end`` byte offsets in the original
    text) and the ``removed_words`` count.

    Texts with no duplicate passage are returned unchanged, even if null, empty or very long. Texts that share an id
    are ordered by hash. Rows with the same id and text are treated as one document and get the same result. Extra
    columns are ignored, and empty input returns an empty result.
    """
    deduped_df = _deduplicate_texts(docs.select("doc_id", "text"), min_words)
    return deduped_df.select(
        "doc.doc_id", "text", "outcome.removed", "outcome.removed_words"
    )


def deduplicate_passages_and_drop_emptied(
    docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Return ``docs`` with ``text`` as in :func:`remove_duplicate_passages`, dropping rows that lose every word."""
    remaining_df = _deduplicate_texts(docs, min_words).filter(
        (F.col("outcome.removed_words") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return remaining_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_chunk_boundaries(text: bytes) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the chunk offsets, ending with the text length, and each inner boundary's context start and end offsets.

    Any text that contains a boundary's context is split at the same position within that context.
    """
    hashes = _GEAR_HASH_TABLE[np.frombuffer(text, np.uint8)]
    # Four doubling steps evaluate the recurrence hash = (hash << 1) + gear[byte] at every position.
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    starts, ends = _find_word_bounds(text)
    if len(starts) <= _CUT_WINDOW_WORDS:
        return [0, len(text)], starts[:0], ends[:0]
    hash_windows = sliding_window_view(hashes[starts[1:] - 1], _CUT_WINDOW_WORDS)
    minimizers = hash_windows.argmin(axis=1) + np.arange(1, len(hash_windows) + 1)
    change_points = np.flatnonzero(np.diff(minimizers, prepend=0))
    boundaries = []
    prev_boundary = 0
    prev_minimizer = 0
    context_first = 0
    for window_index, word_index in zip(
        change_points.tolist(), minimizers[change_points].tolist()
    ):
        # A minimizer this far from the previous one is always a boundary, so the context need not extend further back.
        if word_index - prev_minimizer >= _MIN_CHUNK_WORDS:
            context_first = window_index
        if word_index - prev_boundary >= _MIN_CHUNK_WORDS:
            boundaries += word_index, context_first, window_index + _CUT_WINDOW_WORDS
            prev_boundary = word_index
        prev_minimizer = word_index
    boundary_words, first_words, last_words = (
        np.array(boundaries, np.int64).reshape(-1, 3).T
    )
    return (
        [0, *starts[boundary_words].tolist(), len(text)],
        starts[first_words] - _HASHED_BYTES,
        ends[last_words],
    )


def _deduplicate_texts(docs: DataFrame, min_words: int) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    duplicates_df = stage_result(
        docs.sparkSession,
        partial(_find_duplicate_ranges, texts, min_words),
        "copies-per-text",
    )
    # Broadcast the duplicate ranges when they fit in one task, to avoid shuffling the corpus.
    duplicates_df = (
        F.broadcast(duplicates_df) if is_small(duplicates_df) else duplicates_df
    )
    joined_df = docs.select(document_key(), F.struct("*").alias("row")).join(
        duplicates_df, "doc", "left"
    )
    # Send only texts that contain duplicates to the Python UDF.
    text = F.when(F.col("copies").isNotNull(), F.col("row.text").cast("binary"))
    joined_df = joined_df.select(
        "doc",
        "row",
        F.explode(
            F.array(_strip_passages_column(text, F.col("copies"), min_words))
        ).alias("outcome"),
    )
    return joined_df.withColumn(
        "text", F.coalesce(F.col("outcome.text").cast("string"), "row.text")
    )


def _find_duplicate_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each ``doc`` that contains duplicates of earlier windows, with their ranges in ``copies``."""
    candidates_df = stage_result(
        texts.sparkSession,
        partial(_find_candidate_ranges, texts, min_words),
        "suspects",
    )
    candidate_texts_df = (
        prefilter_by_keys(texts, candidates_df, ["doc"])
        .dropDuplicates(["doc"])
        .join(candidates_df, "doc")
    )
    schema = (
        f"doc {DOC_KEY_TYPE}, windows array<struct<high: long, low: long, word: int>>"
    )
    first_occurrences_df = (
        candidate_texts_df.mapInArrow(
            partial(_hash_windows, min_words=min_words), schema
        )
        .select("doc.*", F.inline("windows"))
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "text_hash", "word")).alias("first"))
        .groupBy(
            F.struct("first.doc_id", "first.text_hash").cast(DOC_KEY_TYPE).alias("doc")
        )
        .agg(F.collect_list("first.word").alias("originals"))
    )
    # All other candidates are duplicates. This avoids skew: a frequent window's occurrences never land in one task.
    return candidates_df.join(first_occurrences_df, "doc", "left").mapInArrow(
        _resolve_duplicate_ranges,
        f"doc {DOC_KEY_TYPE}, copies array<struct<{_WORD_RANGE_FIELDS}>>",
    )


def _find_candidate_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each ``doc`` with windows that contain no unique chunk. Their ranges, in ``stretches``, may overlap."""
    chunk_type = f"struct<digest: long, place: int, {_WORD_RANGE_FIELDS}>"
    schema = f"doc {DOC_KEY_TYPE}, chunks array<{chunk_type}>, chunkless array<struct<{_WORD_RANGE_FIELDS}>>"
    chunked_docs_df = stage(
        texts.mapInArrow(partial(_chunk_texts, min_words=min_words), schema), "chunks"
    )
    chunks_df = chunked_docs_df.select("doc", F.inline("chunks"))
    duplicate_digests_df = stage(
        chunks_df.groupBy("digest").count().filter("count > 1").select("digest"),
        "repeated-digests",
    )
    duplicate_runs_df = (
        salted_join(chunks_df, duplicate_digests_df, ["digest"], "left_semi")
        .withColumn(
            "run",
            F.col("place")
            - F.dense_rank().over(Window.partitionBy("doc").orderBy("place")),
        )
        .groupBy("doc", "run")
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
        .filter("first < stop")
        .drop("run")
    )
    ranges_df = duplicate_runs_df.unionByName(
        chunked_docs_df.select("doc", F.inline("chunkless"))
    )
    return ranges_df.groupBy("doc").agg(
        F.collect_set(F.struct("first", "stop")).alias("stretches")
    )


def _chunk_texts(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        digests, positions, unanchored_ranges = zip(
            *(
                _find_anchor_chunks(text, min_words)
                for text in batch["text"].to_pylist()
            )
        )
        fields = [
            np.concatenate(digests).view(np.int64),
            *np.concatenate(positions, axis=1),
        ]
        chunks = pa.StructArray.from_arrays(
            fields, ["digest", "place", "first", "stop"]
        )
        chunks = pa.ListArray.from_arrays(
            lengths_to_offsets([len(doc_digests) for doc_digests in digests]), chunks
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "chunks": chunks,
                "chunkless": pa.array(unanchored_ranges, _WORD_RANGES_ARROW_TYPE),
            }
        )


def _find_anchor_chunks(
    text: bytes, min_words: int
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Return the digests and positions of the anchor chunks, and the ranges of windows that contain no anchor.

    An anchor is a chunk that fits in a window together with both boundary contexts. Its position has three values:
    its index among the anchors, the first window after those containing the previous anchor, and the first window
    containing the next anchor.
    """
    starts, ends = _find_word_bounds(text)
    n_windows = max(0, len(starts) - min_words + 1)
    _, context_starts, context_ends = find_chunk_boundaries(text)
    range_starts = np.searchsorted(ends[min_words - 1 :], context_ends[1:])
    range_stops = np.searchsorted(starts[:n_windows], context_starts[:-1], "right")
    anchors = np.flatnonzero(range_starts < range_stops)
    # Include the contexts in the digest, because a chunk alone is short enough to recur by chance in a large corpus.
    spans = zip(context_starts[anchors].tolist(), context_ends[anchors + 1].tolist())
    digests = [xxhash.xxh3_64_intdigest(text[start:end]) for start, end in spans]
    gap_starts = np.concatenate([[0], range_stops[anchors]])
    gap_stops = np.concatenate([range_starts[anchors], [n_windows]])
    positions = np.array(
        [np.arange(len(anchors)), gap_starts[:-1], gap_stops[1:]], np.int32
    )
    is_gap = gap_starts < gap_stops
    return (
        np.array(digests, np.uint64),
        positions,
        list(zip(gap_starts[is_gap].tolist(), gap_stops[is_gap].tolist())),
    )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        digests, word_indices = [], []
        for row in iter_rows([batch]):
            text, indices = row["text"], np.flatnonzero(
                _build_coverage_mask(row["stretches"])
            )
            starts, ends = _find_word_bounds(text)
            spans = zip(
                starts[indices].tolist(), ends[indices + min_words - 1].tolist()
            )
            digests.append(
                b"".join(
                    [xxhash.xxh3_128_digest(text[start:end]) for start, end in spans]
                )
            )
            word_indices.append(indices)
        digest_halves = (
            np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
        )
        windows = pa.StructArray.from_arrays(
            [*digest_halves, np.concatenate(word_indices, dtype=np.int32)],
            ["high", "low", "word"],
        )
        windows = pa.ListArray.from_arrays(
            lengths_to_offsets([len(indices) for indices in word_indices]), windows
        )
        yield pa.record_batch({"doc": batch["doc"], "windows": windows})


def _resolve_duplicate_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        duplicate_ranges = []
        for candidate_ranges, first_occurrences in zip(
            batch["stretches"], batch["originals"]
        ):
            is_duplicate = _build_coverage_mask(candidate_ranges.as_py())
            if first_occurrences.is_valid:
                is_duplicate[first_occurrences.values.to_numpy()] = False
            run_starts, run_stops = _find_true_runs(is_duplicate)
            duplicate_ranges.append(
                list(zip(run_starts.tolist(), run_stops.tolist())) or None
            )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "copies": pa.array(duplicate_ranges, _WORD_RANGES_ARROW_TYPE),
            }
        ).drop_null()


def _strip_passages_column(
    text: Column, duplicate_ranges: Column, min_words: int
) -> Column:
    @F.arrow_udf(
        "text binary, removed array<struct<start: int, end: int>>, removed_words long"
    )
    def strip_passages_udf(texts: pa.Array, duplicate_ranges: pa.Array) -> pa.Array:
        results = [
            (
                _strip_passages(text.as_py(), doc_ranges.as_py(), min_words)
                if doc_ranges.is_valid
                else (None, [], 0)
            )
            for text, doc_ranges in zip(texts, duplicate_ranges)
        ]
        return pa.array(results, _RESULT_ARROW_TYPE)

    return strip_passages_udf(text, duplicate_ranges)


def _strip_passages(
    text: bytes, duplicate_ranges: list[dict], min_words: int
) -> tuple[bytes, list[tuple[int, int]], int]:
    starts, ends = _find_word_bounds(text)
    is_removed = _build_coverage_mask(duplicate_ranges, beyond=min_words - 1)
    run_starts, run_stops = _find_true_runs(is_removed)
    removed_spans = list(zip(starts[run_starts].tolist(), ends[run_stops - 1].tolist()))
    gaps = pairwise([(0, 0), *removed_spans, (len(text), len(text))])
    return (
        b"".join(text[start:end] for (_, start), (end, _) in gaps),
        removed_spans,
        int(is_removed.sum()),
    )


def _build_coverage_mask(word_ranges: list[dict], beyond: int = 0) -> np.ndarray:
    """Return a boolean mask of the words in ``word_ranges``, extending the end of each range by ``beyond`` words."""
    mask = np.zeros(
        max(word_range["stop"] for word_range in word_ranges) + beyond, bool
    )
    for word_range in word_ranges:
        mask[word_range["first"] : word_range["stop"] + beyond] = True
    return mask


def _find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return _find_true_runs(~_IS_SPACE[np.frombuffer(text, np.uint8)])


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) indices of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    changes = np.flatnonzero(padded[1:] != padded[:-1])
    return changes[0::2].copy(), changes[1::2].copy()
