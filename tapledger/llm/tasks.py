"""Small helpers for the Python code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

_SLICE_BYTES = 1 << 20


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about a megabyte of ``text``, which bounds the working memory. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        firsts = np.unique(
            lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES, return_index=True
        )[1]
        for start, end in pairwise([*firsts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows as dictionaries, converted one at a time because a row may be large."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield row.as_py()


def with_memory_release(
    work: Callable[[Iterable], Iterable],
) -> Callable[[Iterable], Iterator]:
    """``work``, after which the worker hands back Arrow's memory. Otherwise it keeps its peak while it is idle."""

    def run(batches: Iterable) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of anything but ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        parts.flatten().filter(is_word),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these ``lengths`` start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    """``data`` cut at ``offsets``, without a copy."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_ranges(values: pa.Array, borders: np.ndarray) -> pa.BinaryArray:
    """The strings between each two neighbouring ``borders`` joined into one, without a copy."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    return binary_array(
        data or b"", np.frombuffer(offsets, np.int32)[values.offset + borders]
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for an absolute URI, spelt as Hadoop does: without percent signs as escapes."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))
