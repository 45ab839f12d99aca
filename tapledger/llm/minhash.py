"""Word shingling, MinHash signatures, and exact intersection sizes for a bounded number of shingle sets."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tapledger.llm.tasks import lengths_to_offsets, split_words

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CHUNK_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles. Shorter texts yield one shingle."""
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    # Zero-pad short texts to ``width`` words, then hash all sliding windows at once.
    word_counts = np.diff(words.offsets.to_numpy())
    padded = np.insert(
        word_hashes,
        np.repeat(words.offsets.to_numpy()[1:], np.maximum(width - word_counts, 0)),
        0,
    )
    shingles = combine_hashes(
        [padded[shift : len(padded) - width + 1 + shift] for shift in range(width)]
    )
    spans = pairwise(lengths_to_offsets(np.maximum(word_counts, width)))
    sorted_shingles = (
        np.sort(shingles[start : end - width + 1]) for start, end in spans
    )
    return [
        hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        for hashes in sorted_shingles
    ]


def compute_signatures(
    sets: Sequence[np.ndarray], trees: int, depth: int
) -> np.ndarray:
    """Compute MinHash signatures using independent 32-bit permutations, indexed by (set, tree, level)."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])[:-1]
    signatures = np.empty((len(sets), trees, depth), np.uint32)
    permuted = np.empty_like(shingles)
    for tree, level in np.ndindex(trees, depth):
        np.multiply(
            shingles,
            np.uint32(xxhash.xxh32_intdigest(f"{tree}.{level}") | 1),
            out=permuted,
        )
        signatures[:, tree, level] = np.minimum.reduceat(permuted, offsets)
    return signatures


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine a sequence of arrays element-wise into 64-bit hashes."""
    state = np.zeros(parts[0].shape, np.uint64)
    for part in parts:
        state += part
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def overlaps(sets: Sequence[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set. Entries for self-pairs are not valid.

    Multiplies incidence matrices in column chunks, using only the shingles that occur more than once.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingle_set) for shingle_set in sets]
    )[order]
    equals_previous = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(sets[left]), len(sets[right])), np.int32)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MAX_CHUNK_CELLS // len(sets))
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int32)
    return intersection_sizes
