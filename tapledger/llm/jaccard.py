"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest (Bawa et al., 2005).

Texts with identical shingles are deduplicated into one *set*. Each tree is a prefix trie over one band of the sets'
MinHash signatures, stored as a table sorted by path so that every node is a contiguous range of rows. The join first
finds sets that share a full path and verifies their exact similarity. It then shortens the prefixes until the target
recall is met at every similarity at or above the threshold, however many high-similarity matches were already found.

Pairs are never emitted. Each node is split into blocks of bounded size. A task compares two blocks (a *tile*) and
returns one row per set: its link (match) count and a neighbour that connects it to its cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm import minhash
from tapledger.llm.documents import (
    DOC_KEY_TYPE,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from tapledger.llm.staging import stage, stage_result
from tapledger.llm.tasks import iter_rows, lengths_to_offsets, iter_text_slices
from tapledger.operators.graphs import find_connected_components
from tapledger.operators.grouping import first_per_key, salted_join, union_by_name
from tapledger.sources.sizing import prefilter_by_keys, shuffle_partitions

_LABEL_BYTES = 4
_NODE_KEY = ["tree", "prefix"]
_DOC_KEY_ARROW_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})

# Each row holds a set, a neighbour that connects it to its cluster, and the number of rows it is linked to.
_MATCH_ARROW_SCHEMA = pa.schema(
    {"doc": _DOC_KEY_ARROW_TYPE, "neighbour": _DOC_KEY_ARROW_TYPE, "links": pa.int64()}
)
_MATCH_SCHEMA = f"doc {DOC_KEY_TYPE}, neighbour {DOC_KEY_TYPE}, links long"

# Nodes with at least this many blocks are worth pruning before the all-pairs block comparison.
_HOT_NODE_BLOCKS = 4


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and index dimensions for the LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 8
    # Average block size. Bounds task memory without affecting results.
    block_sets: int = 1000
    block_shingles: int = 500_000

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that two sets of this similarity share a ``depth``-label prefix in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_needed(self, percents: Iterable[int], searched: int) -> int:
        """Return the greatest depth, up to ``searched``, that meets the target recall at each similarity in ``percents``."""
        min_sim = max(min(percents, default=0) / 100, self.threshold)
        return next(
            (
                depth
                for depth in range(searched, 1, -1)
                if self.recall(min_sim, depth) >= self.target_recall
            ),
            1,
        )

    @property
    def least_depth(self) -> int:
        """The prefix length needed to meet the target recall at every similarity down to the threshold."""
        return self.depth_needed(range(101), self.depth)


def jaccard_join(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingles is at least the threshold. ``n_links`` counts the
    other rows a row is linked to, including exact duplicates. A cluster is a connected component, and its ``class_id``
    is its smallest ``doc_id``. Exact counts require comparing every similar pair of distinct texts, tile by tile.

    Words are not normalized. A text shorter than one shingle is linked only to texts with the same words, so null and
    empty texts form one cluster. Null ids sort first. Duplicate rows are linked to each other, texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """

    def build_clusters() -> DataFrame:
        sketches, sets, matches = _find_similar_sets(docs, forest, count_links=True)
        link_counts = matches.groupBy("doc").agg(F.sum("links").alias("links"))
        assignments = (
            sets.join(_assign_clusters(matches), "doc", "left")
            .join(link_counts, "doc", "left")
            .selectExpr(
                "set_id",
                "coalesce(class, doc).doc_id class_id",
                "copies - 1 + zeroifnull(links) n_links",
            )
        )
        return salted_join(
            sketches.select("doc.doc_id", "set_id"), assignments, ["set_id"]
        ).drop("set_id")

    return stage_result(docs.sparkSession, build_clusters, "classes")


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`jaccard_join` cluster, preserving all columns.

    Links are not counted, so the runtime for a very large cluster is linear rather than quadratic in its size.
    """

    def find_representatives() -> DataFrame:
        _, sets, matches = _find_similar_sets(docs, forest, count_links=False)
        return sets.select("doc").join(_assign_clusters(matches), "doc", "left_anti")

    return select_documents_by_key(
        docs,
        document_key(),
        stage_result(docs.sparkSession, find_representatives, "class-firsts"),
    )


def _find_similar_sets(
    docs: DataFrame, forest: LSHForestConfig, count_links: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``set_id``, the distinct sets keyed by their first ``doc``, and the matches from all tiles."""
    texts = docs.select(document_key(), text_or_empty())
    sketches = texts.mapInArrow(
        partial(_sketch_texts, forest=forest),
        f"doc {DOC_KEY_TYPE}, set_id binary, stems array<long>",
    )
    sketches = stage(sketches, "sketches")
    sets = stage(
        first_per_key(sketches, ["set_id"], ["doc"], F.count("*").alias("copies")),
        "shingle-sets",
    )
    candidates = _build_candidate_sets(texts, sets, forest)
    tries = _build_tries(candidates, forest)

    matches = []
    hot_nodes = _find_candidate_nodes(tries, forest.least_depth, forest).filter(
        F.col("blocks") >= _HOT_NODE_BLOCKS
    )
    if not hot_nodes.isEmpty():
        hot_sets = stage(_assign_blocks(tries, hot_nodes, forest.least_depth), "crowd")
        isolated = stage(
            _find_isolated_sets(candidates.join(hot_sets, "doc", "left_semi"), forest),
            "loners",
        )
        tries = stage(
            tries.join(
                hot_sets.join(isolated, "doc", "left_semi"),
                ["doc", "tree"],
                "left_anti",
            ),
            "tries",
        )
        if not count_links:
            # Each tree assigns blocks differently, so comparing within blocks is enough to connect a dense cluster.
            within_block = hot_sets.join(isolated, "doc", "left_anti").withColumn(
                "partner", F.col("block")
            )
            matches.append(
                _verify_candidates(
                    within_block, candidates, forest, earlier_depths=None
                )
            )
            tries = stage(
                tries.drop("class").join(
                    _assign_clusters(matches[0], with_roots=True), "doc", "left"
                ),
                "tries",
            )

    # Missed links cannot be detected, so always search at ``least_depth`` regardless of the matches found so far.
    previous_depth = None
    for depth in sorted({forest.depth, forest.least_depth}, reverse=True):
        blocks = _assign_blocks(
            tries, _find_candidate_nodes(tries, depth, forest, previous_depth), depth
        )
        partners = F.expr(
            "explode(sequence(0, IF(block < open_blocks, blocks, open_blocks) - 1))"
        )
        matches.append(
            _verify_candidates(
                blocks.withColumn("partner", partners),
                candidates,
                forest,
                (depth, previous_depth),
            )
        )
        previous_depth = depth
    return sketches, sets, union_by_name(*matches)


def _sketch_texts(
    batches: Iterable[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's 128-bit ``set_id`` and its ``stems``, the hashes of its ``least_depth`` prefix in each tree."""
    for batch in iter_text_slices(batches):
        sets = minhash.shingle_sets(batch["text"], forest.shingle_words)
        prefix_hashes = _prefix_hashes(
            minhash.compute_signatures(sets, forest.trees, forest.least_depth),
            forest.least_depth,
        )
        set_ids = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "set_id": set_ids,
                "stems": list(prefix_hashes.view(np.int64)),
            }
        )


def _build_candidate_sets(
    texts: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Compute shingles and full signatures for sets that share a prefix hash. No other set can be in a candidate pair."""
    prefixes = sets.select("doc", "copies", F.explode("stems").alias("stem"))
    shared_prefixes = stage(
        prefixes.groupBy("stem").count().filter("count > 1").select("stem"),
        "shared-stems",
    )
    candidate_keys = (
        salted_join(prefixes, shared_prefixes, ["stem"], "left_semi")
        .drop("stem")
        .distinct()
    )
    candidate_keys = stage(candidate_keys, "candidates")
    candidate_texts = (
        prefilter_by_keys(texts, candidate_keys, ["doc"])
        .dropDuplicates(["doc"])
        .join(candidate_keys, "doc")
    )
    schema = (
        f"doc {DOC_KEY_TYPE}, copies long, size long, shingles binary, signature binary"
    )
    return stage(
        candidate_texts.mapInArrow(
            partial(_compute_shingles_and_signatures, forest=forest), schema
        ),
        "members",
    )


def _compute_shingles_and_signatures(
    batches: Iterable[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        sets = minhash.shingle_sets(batch["text"], forest.shingle_words)
        columns = {
            "size": [len(shingle_set) for shingle_set in sets],
            "shingles": [shingle_set.tobytes() for shingle_set in sets],
            "signature": [
                signature.tobytes()
                for signature in minhash.compute_signatures(
                    sets, forest.trees, forest.depth
                )
            ],
        }
        yield pa.record_batch(
            {"doc": batch["doc"], "copies": batch["copies"], **columns}
        )


def _build_tries(candidates: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return one row per set and tree, sorted by ``tree`` and ``path``, with ``class`` initially null."""
    width = forest.depth * _LABEL_BYTES
    paths = f"transform(sequence(0, {forest.trees - 1}), tree -> substring(signature, tree * {width} + 1, {width}))"
    leaves = candidates.selectExpr(
        "doc",
        "size",
        f"posexplode({paths}) AS (tree, path)",
        f"CAST(NULL AS {DOC_KEY_TYPE}) AS class",
    )
    # Including ``doc`` in the sort key avoids skew by letting a hot node span multiple partitions.
    return stage(leaves.sort("tree", "path", "doc"), "tries")


def _find_isolated_sets(hot_sets: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Find sets with too many unique shingles to match any other in ``hot_sets``, such as pages sharing a template."""

    def decode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64)
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(batch["size"].to_numpy()), shingles
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "size": batch["size"], "shingles": shingle_lists}
            )

    unique_counts = (
        hot_sets.mapInArrow(
            decode_shingles, f"doc {DOC_KEY_TYPE}, size long, shingles array<long>"
        )
        .select(
            F.struct("doc", "size").alias("holder"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.any_value("holder").alias("holder"))
        .filter("holders = 1")
        .groupBy("holder.doc", "holder.size")
        .count()
    )
    return unique_counts.filter(
        (F.col("size") - F.col("count")) / F.col("size") < forest.threshold
    ).select("doc")


def _find_candidate_nodes(
    tries: DataFrame, depth: int, forest: LSHForestConfig, searched: int | None = None
) -> DataFrame:
    """Find the nodes at ``depth`` that contain candidate pairs, along with their number of ``blocks``.

    Sets in a node's largest known cluster (``settled``) need not be compared with each other. All other sets go in
    the first ``open_blocks`` blocks. A node is skipped if exactly the same sets form a node in an earlier tree or at
    the previously ``searched`` depth. ``site`` is a partition key: the minimum document hash in the node, which
    heavily overlapping nodes tend to share.
    """

    def count_blocks(n_sets: Column, n_shingles: Column) -> Column:
        n_blocks = F.ceil(
            F.greatest(n_sets / forest.block_sets, n_shingles / forest.block_shingles)
        )
        return F.least(n_blocks, n_sets).cast("int")

    fingerprint_aggs = [
        F.bit_xor(F.xxhash64(F.lit(half), "doc")).alias(half)
        for half in ("low", "high")
    ]
    child = F.xxhash64(_path_prefix(searched) if searched else "doc")
    min_max_aggs = [
        F.min("site").alias("site"),
        F.min("child").alias("child"),
        F.max("last_child").alias("last_child"),
    ]
    cluster_stats = (
        tries.withColumns(
            {
                "prefix": _path_prefix(depth),
                "site": F.xxhash64("doc"),
                "child": child,
                "last_child": child,
            }
        )
        .groupBy(*_NODE_KEY, "class")
        .agg(
            F.count("*").alias("sets"),
            F.sum("size").alias("size"),
            *fingerprint_aggs,
            *min_max_aggs,
        )
    )
    nodes = cluster_stats.groupBy(*_NODE_KEY).agg(
        F.sum("sets").alias("sets"),
        F.sum("size").alias("size"),
        F.struct(F.bit_xor("low"), F.bit_xor("high")).alias("roster"),
        F.max(
            F.when(F.col("class").isNotNull(), F.struct("sets", "size", "class"))
        ).alias("largest"),
        *min_max_aggs,
    )
    largest_cluster_sets = F.zeroifnull("largest.sets")
    largest_cluster_shingles = F.zeroifnull("largest.size")
    open_blocks = count_blocks(
        F.col("sets") - largest_cluster_sets, F.col("size") - largest_cluster_shingles
    )
    nodes = nodes.filter((F.col("sets") > 1) & (open_blocks > 0)).select(
        *_NODE_KEY,
        "roster",
        "site",
        F.expr("child != last_child AS is_fork"),
        F.col("largest.class").alias("settled"),
        open_blocks.alias("open_blocks"),
        (
            open_blocks + count_blocks(largest_cluster_sets, largest_cluster_shingles)
        ).alias("blocks"),
    )
    return (
        first_per_key(nodes, ["roster"], ["is_fork", "tree"])
        .filter("is_fork")
        .drop("roster", "is_fork")
    )


def _path_prefix(depth: int) -> Column:
    return F.substring("path", 1, depth * _LABEL_BYTES)


def _assign_blocks(tries: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """Assign each set in ``nodes`` to a ``block`` by hash."""
    row_hash = "hash(tree, doc)"
    block_expr = f"IF(class = settled, open_blocks + pmod({row_hash}, blocks - open_blocks), pmod({row_hash}, open_blocks))"
    leaves = tries.select("doc", "class", "tree", _path_prefix(depth).alias("prefix"))
    return salted_join(leaves, nodes, _NODE_KEY).withColumn("block", F.expr(block_expr))


def _verify_candidates(
    block_pairs: DataFrame,
    candidates: DataFrame,
    forest: LSHForestConfig,
    earlier_depths: tuple[int, int | None] | None,
) -> DataFrame:
    """Group sets into one tile per ``block`` and ``partner`` pair, and verify their exact Jaccard similarity."""
    tile = F.struct(
        *_NODE_KEY,
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
    )
    # Co-locate single-block nodes with the same ``site``, so a set shared by several of them is shuffled only once.
    partition_key = (
        F.when(F.col("blocks") == 1, F.col("site"))
        .otherwise(F.xxhash64(tile))
        .alias("site")
    )
    assignments = block_pairs.groupBy("doc", partition_key).agg(
        F.collect_list(F.struct(tile.alias("tile"), "block")).alias("seats")
    )
    tiles = (
        candidates.join(assignments, "doc")
        .repartition(shuffle_partitions(candidates.sparkSession), "site")
        .select("*", F.inline("seats"))
        .groupBy("site", "tile")
        .agg(
            F.collect_list(
                F.struct("block", "doc", "copies", "shingles", "signature")
            ).alias("sets")
        )
        .drop("site")
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for tile in iter_rows([batch])
                for row in _compare_tile(**tile, forest=forest, depths=earlier_depths)
            ]
            yield pa.RecordBatch.from_pylist(rows, _MATCH_ARROW_SCHEMA)

    return stage(tiles.mapInArrow(compare_tiles, _MATCH_SCHEMA), "links")


def _compare_tile(
    tile: dict,
    sets: list[dict],
    forest: LSHForestConfig,
    depths: tuple[int, int | None] | None,
) -> Iterator[dict]:
    """Compare the sets in one tile and yield a match row for each linked set.

    If ``depths`` gives the current and previous search depths, each link is counted only in the first node containing
    both sets. Pairs that share a node at the previous depth, or at the current depth in an earlier tree, are skipped.
    """
    sets.sort(key=lambda row: (row["block"], row["doc"]["doc_id"] or 0))
    n_left = sum(row["block"] == tile["left"] for row in sets)
    is_diagonal = tile["left"] == tile["right"]
    left = slice(0, n_left)
    right = slice(0 if is_diagonal else n_left, len(sets))
    shingles = [np.frombuffer(row["shingles"], np.uint64) for row in sets]
    sizes = np.array([len(shingle_set) for shingle_set in shingles])
    intersection_sizes = minhash.overlaps(shingles, left, right)
    similarity = intersection_sizes / (
        sizes[left, None] + sizes[None, right] - intersection_sizes
    )
    linked = (
        np.triu(similarity >= forest.threshold, 1)
        if is_diagonal
        else similarity >= forest.threshold
    )
    if depths and linked.any():
        signatures = np.frombuffer(
            b"".join(row["signature"] for row in sets), np.uint32
        )
        signatures = signatures.reshape(len(sets), forest.trees, forest.depth)
        earlier_nodes = list(_prefix_hashes(signatures, depths[0]).T[: tile["tree"]])
        earlier_nodes += (
            list(_prefix_hashes(signatures, depths[1]).T) if depths[1] else []
        )
        for node in earlier_nodes:
            linked &= node[left, None] != node[None, right]
    if not linked.any():
        return

    left_idx, right_idx = np.nonzero(linked)
    src = np.concatenate([left_idx, right_idx + right.start])
    dst = np.concatenate([right_idx + right.start, left_idx])
    link_counts = np.bincount(
        src, np.array([row["copies"] for row in sets])[dst], len(sets)
    )
    roots = _find_component_roots(src, dst, len(sets))
    for i in np.flatnonzero(link_counts):
        yield {
            "doc": sets[i]["doc"],
            "neighbour": sets[roots[i]]["doc"],
            "links": int(link_counts[i]),
        }


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Return the smallest vertex index in each vertex's connected component."""
    roots = np.arange(n_vertices)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots


def _prefix_hashes(signatures: np.ndarray, depth: int) -> np.ndarray:
    return minhash.combine_hashes([signatures[:, :, level] for level in range(depth)])


def _assign_clusters(matches: DataFrame, with_roots: bool = False) -> DataFrame:
    """Map each linked ``doc`` to its ``class``, the root (first set) of its cluster. Roots are excluded by default."""
    clusters = find_connected_components(matches.select("doc", "neighbour")).toDF(
        "doc", "class"
    )
    return (
        clusters.union(clusters.select("class", "class").distinct())
        if with_roots
        else clusters
    )
