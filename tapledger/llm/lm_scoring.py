"""Score whole documents with a GRU language model trained on the same corpus.

A text is tokenized into ASCII-lowercased words plus an end-of-document token. Tokens are mapped to *symbols*: one
for the end token, one for each of the most frequent words, and shared buckets for all other words, hashed on their
first two characters. A word's probability is the probability of its symbol given all preceding text, multiplied by
the word's relative frequency within that symbol, from exact corpus counts. This keeps the network size fixed while
the vocabulary remains unbounded and distributed.

Training makes one pass over the training rows in a few phases. In each phase, every task trains a local copy of the
network on its partition, and Spark averages the resulting weights.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.gru import END, LayerSizes, Network, Trainer
from tapledger.llm.staging import stage
from tapledger.llm.tasks import binary_array, lengths_to_offsets, split_words
from tapledger.llm.words import TranslateFn, WordBlocks

# Additive smoothing: added to every token count, and used as the count for unseen tokens.
_SMOOTHING = 0.5

_SYMBOL_COUNT_DTYPE = np.dtype([("count", "<i8"), ("symbol", "<u2")])
_SYMBOL_DTYPE = _SYMBOL_COUNT_DTYPE["symbol"]
_BASE_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the network."""

    # One phase per learning rate, each on an equal share of the training rows.
    learning_rates: tuple[float, ...] = (0.02, 0.01, 0.005, 0.002)
    # Backpropagation is truncated to this many tokens. The hidden state still carries through the whole document.
    window: int = 16
    tokens_per_task: int = 2_000_000
    # Tasks with few tokens use fewer lanes (parallel sequences), so they still make ``min_updates`` updates.
    max_lanes: int = 256
    min_updates: int = 50


@dataclass(frozen=True)
class _SymbolTable:
    """Bounded-size summary of the corpus counts: the word-to-symbol mapping and each symbol's smoothed count."""

    of_word: dict[str, int]
    masses: np.ndarray
    documents: int
    tokens: int
    distinct: int

    def translator(self) -> TranslateFn:
        first_bucket = len(self.masses) // 2

        def get_symbol(word: str) -> int:
            bucket = first_bucket + zlib.crc32(word[:2].encode()) % (
                len(self.masses) - first_bucket
            )
            return self.of_word.get(word, bucket)

        return lambda words: [
            get_symbol(word).to_bytes(_SYMBOL_DTYPE.itemsize, "little")
            for word in words
        ]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    layers: LayerSizes = LayerSizes(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows that do not match ``held_out``, a predicate on ``doc_id``, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. Both scores are log10 probabilities of the whole text: ``base_score`` under a unigram
    model with add-0.5 smoothing, and ``score`` under the network. Both give unseen words a count of 0.5.

    Null or empty texts contain only the end token. Rows where the predicate is null are used for training. Duplicate
    rows are each counted and scored, other columns are ignored, and empty input produces empty output. With no
    training rows, ``base_score`` is 0 and all symbols are equally likely.
    """
    held_out = held_out.eqNullSafe(True)
    blocks = WordBlocks(docs, _split_lowercase_words, counted=~held_out)
    symbols = _build_symbol_table(
        blocks.word_counts(),
        docs.filter(~held_out).count(),
        layers.classes * layers.members,
    )
    schema = f"{_BASE_SCORE_SCHEMA}, word_score double, symbols binary"
    encoded = blocks.translate(
        symbols.translator,
        partial(_score_by_counts, symbols=symbols),
        schema,
        with_counts=True,
    )
    encoded = stage(encoded, "symbols")
    network = _train_network(
        encoded.filter(~held_out),
        symbols.tokens,
        Network.unigram(layers, symbols.masses),
        training,
    )
    score_fn = partial(_score_partition, layers=layers, weights=network.weights)
    train_tokens = F.lit(symbols.tokens).cast("long").alias("train_tokens")
    return encoded.mapInArrow(score_fn, f"{_BASE_SCORE_SCHEMA}, score double").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts))


def _build_symbol_table(
    word_counts: DataFrame, n_docs: int, n_symbols: int
) -> _SymbolTable:
    """Assign half of the symbols to the end token and the most frequent words, and use the rest as hash buckets."""
    first_bucket = n_symbols // 2
    words = word_counts.withColumn(
        "shared",
        first_bucket + F.crc32(F.substring("word", 1, 2)) % (n_symbols - first_bucket),
    )
    top_words = words.orderBy(F.desc("count"), "word").limit(first_bucket - 1).collect()
    bucket_stats = words.groupBy("shared").agg(F.sum("count"), F.count("*")).collect()

    smoothed_counts = np.full(n_symbols, _SMOOTHING)
    smoothed_counts[END] += n_docs
    for bucket, count, n_distinct in bucket_stats:
        smoothed_counts[bucket] += count + _SMOOTHING * n_distinct
    for symbol, (_, count, bucket) in enumerate(top_words, END + 1):
        smoothed_counts[symbol] += count
        smoothed_counts[bucket] -= count + _SMOOTHING
    return _SymbolTable(
        of_word={row.word: symbol for symbol, row in enumerate(top_words, END + 1)},
        masses=smoothed_counts,
        documents=n_docs,
        tokens=n_docs + sum(count for _, count, _ in bucket_stats),
        distinct=min(n_docs, 1) + sum(n_distinct for *_, n_distinct in bucket_stats),
    )


def _score_by_counts(
    doc_ids: pa.Array, texts: pa.BinaryArray, symbols: _SymbolTable
) -> pa.RecordBatch:
    """Compute each document's token counts, count-based scores and input symbols for the network."""
    end_token = np.array((symbols.documents, END), _SYMBOL_COUNT_DTYPE).tobytes()
    tokens = np.frombuffer(
        b"".join(text + end_token for text in texts.to_pylist()), _SYMBOL_COUNT_DTYPE
    )
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() // _SYMBOL_COUNT_DTYPE.itemsize + 1
    )

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    log_counts = sum_per_document(np.log10(tokens["count"] + _SMOOTHING))
    log_total = math.log10(symbols.tokens + _SMOOTHING * (symbols.distinct + 1))
    columns = {
        "doc_id": doc_ids,
        "n_tokens": np.diff(offsets),
        "n_known": sum_per_document((tokens["count"] > 0).astype(np.int64)),
        "base_score": log_counts - np.diff(offsets) * log_total,
        "word_score": log_counts
        - sum_per_document(np.log10(symbols.masses)[tokens["symbol"]]),
        "symbols": binary_array(
            tokens["symbol"].tobytes(), offsets * _SYMBOL_DTYPE.itemsize
        ),
    }
    return pa.record_batch(columns)


def _train_network(
    encoded: DataFrame, n_tokens: int, network: Network, training: TrainingConfig
) -> Network:
    n_phases = len(training.learning_rates)
    n_tasks = max(1, math.ceil(n_tokens / n_phases / training.tokens_per_task))
    lanes = min(
        training.max_lanes,
        1 + n_tokens // (n_phases * n_tasks * training.window * training.min_updates),
    )
    for phase, rate in enumerate(training.learning_rates):
        phase_docs = encoded.filter(
            F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(n_phases)) == phase
        )
        train_fn = partial(
            _train_partition,
            layers=network.layers,
            weights=network.weights,
            rate=rate,
            window=training.window,
            lanes=lanes,
        )
        avg_weights = (
            phase_docs.select("symbols")
            .coalesce(n_tasks)
            .mapInArrow(train_fn, "place long, weight float, tokens long")
            .groupBy("place")
            .agg(F.expr("sum(double(weight) * tokens) / sum(tokens) AS weight"))
            .toArrow()
        )
        network.weights[avg_weights["place"].to_numpy()] = avg_weights[
            "weight"
        ].to_numpy()
    return network


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    layers: LayerSizes,
    weights: np.ndarray,
    rate: float,
    window: int,
    lanes: int,
) -> Iterator[pa.RecordBatch]:
    weights, n_tokens = weights.copy(), 0
    trainer = Trainer(Network(layers, weights), rate, window, lanes)
    for batch in batches:
        symbols = _concat_symbols(batch)
        trainer.learn(symbols)
        n_tokens += len(symbols)
    if n_tokens:
        yield pa.record_batch(
            {
                "place": np.arange(len(weights)),
                "weight": weights,
                "tokens": [n_tokens] * len(weights),
            }
        )


def _score_partition(
    batches: Iterable[pa.RecordBatch], layers: LayerSizes, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    network = Network(layers, weights)
    for batch in batches:
        symbol_score = network.log_likelihoods(
            _concat_symbols(batch), batch["n_tokens"].to_numpy()
        ) / math.log(10)
        score = pa.array(symbol_score + batch["word_score"].to_numpy())
        yield batch.drop_columns(["word_score", "symbols"]).append_column(
            "score", score
        )


def _concat_symbols(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["symbols"].to_pylist()), _SYMBOL_DTYPE)
