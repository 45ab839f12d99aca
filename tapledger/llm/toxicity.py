"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labelled texts.

Scoring is a single pass with no shuffle; see :mod:`tapledger.llm.lexicon` for text normalization and matching.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tapledger.llm.documents import document_id, valid_utf8_text
from tapledger.llm.lexicon import (
    Lexicon,
    LexiconMatcher,
    count_words,
    normalize_text,
    length_factor,
)
from tapledger.llm.staging import stage
from tapledger.llm.tasks import iter_rows
from tapledger.sources.scratch import staging_scope
from tapledger.sources.sizing import shuffle_partitions

THRESHOLD = 0.7

_STEM_LETTERS = range(4, 9)
# Document frequency threshold for entries (in toxic examples) and exceptions (in clean examples).
_MIN_EXAMPLES = 2
# Minimum ratio of an entry's relative frequency in toxic examples to that in clean examples.
_MIN_LIFT = 8
_MAX_COUNTED_PER_TASK = 200_000

_BIAS_L2_PENALTY = 0.01
_FIT_STEPS = 400


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a whole-text toxicity ``score`` from 0 to 1, and ``n_hits`` for each input row.

    Texts with no hits, including null and empty ones, are scored from the lexicon's bias alone. Null ids and
    duplicate rows are scored normally, other columns are not read, and empty input produces empty output.
    """
    return docs.select(
        document_id(), _toxicity_column(lexicon).alias("toxicity")
    ).select("doc_id", "toxicity.*")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, with all columns unchanged."""
    return docs.filter(_toxicity_column(lexicon)["score"] < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 2_000,
) -> Lexicon:
    """Train a lexicon on documents with ``toxic`` 0 or 1 in ``labels``, using at most ``max_examples`` per class.

    Entries are the words and word stems that are far more frequent in toxic examples, up to ``max_entries``.
    Exceptions are the unigrams and bigrams around their hits that turn out to be benign. Weights are fitted by
    logistic regression with a non-negativity constraint, so a benign word cannot offset a hit.

    Null ids and labels are ignored. A ``doc_id`` with both labels is treated as toxic, and one with several texts
    uses the lexicographically smallest. Returns an empty lexicon if there are no toxic examples.
    """
    with staging_scope(docs.sparkSession):
        return _fit_lexicon(*_sample_examples(docs, labels, max_examples), max_entries)


def _fit_lexicon(
    examples: DataFrame, bias_correction: float, max_entries: int
) -> Lexicon:
    class_sizes = {
        row.toxic: row
        for row in examples.groupBy("toxic")
        .agg(F.count("*"), F.sum("n_words"))
        .collect()
    }
    (n_clean, clean_words), (n_toxic, toxic_words) = (
        class_sizes.get(label, (label, 0, 0))[1:] for label in (False, True)
    )
    if not n_toxic:
        return Lexicon({})

    lift = (F.col("toxic_uses") / (toxic_words + 1)) / (
        (F.col("clean_uses") + 1) / (clean_words + 1)
    )
    terms = _count_phrases(examples, lambda: _extract_words_and_stems).filter(
        F.col("toxic_texts") >= _MIN_EXAMPLES
    )
    terms = terms.filter(lift >= _MIN_LIFT).withColumn("lift", lift)
    term_scores = _drop_redundant_terms(
        _collect_top_phrases(terms, F.col("toxic_texts") * F.log("lift"), max_entries)
    )
    entries = list(term_scores)

    contexts = _count_phrases(
        examples,
        lambda: partial(_extract_hit_contexts, matcher=LexiconMatcher(entries)),
    )
    is_benign = F.col("toxic_texts") / n_toxic <= 2 * F.col("clean_texts") / max(
        n_clean, 1
    )
    benign_contexts = contexts.filter(
        is_benign & (F.col("clean_texts") > _MIN_EXAMPLES)
    )
    exceptions = [
        row.phrase
        for row in _collect_top_phrases(
            benign_contexts, F.col("clean_texts"), max_entries
        )
    ]

    compute_densities = partial(
        _compute_hit_densities, entries=entries, exceptions=exceptions
    )
    features = examples.mapInArrow(
        compute_densities,
        "doc_id long, toxic boolean, entries array<int>, densities array<double>",
    )
    # Entries with less supporting evidence get a stronger L2 penalty.
    weights, bias = _fit_logistic_regression(
        features.toArrow().sort_by("doc_id"),
        ridges=[score**-3 for score in term_scores.values()],
    )
    positive_weights = {
        entry: weight for entry, weight in zip(entries, weights.tolist()) if weight > 0
    }
    return Lexicon(positive_weights, tuple(exceptions), bias + bias_correction)


def _toxicity_column(lexicon: Lexicon) -> Column:
    @F.arrow_udf("score double, n_hits long")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon.weights, lexicon.exceptions)

        def score_text(folded: str) -> tuple[float, int]:
            hits = matcher.hits(folded)
            return lexicon.score(
                (entry for entry, _ in hits), count_words(folded)
            ), len({offset for _, offset in hits})

        for texts in batches:
            results = [score_text(normalize_text(text.as_py())) for text in texts]
            yield pa.array(
                results, pa.struct({"score": pa.float64(), "n_hits": pa.int64()})
            )

    return toxicity(valid_utf8_text())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, float]:
    """Return normalized training examples and the log-odds bias correction for downsampling each class."""
    valid_labels = labels.select(document_id(), F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = stage(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")),
        "labels",
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    bias_correction = math.log(
        max(class_counts.get(True, 0), limit) / max(class_counts.get(False, 0), limit)
    )
    toxic, clean = (
        valid_labels.filter(condition).orderBy(F.xxhash64("doc_id")).limit(limit)
        for condition in ("toxic", "NOT toxic")
    )
    texts = (
        docs.select(document_id(), "text")
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(valid_utf8_text()).alias("text"))
        .repartition(
            min(
                shuffle_partitions(docs.sparkSession),
                1 + min(sum(class_counts.values()), 2 * limit) // 1000,
            )
        )
    )
    normalized = texts.mapInArrow(
        _normalize_texts, "doc_id long, toxic boolean, folded string, n_words long"
    )
    return stage(normalized, "examples"), bias_correction


def _normalize_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        normalized = [normalize_text(text.as_py()) for text in batch["text"]]
        new_columns = {
            "folded": pa.array(normalized, pa.string()),
            "n_words": pa.array(map(count_words, normalized), pa.int64()),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **new_columns}
        )


def _count_phrases(
    examples: DataFrame, make_extractor: Callable[[], Callable[[str], list[str]]]
) -> DataFrame:
    """Compute the term and document frequency of each extracted ``phrase`` in toxic and clean examples."""

    def to_record_batch(
        term_counts: Counter, doc_counts: Counter, toxic: bool
    ) -> pa.RecordBatch:
        counts = {
            "uses": list(term_counts.values()),
            "texts": [doc_counts[phrase] for phrase in term_counts],
        }
        return pa.record_batch(
            {"phrase": list(term_counts), "toxic": [toxic] * len(term_counts), **counts}
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_phrases = make_extractor()
        counts_by_label = {}
        for row in iter_rows(batches):
            phrases = extract_phrases(row["folded"])
            term_counts, doc_counts = counts_by_label.setdefault(
                row["toxic"], (Counter(), Counter())
            )
            term_counts.update(phrases)
            doc_counts.update(set(phrases))
            if len(term_counts) > _MAX_COUNTED_PER_TASK:
                yield to_record_batch(*counts_by_label.pop(row["toxic"]), row["toxic"])
        yield from (
            to_record_batch(term_counts, doc_counts, toxic)
            for toxic, (term_counts, doc_counts) in counts_by_label.items()
            if term_counts
        )

    agg_exprs = (
        F.expr(f"sum(IF({condition}, {measure}, 0)) AS {label}_{measure}")
        for label, condition in (("toxic", "toxic"), ("clean", "NOT toxic"))
        for measure in ("uses", "texts")
    )
    counts = examples.select("toxic", "folded").mapInArrow(
        count_partition, "phrase string, toxic boolean, uses long, texts long"
    )
    return counts.groupBy("phrase").agg(*agg_exprs)


def _collect_top_phrases(phrases: DataFrame, score: Column, limit: int) -> list[Row]:
    return (
        phrases.withColumn("merit", score)
        .orderBy(F.desc("merit"), "phrase")
        .limit(limit)
        .collect()
    )


def _drop_redundant_terms(terms: Iterable[Row]) -> dict[str, float]:
    """Map terms to scores in rank order, dropping a term if a higher-ranked stem of it has at least half its lift."""
    lifts, scores = {}, {}
    for term in terms:
        if all(
            2 * lifts.get(f"{term.phrase[:length]}*", 0) < term.lift
            for length in _STEM_LETTERS
        ):
            lifts[term.phrase], scores[term.phrase] = term.lift, term.merit
    return scores


def _extract_words_and_stems(folded: str) -> list[str]:
    words = folded.split()
    return words + [
        f"{word[:length]}*"
        for length in _STEM_LETTERS
        for word in words
        if len(word) >= length
    ]


def _extract_hit_contexts(folded: str, matcher: LexiconMatcher) -> list[str]:
    """Return each matched word and the bigrams it forms with the previous and next words."""
    contexts = []
    for start in {start for _, start in matcher.hits(folded)}:
        end = folded.find(" ", start + 1)
        prev_start = max(folded.rfind(" ", 0, start), 0)
        next_end = folded.find(" ", end + 1)
        contexts += {
            folded[start + 1 : end],
            folded[prev_start + 1 : end],
            folded[start + 1 : next_end],
        }
    return contexts


def _compute_hit_densities(
    batches: Iterable[pa.RecordBatch], entries: Sequence[str], exceptions: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(entries, exceptions)
    entry_indices = {entry: index for index, entry in enumerate(entries)}
    for batch in batches:
        hits = [
            Counter(entry_indices[entry] for entry, _ in matcher.hits(text.as_py()))
            for text in batch["folded"]
        ]
        factors = map(length_factor, batch["n_words"].to_pylist())
        densities = [
            [count * factor for count in counts.values()]
            for counts, factor in zip(hits, factors)
        ]
        new_columns = {"entries": pa.array(map(list, hits), pa.list_(pa.int32()))}
        new_columns["densities"] = pa.array(densities, pa.list_(pa.float64()))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **new_columns}
        )


def _fit_logistic_regression(
    examples: pa.Table, ridges: Sequence[float]
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with non-negative weights using Rprop (Riedmiller, 1993).

    The bias is the last parameter. It is regularized toward the default lexicon bias, so it converges even when
    all labels are the same.
    """
    rows = pc.list_parent_indices(examples["entries"].combine_chunks()).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("entries", "densities")
    )
    labels = examples["toxic"].to_numpy()
    n_entries = len(ridges)
    l2_penalties = np.append(ridges, _BIAS_L2_PENALTY)
    prior = np.append(np.zeros(n_entries), Lexicon.bias)
    parameters = prior.copy()
    step_sizes = np.full(n_entries + 1, 0.1)
    prev_signs = 0
    for _ in range(_FIT_STEPS):
        logits = parameters[-1] + np.bincount(
            rows, parameters[columns] * values, len(labels)
        )
        errors = (1 + np.tanh(logits / 2)) / 2 - labels
        gradients = np.append(
            np.bincount(columns, errors[rows] * values, n_entries), errors.sum()
        )
        signs = np.sign(gradients + l2_penalties * (parameters - prior))
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 1.0
        )
        parameters -= signs * step_sizes
        parameters[:-1] = np.maximum(parameters[:-1], 0)
        prev_signs = signs
    return parameters[:-1], float(parameters[-1])
