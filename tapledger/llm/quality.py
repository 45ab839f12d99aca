"""Line-level quality filtering: remove low-quality lines, then reject documents that lose too much content.

All rules are row-level built-in expressions, so they need no shuffle or Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.documents import WORD_PATTERN, document_id, text_or_empty

# Lowercase phrases found in legal notices, consent banners and page templates.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Punctuation that ends or introduces a sentence, optionally followed by closing quotes and brackets.
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*[\x20\x09-\x0D]*\z"""
# Symbols that are rare in prose, and runs of exclamation or question marks.
_NOISE_PATTERN = r"[#*$%&<>{}]+|[!?]{2,}"
# Separators used in navigation menus and breadcrumbs.
_MENU_SEPARATOR_PATTERN = r"\|| [>»›•·] "

_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # A line fails if its matches per word exceed these ratios.
    max_noise: float = 0.25
    max_menu_separators: float = 0.15
    # Lines longer than max_boilerplate_words are treated as prose that only mentions a boilerplate phrase.
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_boilerplate_words: int = 30

    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum percentage of a document's word characters that line cleaning may remove.
    max_lost_percent: int = 40


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, document metrics, line cleaning results and the filter decision for each input row.

    Metrics: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    ``base_failed`` flags documents with too few words or too many repeated words.

    Cleaning: ``n_lines`` counts non-blank lines. Of these, ``n_punctuation_lines`` lack terminal punctuation or are
    too noisy, ``n_navigation_lines`` look like menus and ``n_boilerplate_lines`` are boilerplate; a line may fail
    several rules. ``clean_text`` holds the remaining lines, deduplicated, and ``lost_chars`` counts the
    ``word_chars`` removed. ``kept`` is true unless the document failed the base checks or lost too many characters.

    A null or empty text has zero counts and is rejected. Null ids and duplicate rows are processed normally, extra
    columns are ignored, and empty input returns an empty result. Runs in O(n log n) for a text of n words.
    """
    return docs.select(document_id(), _build_assessment(rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with ``text`` cleaned and all other columns unchanged."""
    passed_df = docs.select(
        F.struct("*").alias("row"), _build_assessment(rules)
    ).filter("kept")
    return passed_df.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _build_assessment(rules: QualityRules) -> Column:
    """Build all result columns in one generator expression, so a downstream filter does not recompute them."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_struct = F.struct(
        _bind_once(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _compute_word_metrics
        ).alias("words"),
        _bind_once(
            F.transform(lines, lambda line: _classify_line(line, rules)),
            _compute_line_metrics,
        ).alias("lines"),
    )

    def apply_document_rules(metrics: Column) -> Column:
        word_metrics = metrics["words"]
        line_metrics = metrics["lines"]
        is_repetitive = (
            100 * word_metrics["n_repeat_words"]
            > rules.max_repeat_percent * word_metrics["n_words"]
        )
        base_failed = (word_metrics["n_words"] < rules.min_words) | is_repetitive
        lost_chars = word_metrics["word_chars"] - line_metrics["clean_chars"]
        line_count_fields = (
            "n_lines",
            "n_punctuation_lines",
            "n_navigation_lines",
            "n_boilerplate_lines",
        )
        return F.struct(
            word_metrics["n_words"].alias("n_words"),
            word_metrics["word_chars"].alias("word_chars"),
            _count(text, _SYMBOL_PATTERN).alias("n_symbols"),
            line_metrics["n_dup_lines"].alias("n_dup_lines"),
            word_metrics["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (
                    100 * lost_chars
                    <= rules.max_lost_percent * word_metrics["word_chars"]
                )
            ).alias("kept"),
            *(line_metrics[name].alias(name) for name in line_count_fields),
            lost_chars.alias("lost_chars"),
            line_metrics["clean_text"].alias("clean_text"),
        )

    return F.inline(F.transform(F.array(metrics_struct), apply_document_rules))


def _classify_line(line: Column, rules: QualityRules) -> Column:
    def apply_line_rules(n_words: Column) -> Column:
        phrases = F.lit(list(rules.boilerplate)).cast("array<string>")
        has_phrase = _bind_once(
            F.lower(line),
            lambda lower: F.exists(phrases, lambda phrase: lower.contains(phrase)),
        )
        return F.struct(
            line.alias("line"),
            (
                ~line.rlike(_SENTENCE_END_PATTERN)
                | (_count(line, _NOISE_PATTERN) > rules.max_noise * n_words)
            ).alias("punctuation"),
            (
                _count(line, _MENU_SEPARATOR_PATTERN)
                > rules.max_menu_separators * n_words
            ).alias("navigation"),
            ((n_words <= rules.max_boilerplate_words) & has_phrase).alias(
                "boilerplate"
            ),
        )

    return _bind_once(_count(line, WORD_PATTERN), apply_line_rules)


def _compute_line_metrics(judged: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return _size_as_long(F.filter(judged, lambda line: line[rule])).alias(
            f"n_{rule}_lines"
        )

    def build_metrics(clean_text: Column) -> Column:
        return F.struct(
            _size_as_long(judged).alias("n_lines"),
            (
                _size_as_long(judged) - _size_as_long(F.array_distinct(judged["line"]))
            ).alias("n_dup_lines"),
            *map(count_failures, ("punctuation", "navigation", "boilerplate")),
            clean_text.alias("clean_text"),
            F.length(F.regexp_replace(clean_text, r"[\x20\x09-\x0D]", "")).alias(
                "clean_chars"
            ),
        )

    passed_lines = F.filter(
        judged,
        lambda line: ~(line["punctuation"] | line["navigation"] | line["boilerplate"]),
    )
    return _bind_once(
        F.array_join(F.array_distinct(passed_lines["line"]), "\n"), build_metrics
    )


def _compute_word_metrics(words: Column) -> Column:
    return F.struct(
        _size_as_long(words).alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by their text."""

    def encode_ngram_key(_: Column, start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(
                    *(words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
                ),
                32,
            )
            + start
        )

    def decode_ngram_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.array_join(F.slice(words, start + 1, _REPEAT_NGRAM_SIZE), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    ngram_keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - _REPEAT_NGRAM_SIZE + 1, F.lit(0))),
        encode_ngram_key,
    )
    candidates = _find_duplicate_items(ngram_keys, lambda key: F.shiftright(key, 32))
    duplicates = _find_duplicate_items(
        F.transform(candidates, decode_ngram_key), lambda ngram: ngram["text"]
    )
    word_indices = F.transform(
        duplicates["start"],
        lambda start: F.sequence(start, start + _REPEAT_NGRAM_SIZE - 1),
    )
    return _size_as_long(F.array_distinct(F.flatten(word_indices)))


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``items`` whose ``key`` is not unique. Sorting the items must also order them by ``key``."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, matches_adjacent)

    return _bind_once(F.sort_array(items), filter_duplicates)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per element in a nested lambda."""
    return F.transform(F.array(value), func)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _size_as_long(items: Column) -> Column:
    return F.size(items).cast("long")
