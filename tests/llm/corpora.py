"""Synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.sources.scratch import stage

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc row file block bucket score kept ids length start end digest others count class _metadata a.b".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ré ñe".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, random_text(5, 60_000)),
    (6, "x" * 20_000),
    (7, random_text(7, 80)),
    (7, random_text(7, 80)),
    (8, random_text(8, 70)),
    (8, random_text(9, 70)),
    (None, random_text(10, 90)),
    (None, None),
    (
        -11,
        "It's 12  ÉTÉ\n\n中文 \N{GRINNING FACE}\N{NO-BREAK SPACE}e\N{COMBINING ACUTE ACCENT} \x00\x1c <|endoftext|> ",
    ),
    (2**62, random_text(7, 80)),
]


def make_corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    num_partitions: int = 3,
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Stage the rows as a multi-file table, adding extra columns with conflicting names."""
    docs = spark.createDataFrame(list(rows), schema).repartition(num_partitions)
    return stage(
        docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS}),
        "test-corpus",
    )


def sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Convert rows to plain tuples and sort them with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_filtered_rows(docs: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the extra columns, and return its sorted ``(doc_id, text)`` tuples."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = docs.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return sorted_tuples(row[:2] for row in rows)
