"""Build packed training sequences from raw documents: toxicity filtering, three deduplication stages, then packing.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns. Null and empty texts are treated as duplicates of each other, and duplicate rows are
reduced to one; see the individual operators for other edge cases.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm.exact_dedup import drop_exact_duplicates
from tapledger.llm.jaccard import drop_near_duplicates
from tapledger.llm.packing import assemble_sequences, pack_pieces
from tapledger.llm.queries import (
    read_table,
    build_toxicity_lexicon,
    build_training_pieces,
)
from tapledger.llm.substrings import deduplicate_passages_and_drop_emptied
from tapledger.llm.toxicity import drop_toxic
from tapledger.session import build_session
from tapledger.sources.scratch import iterate


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7, using a lexicon trained on the labels in ``data_dir``."""
    return drop_toxic(docs, build_toxicity_lexicon(docs, data_dir))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 50 words, drop emptied documents, and recompute ``n_chars``."""
    cleaned = deduplicate_passages_and_drop_emptied(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its ``id_bytes``, a position in a 4,096-token sequence."""
    return pack_pieces(build_training_pieces(docs)).selectExpr(
        "* EXCEPT (id_bytes)", "id_bytes"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back. The stage's
    intermediate tables and the previous stage's output are then released.
    """
    remaining_stages = (stage_fn for _, stage_fn in STAGES)

    def run_next_stage(docs: DataFrame) -> DataFrame | None:
        stage_fn = next(remaining_stages, None)
        return stage_fn and stage_fn(spark, docs, sf_dir)

    return iterate(
        read_table(spark, sf_dir), run_next_stage, "corpus", stage_input=False
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the assembled sequences."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session("corpus pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
