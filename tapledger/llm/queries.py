"""Queries that run the corpus operators with default settings on the tables in a data directory.

Tokenizer files are looked up in ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm import bpe, packing, toxicity, warc
from tapledger.llm.documents import is_held_out
from tapledger.llm.exact_dedup import group_exact_duplicates
from tapledger.llm.jaccard import jaccard_join
from tapledger.llm.lexicon import Lexicon
from tapledger.llm.lm_scoring import score_documents
from tapledger.llm.quality import assess_quality
from tapledger.llm.substrings import remove_duplicate_passages
from tapledger.sources.scratch import create_staging_folder

_TOXICITY_FOLDS = 3
_LANGUAGE_MODEL_FOLDS = 5
_END_OF_DOCUMENT_ID = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on two thirds of the ``labels`` table, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.learn_lexicon(docs, labels.filter(~is_held_out(_TOXICITY_FOLDS)))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces of at most 4,096 tokens, each with an ``ids_crc32`` checksum."""
    pieces = packing.tokenize_and_split(
        docs,
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        _END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("id_bytes"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir)
    return toxicity.score_toxicity(docs, build_toxicity_lexicon(docs, data_dir)).select(
        "doc_id",
        is_held_out(_TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded_df = bpe.encode(read_table(spark, data_dir), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "ids",
    )
    return (
        bpe.decode(encoded_df, ranks)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence, and report the removed spans."""
    return remove_duplicate_passages(read_table(spark, data_dir))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``pages`` table to WARC files, read them back and return the record metadata."""
    archive_dir = output_dir or create_staging_folder(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained on four fifths of the corpus."""
    return score_documents(
        read_table(spark, data_dir), is_held_out(_LANGUAGE_MODEL_FOLDS)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per piece, without token ids."""
    return packing.pack_pieces(
        build_training_pieces(read_table(spark, data_dir), tokenizer_dir).drop(
            "id_bytes"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule and filter decision."""
    return assess_quality(read_table(spark, data_dir)).drop("clean_text")


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_table(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = group_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )
