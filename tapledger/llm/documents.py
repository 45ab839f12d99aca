"""Shared schema conventions and helpers for the corpus operators.

A corpus has an integer ``doc_id`` column and a ``text`` column. Both are nullable, and ids need not be unique. Null
text is treated as an empty string, and a null id is a valid id that sorts first. Additional columns may have any
name: reports ignore them, and filters pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The data type of :func:`document_key`.
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build ``doc``, a non-null join key that sorts by ``doc_id`` and distinguishes texts with the same id."""
    # Match the stored key's type exactly, since a cast in the join would cause an extra shuffle.
    return (
        F.struct(document_id(), F.xxhash64(text_or_empty()))
        .cast(DOC_KEY_TYPE)
        .alias("doc")
    )


def is_held_out(num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string is 1 modulo ``num_folds``; return false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def select_documents_by_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per ``key`` in the single-column ``keys_df``, deduplicating map-side first."""
    keyed_docs = docs.select(
        key.cast(keys_df.schema[0].dataType).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keys_df.toDF("key"), "key", "left_semi")
        .select("row.*")
    )
