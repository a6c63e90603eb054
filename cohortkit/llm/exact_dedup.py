"""Exact duplicates of whole texts, found without gathering a group in one task."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.skew import repeat_by_salt, salt_bit, salt_of
from cohortkit.llm.tables import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Of equal texts the row with the largest id stays.

    Copies are combined three times: within each task, then per (digest, salt),
    then across salts. Every step groups by the full text, not by its digest
    alone, and a text repeated in a third of all rows reaches the last step as
    at most one row per salt. The verdict returns to the rows by digest and salt.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row. Repeated rows with the kept id are all marked as kept. A null id
    loses to any other; if a group has only null ids, ``keep_id`` is null and
    its rows are kept. An empty table gives an empty result.
    """
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.col(id_col).alias("doc_id"), lower.alias("body")).select(
        "doc_id", "body", F.unhex(F.sha2("body", 256)).alias("digest"), salt_of("doc_id").alias("salt")
    )
    salted = rows.groupBy("digest", "salt", "body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = salted.groupBy("digest", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.bit_or(salt_bit("salt")).alias("salts")
    )
    # Length and a second hash tell apart even texts that shared a digest.
    other = [F.length("body").alias("chars"), F.xxhash64("body").alias("hash")]
    verdicts = repeat_by_salt(groups.select("digest", *other, "keep_id", "group_size", "salts"), "salts", "salt")
    return (
        rows.select("doc_id", "digest", "salt", *other)
        .join(verdicts, ["digest", "chars", "hash", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, root, "documents"))
