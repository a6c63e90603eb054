"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``docs`` has the columns of the
documents table and ``root`` is the dataset folder, and returns what goes on to
the next. :func:`run` stores every stage's result before the next one reads it,
so a lost executor never repeats more than one stage. Only the last result stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.line_dedup import remove_repeated_lines
from cohortkit.llm.mixing import mix_sources
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.quality import keep_good
from cohortkit.llm.simhash import keep_one_of_each_group
from cohortkit.llm.tables import read_table, run_stages
from cohortkit.llm.tokens import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return keep_good(docs, read_table(spark, root, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that occur earlier; those with no other text go."""
    cut = remove_repeated_lines(docs)
    return _with_length(cut.where("lines_removed = 0 or trim(text) <> ''").select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in training order."""
    return _with_length(mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences, as their pieces with token ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows texts that were cut."""
    return docs.withColumn("n_chars", F.least("n_chars", F.length("text"))) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, root: str) -> DataFrame:
    """All documents through all stages."""
    stages = [partial(_apply, stage, spark, root) for _, stage in STAGES]
    return run_stages(spark, read_table(spark, root, "documents"), stages)


def _apply(stage: Callable[..., DataFrame], spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    return stage(spark, docs, root)
