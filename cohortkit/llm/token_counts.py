"""How many tokens a corpus has at every context length."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.llm.tokens import tokenizer_file, word_tokenizer
from cohortkit.session import reliable_checkpoint

#: Lengths summed together before the running totals, so that no window holds all lengths.
STEP = 1024


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One row per text length that occurs, in tokens, with exact totals for it as a context limit.

    ``length``; ``documents`` of this length; ``documents_from``, those of at
    least this length; ``tokens_from``, their tokens; ``quantile``, the share of
    documents no longer than this; ``total_tokens`` of the corpus; and
    ``truncated_tokens``, what is left when every document is cut to this
    length. :func:`truncated_at` answers limits between the lengths.

    Null and empty texts have length 0; repeated rows count each time; an empty
    table gives no rows. Texts are encoded whole.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encode = word_tokenizer(tokenizer).encode
        return pd.Series([len(encode(t or "")) // 4 for t in texts], dtype="int64")

    counts = reliable_checkpoint(docs.select(tokens(text_col).alias("length")).groupBy("length").agg(F.count(F.lit(1)).alias("documents")))
    counts = counts.withColumn("step", F.floor(F.col("length") / STEP)).withColumn("tokens", F.col("length") * F.col("documents"))
    steps = counts.groupBy("step").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    longer = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    all_steps = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = steps.select(
        "step",
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t_above"),
        F.sum("d").over(all_steps).alias("d_all"),
        F.sum("t").over(all_steps).alias("total_tokens"),
    )
    inside = Window.partitionBy("step").orderBy(F.desc("length"))
    totals = counts.join(steps, "step").select(
        "length",
        "documents",
        (F.col("d_above") + F.sum("documents").over(inside)).alias("documents_from"),
        (F.col("t_above") + F.sum("tokens").over(inside)).alias("tokens_from"),
        "d_all",
        "total_tokens",
    )
    return totals.select(
        "length",
        "documents",
        "documents_from",
        "tokens_from",
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("d_all")).alias("quantile"),
        "total_tokens",
        (F.col("total_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("truncated_tokens"),
    )


def truncated_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context, tokens``: the corpus's tokens when every document is cut to each of ``limits``."""
    cut = [F.sum(F.col("documents") * F.least("length", F.lit(limit))).alias(str(limit)) for limit in limits]
    return histogram.agg(*cut).select(F.explode(F.array(*(F.struct(F.lit(n).alias("context"), F.col(str(n)).alias("tokens")) for n in limits))).alias("x")).select("x.*")


def document_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Token lengths of all documents."""
    return length_histogram(read_table(spark, root, "documents"), tokenizer_file())
