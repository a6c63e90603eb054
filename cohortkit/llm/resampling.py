"""Drawing the documents that look most like a target corpus."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, use_small_batches
from cohortkit.session import reliable_checkpoint

BUCKETS = 10_000
MIN_WORDS = 20
#: How many thresholds one counting job tries at once.
STEPS = 64
#: Letters, digits and all bytes of other scripts make words; every other byte parts them.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
)


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = MIN_WORDS, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, version, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is null where it is not drawn.

    Texts are bags of words and pairs of neighbouring words, hashed into
    ``BUCKETS``. A bucket gains by how much more frequent it is in ``target``
    than in ``docs``; a text weighs the mean gain of its features, in
    thousandths. Weight plus Gumbel noise makes the score, so taking the highest
    scores draws without replacement in proportion to exp(weight). Of the N
    rows with at least ``min_words`` words, ``percent`` percent are drawn.

    The scores are stored once. Then counting jobs narrow down the score, and
    the id among rows of that score, at which the draw ends; only counts reach
    the driver. The rows drawn are range-partitioned by score, and a row's rank
    is its place in its partition plus the sizes of those before it.

    ``version`` is a hash of the text, to tell rows apart that share an id. A
    null text has no features and weight 0. Of rows equal in score and id, any
    are drawn. A null id counts as larger than any other. An empty ``target``
    gives gains as if every bucket were equally frequent in it. An empty
    ``docs`` gives an empty result.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(_bucket_counts(texts.select("text")), _bucket_counts(target.select(F.col(text_col).alias("text"))))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = texts.select("doc_id", F.xxhash64("text").alias("version"), _weigher(gains)("text").alias("w"))
    scored = weighed.select(
        "doc_id", "version", "w.n_words", "w.n_features", "w.weight", (F.col("w.weight") + noise).alias("score"), F.monotonically_increasing_id().alias("row")
    )
    scored = reliable_checkpoint(scored)

    able = F.col("n_words") >= min_words
    wanted = percent * scored.where(able).count() // 100
    drawn = able & _reaches(scored.where(able), wanted)
    ranked = _ranked(scored.where(drawn), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(others.columns).union(others).drop("n_words", "row")


def draw_similar(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws. Rows equal in id and text are drawn together."""
    drawn = importance_ranks(docs, target, id_col=id_col, text_col=text_col, **options).where("rank is not null")
    drawn = drawn.select(F.col("doc_id").alias("drawn_id"), "version").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = F.col("row")[id_col].eqNullSafe(F.col("drawn_id")) & (F.xxhash64(F.col("row")[text_col]) == F.col("version"))
    return rows.join(drawn, same, "left_semi").select("row.*")


def features(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and the buckets of all words and pairs of neighbouring words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    pairs = map(b" ".join, zip(words, words[1:]))
    hashes = [*map(crc32, words), *map(crc32, pairs)]
    return len(words), np.array(hashes, dtype=np.int64) % BUCKETS


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """How much more likely each bucket is in the target, as a natural logarithm in thousandths, rounded down."""
    ours, theirs = all_counts.astype(float), target_counts.astype(float)
    ratio = (theirs + 1) * (ours.sum() + BUCKETS) / ((ours + 1) * (theirs.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all texts. Each task sends at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(features(text.as_py())[1], minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def _weigher(gains: np.ndarray):
    """A UDF from texts to their numbers of words and features and their mean gain."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, buckets = features(text)
            rows.append((n_words, len(buckets), int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh


def _reaches(rows: DataFrame, wanted: int) -> Column:
    """A condition that holds for the ``wanted`` rows of highest score, smaller ids first, and for rows equal to the last."""
    if wanted == 0:
        return F.lit(False)
    score, above = _threshold(rows, -F.col("score"), wanted)
    last_id, _ = _threshold(rows.where(F.col("score") == -score), F.coalesce("doc_id", F.lit(2**63 - 1)), wanted - above)
    return (F.col("score") > -score) | ((F.col("score") == -score) & (F.coalesce("doc_id", F.lit(2**63 - 1)) <= last_id))


def _threshold(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The smallest t for which at least ``wanted`` rows have a value up to t, and how many lie below it.

    Every job counts the rows between ``STEPS`` thresholds, and the next one looks between the two that enclose t.
    """
    values = rows.select(value.alias("value"))
    low, high = values.agg(F.min("value"), F.max("value")).first()
    below = 0
    while low < high:
        width = (high - low) // STEPS + 1
        # Decimals, as ids may lie further apart than 64 bits reach.
        from_low = F.col("value").cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")
        step = F.call_function("div", from_low, F.lit(width).cast("decimal(20,0)"))
        counts = values.where(F.col("value").between(low, high)).groupBy(step.cast("int").alias("step")).count().collect()
        for k, n in sorted(map(tuple, counts)):
            if below + n >= wanted:
                low, high = low + k * width, min(high, low + (k + 1) * width - 1)
                break
            below += n
    return low, below


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ``order``, without bringing them into one task."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = reliable_checkpoint(placed)
    part = F.shiftright("place", 33)
    sizes = sorted(map(tuple, placed.groupBy(part.alias("part")).count().collect()))
    starts = [(k, end - n) for (k, n), end in zip(sizes, accumulate(n for _, n in sizes), strict=True)]
    # One small row per partition.
    starts = placed.sparkSession.createDataFrame(starts, "part long, before long")
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(starts), "part")
        .withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1)
        .drop("part", "before", "place")
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weight and score of every document, and the rank of the quarter drawn to resemble the benchmark texts."""
    return importance_ranks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("version")
