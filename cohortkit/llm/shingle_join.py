"""Linking texts that share nearly all of their word n-grams."""

from __future__ import annotations

from bisect import bisect_right
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.bitmaps import may_hold, with_bits
from cohortkit.llm.simhash import spanning_links
from cohortkit.llm.skew import repeat_by_salt, salt_bit, salt_of
from cohortkit.llm.tables import read_table, use_small_batches
from cohortkit.operators.components import connected_components
from cohortkit.session import reliable_checkpoint

SHINGLE_WORDS, PERCENT = 5, 80
#: A block of the matrix holds so many texts and n-grams (8 bytes each) at most, beside one text of any length.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 2**18
#: Columns of the matrix that are multiplied at once.
COLUMNS = 4096
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def similar_texts(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    A text's set holds its distinct runs of ``shingle_words`` words, or all its
    words as one run if they are fewer. Two texts are linked if their sets have
    at least ``percent`` percent of their union in common, and linked texts form
    a component, named by its smallest id. Every link counts, however many
    texts a component has.

    Sets within that similarity differ in a limited number of n-grams, which
    follows from their size. So each set is cut, by value, into one part more
    than that, and any two linked sets agree in a whole part. Texts that agree
    in a part come together around the first of them. There the overlaps are
    counted as a sparse matrix product of texts by n-grams, block by block, and
    pairs drop out once too few n-grams are left for the overlap they need.
    Texts linked to the first are in its component already, so only the others
    are then multiplied with all: a large group of near copies costs little more
    than its size.

    Equal sets count as one text. Null texts and texts without words have no
    set and are linked with nothing. A null id names a component only if it has
    no other id. Rows that share an id each have their own set. Sets and n-grams
    are told apart by 64-bit hashes. An empty table gives an empty result.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    marks = rows.select("doc_id", "version", _describe(shingle_words, percent)("text").alias("s")).select("doc_id", "version", "s.*")
    marks = reliable_checkpoint(marks.withColumn("salt", salt_of("doc_id")))
    distinct = reliable_checkpoint(
        marks.where("n > 0")
        .groupBy("mark")
        .agg(F.min("doc_id").alias("first"), F.min("version").alias("version"), F.max("n").alias("n"), F.bit_or(salt_bit("salt")).alias("salts"))
    )
    groups = _groups(marks)
    sets = _sets(rows, distinct.join(groups.select("mark").distinct(), "mark").select("version", "mark"), shingle_words)
    components = connected_components(_links(groups, sets, percent), "a", "b")

    labels = distinct.join(components, distinct["mark"] == F.col("node"), "left").select(
        "mark", "first", "salts", F.coalesce("component", "mark").alias("component")
    )
    labels = reliable_checkpoint(labels)
    names = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    named = repeat_by_salt(labels.join(names, "component").select("mark", "salts", "component_id"), "salts", "salt")
    with_words = marks.where("n > 0").select("doc_id", "n", "mark", "salt").join(named, ["mark", "salt"])
    alone = marks.where("n = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    return with_words.select(*columns).union(alone.select(*columns))


def _groups(marks: DataFrame) -> DataFrame:
    """(first, mark, n): the sets that agree in a part with the set ``first``, the smallest one to have that part."""
    keys = marks.select("mark", F.explode("keys").alias("key")).groupBy("key").agg(F.min("mark").alias("first"), F.max("mark").alias("last"))
    shared = reliable_checkpoint(keys.where("first <> last").select("key", "first"))
    held = with_bits(marks.select("mark", "n", "keys"), shared.select("key"))
    held = held.select("mark", "n", F.explode(F.filter("keys", lambda k: may_hold("bits", k))).alias("key")).distinct()
    return reliable_checkpoint(held.join(shared, "key").select("first", "mark", "n").distinct())


def _sets(rows: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(mark, shingles) of the texts whose versions are ``wanted``, each read from one of its copies."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, shingle_words).view(np.int64) for t in texts])

    wanted = reliable_checkpoint(wanted)
    texts = with_bits(rows.select("version", "text"), wanted.select("version")).where(may_hold("bits", "version"))
    texts = texts.select("version", "text").dropDuplicates(["version"]).join(wanted, "version")
    return reliable_checkpoint(texts.select("mark", shingles("text").alias("shingles")))


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets."""
    others = _parted(groups.where("first <> mark"))
    # The first of a group with every block of the others.
    heads = others.select("first", "block").distinct().select("first", F.col("block").alias("lo"), F.col("block").alias("hi"), F.lit(True).alias("left"), F.lit(False).alias("right"), F.col("first").alias("mark"))
    rest = others.select("first", F.col("block").alias("lo"), F.col("block").alias("hi"), F.lit(False).alias("left"), F.lit(True).alias("right"), "mark")
    linked = reliable_checkpoint(_multiplied(heads.union(rest), sets, percent))

    # What the first left over, with each other and with what it took.
    direct = linked.select(F.col("first"), F.explode(F.array("a", "b")).alias("mark"), F.lit(True).alias("linked")).distinct()
    open_ = others.join(direct, ["first", "mark"], "left").select("first", "mark", "n", F.coalesce("linked", F.lit(False)).alias("linked"))
    blocks = _parted(open_, "linked").where("loose > 0 and members > 1")
    inner = F.col("block") < F.col("loose")
    as_right = blocks.select("*", F.explode(F.sequence(F.lit(0), F.least(F.col("block"), F.col("loose") - 1))).alias("lo")).select(
        "first", "lo", F.col("block").alias("hi"), (F.col("lo") == F.col("block")).alias("left"), F.lit(True).alias("right"), "mark"
    )
    as_left = blocks.where(inner & (F.col("block") + 1 < F.col("blocks"))).select(
        "*", F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("hi")
    )
    as_left = as_left.select("first", F.col("block").alias("lo"), "hi", F.lit(True).alias("left"), F.lit(False).alias("right"), "mark")
    return linked.union(_multiplied(as_right.union(as_left), sets, percent)).select("a", "b")


def _parted(groups: DataFrame, linked: str | None = None) -> DataFrame:
    """``groups`` with the number of each row's block; first those of ``loose`` blocks without ``linked`` rows, then the others."""
    groups = groups.withColumn("salt", salt_of("mark"))
    free = F.lit(True) if linked is None else ~F.col(linked)

    def blocks(rows):
        return F.ceil(F.greatest(F.count_if(rows) / BLOCK_TEXTS, F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)) / BLOCK_SHINGLES)).cast("int")

    sizes = groups.groupBy("first").agg(
        F.count(F.lit(1)).alias("members"), blocks(free).alias("loose"), blocks(~free).alias("tied"), F.bit_or(salt_bit("salt")).alias("salts")
    )
    within = F.when(free, F.pmod(F.xxhash64("mark"), "loose")).otherwise(F.col("loose") + F.pmod(F.xxhash64("mark"), F.greatest("tied", F.lit(1))))
    return groups.join(repeat_by_salt(sizes, "salts", "salt"), ["first", "salt"]).select(
        "first", "mark", "n", "members", "loose", (F.col("loose") + F.col("tied")).alias("blocks"), within.cast("int").alias("block")
    )


def _multiplied(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (first, a, b) within the pairs of blocks (first, lo, hi), whose rows stand on the ``left``, the ``right`` or both."""

    def links(table: pa.Table) -> pa.Table:
        marks, shingles = table["mark"].to_numpy(), [s.values.to_numpy().view(np.uint64) for s in table["shingles"]]
        left, right = (np.flatnonzero(table[side].to_numpy()) for side in ("left", "right"))
        x, y = np.nonzero(similar([shingles[i] for i in left], [shingles[i] for i in right], percent))
        a, b = marks[left[x]], marks[right[y]]
        a, b = spanning_links(a[a != b], b[a != b]) if (a != b).any() else (a[:0], b[:0])
        return pa.table({"first": np.full(len(a), table["first"][0].as_py(), dtype=np.int64), "a": a, "b": b})

    return cells.join(sets, "mark").groupBy("first", "lo", "hi").applyInArrow(links, "first long, a long, b long")


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets on the left are similar to which on the right. Sets are arrays of different numbers."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    entries = [np.concatenate(side) if side else np.empty(0, dtype=np.uint64) for side in (left, right)]
    owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
    needed = -(-percent * (sizes[0][:, None] + sizes[1][None, :]) // (100 + percent))
    columns = np.intersect1d(*entries)
    overlap = np.zeros(needed.shape, dtype=np.float32)
    for k, values in enumerate(entries):
        at = np.searchsorted(columns, values)
        shared = columns[np.minimum(at, len(columns) - 1)] == values if len(columns) else np.zeros(len(values), dtype=bool)
        order = np.argsort(at[shared], kind="stable")
        entries[k], owners[k] = at[shared][order], owners[k][shared][order]
    rest = [np.bincount(rows, minlength=len(n)) for rows, n in zip(owners, sizes, strict=True)]
    for start in range(0, len(columns), COLUMNS):
        if not (overlap + np.minimum(rest[0][:, None], rest[1][None, :]) >= needed).any():
            break
        dense = []
        for k in (0, 1):
            a, b = np.searchsorted(entries[k], [start, start + COLUMNS])
            block = np.zeros((len(sizes[k]), COLUMNS), dtype=np.float32)
            block[owners[k][a:b], entries[k][a:b] - start] = 1
            rest[k] = rest[k] - np.bincount(owners[k][a:b], minlength=len(sizes[k]))
            dense.append(block)
        overlap += dense[0] @ dense[1].T
    return overlap >= needed


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """The distinct hashes of a text's word n-grams, in order."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    body = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - sizes)[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    one = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((one(body[a:b]) for a, b in zip(starts, ends, strict=True)), dtype=np.uint64, count=len(starts)))


@cache
def size_classes(percent: int) -> list[int]:
    """Where classes of set sizes start. Linked sets lie in the same class or in two neighbouring ones."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, starts[-1] * 100 // percent))
    return starts


def most_differences(size: int, percent: int) -> int:
    """In how many n-grams a set of up to ``size`` and a larger one linked to it can differ."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set: for its own size class, and for the one below, where it may meet a smaller set."""
    starts, keys = size_classes(percent), [np.empty(0, dtype=np.uint64)]
    own = bisect_right(starts, len(shingles)) - 1
    mixed = (shingles ^ (shingles >> np.uint64(29))) * SPREAD
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64)])
    for size_class in range(max(0, own - 1), own + 1):
        parts = most_differences(starts[size_class + 1] - 1, percent) + 1
        # With one part, only equal sets agree.
        if parts > 1:
            number = np.arange(parts, dtype=np.uint64)
            edges = np.append(np.searchsorted(shingles, number * np.uint64(2**64 // parts)), len(shingles))
            named = sums[edges[1:]] - sums[edges[:-1]] + (number + np.uint64(size_class << 32)) * SPREAD
            keys.append((named ^ (named >> np.uint64(31))) * SPREAD)
    return np.concatenate(keys)


def _describe(shingle_words: int, percent: int):
    """A UDF from texts to the size, the hash and the part keys of their sets."""

    @F.pandas_udf("n long, mark long, keys array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_hashes(text, shingle_words)
            mark = np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)
            rows.append((len(shingles), mark, part_keys(shingles, percent).view(np.int64) if len(shingles) else []))
        return pd.DataFrame(rows, columns=["n", "mark", "keys"])

    return describe


def documents_sharing_shingles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that have at least nine tenths of their runs of three words in common."""
    return similar_texts(read_table(spark, root, "documents"), shingle_words=3, percent=90)
