"""Near duplicates by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.bitmaps import may_hold, with_bits
from cohortkit.llm.skew import repeat_by_salt, salt_bit, salt_of
from cohortkit.llm.tables import read_table, use_small_batches
from cohortkit.operators.components import connected_components
from cohortkit.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
#: A fingerprint's four quarters of 16 bits; the numbers of set bits in them name its tile.
QUARTERS = 4
#: Python gets up to 10,000 pairs of tiles at once, so this many 8-byte rows keep a batch near 40 MB.
TILE_ROWS = 256
#: Parts of a tile that one task compares with all parts of another.
GROUP_PARTS = 64
#: For every byte position and value, the bits set in it, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float32)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
    linked texts form a component, named by its smallest id. Fingerprints are
    compared exactly: equal ones first become one row, these are dealt into
    tiles by how many bits are set in each quarter, and only tiles whose counts
    differ by at most ``max_bits`` in all are compared, since every differing
    bit changes a count. Within a pair of tiles, numpy compares all fingerprints
    and returns one link per member of a group, not one per pair.

    Null texts and texts without words have fingerprint zero and are linked like
    any other. Null ids never name a component unless it has no other id. Rows
    that share an id each get their own fingerprint.
    """
    return _grouped(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), shingle_words, max_bits)


def _grouped(texts: DataFrame, shingle_words: int, max_bits: int, *also: Column) -> DataFrame:
    """The groups among the rows of ``texts`` (doc_id, text), with the columns ``also`` of each row."""
    use_small_batches(texts.sparkSession)
    marks = reliable_checkpoint(texts.select("doc_id", fingerprint_of(shingle_words)("text").alias("mark"), *also))
    distinct = reliable_checkpoint(
        marks.groupBy("mark").agg(F.min("doc_id").alias("first"), F.bit_or(salt_bit(salt_of("doc_id"))).alias("salts"))
    )
    links = _links(distinct.select("mark"), max_bits)
    labels = distinct.join(connected_components(links, "a", "b"), distinct["mark"] == F.col("node"), "left").select(
        "mark", "first", "salts", F.coalesce("component", "mark").alias("component")
    )
    labels = reliable_checkpoint(labels)
    kept = marks.columns[2:]
    names = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    named = repeat_by_salt(labels.join(names, "component").select("mark", "salts", "component_id"), "salts", "salt")
    return (
        marks.withColumn("salt", salt_of("doc_id"))
        .join(named, ["mark", "salt"])
        .select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id", *kept)
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate of smaller id.

    Each row is judged by its own text, so a row stays if only another text
    under the same id, or another text without an id, has such a duplicate. A
    null id counts as larger than any other. Rows of one group that share its
    smallest id all stay.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    groups = _grouped(texts, shingle_words, max_bits, F.xxhash64("text").alias("version"))
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "version").distinct()
    gone = gone.select(F.xxhash64("doc_id", "version").alias("gone"), F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version"))
    gone = reliable_checkpoint(gone)
    rows = with_bits(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), gone.select("gone"))
    rows = rows.withColumn("version", F.xxhash64(F.col("row")[text_col]))
    rows = rows.withColumn("doubtful", may_hold("bits", F.xxhash64(F.col("row")[id_col], "version"))).select("row", "version", "doubtful")
    same = F.col("row")[id_col].eqNullSafe(F.col("gone_id")) & (F.col("version") == F.col("gone_version"))
    checked = rows.where("doubtful").join(gone, same, "left_anti")
    return rows.where("not doubtful").union(checked).select("row.*")


def fingerprint_of(shingle_words: int):
    """A UDF from texts to SimHash fingerprints of their word shingles."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", shingle_words) for t in texts], dtype="int64")

    return fingerprints


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint: a bit is set if it is in over half of the shingles' XXH64 hashes (seed 42)."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - sizes)[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    one = xxhash.xxh64_intdigest
    hashes = np.array([one(body[a:b], 42) for a, b in zip(starts, ends, strict=True)], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    in_hashes = np.bincount(places.ravel(), minlength=2048).reshape(8, 256).astype(np.float32) @ BYTE_BITS
    return int(np.packbits(in_hashes.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other."""
    spark = distinct.sparkSession
    counts = [F.bit_count(F.shiftrightunsigned("mark", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(QUARTERS)]
    tiled = distinct.select("mark", F.array(*counts).alias("tile"))
    # At most 17^4 tiles exist, so their sizes are a small table.
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"))
    blocks = (
        tiled.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("mark"), "parts").cast("int").alias("part"))
        .agg(F.collect_list("mark").alias("marks"))
    )
    blocks = reliable_checkpoint(blocks)
    # Of each two opposite steps between tiles one is enough.
    near = [s for s in product(range(-max_bits, max_bits + 1), repeat=QUARTERS) if sum(map(abs, s)) <= max_bits and s >= (0,) * QUARTERS]
    steps = F.broadcast(spark.createDataFrame([(list(s),) for s in near], "step array<int>"))
    # A very full tile is met in groups of its parts, so it is compared in many tasks.
    group = F.floor(F.col("part") / GROUP_PARTS).cast("int")
    others = blocks.select(F.col("tile").alias("other_tile"), group.alias("group"), F.col("part").alias("other_part"), F.col("marks").alias("other_marks"))
    groups = F.sequence(F.lit(0), F.floor((F.col("parts") - 1) / GROUP_PARTS).cast("int"))
    groups = F.broadcast(sizes.select(F.col("tile").alias("other_tile"), groups.alias("groups")))
    moved = blocks.join(steps).withColumn("other_tile", F.zip_with("tile", "step", lambda a, b: a + b))
    moved = moved.join(groups, "other_tile").withColumn("group", F.explode("groups"))
    pairs = moved.join(others, ["other_tile", "group"]).where("tile <> other_tile or part <= other_part")
    same = (F.col("tile") == F.col("other_tile")) & (F.col("part") == F.col("other_part"))
    return pairs.select("marks", "other_marks", same.alias("same")).mapInArrow(_compare(max_bits), "a long, b long")


def _compare(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for marks, others, same in zip(batch["marks"], batch["other_marks"], batch["same"].to_pylist(), strict=True):
                a, b = marks.values.to_numpy(), others.values.to_numpy()
                near = np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]) <= max_bits
                x, y = np.nonzero(np.triu(near, 1) if same else near)
                if len(x):
                    found.append(spanning_links(a[x], b[y]))
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links


def spanning_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """As few links as connect what the links between ``a`` and ``b`` connect: each node with its group's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    rest = np.flatnonzero(label != np.arange(len(nodes)))
    return np.stack([nodes[rest], nodes[label[rest]]])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
