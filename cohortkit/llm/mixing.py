"""Mixing the sources of a corpus in chosen proportions, already shuffled across output shards."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    See :func:`allot_documents` for what is taken. Each shard is one partition,
    holds its share of every source, and is shuffled within itself, so no global
    shuffle of the mix is needed. Columns are those of ``docs``. Where a source
    needs part of a block, its documents end after the words taken. For very
    large corpora choose ``shard_words`` so that Spark can shuffle as many
    partitions: 2**28 words make some 60,000 shards of 100 TB.
    """
    drawn, shards = _allot(docs, id_col=id_col, text_col=text_col, **options)
    drawn = drawn.select("row", "size", F.posexplode("draws").alias("copy", "draw")).where("draw.words > 0 or size = 0")
    pieces = F.regexp_extract_all(F.col("row")[text_col], F.lit(f"([\\x20\\x09-\\x0D]*{WORD})"))
    text = F.when(F.col("draw.words") < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), F.col("draw.words").cast("int")), ""))
    drawn = drawn.withColumn("row", F.col("row").withField(f"`{text_col}`", F.coalesce(text, F.col("row")[text_col])))
    order = F.xxhash64(F.col("row")[id_col], "copy", F.lit("order"))
    return drawn.repartitionById(shards, F.col("draw.shard")).sortWithinPartitions(order).select("row.*")


def allot_documents(docs: DataFrame, **options) -> DataFrame:
    """How much of every document the mix takes.

    Options and their defaults: ``weights`` (1, 2, 3), ``most`` 3, ``blocks``
    2**16 (a power of two), ``shard_words`` 2**22, ``tolerance`` 0.002, ``seed``
    0, and ``id_col``, ``text_col`` and ``source_col``.

    The mix is as long as ``docs``, in words. Sources in code point order, null
    last, weigh ``weights`` in turn; none gets more than ``most`` times its own
    words, and what that leaves over is shared out again by weight.

    Documents fall by a hash of their id into blocks of their source. A source
    gives all its blocks once per full round, then as many blocks of a random
    order as come nearest its target; a target missed by more than ``tolerance``
    is met with part of one more block. A splitting tree deals the draws out to
    the shards: each half of the shards gets a multivariate hypergeometric draw
    from the blocks still due per source. The counts are exact, no block is
    dealt twice in a round, and equal inputs give equal mixes.

    Only totals per source and per block reach the driver: at most ``blocks``
    plus 256 per source, however large the corpus. Shards hold some
    ``shard_words`` words. A corpus with more than one shard for 256
    blocks is dealt to groups of shards instead, so that chance hardly moves the
    share of a source. There every block is cut into
    as many parts as the group has shards, by the hash, and each shard gets one.

    Returns ``row`` (the input row), ``size``, ``source_size``, ``target``,
    ``taken`` and ``draws`` (an array of shard and words). A null text has size
    0 and documents without words are taken with their block. Rows that share
    an id fall into the same block. An empty table gives an empty result.
    """
    return _allot(docs, **options)[0]


def _allot(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3,
    blocks: int = 2**16,
    shard_words: int = 2**22,
    tolerance: float = 0.002,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, int]:
    """The result of :func:`allot_documents` and the number of shards."""
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(source_col).alias("source"), F.xxhash64(id_col).alias("hash"), size.alias("size"))

    # Words are counted in one pass, in the finest blocks any source can have. Coarser blocks are unions of these.
    finest = F.pmod("hash", F.lit(max(256, blocks))).alias("finest")
    counted = reliable_checkpoint(rows.groupBy("source", finest).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    totals = [tuple(r) for r in counted.groupBy("source").agg(F.sum("size"), F.sum("n")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0]))
    sizes = np.array([r[1] for r in totals], dtype=float)
    targets = share_out(sizes, np.resize(np.asarray(weights, dtype=float), len(totals)), most)
    counts = [2 ** int(math.log2(min(n, max(256, blocks * s / max(1, sizes.sum()))))) for _, s, n in totals]
    sources = docs.sparkSession.createDataFrame(
        [(k, r[0], r[1], float(t), c) for k, (r, t, c) in enumerate(zip(totals, targets, counts, strict=True))],
        "number int, name string, source_size long, target double, blocks int",
    )
    same_source = F.col("source").cast("string").eqNullSafe(F.col("name"))
    counted = counted.join(F.broadcast(sources), same_source).groupBy("number", F.pmod("finest", "blocks").cast("int")).agg(F.sum("size"))
    rows = (
        rows.join(F.broadcast(sources), same_source)
        .withColumn("block", F.pmod("hash", "blocks").cast("int"))
        .select("row", "hash", "size", "source_size", "target", "number", "block")
    )

    held: list[dict[int, int]] = [{} for _ in totals]
    for number, block, words in sorted(map(tuple, counted.collect())):
        held[number][block] = words
    rng = np.random.default_rng(seed)
    due = [draw_blocks(h, t, tolerance, rng) for h, t in zip(held, targets.tolist(), strict=True)]
    shards = max(1, math.ceil(sizes.sum() / shard_words))
    groups = max(1, min(blocks // 256, shards))
    in_group = math.ceil(shards / groups)
    dealt: dict[tuple[int, int], list[tuple[int, float]]] = {}
    for number, (draws, per_group) in enumerate(zip(due, split_quotas([len(d) for d in due], groups, rng).T, strict=True)):
        for (block, part), group in zip(draws, np.repeat(np.arange(groups), per_group).tolist(), strict=True):
            dealt.setdefault((number, block), []).append((group, part))
    deals = docs.sparkSession.createDataFrame(
        [(n, b, d) for (n, b), d in dealt.items()], "number int, block int, deals array<struct<group: int, part: double>>"
    )

    def words(deal: Column) -> Column:
        shard = deal.group * in_group + F.pmod(F.xxhash64("hash", "number"), F.lit(in_group)).cast("int")
        return F.struct(shard.alias("shard"), F.floor(deal.part * F.col("size") + 1e-9).cast("long").alias("words"))

    none = F.array().cast("array<struct<shard: int, words: bigint>>")
    allotted = (
        rows.join(F.broadcast(deals), ["number", "block"], "left")
        .withColumn("draws", F.coalesce(F.transform("deals", words), none))
        .withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d.words))
        .select("row", "size", "source_size", "target", "taken", "draws")
    )
    return allotted, groups * in_group


def share_out(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Split the sum of ``sizes`` by ``weights``, no share above ``most`` times its size."""
    targets, free = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        rest = sizes.sum() - targets[~free].sum()
        targets[free] = rest * weights[free] / weights[free].sum()
        over = free & (targets > most * sizes)
        if not over.any():
            break
        targets[over], free = most * sizes[over], free & ~over
    return targets


def draw_blocks(held: dict[int, int], target: float, tolerance: float, rng: np.random.Generator) -> list[tuple[int, float]]:
    """Blocks, with the part taken of each, whose words come to ``target``: full rounds, then some of a last round."""
    total, due, slack, draws = sum(held.values()), target, tolerance * target, []
    while total and due >= total * (1 - 1e-9):
        draws += [(block, 1.0) for block in rng.permutation(list(held)).tolist()]
        due -= total
    for block in rng.permutation(list(held)).tolist():
        if due <= slack:
            break
        part = 1.0 if held[block] <= due + slack else due / held[block]
        draws.append((block, part))
        due -= part * held[block]
    return draws


def split_quotas(quotas: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source's draws each shard gets: one row per shard, whose sums differ by one at most."""
    quotas = np.asarray(quotas, dtype=np.int64)
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix of all documents takes of each."""
    return allot_documents(read_table(spark, root, "documents")).select("row.doc_id", "size", "source_size", "target", "taken")
