"""The longest shortest way between two members of each cluster of a graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import reliable_checkpoint

#: Members per cluster that are searched from in the first pass. Each further pass takes twice as many.
FIRST_SOURCES = 64


def longest_chains(held: DataFrame, clusters: DataFrame) -> DataFrame:
    """The two members of each cluster that are furthest apart, and a shortest way between them.

    ``held`` has one row per (node, item); nodes are linked when they hold an
    equal item. ``clusters`` names the ``cluster`` of each ``node``. The result
    has (cluster, length, first, last, chain, items) for clusters with a link:
    of all pairs ``length`` links apart the one with the smallest ``first``,
    then the smallest ``last``; the nodes on the way; an item for each link.

    Nodes that hold the same shared items are as far from all others, so only
    the two smallest of them are kept, and an item held by very many nodes
    stays small. A breadth-first search from some members then bounds how far
    any other can be from its furthest partner: no further than the searched
    member's own furthest partner plus the way to that member. Members that
    cannot beat the longest way found are never searched from. Only a large
    cluster in which all are about as far apart, such as a ring, needs a search
    from nearly every member.
    """
    links = _distinct_links(held, clusters)
    open_nodes = reliable_checkpoint(links.select("cluster", "node").distinct().withColumn("bound", F.lit(2**31 - 1)))
    best, ways, sources = None, [], FIRST_SOURCES
    while not open_nodes.isEmpty():
        turn = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("bound"), "node"))
        starts = reliable_checkpoint(open_nodes.withColumn("turn", turn).where(F.col("turn") <= sources).select("cluster", F.col("node").alias("source")))
        reached = _search(links, starts)
        ways.append(reached)
        furthest = reached.groupBy("source").agg(F.min(F.struct((-F.col("distance")).alias("far"), "node")).alias("end"))
        furthest = reliable_checkpoint(furthest.join(starts, "source").select("cluster", "source", (-F.col("end.far")).alias("length"), F.col("end.node").alias("last")))
        found = furthest.select("cluster", F.struct((-F.col("length")).alias("far"), F.col("source").alias("first"), "last").alias("pair"))
        best = reliable_checkpoint((found if best is None else found.union(best)).groupBy("cluster").agg(F.min("pair").alias("pair")))
        bounds = reached.join(furthest, "source").groupBy("node").agg(F.min(F.col("length") + F.col("distance")).alias("near"))
        left = open_nodes.join(starts.select(F.col("source").alias("node")), "node", "left_anti").join(bounds, "node", "left")
        left = left.select("cluster", "node", F.least("bound", "near").alias("bound")).join(best, "cluster")
        longer = (F.col("bound") > -F.col("pair.far")) | ((F.col("bound") == -F.col("pair.far")) & (F.col("node") < F.col("pair.first")))
        open_nodes = reliable_checkpoint(left.where(longer).drop("pair"))
        sources *= 2
    if best is None:
        node = links.schema["node"].dataType.simpleString()
        item = links.schema["item"].dataType.simpleString()
        return links.sparkSession.createDataFrame(
            [], f"cluster {node}, length int, first {node}, last {node}, chain array<{node}>, items array<{item}>"
        )
    return _walk_back(best.select("cluster", (-F.col("pair.far")).alias("length"), "pair.first", "pair.last"), reduce(DataFrame.union, ways))


def _distinct_links(held: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cluster, node, item) for items with several holders, keeping the two smallest nodes of those that hold the same ones."""
    several = held.groupBy("item").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("item")
    shared = reliable_checkpoint(held.join(several, "item").select("node", "item").distinct())
    same = shared.groupBy("node").agg(F.bit_xor(F.xxhash64("item")).alias("h1"), F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("h2"))
    order = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("node"))
    kept = same.withColumn("order", order).where("order <= 2").select("node")
    return reliable_checkpoint(shared.join(kept, "node").join(clusters, "node").select("cluster", "node", "item"))


def _search(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Breadth-first from every start at once: (source, node, distance, previous, item) with the link each node was reached by."""
    node, item = links.schema["node"].dataType, links.schema["item"].dataType
    edge = reliable_checkpoint(
        starts.select(
            "source", F.col("source").alias("node"), F.lit(0).alias("distance"), F.lit(None).cast(node).alias("previous"), F.lit(None).cast(item).alias("item")
        )
    )
    holders = links.select("node", "item")
    rings = [edge]
    while not edge.isEmpty():
        items = edge.select("source", "node").join(holders, "node").groupBy("source", "item").agg(F.min("node").alias("previous"))
        reached = items.join(holders, "item").groupBy("source", "node").agg(F.min(F.struct("previous", "item")).alias("by"))
        # A neighbour of the last ring lies in it, in the ring before it, or in the next one.
        for ring in rings[-2:]:
            reached = reached.join(ring.select("source", "node"), ["source", "node"], "left_anti")
        edge = reliable_checkpoint(reached.select("source", "node", F.lit(len(rings)).alias("distance"), "by.previous", "by.item"))
        rings.append(edge)
    return reduce(DataFrame.union, rings)


def _walk_back(pairs: DataFrame, ways: DataFrame) -> DataFrame:
    """Add the ``chain`` of nodes from ``first`` to ``last`` and the ``items`` that link them."""
    ways = ways.select(F.col("source").alias("first"), F.col("node").alias("at"), "previous", "item").where("previous is not null")
    ways = reliable_checkpoint(ways.join(pairs.select("first"), "first"))
    item = ways.schema["item"].dataType.simpleString()
    walking = pairs.select("*", F.col("last").alias("at"), F.array("last").alias("chain"), F.array().cast(f"array<{item}>").alias("items"))
    walking, done = reliable_checkpoint(walking), []
    while not walking.isEmpty():
        step = walking.join(ways, ["first", "at"]).select(
            "cluster", "length", "first", "last", F.col("previous").alias("at"),
            F.concat(F.array("previous"), "chain").alias("chain"), F.concat(F.array("item"), "items").alias("items"),
        )
        step = reliable_checkpoint(step)
        done.append(step.where("at = first").drop("at"))
        walking = step.where("at <> first")
    return reduce(DataFrame.union, done)
