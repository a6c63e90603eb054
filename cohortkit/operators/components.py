"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import reliable_checkpoint


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach: (node, component).

    Alternating star steps: first every node hands its larger neighbours to its
    smallest neighbour, then every node hands its smaller ones to it. Each pass
    shortens all chains by a constant factor, so the number of passes grows with
    the logarithm of the longest chain, and the table never holds more links
    than the input. Minima are combined before the shuffle, so a node with very
    many links costs no more than its links. Rows with a null end are ignored;
    nodes without a link to another node appear only if linked to themselves.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    alone = ends.where("u = v").select(F.col("u").alias("node"))
    star = reliable_checkpoint(ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes = reliable_checkpoint(star.select(F.col("u").alias("node")).union(star.select("v")).union(alone).distinct())
    before = None
    while (now := _fingerprint(star)) != before:
        before = now
        both = star.union(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        star = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = star.groupBy("u").agg(F.min("v").alias("m"))
        handed = star.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = reliable_checkpoint(handed.union(smallest.select("u", F.col("m").alias("v"))).distinct())
    return nodes.join(star.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def _fingerprint(star: DataFrame) -> tuple:
    return tuple(star.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
