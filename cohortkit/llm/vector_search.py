"""Exact search for the vectors with the largest inner products, by metric trees."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.session import reliable_checkpoint

SCALE = 64
TREE_ROWS = 8192
PAGE_ROWS = 512
QUERY_ROWS = 256


class Page(NamedTuple):
    """A page of an M-tree. Inner pages hold pivots with a radius around each; leaves hold vectors.

    ``apart`` is each entry's distance to the pivot of the page above.
    """

    entries: np.ndarray
    apart: np.ndarray
    radii: np.ndarray | None
    below: list | np.ndarray  # pages, or the ids of the vectors


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_rows: int = PAGE_ROWS) -> tuple[float, Page]:
    """The largest squared norm, and the root page.

    An extra coordinate gives all vectors that norm. Among vectors of one norm,
    a larger inner product with a query means a smaller distance to it, so a
    tree for distances answers queries for inner products.
    """
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    points = np.hstack([vectors, np.sqrt(norms.max() - norms)[:, None]])
    rng = np.random.default_rng(0)

    def page(rows: np.ndarray, pivot: np.ndarray | None) -> Page:
        def apart(x: np.ndarray) -> np.ndarray:
            return np.zeros(len(x)) if pivot is None else np.linalg.norm(x - pivot, axis=1)

        if len(rows) > page_rows:
            pivots = points[rng.choice(rows, min(page_rows, -(-2 * len(rows) // page_rows)), replace=False)]
            squares = (pivots**2).sum(axis=1) - 2 * points[rows] @ pivots.T
            nearest = squares.argmin(axis=1)
            groups = [(k, rows[nearest == k]) for k in np.unique(nearest)]
            if len(groups) > 1:
                pivots = pivots[[k for k, _ in groups]]
                radii = np.array([np.linalg.norm(points[g] - p, axis=1).max() for p, (_, g) in zip(pivots, groups, strict=True)])
                return Page(pivots, apart(pivots), radii, [page(g, p) for p, (_, g) in zip(pivots, groups, strict=True)])
        return Page(vectors[rows].astype(float), apart(points[rows]), None, ids[rows])

    return float(norms.max()), page(np.arange(len(ids)), None)


def search_tree(tree: tuple[float, Page], own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best vectors, ties to smaller ids, leaving out the id ``own``.

    Pages are visited by how near they can be to the query. An entry's distance
    is computed only if the triangle inequality, with the distances stored in
    the tree, leaves it a chance.
    """
    top, root = tree
    norm = float(query.astype(float) @ query)
    whole, point = query.astype(float), np.append(query, 0.0)  # whole numbers below 2^53 are exact
    ids, scores, reach = np.empty(0, np.int64), np.empty(0), np.inf
    slack = 1e-6 * (1 + np.sqrt(norm + top))
    queue, order = [(0.0, 0, 0.0, root)], 0
    while queue:
        least, _, to_pivot, page = heapq.heappop(queue)
        if least > reach + slack:
            break
        gap = np.abs(to_pivot - page.apart)
        if page.radii is not None:
            near = np.flatnonzero(gap - page.radii <= reach + slack) if page is not root else np.arange(len(gap))
            distances = np.linalg.norm(page.entries[near] - point, axis=1)
            for i, distance, bound in zip(near, distances, distances - page.radii[near], strict=True):
                if bound <= reach + slack:
                    order += 1
                    heapq.heappush(queue, (max(bound, 0.0), order, distance, page.below[i]))
            continue
        near = np.flatnonzero(gap <= reach + slack) if page is not root else np.arange(len(gap))
        if 2 * len(near) > len(gap):  # copying most of a page costs more than its products
            near = np.arange(len(gap))
        products = (page.entries[near] if len(near) < len(gap) else page.entries) @ whole
        better = products >= (scores[-1] if len(ids) == k else -np.inf)
        near, products = near[better], products[better]
        other = page.below[near] != own
        if not other.any():
            continue
        ids = np.concatenate([ids, page.below[near[other]]])
        scores = np.concatenate([scores, products[other]])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
        if len(ids) == k:
            reach = np.sqrt(max(0.0, norm + top - 2.0 * scores[-1]))
    return ids, scores.astype(np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows of ``vectors`` with the largest inner products.

    Components x count as floor(64 x), so scores are exact integers; ties go to
    the smaller id. A row with the query's own id is no answer to it. All rows
    are indexed, in trees of bounded size, and blocks of queries meet every tree
    once; the best of each tree are then ranked together.

    Vectors that are null or hold null or non-finite components take no part,
    and vectors meet only queries of their own length. A repeated row is found
    each time it occurs; a repeated query id is answered once, by its largest
    vector. An empty table gives an empty result.
    """
    rows = reliable_checkpoint(_whole_numbers(vectors, id_col, vector_col))
    trees_of = rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / TREE_ROWS).cast("int").alias("trees"))
    trees = (
        rows.join(F.broadcast(trees_of), "width")  # one row per vector length
        .withColumn("tree", F.pmod(F.xxhash64("id", "vector"), "trees").cast("int"))
        .groupBy("width", "tree")
        .applyInPandas(_built, "width int, tree int, pages binary")
    )
    asked = _whole_numbers(queries, id_col, vector_col).groupBy("id", "width").agg(F.max("vector").alias("vector"))
    blocks = (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, asked.count() // QUERY_ROWS))))
        .groupBy("width", "block")
        .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .join(F.broadcast(trees_of), "width")
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    )
    found = blocks.select("width", "tree", "queries").join(trees, ["width", "tree"]).mapInPandas(_searched(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"),
        F.size(vector_col).alias("width"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
    )


def _built(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id", kind="stable")
    tree = build_tree(rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(np.int64))
    return pd.DataFrame({"width": rows["width"].iloc[:1], "tree": rows["tree"].iloc[:1], "pages": [pickle.dumps(tree)]})


def _searched(k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, tree = None, None
        for frame in frames:
            for queries, pages in zip(frame["queries"], frame["pages"], strict=True):
                if pages != last:
                    last, tree = pages, pickle.loads(pages)
                found = [search_tree(tree, q["id"], np.asarray(q["vector"], dtype=np.int64), k) for q in queries]
                asked = np.repeat([q["id"] for q in queries], [len(ids) for ids, _ in found])
                ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({"query_id": asked, "vec_id": ids, "score": scores})

    return search


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
