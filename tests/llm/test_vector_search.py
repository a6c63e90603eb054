import os

import numpy as np

from cohortkit.llm.tables import read_table
from cohortkit.llm.vector_search import top_inner_products


def _expected(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    whole = np.array([[np.floor(64 * float(x)) for x in v] for _, v in rows]).astype(int)
    out = []
    for i, v in queries:
        scores = whole @ np.array([np.floor(64 * float(x)) for x in v]).astype(int)
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out += [(i, r, int(ids[j]), int(scores[j])) for r, j in enumerate(best, 1)]
    return sorted(out)


def test_matches_brute_force_on_embeddings(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.1"), "embeddings")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    found = top_inner_products(df, df.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == _expected(rows, [r for r in rows if r[0] % 20 == 0], 20)


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [0.5, -0.25, 1.0]) for i in range(400)] + [(1000 + i, rng.normal(size=3).round(1).tolist()) for i in range(500)]
    odd = [(2000, None), (2001, [1.0, None, 2.0]), (2002, [float("nan"), 1.0, 1.0]), (2003, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (2004, [])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows + odd + [(3000, [1.0])]], "vec_id long, embedding array<double>, width int, tree string")
    found = top_inner_products(df, df.where("vec_id % 50 = 0"), k=7)
    assert sorted(map(tuple, found.collect())) == _expected(rows, [r for r in rows if r[0] % 50 == 0], 7)
    assert top_inner_products(df.limit(0), df).count() == 0
