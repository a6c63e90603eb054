import random

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm.quality import keep_good, score_quality
from cohortkit.llm.tables import read_table


def test_held_out_accuracy_on_labelled_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(3)) == 0
    scored = score_quality(docs, labels.where(~held_out)).select("row.doc_id", (F.col("quality") >= 0.5).alias("kept"))
    rows = scored.join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, rows))
    assert kept[1] > 0.98 and kept[0] < 0.05


def _made_up(n, good, source, start):
    """Made-up rows: plain sentences are good, shouted symbols are bad, and every fifth text is in between."""
    rng = random.Random(start)
    rows = []
    for i in range(start, start + n):
        words = [rng.choice(["plain", "words", "make", "good", "text", "here"]) for _ in range(40)]
        shout = i % 5 == 0 and 20 or (0 if good else 40)
        rows.append((i, " ".join(w.upper() + "!!" if k < shout else w for k, w in enumerate(words)), source, "p"))
    return rows


def test_places_shift_unclear_documents_and_sparse_places_follow_their_surroundings(spark):
    rows = _made_up(300, True, "good.example", 0) + _made_up(300, False, "bad.example", 1000) + _made_up(2, True, "tiny.example", 5000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[2][0] == "g")) for r in rows if r[0] < 5000], "doc_id long, quality int")
    out = score_quality(docs, labels).select("row.source", "prior").distinct().collect()
    prior = {r.source: r.prior for r in out}
    assert prior["bad.example"] < 0.3 < 0.7 < prior["good.example"]
    assert prior["bad.example"] < prior["tiny.example"] <= 0.95


def test_odd_rows_clashing_columns_and_missing_labels(spark):
    rows = [(i, t, s, None, 0.5) for i, t in [(1, None), (1, ""), (None, "x " * 200_000), (4, "a b c"), (4, "a b c")] for s in ("s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality double")
    labels = spark.createDataFrame([(1, None), (None, 1), (77, 0)], "doc_id long, quality int")
    out = score_quality(docs, labels).collect()
    assert len(out) == len(rows) and np.allclose([r.quality for r in out], 0.5)
    kept = keep_good(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() == len(rows)
    assert keep_good(docs.limit(0), labels).count() == 0


def test_every_text_is_read_by_python_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    kept = keep_good(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_words_tell_texts_of_the_same_shape_apart(spark):
    """Made-up texts that differ in nothing but their words; half of them have no label."""
    rng = random.Random(3)
    kinds = [[f"w{rng.randrange(10**5):05d}" for _ in range(60)] for _ in range(2)]
    shared = [f"w{rng.randrange(10**5):05d}" for _ in range(200)]
    rows = [(i, " ".join(rng.choice(kinds[i % 2] if rng.random() < 0.2 else shared) for _ in range(50)), "s", "p") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    unseen = score_quality(docs, labels).where("row.doc_id >= 600").selectExpr("row.doc_id % 2 as good", "quality >= 0.5 as kept").collect()
    assert len(unseen) == 600 and sum(r.kept == bool(r.good) for r in unseen) > 570


def test_priors_match_a_plain_computation(spark):
    rows = [r for k, n in enumerate([120, 60, 9, 3]) for r in _made_up(n, k % 2 == 0, f"s{k // 2}", 1000 * k)]
    rows = [(i, t, s, f"p{i // 1000}") for i, t, s, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[0] // 1000 % 2 == 0)) for r in rows], "doc_id long, quality int")
    out = score_quality(docs, labels).select("row.source", "row.lang", "evidence", "prior").collect()
    base = 129 / 192
    soft = 1 / (1 + np.exp(-np.array([r.evidence for r in out]) - np.log(base / (1 - base))))
    above = np.full(len(out), soft.mean())
    for place in ([r.source for r in out], [(r.source, r.lang) for r in out]):
        of = [np.array([p == q for q in place]) for p in place]
        mean, per_row = np.array([soft[m].mean() for m in of]), len(set(place)) / len(out)
        within = (soft**2).mean() - (mean**2).mean()
        strength = max(within, 1e-6) / max(((mean - above) ** 2).mean() - within * per_row, 1e-6)
        n = np.array([m.sum() for m in of])
        above = (n * mean + strength * above) / (n + strength)
    assert np.allclose([r.prior for r in out], above, atol=1e-6)
