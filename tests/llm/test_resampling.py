import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from cohortkit.llm.resampling import documents_like_benchmark, draw_similar, importance_ranks


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(docs, target, percent=25):
    """(doc_id, n_features, weight, score, rank) by sorting all scores at once."""
    ours, theirs = (Counter(b for t in texts for b in _features(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(ours.values()), sum(theirs.values())
    rows, able = [], []
    for doc_id, text in docs:
        n_words, buckets = _features(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, score, None])
        able += [rows[-1]] if n_words >= 20 else []
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return rows


def _rows():
    rng = random.Random(5)
    words = [rng.choice(["Ab", "é", "x1", "漢字", "to", "Z"]) * rng.randrange(1, 4) for _ in range(60)]
    texts = [" -_. "[rng.randrange(5)].join(rng.choices(words[rng.randrange(40) :], k=rng.randrange(1, 60))) for _ in range(500)]
    odd = [None, "", " .. ", "one", "long text " * 50_000]
    return list(enumerate(texts + odd)), [" ".join(rng.choices(words[:20], k=30)) for _ in range(40)] + [None]


def test_equals_sorting_all_scores(spark):
    docs, target = _rows()
    docs += [(-(2**62), docs[0][1]), (None, docs[1][1])]
    df = spark.createDataFrame([(*d, 1, "s") for d in docs], "doc_id long, text string, score int, weight string").repartition(6)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (0, 25, 100):
        rows = importance_ranks(df, goal, percent).drop("version").collect()
        assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, _expected(docs, target, percent)), key=str)
    drawn = draw_similar(df, goal)
    assert drawn.columns == df.columns
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(r[0] for r in _expected(docs, target) if r[4])


def test_ties_repeated_rows_and_empty_tables(spark):
    text = "the same words over and over " * 5
    df = spark.createDataFrame([(3, text)] * 40 + [(None, text)] * 40, "doc_id long, text string").repartition(5)
    ranks = [r.rank for r in importance_ranks(df, df.select("text")).collect()]
    assert len(ranks) == 80 and sorted(r for r in ranks if r) == list(range(1, 21))
    assert importance_ranks(df.limit(0), df).count() == 0
    assert importance_ranks(df, df.limit(0)).where("rank is not null").count() == 20


def test_all_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    rows = documents_like_benchmark(spark, sf0001)
    assert rows.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, _expected(docs, target)))
