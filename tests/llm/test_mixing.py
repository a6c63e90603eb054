import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm.mixing import allot_documents, mix_sources, share_out, split_quotas


def _size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def _corpus():
    rows = [(i, "word " * (i % 37 + 1), f"s{i % 5}") for i in range(2000)]
    rows += [(3000 + i, "hot source text here", "big") for i in range(1500)]
    rows += [(5000, None, "s1"), (5001, "", None), (5002, "a b c", None), (5003, "x " * 30_000, "s2"), (5004, " \n", "blank")]
    return rows


def test_targets_and_taken_words(spark):
    rows = _corpus()
    df = spark.createDataFrame([(*r, 7, "n") for r in rows], "doc_id long, text string, source string, size int, block string")
    out = allot_documents(df).select("row.doc_id", "size", "source_size", "target", "taken").collect()
    text, source = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    words, taken, targets = Counter(), Counter(), {}
    for r in out:
        assert r.size == _size(text[r.doc_id]) and 0 <= r.taken <= 3 * r.size
        words[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert len(out) == len(rows)
    order = sorted(targets, key=lambda s: (s is None, s))
    expected = share_out(np.array([words[s] for s in order], float), np.resize([1.0, 2, 3], len(order)), 3)
    assert np.allclose([targets[s] for s in order], expected) and abs(sum(targets.values()) - sum(words.values())) < 1e-6
    assert all(abs(taken[s] - t) <= 0.003 * t + 5 for s, t in targets.items())
    again = allot_documents(df.repartition(7)).select("row.doc_id", "size", "source_size", "target", "taken").collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_share_out_reshares_what_small_sources_cannot_take():
    assert share_out(np.array([10.0, 90, 0]), np.array([5.0, 1, 1]), 3).tolist() == [30, 70, 0]


def test_split_quotas_are_exact_and_even():
    dealt = split_quotas([500, 30, 1, 0], 7, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == [500, 30, 1, 0]
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 1


def test_mixed_rows_match_the_allotment(spark):
    rows = _corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(df, shard_words=10_000)
    assert mixed.columns == df.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += _size(r.text)
    taken = {r.doc_id: r.taken for r in allot_documents(df, shard_words=10_000).select("row.doc_id", "taken").collect() if r.taken}
    assert {k: v for k, v in words.items() if v} == taken


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")], "doc_id long, text string, source string")
    assert allot_documents(df).selectExpr("sum(taken)").first()[0] == 5
    assert allot_documents(df.limit(0)).count() == 0


def test_shards_follow_the_corpus_and_are_partitions(spark):
    """More shards than the blocks can be dealt to: each still gets its share of every source."""
    df = spark.createDataFrame([(i, "one two three four", f"s{i % 2}") for i in range(40_000)], "doc_id long, text string, source string")
    mixed = mix_sources(df, blocks=512, shard_words=1600, weights=(1, 1))
    parts = mixed.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"), F.avg(F.expr("int(source = 's0')")).alias("share")).collect()
    assert len(parts) == 100 and 39_800 < sum(r.n for r in parts) < 40_200
    assert all(280 < r.n < 520 and 0.35 < r.share < 0.65 for r in parts)
