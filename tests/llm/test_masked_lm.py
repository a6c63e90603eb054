import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortkit.llm import masked_lm
from cohortkit.llm.masked_lm import Network, positions, score_texts, word_counts


def test_held_out_order_beats_shuffled_order(spark):
    """Made-up sentences follow a cycle of words; shuffling them must cost likelihood."""
    rng = random.Random(1)
    cycle = [f"w{i}" for i in range(40)]

    def text(n):
        at = rng.randrange(40)
        return [cycle[(at + k) % 40] for k in range(n)]

    rows = [(i, " ".join(text(60))) for i in range(3000)]
    for i in range(50):
        words = text(60)
        rows.append((10_000 + i, " ".join(words)))
        rows.append((20_000 + i, " ".join(rng.sample(words, 60))))
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert len(scores) == len(rows) and all(r.words == 60 for r in scores.values())
    gain = np.mean([scores[10_000 + i].per_word - scores[20_000 + i].per_word for i in range(50)])
    assert gain > 0.5
    assert all(scores[10_000 + i].log_likelihood > scores[20_000 + i].log_likelihood for i in range(50))


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a"), (5, "a b"), (5, "a b"), (6, "x y " * 50_000)]
    df = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, words int, weights string")
    out = sorted(((r.doc_id or 0, r.words, r.log_likelihood, r.per_word) for r in score_texts(df).collect()), key=str)
    assert [(r[0], r[1]) for r in out] == [(0, 1), (1, 0), (2, 0), (3, 0), (5, 2), (5, 2), (6, 100_000)]
    assert out[1][2:] == (0.0, None) and out[4] == out[5] and all(np.isfinite(r[2]) for r in out)
    assert score_texts(df.limit(0)).count() == 0


def test_words_that_fit_beat_unrelated_ones_of_equal_frequency(spark):
    """Made-up texts keep to one of 20 topics; every word of every topic is equally frequent."""
    rng = random.Random(2)

    def text(topic, n=50):
        return [f"t{topic}w{rng.randrange(30)}" for _ in range(n)]

    rows = [(i, " ".join(text(i % 20))) for i in range(4000)]
    for i in range(100):
        words = text(i % 20)
        swapped = [w if rng.random() < 0.7 else f"t{rng.randrange(20)}w{rng.randrange(30)}" for w in words]
        rows += [(10_000 + i, " ".join(words)), (20_000 + i, " ".join(swapped))]
    score = {r.doc_id: r.per_word for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert sum(score[10_000 + i] > score[20_000 + i] for i in range(100)) >= 98
    assert np.mean([score[10_000 + i] - score[20_000 + i] for i in range(100)]) > 0.3
    # Knowing the topic leaves 30 words of 600 to choose from.
    assert np.mean([score[10_000 + i] for i in range(100)]) > np.log(1 / 30) - 0.7


def test_score_equals_a_sum_word_by_word(spark, monkeypatch):
    """With few frequent words, against plain loops over the same weights; chances of all words add up to one."""
    monkeypatch.setattr(masked_lm, "CLASSES", 3)
    monkeypatch.setattr(masked_lm, "CLASS_WORDS", 4)
    rng = random.Random(3)
    rows = [(i, " ".join(f"W{min(rng.randrange(40), rng.randrange(40))}" for _ in range(rng.randrange(9)))) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    counts = {bytes(r.word): r.n for r in word_counts(df).collect()}
    network, frequent = Network.initial(12, np.random.default_rng(1)), sorted(counts, key=lambda w: (-counts[w], w))[:12]
    network.weights = {k: rng_like(w) / 3 for k, w in network.weights.items()}
    rare = {w: n for w, n in counts.items() if w not in frequent}
    w, soft = network.weights, lambda x: np.exp(x) / np.exp(x).sum()

    def chance(word, around):
        hidden = np.tanh(np.concatenate([w["embeddings"][a] for a in around]) @ w["hidden"] + w["hidden_bias"])
        classes = soft(w["classes"] @ hidden + w["class_bias"])
        if word in rare:
            return classes[3] * rare[word] / sum(rare.values())
        at = frequent.index(word)
        group = slice(at // 4 * 4, at // 4 * 4 + 4)
        return classes[at // 4] * soft(w["outputs"][group] @ hidden + w["output_bias"][group])[at % 4]

    for _, text in rows[:20]:
        words = text.lower().encode().split()
        ids = [frequent.index(x) if x in frequent else 12 for x in words]
        found, around = positions([words], {x: k for k, x in enumerate(frequent)})
        logs = network.log_chances(around, found) + np.array([np.log(rare[x] / sum(rare.values())) if x in rare else 0 for x in words])
        padded = [13, 13, *ids, 13, 13]
        for i, word in enumerate(words):
            near = [padded[i], padded[i + 1], padded[i + 3], padded[i + 4]]
            assert around[i].tolist() == near
            assert logs[i] == pytest.approx(np.log(chance(word, near)), abs=1e-3)
            assert sum(chance(x, near) for x in counts) == pytest.approx(1)


def rng_like(w):
    return np.random.default_rng(w.size).normal(size=w.shape).astype(np.float32)


def test_exact_counts_shape_the_score_of_rare_words(spark):
    """Of two rare words in the same place, one that occurs three times as often scores log 3 higher."""
    common = [f"c{i:04d}" for i in range(4096)]
    rows = [(i, " ".join(common[i % 64 * 64 : i % 64 * 64 + 64])) for i in range(640)]
    rows += [(1000, "c0001 c0002 once c0003 c0004"), (1001, "c0001 c0002 thrice c0003 c0004"), (1002, "thrice"), (1003, "thrice")]
    score = {r.doc_id: r.log_likelihood for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert score[1001] - score[1000] == pytest.approx(np.log(3), abs=1e-5)


def test_scores_do_not_depend_on_how_many_counts_the_tasks_hold(spark, monkeypatch):
    """A rare word's share is the same whether a task has its count at hand or a join looks it up."""
    monkeypatch.setattr(masked_lm, "CLASSES", 1)
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{min(rng.randrange(300), rng.randrange(300))}" for _ in range(rng.randrange(30)))) for i in range(200)]
    df, found = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), []
    for listed in (0, 50, 1000):
        monkeypatch.setattr(masked_lm, "LISTED_WORDS", listed)
        found.append([r.log_likelihood for r in score_texts(df).orderBy("doc_id").collect()])
    assert found[0] == pytest.approx(found[1]) and found[0] == pytest.approx(found[2])


def test_neighbours_get_the_sum_over_their_positions():
    rng = np.random.default_rng(5)
    rows, around = rng.normal(size=(3, 50)).astype(np.float32), rng.integers(0, 7, size=(50, 4))
    sums = masked_lm.summed_by_id(rows, around, 7).reshape(3, 4, 7)
    for row, place, word in np.ndindex(sums.shape):
        assert sums[row, place, word] == pytest.approx(rows[row][around[:, place] == word].sum(), abs=1e-5)


def test_words_of_a_whole_column_equal_splitting_each_text():
    texts = ["".join(f"A{chr(i)}b" for i in range(128)), " Ä É x  Y\n", "\x1c", "\t \x0b", "", None, "z"]
    found = masked_lm.words_of(pa.array(texts, pa.string())).to_pylist()
    assert [words or [] for words in found] == [(t or "").encode().lower().split() for t in texts]


def test_counts_do_not_depend_on_how_many_words_a_task_holds(spark, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(9))) for _ in range(300)]
    monkeypatch.setattr(masked_lm, "COUNTED_WORDS", 20)
    df, setting = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10")
    try:
        found = word_counts(df).collect()
    finally:
        spark.conf.set(setting, before)
    assert {bytes(r.word).decode(): r.n for r in found} == Counter(w for t in texts for w in t.split())
