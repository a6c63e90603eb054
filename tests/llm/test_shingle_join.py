import random
import string

import numpy as np
import pytest

from cohortkit.llm.shingle_join import documents_sharing_shingles, most_differences, shingle_hashes, similar, similar_texts, size_classes

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _expected(rows, width, percent):
    """(doc_id, n_shingles, component_id) from all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets.append({" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(rows)))
    by_shingle = {}
    for i, s in enumerate(sets):
        for j in {j for g in s for j in by_shingle.get(g, ())}:
            if label[i] != label[j] and 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
        for g in s:
            by_shingle.setdefault(g, []).append(i)
    least = {}
    for (doc_id, _), x in zip(rows, label, strict=True):
        least[x] = min((v for v in (least.get(x), doc_id) if v is not None), default=None)
    return sorted(((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label, strict=True)), key=str)


def _rows(seed, n=60):
    """Chains of texts that drift apart one word at a time, around the threshold, of many lengths."""
    rng = random.Random(seed)
    words = [rng.choice(string.ascii_letters) * rng.randrange(1, 4) + str(rng.randrange(9)) for _ in range(300)]
    passage = rng.choices(words, k=60)
    rows = []
    for _ in range(n):
        text = rng.choices(words, k=rng.choice([1, 2, 5, 12, 22, 40, 80, 200, 500])) + (passage if rng.random() < 0.4 else [])
        for k in range(rng.randrange(1, 8)):
            rows.append((5000 - len(rows), "\n ".join(text) if k % 2 else " ".join(text).upper()))
            for _ in range(max(1, len(text) // rng.choice([25, 60, 120]))):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
    return rows


ODD = [(9000, None), (9001, ""), (9002, " \n"), (9003, "One"), (9004, "one"), (9005, "one two"), (None, "one two"), (None, "nobody's text"), (9003, "other text, same id"), (9006, "a b c " * 60_000)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_equals_all_pairs(spark, width, percent):
    rows = _rows(width) + ODD
    df = spark.createDataFrame([(*r, 0, "k") for r in rows], "doc_id long, text string, mark int, key string").repartition(5)
    expected = _expected(rows, width, percent)
    assert sorted(map(tuple, similar_texts(df, width, percent).collect()), key=str) == expected
    assert 20 < len({r[2] for r in expected}) < len(rows) - 20


def test_large_group_where_each_copy_differs(spark):
    """Near copies of one text, some linked to the first of them and some only to each other."""
    rng = random.Random(1)
    text = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(3000):
        copy = list(text)
        for k in rng.sample(range(0, 120, 3), rng.choice([1, 1, 2, 3])):
            copy[k] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(copy)))
    expected = _expected(rows, 3, 90)
    assert sorted(map(tuple, similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()), key=str) == expected


def test_linked_sets_stay_within_the_bounds():
    for percent in (60, 80, 90, 95):
        starts = size_classes(percent)
        for size in range(1, 400):
            larger = size * 100 // percent
            k = next(k for k, s in enumerate(starts) if s > size) - 1
            assert larger < starts[k + 2]
            for other in range(size, larger + 1):
                overlap = -(-percent * (size + other) // (100 + percent))
                assert size + other - 2 * overlap <= most_differences(size, percent) or overlap > size


def test_product_of_many_columns():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 30_000, size=n).astype(np.uint64)) for n in (0, 5, 20_000, 60_000)]
    sets += [np.delete(sets[2], slice(0, 900)), np.delete(sets[3], slice(0, 9000))]
    expected = [[len(np.intersect1d(a, b)) * 190 >= 90 * (len(a) + len(b)) for b in sets] for a in sets]
    assert similar(sets, sets, 90).tolist() == expected


def test_empty_table_and_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert similar_texts(docs.limit(0)).count() == 0
    assert len(shingle_hashes("", 3)) == 0
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, documents_sharing_shingles(spark, sf0001).collect()), key=str) == _expected(rows, 3, 90)
