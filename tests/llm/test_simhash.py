import random
import string

import xxhash

import cohortkit.llm.simhash as near_duplicates
from cohortkit.llm.simhash import keep_one_of_each_group, near_duplicate_groups, simhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _fingerprint(text):
    words = [w for w in (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _expected(rows):
    marks = [_fingerprint(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 2 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest = {x: min(r[0] for r, y in zip(rows, label) if y == x) for x in set(label)}
    return sorted((r[0], f"{m:016x}", smallest[x]) for r, m, x in zip(rows, marks, label))


def _rows():
    rng = random.Random(2)
    words = [rng.choice(string.ascii_letters) * rng.randrange(1, 5) for _ in range(50)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randrange(1, 400))]
        for k in range(6):
            rows.append((1000 - len(rows), " ".join(text)))
            text[rng.randrange(len(text))] = f"new{k}"
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (2003, "One"), (2004, "one"), (2005, "É é x"), (2006, "a b " * 40_000)]


def test_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, mark string, salt int").repartition(5)
    expected = _expected(rows)
    assert sorted(map(tuple, near_duplicate_groups(df).collect())) == expected
    assert len({r[2] for r in expected}) < len(rows) - 50
    kept = keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[2] for r in expected})


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "z y x w")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(df).collect()), key=str) == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert near_duplicate_groups(df.limit(0)).count() == 0 and keep_one_of_each_group(df.limit(0)).count() == 0


def test_unique_texts_stay_whatever_shares_their_id(spark):
    rows = [(1, "a b c"), (None, "a b c"), (None, "z y x w"), (2, "a b c"), (2, "q r s t u"), (3, "k l m n"), (None, None)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5], rows[6]], key=str)


def test_very_large_group_of_near_copies(spark):
    text = [f"word{i}" for i in range(3000)]
    rows = [(i, " ".join([*text, f"end{i}"])) for i in range(600)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.component_id == 0 for r in groups) > 500
    assert simhash("", 3) == 0


def test_full_tile_is_compared_in_groups(spark, monkeypatch):
    """Fingerprints with one bit in each quarter share a tile, cut here into tiny parts and groups."""
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 2)
    monkeypatch.setattr(near_duplicates, "GROUP_PARTS", 3)
    rng = random.Random(8)
    marks = sorted({sum(1 << 16 * q + rng.randrange(9) for q in range(4)) for _ in range(300)})
    links = near_duplicates._links(spark.createDataFrame([(m,) for m in marks], "mark long"), 2).collect()

    def groups(pairs):
        label = {m: m for m in marks}
        for a, b in pairs:
            old, new = sorted((label[a], label[b]), reverse=True)
            label = {m: new if x == old else x for m, x in label.items()}
        return label

    assert groups(links) == groups((a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 2)
