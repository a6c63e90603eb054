import hashlib
import string
from collections import defaultdict

from cohortkit.llm.exact_dedup import exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    out = []
    for body, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(body.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_matches_brute_force_on_odd_rows(spark):
    rows = [(i, "Copy of a TEXT" if i % 3 else f"text {i}") for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "É"), (1004, "é"), (1005, "x" * 300_000), (1006, "X" * 300_000)]
    rows += [(1007, "same"), (1007, "same"), (None, "same"), (None, "only null ids")]
    df = spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], "doc_id long, text string, digest string, salt int")
    assert sorted(map(tuple, exact_duplicates(df.repartition(5)).collect()), key=str) == _expected(rows)


def test_empty_table(spark):
    df = exact_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert df.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and df.count() == 0
