import random
import re
import textwrap

from cohortkit.llm.licence_texts import PASSAGES
from cohortkit.llm.licences import NOTICES, THRESHOLD, scan_licences, word_pairs


def _expected(rows):
    """Every sentence against every notice, without bounds."""
    out = []
    for i, text in rows:
        for place, sentence in enumerate(re.split(r"\n|(?<=[.!?])\s+", text or "")):
            mine = set(word_pairs(sentence))
            best = max(
                (2 * len(mine & set(word_pairs(t))) / (len(mine) + len(set(word_pairs(t)))), -k, name)
                for k, (name, t) in enumerate(NOTICES)
            )
            if best[0] >= THRESHOLD:
                out.append((i, best[2], round(best[0], 9), place, sentence))
    return sorted(out)


def test_matches_brute_force_on_altered_notices(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        words = rng.choice(NOTICES)[1].split()
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [rng.choice(["the", "License", "other", "2.0", "under"])]
        rows.append((i, f"Some first line.\n{' '.join(words)}. And more text here! the end"))
    rows += [(900, None), (901, ""), (902, "license"), (903, "word " * 50_000 + ". LICENSED  under the MIT license. x")]
    rows += [(904, "Released under the MIT License."), (904, "Released under the MIT License.")]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, pairs string, place int")
    found = sorted((r.doc_id, r.licence, round(r.dice, 9), r.place, r.notice) for r in scan_licences(df).collect())
    assert found == _expected(rows)
    assert len({r[0] for r in found}) > 150


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_and_headers_however_lines_end(spark):
    """Every passage is found on one line, wrapped in a comment, and twice in a row; other prose has none."""
    rows, expected = [], set()
    for k, (name, text) in enumerate(PASSAGES):
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(text, 60))
        for way, body in enumerate([text, f"Some first words.\n{wrapped}\nint main", f"{text}\n\n{text}"]):
            rows.append((10 * k + way, body))
            expected |= {(10 * k + way, name, n) for n in range(1 + (way == 2))}
    rows.append((999, "the software is in the hands of any person and to the extent of this " * 200))
    found = {}
    for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), notices=NOTICES[:1]).collect():
        if len(r.notice) > 100:
            found.setdefault(r.doc_id, []).append((r.licence, round(r.dice, 2)))
    assert {(i, name, n) for i, all_found in found.items() for n, (name, _) in enumerate(all_found)} == expected
    assert all(dice == 1 for all_found in found.values() for _, dice in all_found)
