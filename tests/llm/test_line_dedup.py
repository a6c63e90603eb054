import random
import time

from cohortkit.llm.line_dedup import remove_repeated_lines


def _near(a, b):
    """Word edit distance of at most one, by the textbook table."""
    if abs(len(a) - len(b)) > 1:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] <= 1


def _expected(rows):
    seen, exact, out = [], set(), []
    for i, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out.append((i, None, 0))
            continue
        kept, lines = [], text.split("\n")
        for line in lines:
            words = line.strip(" ").split(" ")
            repeated = line.strip(" ") in exact or len(words) >= 5 and any(_near(words, s) for s in seen)
            if not line.strip() or not repeated:
                kept.append(line)
            exact.add(line.strip(" "))
            if len(words) >= 5:
                seen.append(words)
        out.append((i, "\n".join(kept), len(lines) - len(kept)))
    return out


def _run(df):
    return sorted(tuple(r) for r in remove_repeated_lines(df).select("doc_id", "text", "lines_removed").collect())


def test_matches_brute_force_on_edited_lines(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdef") for _ in range(rng.randrange(3, 10))] for _ in range(40)]

    def edited(words):
        words, at, how = list(words), rng.randrange(len(words)), rng.randrange(4)
        if how == 0:
            words[at] = "z"
        elif how == 1:
            words.insert(at, "y")
        elif how == 2:
            del words[at]
        return " ".join(words)

    rows = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(1, 6)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "  one two three four five  "), (204, "one two three four five\nshort line"), (205, "short line")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert _run(df) == _expected(rows)


def test_hot_line_long_text_and_clashing_columns(spark):
    boiler = "this very common line is everywhere"
    long_line = " ".join(f"w{i}" for i in range(3000))
    rows = [(i, f"{boiler}\nunique words number {i} of document {i * 7}") for i in range(400)] + [(900, long_line), (901, long_line + " more")]
    df = spark.createDataFrame([(i, t, "h", 1, "r") for i, t in rows], "doc_id long, text string, h1 string, pos int, row string")
    out = remove_repeated_lines(df)
    assert out.columns == [*df.columns, "lines_removed"]
    assert sorted((r.doc_id, r.text, r.lines_removed) for r in out.collect()) == _expected(rows)
    assert {(r.h1, r.pos, r.row) for r in out.collect()} == {("h", 1, "r")}


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "five words or more here"
    rows = [(1, line), (1, line), (None, line)]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == [(1, line), (1, line), (None, "")]
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_lines_and_scripts_without_spaces(spark):
    """Made-up lines: exact repeats go at any length, one changed character only in longer lines."""
    chinese, thai = "这个网站的所有内容均受版权保护", "สงวนลิขสิทธิ์ตามกฎหมาย"
    first = f"Read more\n\r\n{chinese}\n{thai}\n第一章\n版权所有"
    second = f"Read more\n\r\n{chinese.replace('站', '页')}\n{thai}\n第二章\n版权所有\nRead less"
    rows = [(1, first), (2, second), (3, f"{chinese}保护\n \u3000\n \u3000")]
    assert _run(spark.createDataFrame(rows, "doc_id long, text string")) == [
        (1, first, 0),
        (2, "\r\n第二章\nRead less", 4),
        (3, f"{chinese}保护\n \u3000\n \u3000", 0),
    ]


def test_near_equal_lines_of_many_words(spark):
    """Lines of 200,000 words, one word apart: the later one goes, and the work stays in proportion to their length."""
    words = [f"w{i * 7919 % 100003}" for i in range(200_000)]
    changed, shorter, other = words.copy(), words[:150_000] + words[150_001:], words.copy()
    changed[90_000] = "changed"
    other[10], other[199_000] = "two", "changes"
    docs = [(i, " ".join(w)) for i, w in enumerate([words, changed, shorter, other])]
    start = time.monotonic()
    rows = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).select("doc_id", "lines_removed").collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0), (1, 1), (2, 1), (3, 0)]
    assert time.monotonic() - start < 120
