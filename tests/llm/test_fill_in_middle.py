import hashlib
import re

from cohortkit.llm.fill_in_middle import cut_texts, documents_with_gaps, fill_in_middle, with_parts


def _expected(doc_id, text):
    """The cut text, worked out unit by unit."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, len(units))))
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["One two, three!", "a", "", None, "7", "x\ny\r\n z $1 \\2 \\", "no <P> cut", "<P", "<S<M", "é😀 漢字 ab😀", "\u0000 nul", " a " * 200_000, "w" * 300_000]
ROWS = [(i, TEXTS[i % len(TEXTS)]) for i in range(400)] + [(None, "no id at all"), (None, "nor here"), (5, "same id")]


def test_equals_a_cut_unit_by_unit(spark):
    df = spark.createDataFrame([(*r, "other", 3) for r in ROWS], "doc_id long, text string, output string, n int").repartition(4)
    rows = with_parts(cut_texts(df)).collect()
    assert len(rows) == len(ROWS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.output) == _expected(r.row.doc_id, r.row.text)
        assert "".join(r.parts) == (r.row.text or "")
    moved = fill_in_middle(df)
    assert moved.columns == df.columns
    assert sorted(x.text for x in moved.select("text").collect()) == sorted(r.output for r in rows)
    assert fill_in_middle(df.limit(0)).count() == 0


def test_report_of_all_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = documents_with_gaps(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, output = _expected(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.output_sha256) == (n, form, hashlib.sha256(output.encode()).hexdigest())
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        if form != "plain":
            prefix = re.search("(?s)<P>(.*?)<[SM]>", output)[1]
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(output.split("<M>")[1]))
