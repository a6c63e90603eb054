import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortkit.llm.packing import pack_documents
from cohortkit.llm.tables import read_table
from cohortkit.llm.token_counts import length_histogram, truncated_at
from cohortkit.llm.tokens import WordTokenizer, tokenizer_file

ODD = [None, "", " \n", "It's <|endoftext|> HERE", "Ünïcode É e\u0301 H\u0331 İ Σας. ΟΔΟΣ, x²", "a.b, c.. d!!. e,f 12.5 \x01 z", "tab\tand\u00a0space \u3000 wide", "word " * 30_000]


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(tokenizer_file())


def test_word_tokenizer_equals_the_library(whole, spark, data_dir):
    texts = [r.text for r in read_table(spark, os.path.join(data_dir, "sf0.01"), "documents").collect()]
    mine = WordTokenizer(tokenizer_file())
    for text in ODD + texts:
        assert np.frombuffer(mine.encode(text or ""), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def _check(rows, texts, whole):
    """Every document comes back whole from its pieces, and sequences have no gaps."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length > 0
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(documents) == set(texts)
    for i, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) <= 4096 and all(s & (s - 1) == 0 for s in sizes)
    assert sum(s < 4096 for s in sizes) <= 12


def test_round_trip(spark, data_dir, whole):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], docs.schema)
    docs = docs.union(odd).repartition(6)
    _check(pack_documents(docs, tokenizer_file()).collect(), {r.doc_id: r.text for r in docs.collect()}, whole)


def test_empty_table_and_columns(spark):
    df = spark.createDataFrame([(None, "a", 1, "x")], "doc_id long, text string, offset int, ids string")
    assert [tuple(r)[:3] for r in pack_documents(df, tokenizer_file(), keep_ids=False).collect()] == [(None, 0, 2)]
    assert pack_documents(df.limit(0), tokenizer_file()).count() == 0


def test_length_histogram(spark, whole):
    texts = ODD + ["one two three"] * 40 + ["word " * n for n in range(0, 3000, 7)]
    lengths = np.array([len(whole.encode(t or "", add_special_tokens=False).ids) for t in texts])
    histogram = length_histogram(spark.createDataFrame([(t, 1) for t in texts], "text string, length int").repartition(4), tokenizer_file())
    rows = histogram.collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        assert (r.documents, r.documents_from) == ((lengths == r.length).sum(), (lengths >= r.length).sum())
        assert (r.tokens_from, r.total_tokens) == (lengths[lengths >= r.length].sum(), lengths.sum())
        assert r.truncated_tokens == np.minimum(lengths, r.length).sum() and abs(r.quantile - (lengths <= r.length).mean()) < 1e-9
    limits = [0, 5, 1000, 10**6]
    assert {tuple(r) for r in truncated_at(histogram, limits).collect()} == {(n, np.minimum(lengths, n).sum()) for n in limits}
    assert length_histogram(spark.createDataFrame([], "text string"), tokenizer_file()).count() == 0


def test_words_without_tokens_in_any_order(whole):
    rng = random.Random(4)
    spaces = "\u00a0\u2003\u3000\u200b\u0085\u2028\ufeff\u00ad"
    tokenizer = WordTokenizer(tokenizer_file())
    for i in range(4000):
        words = [rng.choice([rng.choice(spaces), f"w{rng.randrange(i + 1)}", "price", " list"]) for _ in range(rng.randrange(1, 12))]
        text = rng.choice([" ", "  ", "\n"]).join(words)
        assert tokenizer.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes(), repr(text)
