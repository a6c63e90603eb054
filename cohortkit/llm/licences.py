"""Finding licence notices in texts by their likeness to known notices."""

from __future__ import annotations

import math
import re
from functools import reduce

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.licence_texts import PASSAGES
from cohortkit.llm.tables import read_table

#: Notices as licensors write them, by SPDX identifier. Version numbers are part of the wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
]
THRESHOLD = 0.8
#: A word may hold inner dots and hyphens, as in "2.0" or "by-nc".
WORD = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
PYTHON_WORD = WORD.replace(r"\p{L}\p{N}", "^\\W_")
SENTENCE_END = r"\n|(?<=[.!?])\s+"
#: Words too frequent to tell a notice from other text.
COMMON = {"a", "all", "and", "any", "is", "of", "the", "this", "to", "under", "work"}


def scan_licences(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    passages: list[tuple[str, str]] = PASSAGES,
) -> DataFrame:
    """Licence notices in each text: ``doc_id, licence, dice, place, notice``.

    A text is cut into sentences (at line ends, and after ``.``, ``!`` or ``?``
    before white space) and each is normalised to lower-case words. A sentence
    is compared with a notice by the Dice coefficient of their sets of word
    pairs. The most similar notice of at least ``threshold`` names the licence
    (ties: the notice listed first); ``place`` numbers the sentence from 0.

    Two bounds keep text away from the comparison without losing a match. A
    coefficient of t needs sets whose sizes differ at most by the factor
    t / (2 - t). It also needs that share of the notice's pairs, so a sentence
    without any of the notice's telling words (:func:`telling_words`) is out.

    Licence texts and headers (``passages``) run over many sentences and lines,
    so they are compared with every run of as many words, wherever lines end.
    Of runs that overlap only the most similar is reported, with all sentences
    it touches, and ``place`` is the first of them. A sentence in it that is a
    notice by itself is reported too.

    Null and empty texts have no notices; repeated rows each report theirs.
    """
    known = [(k, name, word_pairs(text)) for k, (name, text) in enumerate(notices)]
    share = threshold / (2 - threshold)
    templates = F.array(
        *(
            F.struct(
                F.lit(-k).alias("order"),
                F.lit(name).alias("licence"),
                F.array(*map(F.lit, pairs)).alias("known"),
                F.lit(math.ceil(share * len(pairs) - 1e-9)).alias("least"),
                F.lit(math.floor(len(pairs) / share + 1e-9)).alias("most"),
            )
            for k, name, pairs in known
        )
    )
    telling = sorted({w for _, _, pairs in known for w in telling_words(pairs, share)})

    sentences = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .where(_holds_any("text", telling))
        .select("doc_id", F.posexplode(F.split("text", SENTENCE_END)).alias("place", "notice"))
        .where(_holds_any("notice", telling))
        .withColumn("w", F.regexp_extract_all(F.lower("notice"), F.lit(f"({WORD})")))
        .where(F.size("w") > 1)
    )
    pairs = F.zip_with(F.slice("w", 1, F.size("w") - 1), F.slice("w", 2, F.size("w") - 1), lambda a, b: F.concat_ws(" ", a, b))

    def alike(t: Column) -> Column:
        dice = 2 * F.size(F.array_intersect("pairs", t.known)) / (F.size("pairs") + F.size(t.known))
        return F.struct(dice.alias("dice"), t.order.alias("order"), t.licence.alias("licence"))

    candidates = F.filter(templates, lambda t: F.size("pairs").between(t.least, t.most))
    single = (
        sentences.withColumn("pairs", F.array_distinct(pairs))
        .withColumn("best", F.array_max(F.transform(candidates, alike)))
        .where(F.col("best.dice") >= threshold)
        .select("doc_id", "best.licence", "best.dice", "place", "notice")
    )
    if not passages:
        return single
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return single.union(_passages(texts, passages, threshold))


def _passages(texts: DataFrame, passages: list[tuple[str, str]], threshold: float) -> DataFrame:
    """The runs of words in ``texts`` (doc_id, text) that are like one of ``passages``."""
    rows = []
    for k, (name, text) in enumerate(passages):
        known = [_signed_hash(p) for p in word_pairs(text)]
        length = len(re.findall(PYTHON_WORD, text.lower())) - 1
        rows.append((k, name, length, math.ceil(threshold / (2 - threshold) * len(known) - 1e-9), known))
    fields = "order int, licence string, length int, least int, known array<long>"
    table = texts.sparkSession.createDataFrame([(rows,)], f"passages array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>")
    every = F.split(F.lit(",".join(str(h) for h in sorted({h for row in rows for h in row[-1]}))), ",").cast("array<long>")

    def hashed(w: Column) -> Column:
        return F.zip_with(w, F.slice(w, 2, 2**30), lambda a, b: F.xxhash64(F.concat_ws(" ", a, b)))

    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))

    def runs(t: Column) -> Column:
        """Runs that start at a pair of the passage and hold enough of its pairs."""
        hits = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda i: F.array_contains(t.known, F.get("pairs", i)))
        return F.flatten(F.transform(F.array(hits), lambda h: F.filter(h, lambda at, k: F.get(h, k + t.least - 1) - at < t.length)))

    def alike(t: Column, at: Column) -> Column:
        run = F.array_distinct(F.slice("pairs", at + 1, t.length))
        dice = 2 * F.size(F.array_intersect(run, t.known)) / (F.size(run) + F.size(t.known))
        fields = {"unlike": -dice, "shorter": -t.length, "at": at, "order": t.order, "end": at + t.length, "licence": t.licence}
        return F.struct(*(f.alias(name) for name, f in fields.items()))

    # An array of one element stands for its words, so that they are only found once.
    likely = (
        texts.withColumn("pairs", F.flatten(F.transform(F.array(words(F.col("text"))), hashed)))
        .where(F.size(F.array_intersect("pairs", every)) >= min(row[3] for row in rows))
        .crossJoin(F.broadcast(table))  # one row
    )
    near = F.filter("passages", lambda t: F.size(F.array_intersect("pairs", t.known)) >= t.least)
    found = F.flatten(F.transform(near, lambda t: F.transform(runs(t), lambda at: alike(t, at))))
    found = F.array_sort(F.filter(found, lambda c: c.unlike <= -threshold))
    apart = F.aggregate(
        "found",
        F.slice("found", 1, 0),
        lambda best, c: F.when(F.exists(best, lambda b: (b.at < c.end) & (c.at < b.end)), best).otherwise(F.concat(best, F.array(c))),
    )
    sentences = F.split("text", SENTENCE_END)
    owner = F.flatten(F.transform(sentences, lambda s, k: F.array_repeat(k, F.size(words(s)))))
    first, last = F.get("owner", F.col("c.at")), F.get("owner", F.least(F.col("c.end"), F.size("owner") - 1))
    notice = F.array_join(F.slice("sentences", first + 1, last - first + 1), "\n")
    return (
        likely.withColumn("found", found)
        .where(F.size("found") > 0)
        .select("doc_id", sentences.alias("sentences"), owner.alias("owner"), F.explode(apart).alias("c"))
        .select("doc_id", "c.licence", (-F.col("c.unlike")).alias("dice"), first.alias("place"), notice.alias("notice"))
    )


def _signed_hash(pair: str) -> int:
    """Spark's ``xxhash64`` of a string."""
    return int.from_bytes(xxhash.xxh64_digest(pair.encode(), 42), "big", signed=True)


def word_pairs(text: str) -> list[str]:
    words = re.findall(PYTHON_WORD, text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(pairs: list[str], share: float) -> list[str]:
    """Words of which every text holding ``share`` of ``pairs`` has at least one: the longest uncommon ones that suffice."""
    needed = len(pairs) - math.ceil(share * len(pairs) - 1e-9) + 1
    chosen: list[str] = []
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in COMMON, -len(w), w)):
        if sum(any(c in p.split() for c in chosen) for p in pairs) >= needed:
            break
        chosen.append(word)
    return chosen


def _holds_any(text: str, words: list[str]) -> Column:
    return reduce(Column.__or__, (F.contains(F.lower(text), F.lit(w)) for w in words))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_table(spark, root, "documents"))
