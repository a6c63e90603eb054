"""Moving the middle of texts to their end, so that a model learns to fill gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table

#: What a text may be cut between: runs of ASCII letters, and any other single character.
UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the middle of most texts moved to their end. See :func:`cut_texts`."""
    cut = cut_texts(docs, percent, suffix_first, seed, id_col, text_col)
    return cut.select(F.col("row").withField(f"`{text_col}`", F.col("output")).alias("row")).select("row.*")


def cut_texts(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the input row), ``n`` (units in the text), ``form`` and ``output`` (the text as a model reads it).

    ``percent`` of the texts are cut at two places between units. Of these,
    ``suffix_first`` percent become suffix, prefix, middle (form ``spm``) and the
    others prefix, suffix, middle (``psm``), each part behind its mark. All other
    texts stay as they are (``plain``), as do empty ones and any that holds a
    mark itself, so :func:`with_parts` always gets the text back.

    The number of units, counted first, turns the places into a pattern of its
    own for every text. Its counted groups are possessive, so one match without
    backtracking finds all three parts, in time and stack that do not grow
    beyond the text's length.

    Places and form follow from a digest of ``seed`` and the id: reruns agree,
    and rows that share an id, or have none, share their draws. A null text
    becomes an empty one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        text.alias("body"),
        F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"),
        *(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)),
    )
    one, other = F.col("draw0") % (F.col("n") + 1), F.col("draw1") % (F.col("n") + 1)
    plain = (F.col("n") == 0) | F.col("body").rlike(ANY_MARK) | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("row", "body", "n", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    pattern = F.format_string(f"(?s)\\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("body")).otherwise(F.regexp_replace("body", pattern, order))
    return rows.select("row", "n", "form", output.alias("output"))


def with_parts(cut: DataFrame) -> DataFrame:
    """``cut`` with ``parts``: prefix, middle and suffix as read back from ``output``; the whole text where it is plain."""
    found = F.col("found")
    parts = F.when(F.col("form") == "psm", F.array(found[1], found[3], found[2])).when(F.col("form") == "spm", F.array(found[2], found[3], found[1]))
    split = F.when(F.col("form") != "plain", F.split("output", ANY_MARK))
    return cut.withColumn("found", split).withColumn("parts", F.coalesce(parts, F.array("output"))).drop("found")


def documents_with_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut, with digests of the result and of the text put together again from its parts."""
    cut = with_parts(cut_texts(read_table(spark, root, "documents")))
    chars = [F.when(F.col("form") != "plain", F.length(F.col("parts")[k]).cast("long")) for k in (0, 1)]
    return cut.select(
        "row.doc_id",
        "n",
        "form",
        chars[0].alias("prefix_chars"),
        chars[1].alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(F.array_join("parts", ""), 256).alias("restored_sha256"),
    )
