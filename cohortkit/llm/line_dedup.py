"""Removing lines that already occur earlier in the corpus, word for word or with one word changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.bitmaps import may_hold, with_bits
from cohortkit.llm.skew import repeat_by_salt, salt_bit, salt_of
from cohortkit.llm.tables import read_table
from cohortkit.session import reliable_checkpoint

MIN_WORDS = 5
#: Scripts written without spaces between words. Each of their characters counts as a word.
UNSPACED = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"  # Thai, Lao, Myanmar, Khmer
    r"\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"  # kana and Han
)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` with repeated lines cut from their text, plus ``lines_removed``.

    Lines are compared without outer spaces. A line goes if an earlier line
    equals it; the earliest line, by id and position, stays. A line of at least
    ``min_words`` words also goes if an earlier one of that length differs by one
    inserted, deleted or replaced word. In shorter lines one word is too much of
    the meaning. In a chain of lines that each differ by one word from the one
    before, only the first stays. Blank lines always stay, as they part paragraphs.

    Where a script has no spaces between words, as in Chinese, Japanese or Thai,
    every character counts as a word. As those say less than words do, a line
    must also have the characters of ``min_words`` one-letter words with spaces.

    Lines that could have such a neighbour are found first: one edit leaves the
    first or the last half of a line intact, so a line whose halves occur
    nowhere else has none. The others emit every variant with one word left
    out, as hashed keys; lines with an equal key are compared word by word.
    Each key is represented by its earliest line, so the work grows with the
    number of lines, not with the pairs among them, and in proportion to their
    length. Before each join, a small set of bits keeps rows that cannot have a
    partner out of the shuffle.

    Other columns, also under names used here, pass through unchanged. A null
    text stays null and an empty text empty. A null id counts as later than any
    other. Rows that share an id count as one document: equal lines at equal
    positions all stay.
    """
    doc = [F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version")]
    lines = docs.select(*doc, F.posexplode(F.split(text_col, "\n")).alias("pos", "raw")).select(
        "id", "version", "pos", F.trim("raw").alias("line")
    )
    rank = (F.coalesce("id", F.lit(2**63 - 1)).cast("decimal(20,0)") * F.lit(2**31).cast("decimal(11,0)") + F.col("pos")).cast("decimal(38,0)")
    lines = lines.select("*", rank.alias("rank"), *_identity("line"), salt_of("id", "pos").alias("salt"))

    long_enough = (F.size("words") >= min_words) & (F.length("line") >= 2 * min_words - 1)
    distinct = (
        lines.where(F.col("line").rlike(r"[^\s\p{Z}]"))
        .select("h1", "h2", "rank", "salt", "line", _words("line").alias("words"))
        .select("h1", "h2", "rank", "salt", *(F.when(long_enough, k).alias(name) for name, k in zip(HALVES, _half_keys("words"), strict=True)))
        .groupBy("h1", "h2")
        .agg(
            F.min("rank").alias("first"),
            F.count(F.lit(1)).alias("n"),
            F.bit_or(salt_bit("salt")).alias("salts"),
            *(F.max(k).alias(k) for k in HALVES),
        )
    )
    distinct = reliable_checkpoint(distinct)
    near = _near_lines(distinct, lines)
    gone = reliable_checkpoint(distinct.join(near, ["h1", "h2"], "left").where("n > 1 or near").select("h1", "h2", "first", "near", "salts"))
    cuts = (
        with_bits(lines, gone.select("h1"))
        .where(may_hold("bits", "h1"))
        .select("id", "version", "pos", "rank", "h1", "h2", "salt")
        .join(repeat_by_salt(gone, "salts", "salt"), ["h1", "h2", "salt"])
        .where("near or rank <> first")
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("cut"))
    )
    return _without_lines(docs, doc, reliable_checkpoint(cuts), text_col)


HALVES = ["head", "tail", "short_head", "short_tail"]


def _identity(line: str) -> list[Column]:
    """128 bits that stand for a line: two hashes with different seeds."""
    return [F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")]


def _words(line: str) -> Column:
    """The words of a line, with every character of an unspaced script on its own."""
    parted = F.regexp_replace(line, f"(?<={UNSPACED})(?=[^ ])|(?<=[^ ])(?={UNSPACED})", " ")
    # These characters take three bytes or more, so most lines are spared the search.
    unspaced = (F.octet_length(line) >= F.length(line) + 2) & F.col(line).rlike(UNSPACED)
    return F.split(F.when(unspaced, parted).otherwise(F.col(line)), " ")


def _half_keys(words: str) -> list[Column]:
    """Hashes, named by ``HALVES``, of the first and last n/2 words, and of (n-1)/2 words to meet lines one word shorter."""
    n = F.size(words)
    half, less = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    return [
        F.xxhash64(F.lit(side), F.slice(words, F.lit(1) if side == 0 else n - k + 1, k))
        for side, k in zip([0, 1, 0, 1], [half, half, less, less], strict=True)
    ]


def _near_lines(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """(h1, h2, near=true) of the distinct lines that have an earlier neighbour one word away."""
    distinct = distinct.where("head is not null")
    halves = distinct.select(F.explode(F.array_distinct(F.array(*HALVES))).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("half")
    suspects = (
        with_bits(distinct, shared)
        .select(
            "h1",
            "h2",
            F.col("first").alias("rank"),
            (may_hold("bits", "head") | may_hold("bits", "short_head")).alias("head"),
            (may_hold("bits", "tail") | may_hold("bits", "short_tail")).alias("tail"),
        )
        .where("head or tail")
    )
    suspects = reliable_checkpoint(suspects)
    texts = (
        with_bits(lines, suspects.select("h1"))
        .where(may_hold("bits", "h1"))
        .select("h1", "h2", "rank", "line")
        .join(suspects, ["h1", "h2", "rank"])
        .distinct()
    )
    texts = reliable_checkpoint(texts)

    # A shared half is intact, so only words outside it can be the edited one.
    n, less = F.size("kept"), F.floor((F.size("kept") - 1) / 2).cast("int")
    places = F.sequence(F.when(F.col("tail"), 1).otherwise(less + 1), F.when(F.col("head"), n).otherwise(n - less))
    left_out = F.transform(places, lambda i: F.struct(i.alias("place"), _key_without(i).alias("key")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("whole").alias("key")))
    variants = (
        texts.select("h1", "rank", "head", "tail", _words("line").alias("words"))
        .select("h1", "rank", "head", "tail", *_placed_hashes("words"))
        .select("*", _xor_of("kept").alias("whole"), _running_xor(F.zip_with("kept", "moved", lambda x, y: x.bitwiseXOR(y))).alias("change"))
        .select("h1", "rank", F.inline(F.concat(whole, left_out)))
    )
    met = variants.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    variants = reliable_checkpoint(with_bits(variants, met).where(may_hold("bits", "key")).drop("bits").withColumn("salt", salt_of("rank")))

    by_place = variants.groupBy("key", "place").agg(
        F.min("rank").alias("earliest"), F.count(F.lit(1)).alias("n"), F.bit_or(salt_bit("salt")).alias("salts")
    )
    several = repeat_by_salt(by_place.where("place > 0 and n > 1"), "salts", "salt")
    replaced = variants.join(several, ["key", "place", "salt"]).select("h1", "rank", "earliest")
    by_key = (
        by_place.groupBy("key")
        .agg(
            F.min(F.expr("if(place = 0, earliest, null)")).alias("whole"),
            F.min(F.expr("if(place > 0, earliest, null)")).alias("cut"),
            F.bit_or("salts").alias("salts"),
        )
        .where("whole is not null and cut is not null")
    )
    inserted = variants.join(repeat_by_salt(by_key, "salts", "salt"), ["key", "salt"]).select(
        "h1", "rank", F.expr("if(place = 0, cut, whole)").alias("earliest")
    )
    pairs = replaced.union(inserted).where("earliest < rank").distinct()

    mine = texts.select("h1", "h2", "rank", _words("line").alias("a"))
    theirs = texts.select(F.col("rank").alias("earliest"), _words("line").alias("b"))
    return (
        pairs.join(mine, ["h1", "rank"])
        .join(theirs, "earliest")
        .where(within_one_word(F.col("a"), F.col("b")))
        .select("h1", "h2", F.lit(True).alias("near"))
        .distinct()
    )


def _placed_hashes(words: str) -> list[Column]:
    """Hashes of every word with its place (``kept``), and with the place it moves to when an earlier word is left out (``moved``)."""
    return [
        F.transform(words, lambda w, i: F.xxhash64(w, i)).alias("kept"),
        F.transform(words, lambda w, i: F.xxhash64(w, i - 1)).alias("moved"),
    ]


def _key_without(place: Column) -> Column:
    """The key of a line without the word at ``place``, from 1: ``kept`` hashes before it and ``moved`` ones after it.

    ``change`` holds the running exclusive-or of both, so each key takes a few steps however long the line is.
    """
    after = F.element_at("change", -1).bitwiseXOR(F.element_at("change", place))
    return F.col("whole").bitwiseXOR(after).bitwiseXOR(F.element_at("kept", place))


def _xor_of(hashes: str) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))


def _running_xor(hashes: Column) -> Column:
    """The exclusive-or of each element with all before it, by steps of 1, 2, 4, ... places."""

    def add_earlier(done: Column, k: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(done, lambda x, i: x.bitwiseXOR(F.coalesce(F.get(done, i - step), F.lit(0).cast("long"))))

    doublings = F.ceil(F.log2(F.size(hashes).cast("double"))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), doublings), hashes, add_earlier)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word arrays are at most one inserted, deleted or replaced word apart."""
    longest = F.greatest(F.size(a), F.size(b))

    def agree(x: Column, y: Column) -> Column:
        first_difference = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), F.lit(False))
        return F.when(first_difference == 0, longest).otherwise(first_difference - 1)

    return (F.abs(F.size(a) - F.size(b)) <= 1) & (agree(a, b) + agree(F.reverse(a), F.reverse(b)) >= longest - 1)


def _without_lines(docs: DataFrame, doc: list[Column], cuts: DataFrame, text_col: str) -> DataFrame:
    """``docs`` without the lines at the positions in ``cuts``, which has (id, version, cut)."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *doc)
    rows = with_bits(rows, cuts.select("version")).withColumn("cuttable", F.coalesce(may_hold("bits", "version"), F.lit(False))).drop("bits")
    changed = rows.where("cuttable").join(
        cuts.select(F.col("id").alias("cut_id"), F.col("version").alias("cut_version"), "cut"),
        F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")),
        "left",
    )
    joined = changed.select("row", "cut").union(rows.where("not cuttable").select("row", F.lit(None).cast("array<int>")))
    lines = F.split(F.col("row")[text_col], "\n")
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut"))
    text = F.when(F.col("cut").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    )
    fields = {c: F.col("row")[c] for c in docs.columns} | {
        text_col: text,
        "lines_removed": F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")),
    }
    return joined.select(F.struct(*(f.alias(c) for c, f in fields.items())).alias("row")).select("row.*")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the lines removed that already occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, root, "documents"))
