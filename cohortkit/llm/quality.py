"""A quality classifier that weighs what a text looks like against where it comes from."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, stored, use_small_batches
from cohortkit.session import reliable_checkpoint

MAX_LABELLED = 20_000
#: The words most frequent in labelled texts, if at least so many of these texts hold them.
MAX_WORDS, MIN_TEXTS = 50_000, 10
KEEP_FROM = 0.5
BROADCAST_PLACES = 100_000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[str | Column] = ("source", "lang"),
    max_labelled: int = MAX_LABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """``row`` (the input row), ``evidence``, ``prior`` and ``quality``, the probability that the text is good.

    A logistic regression on surface features of the text and on its words,
    fitted on at most ``max_labelled`` labelled rows, gives a document's own
    evidence as log odds against the share of good texts among those labels.
    What a word says is how much more often good texts hold it than bad ones;
    a text is given the mean over its distinct words. ``levels`` name nested
    places, such as host and path. Every place has a prior: the mean quality of
    all its documents, shrunk towards the prior of the place around it, and at
    the top towards the mean of the corpus. How strongly is estimated per level
    from how much places differ beyond chance (empirical Bayes), so a place
    with few documents follows its surroundings. A document's quality combines
    its evidence with the prior of its innermost place.

    Place statistics come from all documents by grouped aggregation. A null or
    empty text has the features of an empty one; null places are places too.
    Texts count whole, however long. Repeated rows are scored alike and each
    counts in its place. An empty table gives an empty result.
    Labels that are null or name no document are ignored. Without labels of both
    kinds there is no evidence and every quality is 0.5.
    """
    use_small_batches(docs.sparkSession)
    weights = _fit(docs, labels, max_labelled, id_col, text_col, label_col)
    names = [f"level{k}" for k in range(len(levels))]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        *(F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c, F.lit("\0")).alias(n) for c, n in zip(levels, names, strict=True)),
        _evidence(weights)(F.coalesce(text_col, F.lit(""))).alias("evidence"),
    )
    places = reliable_checkpoint(_place_priors(rows, names, float(weights["base"])))
    # Texts stay where they are as long as the places are few; beyond that Spark shuffles and splits large ones.
    if places.count() <= BROADCAST_PLACES:
        places = F.broadcast(places)
    return rows.join(places, names, "left").select(
        "row", "evidence", "prior", _probability(F.col("evidence") + _log_odds(F.col("prior"))).alias("quality")
    )


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, **options) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``keep_from``."""
    return score_quality(docs, labels, **options).where(F.col("quality") >= keep_from).select("row.*")


def features(text: str, known: dict[str, float]) -> np.ndarray:
    """Shares of kinds of characters, how much words and lines repeat, and the mean of ``known`` over distinct words."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    share = np.bincount(raw, minlength=256) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    said = [known[w] for w in distinct_words(text) if w in known]
    upper, lower = share[65:91].sum(), share[97:123].sum()
    punctuation = share[33:48].sum() + share[58:65].sum() + share[91:97].sum() + share[123:127].sum()
    plain = share[[33, 39, 44, 45, 46, 58, 59, 63]].sum()
    return np.array(
        [
            np.log1p(len(words)),
            upper / (upper + lower + 1e-3),
            share[48:58].sum(),
            np.sqrt(punctuation - plain + 1e-9),
            np.sqrt(share[33]),
            np.sqrt(share[[44, 46]].sum()),
            min(len(raw) / n, 50.0),
            len(set(words)) / n / n**-0.15,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len(set(lines)) / len(lines),
            share[32] + share[10],
            float(not words),
            sum(said) / max(1, len(said)),
        ]
    )


def distinct_words(text: str) -> set[str]:
    return set(text.lower().split())


def word_evidence(known: DataFrame, max_words: int = MAX_WORDS, min_texts: int = MIN_TEXTS) -> list[dict[str, float]]:
    """What words say about texts, as log odds: learned from texts of part 0, from those of part 1, and from all.

    ``known`` has ``part``, ``good`` and ``body``. At most ``max_words`` words reach the driver.
    """
    words = F.pandas_udf(lambda texts: pd.Series([list(distinct_words(t)) for t in texts]), "array<string>")
    groups = [(part, good) for part in (0, 1) for good in (0, 1)]
    counts = [F.count_if((F.col("part") == p) & ((F.col("good") > 0) == bool(g))).alias(f"n{p}{g}") for p, g in groups]
    texts = np.array(known.agg(*counts).first(), dtype=float)
    table = known.select("part", "good", F.explode(words("body")).alias("word")).groupBy("word").agg(*counts, F.count(F.lit(1)).alias("n"))
    table = table.where(F.col("n") >= min_texts).orderBy(F.col("n").desc(), "word").limit(max_words).collect()
    held = np.array([r[1:5] for r in table], dtype=float).reshape(-1, 4)

    def log_odds(bad: list[int], good: list[int]) -> dict[str, float]:
        rate = [(held[:, k].sum(axis=1) + 1) / (texts[k].sum() + 2) for k in (bad, good)]
        return dict(zip((r.word for r in table), np.log(rate[1] / rate[0]).tolist(), strict=True))

    return [log_odds([0], [1]), log_odds([2], [3]), log_odds([0, 2], [1, 3])]


def _expand(x: np.ndarray, weights: dict) -> np.ndarray:
    """Standardised features, their squares and a constant."""
    z = np.clip((x - weights["mean"]) / weights["scale"], -5, 5)
    return np.hstack([z, z**2, np.ones((len(z), 1))])


def _fit(docs: DataFrame, labels: DataFrame, most: int, id_col: str, text_col: str, label_col: str) -> dict:
    """Penalised logistic regression by Newton steps on the labelled rows with the smallest hashes of their ids."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).alias("good")).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
    texts = docs.select(F.col(id_col).alias("labelled"), F.coalesce(text_col, F.lit("")).alias("body")).join(F.broadcast(known), "labelled")
    texts = stored(texts.withColumn("part", F.pmod(F.xxhash64("labelled", F.lit("part")), F.lit(2)).cast("int")))
    *halves, words = word_evidence(texts)

    # A text's own words would agree with its label, so each half is described by what the other half says.
    @F.pandas_udf("array<double>")
    def vector(bodies: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([features(t, halves[1 - p]) for t, p in zip(bodies, parts, strict=True)])

    sample = texts.select("labelled", "good", vector("body", "part").alias("x")).orderBy("labelled", "x").limit(most).collect()
    y = np.array([r.good > 0 for r in sample], dtype=float)
    if len(set(y)) < 2:
        return {"mean": 0.0, "scale": 1.0, "base": 0.5, "words": {}, "w": None}
    x = np.array([r.x for r in sample])
    weights = {"mean": x.mean(axis=0), "scale": x.std(axis=0) + 1e-6, "base": y.mean(), "words": words}
    a = _expand(x, weights)
    w = np.zeros(a.shape[1])
    penalty = np.full(len(w), 1.0)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(penalty), a.T @ (y - p) - penalty * w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights | {"w": w}


def _evidence(weights: dict):
    """A UDF from texts to log odds of being good, without the share of good labels in them."""
    base = np.log(weights["base"] / (1 - weights["base"]))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        if weights["w"] is None or not len(texts):
            return pd.Series(np.zeros(len(texts)))
        x = np.array([features(t, weights["words"]) for t in texts])
        return pd.Series(np.clip(_expand(x, weights) @ weights["w"] - base, -20, 20))

    # Spark repeats a deterministic UDF below filters that it derives from later ones.
    return evidence.asNondeterministic()


def _place_priors(rows: DataFrame, names: list[str], base: float) -> DataFrame:
    """(*names, prior) for every innermost place."""
    soft = _probability(F.col("evidence") + _log_odds(F.lit(base)))
    stats = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.sum(soft).alias("good"), F.sum(soft * soft).alias("squares"))
    stats = reliable_checkpoint(stats)
    outer = stats.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(base)).alias("prior"))
    for k in range(1, len(names) + 1):
        level = stats.groupBy(*names[:k]).agg(*(F.sum(c).alias(c) for c in ("n", "good", "squares")))
        level = level.join(outer, names[: k - 1]) if k > 1 else level.crossJoin(outer)  # one row
        # Method of moments: variance between places beyond what their sizes explain.
        off = F.col("good") / F.col("n") - F.col("prior")
        spread = level.agg(
            (F.sum("squares") / F.sum("n") - F.sum(F.col("good") * F.col("good") / F.col("n")) / F.sum("n")).alias("within"),
            (F.sum(F.col("n") * off * off) / F.sum("n")).alias("between"),
            (F.count(F.lit(1)) / F.sum("n")).alias("per_row"),
        )
        extra = F.greatest(F.col("between") - F.col("within") * F.col("per_row"), F.lit(1e-6))
        strength = F.greatest(F.col("within"), F.lit(1e-6)) / extra
        outer = level.crossJoin(spread.select(strength.alias("strength"))).select(  # one row
            *names[:k], ((F.col("good") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength"))).alias("prior")
        )
    return outer


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, and whether it is kept."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("row.doc_id", "evidence", "prior", "quality", (F.col("quality") >= KEEP_FROM).alias("kept"))
