"""Scoring texts by how well each word follows from the words on both sides of it."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, use_small_batches
from cohortkit.session import reliable_checkpoint, stored_table

#: The most frequent words have embeddings and are predicted one by one: a class first, then a word of the class.
CLASSES, CLASS_WORDS = 64, 64
#: Positions a prediction looks at, and the sizes of embeddings and the hidden layer.
CONTEXT, SIZE = (-2, -1, 1, 2), 32
BATCH, RATE = 8192, 0.15
#: Positions scored at once, and those whose intermediate values fit a processor's cache. Unlike ``BATCH`` they do not change a result.
SCORED, BLOCK = 4 * BATCH, 1024
#: The next most frequent words, whose exact counts every task has at hand. Only words beyond them are looked up by a join.
LISTED_WORDS = 65_536
#: Different words a task counts before it sends them on.
COUNTED_WORDS = 500_000


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """``doc_id, words, log_likelihood, per_word``: masked pseudo-likelihood under a model of the corpus itself.

    The score sums, over all words of a text, the log probability of the word
    given two words on each side. A network predicts each word from the
    embeddings of its neighbours. All words of the corpus are counted, in a table
    that grows with it. The most frequent ones are predicted one by one. All
    others share one outcome of the network, and a rare word's share of it, by
    its exact count, completes its probability. The probabilities of all words
    of the corpus therefore add up to one at every position.

    Every task trains a copy of the network on all its texts, starting from the
    same weights, and the copies are averaged by their numbers of words. Only
    the more frequent words and one set of weights reach the driver, both of
    fixed size.

    Words are parted by white space and ASCII-lower-cased. A text without words,
    or null, has score 0 and no mean. Repeated rows are scored each time. Texts
    may have any length. An empty table gives an empty result.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts = stored_table(word_counts(texts))
    top = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(CLASSES * CLASS_WORDS + LISTED_WORDS).collect()]
    frequent, listed = [w for w, _ in top[: CLASSES * CLASS_WORDS]], top[CLASSES * CLASS_WORDS :]
    network = trained_network(texts, frequent, seed)

    total = (counts.agg(F.sum("n")).first()[0] or 0) - sum(n for _, n in top[: len(frequent)]) or 1
    log_shares = {w: math.log(n / total) for w, n in listed}
    scored = reliable_checkpoint(
        texts.mapInArrow(
            _scored(network, frequent, log_shares), "doc_id long, words long, known double, rare array<struct<word: binary, times: int>>"
        ).withColumn("row", F.monotonically_increasing_id())
    )
    # No word left is frequent enough to overload a task.
    shares = scored.select("row", F.inline("rare")).join(counts, "word").groupBy("row").agg(F.sum(F.col("times") * F.log(F.col("n") / total)).alias("shares"))
    score = F.col("known") + F.coalesce("shares", F.lit(0.0))
    return scored.join(shares, "row", "left").select(
        "doc_id", "words", score.alias("log_likelihood"), F.when(F.col("words") > 0, score / F.col("words")).alias("per_word")
    )


def words_of(texts: pa.Array) -> pa.Array:
    """The list of words of every text; null for a text without any."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.cast(pa.list_(pa.binary()))


def sizes_of(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def places_in(known: pa.Array, words: pa.Array) -> np.ndarray:
    """Where each word stands among the ``known`` ones; their number if it does not."""
    return pc.fill_null(pc.index_in(words, value_set=known), len(known)).to_numpy()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) for every word of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.table(pc.value_counts(words_of(batch.column(0)).flatten()).flatten(), ["word", "n"]))
            if sum(map(len, held)) > 2 * COUNTED_WORDS:
                held = [merged(held)]
                if len(held[0]) > COUNTED_WORDS:
                    yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    def merged(counts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Network:
    """Weights by name. Word ids are places in the list of frequent words; then come one for all others and one for the ends of a text."""

    words: int
    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, words: int, rng: np.random.Generator) -> Network:
        classes = -(-words // CLASS_WORDS) + 1
        shapes = {
            "embeddings": (words + 2, SIZE),
            "hidden": (len(CONTEXT) * SIZE, SIZE),
            "hidden_bias": (SIZE,),
            "classes": (classes, SIZE),
            "class_bias": (classes,),
            "outputs": (words, SIZE),
            "output_bias": (words,),
        }
        scale = {"embeddings": 0.3, "hidden": (len(CONTEXT) * SIZE) ** -0.5}
        return cls(words, {k: (rng.normal(size=s) * scale.get(k, 0)).astype(np.float32) for k, s in shapes.items()})

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_flat(self, values: np.ndarray) -> Network:
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(values.astype(np.float32), ends[:-1])
        return Network(self.words, {k: p.reshape(w.shape) for (k, w), p in zip(self.weights.items(), parts, strict=True)})

    def log_chances(self, around: np.ndarray, ids: np.ndarray, step: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """The log probability of each of ``ids`` given the ids ``around`` it. With ``step``, the sums of squared gradients, it also learns.

        Positions are columns, sorted by the class of their word, so that a class is a slice of them.
        """
        w, last = self.weights, len(self.weights["class_bias"]) - 1
        # Words are in order of frequency, and so are their classes; rare words share the last one.
        own = np.where(ids < self.words, ids // CLASS_WORDS, last).astype(np.int16)
        order = np.argsort(own, kind="stable")
        ids, own, at = ids[order], own[order], np.arange(len(ids))
        # What a neighbour adds to the hidden layer depends on its id and place alone, and the ids seen here are fewer than positions.
        seen = np.flatnonzero(np.bincount(around.ravel(), minlength=len(w["embeddings"])))
        number = np.zeros(len(w["embeddings"]), np.int64)
        number[seen] = np.arange(len(seen))
        around = number.take(around.take(order, axis=0))
        embeddings, mix = w["embeddings"][seen], w["hidden"].reshape(len(CONTEXT), SIZE, SIZE)
        added = embeddings @ mix
        added[0] += w["hidden_bias"]
        hidden, result = np.empty((SIZE, len(ids)), np.float32), np.empty(len(ids), np.float32)
        if step is not None:
            back, gradients = np.empty_like(hidden), {name: np.zeros_like(w[name]) for name in ("classes", "class_bias", "outputs", "output_bias")}
        for a in range(0, len(ids), BLOCK):
            part = slice(a, a + BLOCK)
            inner = added[0].take(around[part, 0], axis=0)
            for table, place in zip(added[1:], around[part].T[1:], strict=True):
                inner += table.take(place, axis=0)
            near = np.tanh(inner, out=inner).T
            hidden[:, part] = near
            chances, place = softmax(w["classes"] @ near, w["class_bias"]), (own[part], at[: len(inner)])
            result[part] = chances[place]
            if step is not None:
                chances[place] -= 1
                back[:, part] = w["classes"].T @ chances
                gradients["classes"] += chances @ inner
                gradients["class_bias"] += chances.sum(axis=1)
        edges = np.searchsorted(own, np.arange(last + 1, dtype=np.int16)).tolist()
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            if a == b:
                continue
            words = slice(k * CLASS_WORDS, (k + 1) * CLASS_WORDS)
            outputs, place = w["outputs"][words], (ids[a:b] - k * CLASS_WORDS, at[: b - a])
            within = softmax(outputs @ hidden[:, a:b], w["output_bias"][words])
            result[a:b] *= within[place]
            if step is not None:
                within[place] -= 1
                gradients["outputs"][words], gradients["output_bias"][words] = within @ hidden[:, a:b].T, within.sum(axis=1)
                back[:, a:b] += outputs.T @ within
        if step is not None:
            back *= 1 - hidden * hidden
            sums = summed_by_id(back, around, len(seen))
            gradients["hidden"] = (sums @ embeddings).reshape(SIZE, -1).T
            gradients["hidden_bias"] = back.sum(axis=1)
            gradients["embeddings"] = sums.T @ mix.transpose(2, 0, 1).reshape(-1, SIZE)
            for name, g in gradients.items():
                g /= len(ids) ** 0.5
                rows = seen if name == "embeddings" else slice(None)
                squares = step[name][rows] + g * g
                step[name][rows] = squares
                w[name][rows] -= RATE * g / np.sqrt(squares + 1e-6)
        logs = np.empty(len(ids))
        logs[order] = np.log(result + 1e-30)
        return logs


def softmax(x: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probabilities per column."""
    x += bias[:, None]
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x *= 1 / x.sum(axis=0)
    return x


def summed_by_id(rows: np.ndarray, around: np.ndarray, n: int) -> np.ndarray:
    """Each of ``rows``, one value per position, summed by place and id of the neighbours: a row per row and place, a column per id."""
    sums, places = np.empty((len(rows), len(CONTEXT), n), np.float32), np.ascontiguousarray(around.T)
    for into, row in zip(sums, rows, strict=True):
        row = row.astype(np.float64)  # once, not for each sum
        for place, ids in enumerate(places):
            into[place] = np.bincount(ids, row, n)
    return sums.reshape(-1, n)


def positions(texts: pa.Array | Sequence[list[bytes]], known: pa.Array | Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words of all texts in a row and, for each, the ids around it.

    Words that are not ``known`` have the id after the last, and beyond a text's ends lies the one after that.
    """
    texts, known = pa.array(texts, pa.list_(pa.binary())), pa.array(known, pa.binary())
    sizes, gap = sizes_of(texts), max(map(abs, CONTEXT))
    ids = places_in(known, texts.flatten()).astype(np.int64)
    at = np.arange(len(ids)) + gap * (np.repeat(np.arange(len(texts)), sizes) + 1)
    padded = np.full(len(ids) + gap * (len(texts) + 1), len(known) + 1)
    padded[at] = ids
    return ids, padded[at[:, None] + np.array(CONTEXT)]


def trained_network(texts: DataFrame, frequent: Sequence[bytes], seed: int) -> Network:
    """The average of networks that the tasks train on all their texts."""
    start, known = Network.initial(len(frequent), np.random.default_rng(seed)), pa.array(frequent, pa.binary())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n = start.with_flat(start.flat().copy()), 0
        step = {k: np.zeros_like(w) for k, w in network.weights.items()}
        for batch in batches:
            ids, around = positions(words_of(batch.column(0)), known)
            for a in range(0, len(ids), BATCH):
                network.log_chances(around[a : a + BATCH], ids[a : a + BATCH], step)
            n += len(ids)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([network.flat()], pa.list_(pa.float32())), pa.array([float(n)])], ["weights", "n"])

    copies = texts.select("text").mapInArrow(fit, "weights array<float>, n double")
    mean = copies.select(vector_to_array(Summarizer.mean(array_to_vector("weights"), F.col("n"))).alias("mean")) if frequent else None
    found = mean.first().mean if mean is not None else None
    return start.with_flat(np.array(found)) if found else start


def _scored(network: Network, frequent: Sequence[bytes], log_shares: dict[bytes, float]):
    known, listed = pa.array(frequent, pa.binary()), pa.array(log_shares, pa.binary())
    shares = np.array([*log_shares.values(), 0.0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words_of(batch.column("text"))
            ids, around = positions(texts, known)
            sizes = sizes_of(texts)
            # Positions that agree in their word and all words around it are scored once, in the order of their words.
            key = ids
            for place in around.T:
                key = key * (len(known) + 2) + place
            different, where = np.unique(key, return_inverse=True)
            chosen, logs = np.empty(len(different), np.int64), np.empty(len(different))
            chosen[where] = np.arange(len(ids))
            for a in range(0, len(chosen), SCORED):
                part = chosen[a : a + SCORED]
                logs[a : a + SCORED] = network.log_chances(around[part], ids[part])
            owner, total = np.repeat(np.arange(len(texts)), sizes), np.zeros(len(texts))
            total += np.bincount(owner, logs[where], len(total))
            other = ids == len(known)
            words, owner = texts.flatten().filter(pa.array(other)), owner[other]
            places = places_in(listed, words)
            total += np.bincount(owner, shares[places], len(total))
            left = places == len(listed)
            rare = pa.table([owner[left], words.filter(pa.array(left))], ["text", "word"])
            rare = rare.group_by(["text", "word"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
            ends = np.searchsorted(rare["text"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
            pairs = pa.table([rare["word"], rare["count_all"].cast(pa.int32())], ["word", "times"]).to_struct_array().combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(total), pa.ListArray.from_arrays(pa.array(ends), pairs)],
                ["doc_id", "words", "known", "rare"],
            )

    return score


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of all documents."""
    return score_texts(read_table(spark, root, "documents"))
