"""Tell toxic texts by comparing two Kneser-Ney models of the characters in words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.llm.text import slices, words

#: Bytes in an n-gram; n-grams of up to SHARED bytes have the same counts for both classes.
ORDER, SHARED = 4, 2
DISCOUNT = 0.75
#: A word's log-likelihood ratio counts by what it has above this, so that many ordinary words don't outweigh a few toxic ones.
LEAST_RATIO = 1.5
#: Words of one stretch of a text, and words added to a stretch's length, so that one word alone is weak evidence.
STRETCH_WORDS, EXTRA_WORDS = 256, 100
#: Excess log-likelihood ratio per word that counts as half of the strongest evidence.
HALF = 0.02
TOXIC_SCORE = 0.3
#: At most so many labelled documents of each class fit the curve from evidence to score; all others are counted.
CURVE_DOCUMENTS = 1000
#: Word scores that a task remembers.
REMEMBERED_WORDS = 500_000
_START, _END = np.uint64(1), b"\x02"


def _grams(some_words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` bytes up to each byte of each word and its end, as one number; and the word's index."""
    ended = [word + _END for word in some_words]
    sizes = np.array([len(word) for word in ended])
    flat = np.frombuffer(b"".join(ended), np.uint8).astype(np.uint64)
    row = np.repeat(np.arange(len(ended)), sizes)
    inside = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = flat.copy()
    for back in range(1, ORDER):
        before = np.concatenate([np.full(back, _START), flat[:-back]])[: len(flat)]
        grams |= np.where(inside >= back, before, _START) << np.uint64(8 * back)
    return grams, row


def _last(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * n) - 1)


def _value(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


class _Level:
    """Counts of n-grams of one length, and totals and numbers of followers of what stands before the last byte."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, n: int) -> None:
        self.n = n
        self.grams, place = np.unique(grams[counts > 0], return_inverse=True)
        self.counts = np.bincount(place, counts[counts > 0], len(self.grams))
        self.contexts, place = np.unique(self.grams >> np.uint64(8), return_inverse=True)
        self.totals = np.bincount(place, self.counts, len(self.contexts))
        self.followers = np.bincount(place, minlength=len(self.contexts)).astype(float)

    def refine(self, chance: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Discounted counts, with the rest spread by the shorter n-grams' ``chance``."""
        grams = _last(grams, self.n)
        total = _value(self.contexts, self.totals, grams >> np.uint64(8))
        spread = DISCOUNT * _value(self.contexts, self.followers, grams >> np.uint64(8))
        own = np.maximum(_value(self.grams, self.counts, grams) - DISCOUNT, 0)
        return np.where(total > 0, (own + spread * chance) / np.maximum(total, 1), chance)


class ToxicityModel:
    """Two Kneser-Ney models over the bytes of words, with shared counts of short n-grams."""

    #: Slope and offset of the logistic curve from a text's evidence to its score.
    curve = (10.0, -5.0)

    def __init__(self, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> None:
        """``toxic`` and ``ordinary`` count each of the different ``grams`` in either class."""
        self.shared = []
        for n in range(1, SHARED + 1):
            longer = np.unique(_last(grams, n + 1))
            self.shared.append(_Level(_last(longer, n), np.ones(len(longer)), n))
        self.classes = [
            [_Level(_last(grams, n), counts, n) for n in range(SHARED + 1, ORDER + 1)] for counts in (toxic, ordinary)
        ]

    def word_scores(self, some_words: list[bytes]) -> np.ndarray:
        """How much likelier each word is in toxic texts, as a logarithm."""
        grams, row = _grams(some_words)
        distinct, place = np.unique(grams, return_inverse=True)
        chance = np.full(len(distinct), 1 / 256)
        for level in self.shared:
            chance = level.refine(chance, distinct)
        toxic = ordinary = chance
        for one, other in zip(*self.classes):
            toxic, ordinary = one.refine(toxic, distinct), other.refine(ordinary, distinct)
        return np.bincount(row, (np.log(toxic) - np.log(ordinary))[place], len(some_words))

    def evidence(self, texts: list[bytes | None], known: dict[bytes, float]) -> np.ndarray:
        """How much better the toxic model fits the most toxic stretch of each text, from 0 to 1.

        A whole text is cut into even stretches.  Their log-likelihood ratios are
        divided by their lengths, after taking off the logarithm of the number of
        stretches: among many, one fits well by chance.
        """
        split = [words(text) for text in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list({word for text in split for word in text} - known.keys())
        if new:
            known.update(zip(new, np.maximum(self.word_scores(new) - LEAST_RATIO, 0).tolist()))
        out = np.zeros(len(texts))
        for row, text in enumerate(split):
            if text:
                count = max(1, round(len(text) / STRETCH_WORDS))
                starts = np.arange(count) * len(text) // count
                ratios = np.add.reduceat(np.fromiter(map(known.__getitem__, text), float, len(text)), starts)
                out[row] = ((ratios - np.log(count)) / (np.diff(starts, append=len(text)) + EXTRA_WORDS)).max()
        return np.maximum(out, 0) / (np.maximum(out, 0) + HALF)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        slope, offset = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * evidence + offset, -50, 50)))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> ToxicityModel:
        """Fit the curve to labelled texts that the counts do not hold, by Newton steps with a weak prior."""
        if not 0 < toxic.sum() < len(toxic):
            return self
        x, prior = np.stack([evidence, np.ones(len(evidence))], 1), np.array(self.curve)
        at = prior.copy()
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(x @ at, -50, 50)))
            gradient = x.T @ (weights * (chance - toxic)) + 0.5 * (at - prior)
            slope = (x * (weights * chance * (1 - chance))[:, None]).T @ x + 0.5 * np.eye(2)
            at -= np.clip(np.linalg.solve(slope, gradient), -1, 1)
        self.curve = (float(max(at[0], 0.1)), float(at[1]))
        return self


def _judged(docs: DataFrame, name: str, judge: Callable[[list[bytes | None], dict[bytes, float]], np.ndarray]) -> DataFrame:
    """Replace the ``text`` of ``docs`` by a number called ``name``, which takes the place of a column of that name."""
    kept = [c for c in docs.columns if c not in ("text", name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in slices(batches, "text"):
            found = pa.array(judge(batch.column("text").to_pylist(), known))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=[*kept, name])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, F.col("text").cast("binary")).mapInArrow(run, f"{schema}`{name}` double")


def count_grams(toxic: Counter, ordinary: Counter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of counted words, and how often each stands in toxic and in ordinary ones."""
    vocabulary = list(toxic | ordinary)
    grams, row = _grams(vocabulary)
    distinct, place = np.unique(grams, return_inverse=True)
    counts = [np.bincount(place, np.array([own[word] for word in vocabulary], float)[row], len(distinct)) for own in (toxic, ordinary)]
    return distinct, *counts


def _gram_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram stands in the toxic and in the ordinary ones of ``texts`` (text, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = Counter(), Counter()
            for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
                counts[1 - toxic].update(words(text))
            if any(counts):
                columns = [pa.array(column.astype(np.int64)) for column in count_grams(*counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["gram", "toxic", "ordinary"])

    found = texts.select(F.col("text").cast("binary"), F.col("toxic").cast("int"))
    sums = [F.sum(c).alias(c) for c in ("toxic", "ordinary")]
    return found.mapInArrow(count, "gram long, toxic long, ordinary long").groupBy("gram").agg(*sums)


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = CURVE_DOCUMENTS) -> ToxicityModel | None:
    """Learn from the documents (doc_id, text) that ``labels`` (doc_id, toxic) marks 1 or 0.

    Seven in eight labelled documents, by hash of their id, are counted; the driver
    gets one row per different n-gram of four bytes, whatever the number of
    documents.  Of the others, at most ``most`` of each class fit the curve,
    weighted to the classes' true shares.  Returns None unless both classes have a
    word.
    """
    order = F.xxhash64("doc_id")
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    to_curve = F.pmod(order, F.lit(8)) == 0
    texts = docs.select("doc_id", "text")
    counts = _gram_counts(texts.join(tables.sized_side(marked.where(~to_curve)), "doc_id")).toPandas().sort_values("gram")
    if not counts["toxic"].any() or not counts["ordinary"].any():
        return None
    model = ToxicityModel(counts["gram"].to_numpy(np.uint64), *(counts[c].to_numpy(float) for c in ("toxic", "ordinary")))
    sample = [marked.where(to_curve & (F.col("toxic") == toxic)).orderBy(order, "doc_id").limit(most) for toxic in (0, 1)]
    chosen = texts.join(F.broadcast(sample[0].union(sample[1])), "doc_id").select("toxic", "text")
    tested = _judged(chosen, "evidence", model.evidence).toPandas().sort_values(["toxic", "evidence"])
    toxic = tested["toxic"].to_numpy()
    true = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    shares = np.array([true.get(c, 0) / max((toxic == c).sum(), 1) for c in (0, 1)])
    weights = shares[toxic] * len(toxic) / max(shares[toxic].sum(), 1)
    return model.calibrate(tested["evidence"].to_numpy(), toxic.astype(float), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Replace the ``text`` of ``docs`` by its ``score``, from 0 to 1, which takes the place of a column of that name.

    Whole texts are read.  A null text or one without words has the score of no
    evidence, and repeated rows have equal scores.  Without a model, every score
    is 0.
    """
    if model is None:
        return docs.drop("text").withColumn("score", F.lit(0.0))
    return _judged(docs, "score", lambda texts, known: model.score(model.evidence(texts, known)))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, bound: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``bound``, with all their columns."""
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(model.score(model.evidence(texts, known)) < bound))

    return docs.mapInArrow(keep, docs.schema)


def learned_model(spark: SparkSession, tables_dir: str) -> ToxicityModel | None:
    """The model learned from three of the four folds of the labelled documents."""
    labels = tables.labels(spark, tables_dir).where(tables.id_fold(F.col("doc_id"), 4) != 2)
    return train_toxicity(tables.documents(spark, tables_dir), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out of the training."""
    docs = tables.documents(spark, tables_dir)
    held_out = (tables.id_fold(F.col("doc_id"), 4) == 2).alias("held_out")
    scored = score_toxicity(docs.select("doc_id", held_out, "text"), learned_model(spark, tables_dir))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
