"""Topics of word counts: latent Dirichlet allocation by variational inference over whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

TOLERANCE = 1e-3  # mean change of a text's topic weights at which its inference ends
BLOCK_CELLS = 1 << 14  # words times texts inferred together, so that a block stays in the processor's cache
BLOCK_TEXTS = 1024
TASK_TEXTS = 10_000  # fewer are not worth a task of their own


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for positive x, to some six digits: four steps up the recurrence, then the asymptotic series."""
    c = x * (x + 3) + 1
    below = (4 * x + 6) * c / (c * c - 1)  # 1/x + 1/(x+1) + 1/(x+2) + 1/(x+3)
    y = x + 3.5
    z = 1 / y
    return (y + z * (1 / 24 - z * z * (37 / 5760))) * np.exp(-below)


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of digamma for positive x."""
    y = x + 6
    z = 1 / (y * y)
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42))


def _improve(weights: np.ndarray, chances: np.ndarray, counts: np.ndarray, prior: np.ndarray, reach: float):
    """Topic weights (topics x texts) after three cycles of inference, and which texts still change.

    ``chances`` are topics x words x texts.  Each cycle makes three steps of the
    fixed-point iteration and extrapolates from them by up to ``reach`` times
    their length, which takes far fewer steps than plain repetition.
    """

    def step(weights):
        shares = exp_digamma(weights)
        found = counts / (np.einsum("kwt,kt->wt", chances, shares) + 1e-30)
        return shares * np.einsum("kwt,wt->kt", chances, found) + prior

    for _ in range(3):
        first = step(weights)
        second = step(first)
        third = step(second)
        move, last = second - first, third - second
        bend = last - move
        moving = np.abs(last).sum(0) > TOLERANCE * len(weights)
        size = np.sqrt(np.einsum("kt,kt->t", move, move) / (np.einsum("kt,kt->t", bend, bend) + 1e-30)).clip(1, reach)
        far = first + size * (2 * move + size * bend)
        # no weight falls below its prior; where the extrapolation does, the plain step stands
        weights = np.where(moving & (far >= prior).all(0), far, third)
    return weights, moving


def infer(starts: np.ndarray, words: np.ndarray, counts: np.ndarray, chances: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights (topics x texts) of texts whose words and counts lie between consecutive ``starts``.

    Texts of like length are inferred together.  Those that still change after a
    few cycles go on in new blocks, so that slow texts hold up no others.  Most
    settle in single precision; the rest goes on in double precision and at last
    in plain steps, which always converge.
    """
    lengths = np.diff(starts)
    weights = np.repeat(prior[:, None], len(lengths), axis=1)  # what a text without words keeps
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    weights[:, pending] = 1
    rounds = 0
    while len(pending):
        if rounds in (0, 20):
            near, times, floor = (a.astype(np.float64 if rounds else np.float32) for a in (chances, counts, prior[:, None]))
        left, at = [], 0
        while at < len(pending):
            width = lengths[pending[at]]
            block = pending[at : at + min(BLOCK_TEXTS, max(BLOCK_CELLS // width, 1))]
            at += len(block)
            place = np.arange(width)[:, None]
            inside = place < lengths[block]
            cells = np.where(inside, starts[block] + place, 0)
            weights[:, block], moving = _improve(
                weights.take(block, axis=1).astype(near.dtype), near.take(words[cells], axis=1), times[cells] * inside, floor,
                np.inf if rounds < 50 else 1,
            )
            left.append(block[moving])
        pending = np.concatenate(left)
        rounds += 1
    return weights


def _texts(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """starts, words and counts of sparse count vectors, as ``infer`` takes them."""
    words, counts = vectors.field("indices"), vectors.field("values")
    starts = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return starts, words.flatten().to_numpy(), counts.flatten().to_numpy()


def _chances(weights: np.ndarray) -> np.ndarray:
    """Each topic's expected chance of each word."""
    return exp_digamma(weights) / exp_digamma(weights.sum(1, keepdims=True))


def _evidence(texts: DataFrame, chances: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """One pass over all texts: topics x (words + 1), each topic's share in every word and, last, its summed log share."""
    topics, size = chances.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((topics, size + 1))
        for batch in batches:
            starts, words, counts = _texts(batch.column("features"))
            known, words = np.unique(words, return_inverse=True)
            near = chances.take(known, axis=1)
            weights = infer(starts, words, counts, near, prior)
            shares = exp_digamma(weights) / exp_digamma(weights.sum(0))
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            found = counts / (sum(near[t][words] * shares[t][text] for t in range(topics)) + 1e-100)
            for t in range(topics):
                total[t, known] += near[t] * np.bincount(words, shares[t][text] * found, len(known))
            total[:, size] += np.log(shares).sum(1)
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], ["word", *names])

    names = [f"t{t}" for t in range(topics)]
    parts = texts.mapInArrow(count, ", ".join(["word long", *[f"{name} double" for name in names]]))
    sums = parts.groupBy("word").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    total = np.zeros((topics, size + 1))
    total[:, sums["word"].to_numpy()] = [sums[name].to_numpy() for name in names]
    return total


def _better_prior(prior: np.ndarray, log_share: np.ndarray, texts: int, rate: float) -> np.ndarray:
    """One Newton step of the topics' prior towards the mean log share of each topic."""
    slope = texts * (np.log(exp_digamma(prior.sum())) - np.log(exp_digamma(prior)) + log_share)
    curve = -texts * trigamma(prior)
    shift = (slope / curve).sum() / (1 / (texts * trigamma(prior.sum())) + (1 / curve).sum())
    changed = prior - rate * (slope - shift) / curve
    return changed if (changed > 0).all() else prior


def learn(vectors: DataFrame, k: int, max_iter: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Word weights (topics x words) and priors of ``k`` topics of the sparse count vectors in ``features``.

    Every iteration infers the topics of all texts and moves the word weights
    towards what they show.  The start, the step sizes and the learned priors are
    those of Spark's online LDA with full batches.  The driver holds one weight
    per topic and word; texts stay in their tasks.
    """
    start = LDA(k=k, maxIter=0, seed=seed, optimizer="online").fit(vectors.limit(1))
    weights, prior = start.topicsMatrix().toArray().T, np.full(k, 1 / k)
    n = vectors.count()
    tasks = min(n // TASK_TEXTS + 1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = vectors.select("features").repartition(tasks).persist()
    for i in range(1, max_iter + 1):
        rate = (1 + i) ** -0.51
        found = _evidence(texts, _chances(weights), prior)
        weights = (1 - rate) * weights + rate * (found[:, :-1] + 1 / k)
        prior = _better_prior(prior, found[:, -1] / n, n, rate)
    texts.unpersist()
    return weights, prior


def label(vectors: DataFrame, weights: np.ndarray, prior: np.ndarray) -> DataFrame:
    """dataset_id, the strongest topic of its text and that topic's share; null for a text without words."""
    chances = _chances(weights)

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, words, counts = _texts(batch.column("features"))
            known, words = np.unique(words, return_inverse=True)
            found = infer(starts, words, counts, chances.take(known, axis=1), prior)
            empty = np.diff(starts) == 0
            topic = pa.array(found.argmax(0), pa.int32(), mask=empty)
            weight = pa.array(found.max(0) / found.sum(0), mask=empty)
            yield pa.RecordBatch.from_arrays([batch.column("dataset_id"), topic, weight], ["dataset_id", "topic", "weight"])

    schema = StructType([vectors.schema["dataset_id"], StructField("topic", IntegerType()), StructField("weight", DoubleType())])
    return vectors.select("dataset_id", "features").mapInArrow(strongest, schema)
