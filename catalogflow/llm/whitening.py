"""Whiten embedding vectors with covariances recovered from the variances of single dimensions and their sums."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables

COMPONENTS = 32
#: A component's variance below this share of the largest counts as none.
LEAST_SHARE = 1e-12
#: Steps per unit and shift of the whole numbers that vectors are rounded down to.
STEPS, SHIFT = 64, 1_000_000
#: Rounded entries stay within this, so that a block's sums are exact in 64 bits.
LARGEST = 1 << 32
_ROWS = 4096


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) as whole numbers ``x``: ``floor(64 * c) + 1000000`` of each entry c.

    Rows stay out whose vector is null or empty or holds a null, NaN or infinite
    entry.  Entries are held within 2**32 either way.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c * STEPS))) + SHIFT
    return vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", F.transform(entries, whole).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Matrices of the rows' vectors, one per number of dimensions, and the rows' ids."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("x")).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for at in range(0, len(rows), _ROWS):
                own = batch.take(pa.array(rows[at : at + _ROWS]))
                yield own.column("x").flatten().to_numpy().reshape(-1, size), own.column("vec_id")


def _summed(vectors: DataFrame, sums) -> dict[int, dict[int, int]]:
    """Add up over all rows the numbers that ``sums`` finds for each matrix, exactly, by number of dimensions and place.

    Every task adds up its own rows first, so the driver gets one number for each
    place, whatever the number of rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for x, _ in _blocks(batches):
            found[x.shape[1]] = found.get(x.shape[1], 0) + sums(x).astype(object)
        for size, totals in found.items():
            columns = [np.full(len(totals), size), np.arange(len(totals)), [str(total) for total in totals]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "place", "total"])

    parts = vectors.mapInArrow(add, "size long, place long, total string")
    out: dict[int, dict[int, int]] = {}
    for size, place, total in parts.groupBy("size", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        out.setdefault(size, {})[place] = int(total)
    return out


@dataclass
class Whitening:
    """What whitens vectors of one number of dimensions."""

    n: int
    sums: list[int]
    #: Columns are unit eigenvectors of the covariance, by falling variance.
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, in exact whole numbers."""
        small = self.n * (LARGEST + SHIFT) < 1 << 62
        return self.n * x.astype(np.int64 if small else object) - np.array(self.sums, np.int64 if small else object)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sums of squares of ``centred``, exactly; None beyond 64 bits."""
        apart = self.centred(x)
        if self.n * max(1, int(np.abs(apart).max(initial=0))) ** 2 * x.shape[1] >= 1 << 63:
            apart = apart.astype(object)
        return [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(1)]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Each row on every component, in standard deviations; NaN on components without variance."""
        spread = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return (self.centred(x).astype(float) / self.n) @ self.directions / spread


def _pairs(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size, 1)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn how to whiten ``vectors`` (vec_id, x), for each number of dimensions by itself.

    With v(i) the variance of dimension i and v(i, j) that of the sum of i and j,
    the covariance of i and j is (v(i, j) - v(i) - v(j)) / 2.  The squares of
    centred values are added up as whole numbers, so the covariances are exact
    until they become floating-point numbers.
    """
    first = _summed(vectors, lambda x: np.append(x.sum(0), len(x)))
    totals = {size: ([own[i] for i in range(size)], own[size]) for size, own in first.items()}
    middles = {size: np.array([round(total / n) for total in sums]) for size, (sums, n) in totals.items()}

    def squares(x: np.ndarray) -> np.ndarray:
        """Squares of each dimension and of the sum of each two, centred at the whole numbers next to the means."""
        size = x.shape[1]
        apart = x - middles[size]
        if len(x) * (2 * int(np.abs(apart).max())) ** 2 >= 1 << 63:
            apart = apart.astype(object)
        pairs = [((apart[:, i : i + 1] + apart[:, i + 1 :]) ** 2).sum(0) for i in range(size - 1)]
        return np.concatenate([(apart**2).sum(0), *pairs])

    out = {}
    for size, found in _summed(vectors, squares).items():
        sums, n = totals[size]
        rest = [total - n * int(middle) for total, middle in zip(sums, middles[size])]
        single = [n * found[i] - rest[i] ** 2 for i in range(size)]
        covariance = np.diag(np.array([v / n**2 for v in single]))
        for place, (i, j) in enumerate(zip(*map(np.ndarray.tolist, _pairs(size))), size):
            together = n * found[place] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (together - single[i] - single[j]) / (2 * n**2)
        variances, directions = np.linalg.eigh(covariance)
        order = np.argsort(-variances, kind="stable")[:components]
        kept = np.where(variances[order] > LEAST_SHARE * variances.max(), variances[order], 0.0)
        share = kept / np.trace(covariance) if kept.any() else kept
        out[size] = Whitening(n, sums, directions[:, order], kept, share)
    return out


def identity_errors(vectors: DataFrame, fitted: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of all whitened ``vectors`` (vec_id, x) is from the identity: its largest difference.

    Measured on the vectors themselves.  Components without variance don't count.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for x, _ in _blocks(batches):
            white = np.nan_to_num(fitted[x.shape[1]].whiten(x))
            found[x.shape[1]] = found.get(x.shape[1], 0) + white.T @ white / fitted[x.shape[1]].n
        for size, total in found.items():
            columns = [np.full(total.size, size), np.arange(total.size), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "place", "part"])

    parts = vectors.mapInArrow(products, "size long, place long, part double").groupBy("size", "place").agg(F.sum("part")).collect()
    covariances = {size: np.diag(-(own.variances > 0).astype(float)) for size, own in fitted.items()}
    for size, place, total in parts:
        covariances[size].ravel()[place] += total
    return {size: float(np.abs(difference).max(initial=0)) for size, difference in covariances.items()}


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding): one row per vector and component.

    All vectors that ``whole_vectors`` keeps are learned from, repeated rows as
    often as they stand there, each number of dimensions by itself.  ``whitened``
    is null on a component without variance, and ``deviation`` beyond 64 bits.
    Other columns are left out.  Returns vec_id, component, n, deviation,
    whitened, explained, identity_error.
    """
    whole = whole_vectors(vectors)
    fitted = fit(whole, components)
    errors = identity_errors(whole, fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, ids in _blocks(batches):
            own = fitted[x.shape[1]]
            white = own.whiten(x)
            rows, count = white.shape
            row = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(row),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, own.n)),
                    pa.array(own.deviations(x), pa.int64()).take(row),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(own.explained, rows)),
                    pa.array(np.full(rows * count, errors[x.shape[1]])),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(
        project, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components of all embeddings."""
    return whiten_vectors(tables.embeddings(spark, tables_dir))
