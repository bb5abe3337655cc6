"""Search nearest vectors through a hierarchical navigable small-world graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.session import ensure_checkpoint_dir

NEAREST = 20
#: Vectors in the graph of one shard, and queries that are searched together.
SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
#: Neighbours of a vector in the lowest layer; the layers above have half as many.
LINKS = 32
#: Candidates that a search keeps while it builds the graph and while it answers.
BUILD_BEAM, SEARCH_BEAM = 64, 128
_BATCH = 256
_OPENED_AT_ONCE = 4


def _similarity(centres: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.matmul(others, centres[:, :, None])[:, :, 0]


class NeighbourGraph:
    """Layers of flat neighbour arrays over unit vectors, nearest by inner product.

    Vectors are ordered so that each layer holds the first ones.  Row i of a
    layer's array lists the neighbours of vector i; the number of vectors fills
    unused places.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> NeighbourGraph:
        """Insert the vectors layer by layer, in batches that search the graph so far together."""
        n = len(vectors)
        graph, size, sizes = cls(vectors, []), n, [n]
        while size > LINKS:
            size //= LINKS // 2
            sizes.append(size)
        for size in reversed(sizes):
            width = LINKS if size == n else LINKS // 2
            layer = np.full((n + 1, width), n, np.int32)
            start = 0
            while start < size:
                end = min(size, start + min(_BATCH, max(start, width)))
                graph._insert(layer, start, end)
                start = end
            graph.layers.append(layer[:size])
        return graph

    def _insert(self, layer: np.ndarray, start: int, end: int) -> None:
        new, n = np.arange(start, end), len(self.vectors) - 1
        mates = np.where(new[:, None] == new[None], n, new[None]).repeat(1, 0)
        candidates = mates
        if start:
            wanted = self.vectors[new]
            found = self._search(wanted, layer, self._entries(wanted, start), BUILD_BEAM)
            mates_near = self._nearest(new, mates, min(BUILD_BEAM // 2, mates.shape[1]))
            candidates = np.concatenate([found, mates_near], 1)
        chosen = self._choose(new, candidates, layer.shape[1])
        layer[new] = chosen
        to, source = chosen.ravel(), np.repeat(new, chosen.shape[1])
        to, source = to[to < n], source[to < n]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        centres, first, counts = np.unique(to, return_index=True, return_counts=True)
        back = np.full((len(centres), counts.max(initial=0)), n, np.int64)
        back[np.repeat(np.arange(len(centres)), counts), np.arange(len(to)) - np.repeat(first, counts)] = source
        for part in range(0, len(centres), 4 * _BATCH):
            some = slice(part, part + 4 * _BATCH)
            both = np.concatenate([layer[centres[some]], back[some]], 1)
            layer[centres[some]] = self._choose(centres[some], both, layer.shape[1])

    def _nearest(self, centres: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest candidates of each centre, nearest first, each once."""
        n = len(self.vectors) - 1
        candidates = np.sort(candidates, 1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = n
        near = np.where(candidates < n, _similarity(self.vectors[centres], self.vectors[candidates]), -np.inf)
        return np.take_along_axis(candidates, np.argsort(-near, 1, kind="stable")[:, :count], 1)

    def _choose(self, centres: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
        """Neighbours that lead in different directions: nearer to the centre than to any chosen before, then the nearest others."""
        n = len(self.vectors) - 1
        candidates = self._nearest(centres, candidates, 2 * count)
        if candidates.shape[1] < count:
            candidates = np.pad(candidates, ((0, 0), (0, count - candidates.shape[1])), constant_values=n)
        points = self.vectors[candidates]
        near = np.where(candidates < n, _similarity(self.vectors[centres], points), -np.inf)
        among = np.matmul(points, points.transpose(0, 2, 1))
        kept = np.zeros(candidates.shape, bool)
        for i in range(candidates.shape[1]):
            kept[:, i] = near[:, i] > np.where(kept, among[:, i], -np.inf).max(1)
        order = np.argsort(~kept, 1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, order, 1)

    def _entries(self, wanted: np.ndarray, size: int) -> np.ndarray:
        entries = np.zeros((len(wanted), 1), np.int64)
        for layer in self.layers:
            if len(layer) <= size:
                entries = self._search(wanted, layer, entries, 4)
        return np.where(entries < size, entries, 0)

    def _search(self, wanted: np.ndarray, layer: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
        """The ``beam`` nearest vectors found for each wanted one from its entries, all queries in step."""
        n, answer = len(self.vectors) - 1, np.full((len(wanted), beam), len(self.vectors) - 1, np.int64)
        rows, seen = np.arange(len(wanted)), np.zeros((len(wanted), n + 1), bool)
        seen[:, n] = True
        found, near, opened = np.full((len(wanted), beam), n, np.int64), np.full((len(wanted), beam), -np.inf, np.float32), np.ones((len(wanted), beam), bool)
        fresh = entries
        while len(rows):
            fresh = np.sort(fresh, 1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
            fresh[seen[rows[:, None], fresh]] = n
            seen[rows[:, None], fresh] = True
            score = np.where(fresh < n, _similarity(wanted[rows], self.vectors[fresh]), np.float32(-np.inf))
            all_near = np.concatenate([near, score], 1)
            top = np.argpartition(-all_near, beam - 1, 1)[:, :beam]
            near = np.take_along_axis(all_near, top, 1)
            found = np.take_along_axis(np.concatenate([found, fresh], 1), top, 1)
            opened = np.take_along_axis(np.concatenate([opened, fresh == n], 1), top, 1)
            done = opened.all(1)
            if done.any():
                order = np.argsort(-near[done], 1, kind="stable")
                answer[rows[done]] = np.take_along_axis(found[done], order, 1)
                rows, near, found, opened = rows[~done], near[~done], found[~done], opened[~done]
            if len(rows):
                waiting = np.where(opened, np.float32(-np.inf), near)
                step = np.argpartition(-waiting, min(_OPENED_AT_ONCE, beam) - 1, 1)[:, : min(_OPENED_AT_ONCE, beam)]
                node = np.where(np.take_along_axis(opened, step, 1), n, np.take_along_axis(found, step, 1))
                np.put_along_axis(opened, step, True, 1)
                spread = np.full((*node.shape, layer.shape[1]), n, np.int64)
                spread[node < n] = layer[node[node < n]]
                fresh = spread.reshape(len(rows), -1)
        return answer

    def nearest(self, wanted: np.ndarray, count: int) -> np.ndarray:
        """Places of about the ``count`` nearest vectors of each wanted one, nearest first; len(vectors) fills the rest."""
        answers = []
        for at in range(0, len(wanted), _BATCH):
            part = wanted[at : at + _BATCH]
            entries = self._entries(part, len(self.layers[-2]) if len(self.layers) > 1 else 1)
            answers.append(self._search(part, self.layers[-1], entries, max(SEARCH_BEAM, count))[:, :count])
        return np.concatenate(answers)


def _usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and not zeros only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def _of_one_length(vectors: np.ndarray) -> np.ndarray:
    """Scale by the longest vector and add a component that gives all one length, so that the largest inner product is the nearest."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
    return np.concatenate([scaled, rest[:, None]], 1).astype(np.float32)


def _build(shards: DataFrame) -> DataFrame:
    """One row per shard: its vectors, their size and ids, and the graph's neighbour arrays, as bytes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for shard in np.unique(rows.column("shard")) if rows else ():
            own = rows.filter(pa.array(rows.column("shard").to_numpy() == shard))
            ids = own.column("ids").to_pylist()
            vectors = np.array(own.column("vector").to_pylist(), np.float64)
            graph = NeighbourGraph.build(_of_one_length(vectors))
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": [shard],
                    "size": pa.array([vectors.shape[1]], pa.int32()),
                    "ids": [ids],
                    "vectors": [vectors.tobytes()],
                    "layers": [[layer.tobytes() for layer in graph.layers]],
                }
            )

    return shards.mapInArrow(build, "shard string, size int, ids array<array<long>>, vectors binary, layers array<binary>")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query, but for the query's own row.

    ``vectors`` and ``queries`` have vec_id and embedding.  Equal vectors are one
    point with its smallest ids, which is enough for exact ties.  Points are dealt
    to shards, each with a graph of its own; blocks of queries search every shard
    of vectors with as many components, and the best of all these shards stay.  A
    shard holds vectors of similar length only, since beside a far longer one the
    others could not be told apart.  Vectors that are null, zero, or hold a null or
    non-finite component take no part.  Returns query_id, rank, vec_id and score,
    nearest first, ties by vec_id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    clean = lambda df: (
        df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(_usable(F.col("vector"))).withColumn("size", F.size("vector"))
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # lengths from about 0.7 to 1.4 times a power of two; the bounds hold those too small or large for a double
    band = F.round(F.greatest(F.least(F.coalesce(F.log2(norm), F.lit(-1100.0)), F.lit(1100.0)), F.lit(-1100.0))).cast("int")
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        clean(vectors)
        .withColumn("n", F.row_number().over(by_vector))
        .where(F.col("n") <= count + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select("vector", "ids", F.size("vector").alias("size"), band.alias("band"))
        .checkpoint()
    )
    kinds = distinct.groupBy("size", "band").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("parts")).checkpoint()
    shards = kinds.agg(F.sum("parts")).first()[0] or 1
    shard = F.concat_ws("/", "size", "band", F.pmod(F.xxhash64("vector"), "parts"))
    dealt = distinct.join(tables.sized_side(kinds), ["size", "band"]).select(shard.alias("shard"), "vector", "ids")
    index = _build(dealt.repartition(shards, "shard")).checkpoint()
    asked = clean(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = asked.groupBy("size", "block").agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("queries"))
    everywhere = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, ["size", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for one in range(batch.num_rows) for row in batch.slice(one, 1).to_pylist()):
            own = np.frombuffer(row["vectors"]).reshape(len(row["ids"]), row["size"])
            layers = [np.frombuffer(raw, np.int32) for raw in row["layers"]]
            layers = [flat.reshape(-1, LINKS if i == len(layers) - 1 else LINKS // 2) for i, flat in enumerate(layers)]
            graph = NeighbourGraph(_of_one_length(own), layers)
            asked = np.array(row["queries"])
            wanted = np.pad(asked / np.linalg.norm(asked, axis=1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
            found = {"query_id": [], "vec_id": [], "score": []}
            for query, vector, places in zip(row["query_ids"], asked, graph.nearest(wanted, count + 1)):
                places = places[places < len(own)]
                for place, score in zip(places, own[places] @ vector):
                    others = [i for i in row["ids"][place] if i != query]
                    found["vec_id"] += others
                    found["query_id"] += [query] * len(others)
                    found["score"] += [float(score)] * len(others)
            yield pa.RecordBatch.from_pydict(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        everywhere.repartition(shards * blocks, "shard", "block")
        .mapInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = tables.embeddings(spark, tables_dir)
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
