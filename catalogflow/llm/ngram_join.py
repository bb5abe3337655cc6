"""Join documents whose word shingles overlap, by chosen paths: recursive splits on sampled shared shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.llm.text import mixed, shingle_hashes
from catalogflow.operators.graph import connected_components
from catalogflow.session import ensure_checkpoint_dir, new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs at the similarity bound that must meet in a bucket.
RECALL = 0.99
#: Shingles that a set follows at each split, on average.
BRANCHES = 1.5
#: A bucket with more sets is split again, at most so many times.
SMALL_BUCKET = 256
SPLITS = 4
#: Average share of a set's shingles that the others in its bucket have, from which a split would not separate them.
ALIKE = 0.7
#: Sets that one task holds of a bucket that no split makes small.
BLOCK = 1024
_SEED = np.uint64(0x9E3779B97F4A7C15)


def runs_needed(recall: float, similarity: float, splits: int) -> int:
    """Independent runs after which a pair has met with the chance ``recall``, even if its buckets split each time.

    A pair at the bound shares at least ``similarity`` of its larger set, so it
    shares ``BRANCHES * similarity`` followed shingles on average.
    """
    meets = 1.0
    for _ in range(splits):
        meets = 1 - math.exp(-BRANCHES * similarity * meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def follow(shingles: np.ndarray, node: int | np.uint64) -> np.ndarray:
    """The nodes below ``node`` that a set reaches: one for each of its shingles whose hash there is low enough.

    The bound falls with the set's size, and the hash depends on the path
    alone, so similar sets follow mostly the same shingles.
    """
    hashes = mixed(shingles ^ np.uint64(node))
    share = min(BRANCHES / max(len(shingles), 1), 1.0)
    return mixed(hashes[hashes <= np.uint64(int(share * (2**64 - 2048)))] + _SEED)


def _shingle_sets(docs: DataFrame, runs: int) -> DataFrame:
    """Per document: its shingles (32 bits each), their hash, and the first nodes of every run."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = mixed(np.arange(1, runs + 1, dtype=np.uint64))
        for batch in batches:
            keys, sets, nodes = [], [], []
            for text in batch.column("text"):
                found = np.unique(shingle_hashes(text.as_py(), SHINGLE_WORDS) >> np.uint64(32))
                sets.append(found.astype("<u4").tobytes())
                keys.append(int(mixed(np.bitwise_xor.reduce(mixed(found + _SEED), keepdims=True) + np.uint64(len(found)))[0]) if len(found) else None)
                nodes.append(np.concatenate([follow(found, root) for root in roots]).view(np.int64) if len(found) else np.empty(0, np.int64))
            key = pa.array([None if k is None else k - (1 << 64) if k >> 63 else k for k in keys], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), key, pa.array(sets, pa.binary()), pa.array(nodes, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "key", "shingles", "nodes"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        read, f"doc_id {id_type}, text_key long, key long, shingles binary, nodes array<long>"
    )


def _with_crowds(members: DataFrame) -> DataFrame:
    """Add to each member of a node how many sets reach the node; members without another one are left out."""
    return members.join(members.groupBy("node").agg(F.count("*").alias("crowd")).where("crowd > 1"), "node")


def _split(crowded: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let each set in a crowded node follow its shingles to the nodes below.

    How much of a node stays together below it estimates how similar its sets
    are.  Returns the members of nodes whose sets are mostly alike, which no
    split separates, and the members of the nodes below the others.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, above, below = [], [], []
            for key, raw, nodes in zip(*(batch.column(c).to_pylist() for c in ("key", "shingles", "nodes"))):
                own = np.frombuffer(raw, "<u4").astype(np.uint64)
                for node in nodes:
                    reached = follow(own, np.int64(node).astype(np.uint64)).view(np.int64)
                    below.append(reached)
                    above.append(np.full(len(reached), node, np.int64))
                    keys.append(np.full(len(reached), key, np.int64))
            if keys:
                columns = [pa.array(np.concatenate(c)) for c in (keys, above, below)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "parent", "node"])

    reached = _with_shingles(crowded, sets).mapInArrow(descend, "key long, parent long, node long").checkpoint()
    below = _with_crowds(reached).checkpoint()
    parents = crowded.groupBy("node").agg(F.first("crowd").alias("before"))
    together = below.groupBy("parent").agg(F.sum("crowd").alias("met"))
    alike = (
        together.join(parents, F.col("parent") == F.col("node"))
        .where(F.col("met") >= ALIKE * BRANCHES * F.col("before") * F.col("before"))
        .select("parent")
        .checkpoint()
    )
    whole = crowded.join(alike, F.col("node") == F.col("parent"), "left_semi")
    return whole, below.join(alike, "parent", "left_anti").select("key", "node", "crowd")


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per set in ``members``: key, shingles, nodes and crowds (in the order of nodes)."""
    places = members.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("node", "crowd"))).alias("at"))
    first = sets.where("key is not null").groupBy("key").agg(F.min("row").alias("row"))
    wanted = tables.sized_side(places.join(first, "key").select("row", "at").checkpoint())
    return sets.join(wanted, "row").select("key", "shingles", F.col("at.node").alias("nodes"), F.col("at.crowd").alias("crowds"))


def _linked(members: list[dict], node: int, across: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each member to the others, and the smallest key that its links lead to.

    A pair that meets in several nodes counts in the smallest of them.  With
    ``across``, the members are of two blocks and only compared with the other one.
    """
    keys = np.array([m["key"] for m in members])
    side = np.array([m["side"] for m in members])
    sizes = np.array([len(m["shingles"]) // 4 for m in members])
    own = [frozenset(m["nodes"]) for m in members]
    tokens = np.unique(np.frombuffer(b"".join(m["shingles"] for m in members), "<u4"), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    links, low = np.zeros(len(members), np.int64), np.arange(len(members))
    here = np.zeros(tokens.max() + 1, np.int32)
    for i in range(len(members) - 1):
        mine = tokens[starts[i] : starts[i] + sizes[i]]
        here[mine] = 1
        shared = np.add.reduceat(here[tokens[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        here[mine] = 0
        near = shared >= similarity * (sizes[i] + sizes[i + 1 :] - shared) - 1e-9
        if across:
            near &= side[i + 1 :] != side[i]
        near = [j for j in np.flatnonzero(near) + i + 1 if min(own[i] & own[j]) == node]
        if near:
            links[i] += len(near)
            links[near] += 1
            joined = low[[i, *near]]
            low[np.isin(low, joined)] = joined[keys[joined].argmin()]
    return links, keys[low]


def _links(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all sets of each bucket; a bucket above ``BLOCK`` sets goes to tasks by pairs of blocks.

    Returns key, links, low: per set and bucket, one row if it has a link there.
    """
    blocks = F.ceil(F.col("at.crowds") / BLOCK).cast("int")
    mine = F.pmod(F.hash("key"), blocks)
    rows = (
        _with_shingles(buckets, sets)
        .select("key", "shingles", "nodes", F.explode(F.arrays_zip("nodes", "crowds")).alias("at"))
        .select("key", "shingles", "nodes", F.col("at.nodes").alias("node"), mine.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("key", "shingles", "nodes", "node", "side", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        found = {"key": [], "links": [], "low": []}
        for (node, a, b), members in groupby(stream, lambda r: (r["node"], r["a"], r["b"])):
            members = list(members)
            if len(members) > 1:
                links, low = _linked(members, node, a != b, similarity)
                for i in np.flatnonzero(links):
                    found["key"].append(members[i]["key"])
                    found["links"].append(int(links[i]))
                    found["low"].append(int(low[i]))
        yield pa.RecordBatch.from_pydict(found, schema=pa.schema([(c, pa.int64()) for c in found]))

    place = ["node", "a", "b"]
    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "key long, links long, low long")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Classes of documents of ``docs`` (doc_id, text) whose sets of five-word shingles have a Jaccard similarity of ``similarity``.

    Documents with the same shingles are one set.  Sets that follow the same
    sampled shingles meet in a bucket; crowded buckets split again, and the sets
    of the others are compared exactly.  No pair is written: each set gets the
    number of other sets it is linked to, and its class holds all that chains
    of links reach.

    Returns one row per input row: doc_id, text_key (hash of the text), class_key
    (of the class), class_id (its smallest doc_id) and n_links.  A text of fewer than
    five words is one shingle.  A null text or one without words is a class of its
    own: class_key is null, class_id its own doc_id, and it has no link.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = new_run_dir(spark, "shingle_sets")
    runs = runs_needed(recall, similarity, SPLITS)
    _shingle_sets(docs, runs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    sets = spark.read.parquet(path)
    first = sets.where("key is not null").select("key", F.explode("nodes").alias("node")).distinct()
    members = _with_crowds(first).select("key", "node", "crowd").checkpoint()
    buckets = members.where(F.col("crowd") <= SMALL_BUCKET)
    for _ in range(SPLITS - 1):
        crowded = members.where(F.col("crowd") > SMALL_BUCKET)
        if crowded.isEmpty():
            break
        whole, members = _split(crowded, sets)
        buckets = buckets.union(whole).union(members.where(F.col("crowd") <= SMALL_BUCKET))
    buckets = buckets.union(members.where(F.col("crowd") > SMALL_BUCKET))
    found = _links(buckets, sets, similarity).checkpoint()
    classes = connected_components(found.select(F.col("key").alias("src"), F.col("low").alias("dst")))
    counts = found.groupBy("key").agg(F.sum("links").alias("n_links"))
    linked = counts.join(classes, F.col("key") == F.col("vertex")).select("key", "n_links", "component")
    members = (
        sets.select("doc_id", "text_key", "key")
        .join(tables.sized_side(linked.checkpoint()), "key", "left")
        .withColumn("class_key", F.coalesce("component", "key"))
    )
    smallest = members.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return members.join(smallest, "class_key", "left").select(
        "doc_id",
        "text_key",
        "class_key",
        F.when(F.col("class_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class of near duplicates in ``docs``: the one with the smallest doc_id.

    Documents without words are in no class and stay.  Of rows with the same doc_id
    and text, with words or without, one stays.
    """
    found = similar_documents(docs).select("doc_id", "text_key", "class_key").checkpoint()
    classes = found.where("class_key is not null")
    identity = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = classes.groupBy("class_key").agg(F.min(identity).alias("kept"))
    dropped = classes.join(kept, "class_key").where(identity != F.col("kept")).select("doc_id", "text_key").distinct()
    dropped = tables.sized_side(dropped.checkpoint())
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).withColumn("key", F.xxhash64("row.text"))
    same = F.col("row.doc_id").eqNullSafe(dropped["doc_id"]) & (F.col("key") == dropped["text_key"])
    left = rows.join(dropped, same, "left_anti")
    if not found.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        left = left.withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "key"])
    return left.select("row.*")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return similar_documents(tables.documents(spark, tables_dir)).select("doc_id", "class_id", "n_links")
