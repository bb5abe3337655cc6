"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.session import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = links.union(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    around = both.groupBy(F.col("child").alias("vertex")).agg(F.min("parent").alias("smallest"))
    return (
        both.where(F.col("parent") > F.col("child"))
        .join(around, F.col("child") == F.col("vertex"))
        .select(F.col("parent").alias("child"), F.least("smallest", "vertex").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("child").alias("vertex")).agg(F.min("parent").alias("smallest"))
    return (
        links.join(smallest, F.col("child") == F.col("vertex"))
        .where(F.col("parent") != F.col("smallest"))
        .select(F.col("parent").alias("child"), F.col("smallest").alias("parent"))
        .union(smallest)
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns src, dst) with the smallest vertex of its component.

    Large-star and small-star steps alternate until no link changes; then every
    vertex hangs directly on its component's smallest one.  Rounds grow with the
    logarithm of the longest chain, and there is no limit on them.  Each round is
    checkpointed to the shared checkpoint folder, so lineage stays one round
    long.  Returns vertex, component; a vertex without an edge to another one is
    left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
        .distinct()
        .checkpoint()
    )
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("child", "parent")), F.bit_xor(F.xxhash64("parent", "child")))
    before = links.agg(state).first()[0]
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = links.agg(state).first()[0]
        if after == before:
            break
        before = after
    roots = links.select(F.col("parent").alias("vertex"), F.col("parent").alias("component")).distinct()
    return links.select(F.col("child").alias("vertex"), F.col("parent").alias("component")).union(roots)
