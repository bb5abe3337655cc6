"""Near-duplicate titles: exact Jaccard similarity join with prefix filtering.

Two word sets A and B with Jaccard(A, B) >= t must share at least one of the
first ``|A| - ceil(t * |A|) + 1`` words of A when every set lists its words in
one global order (rarest first).  Each distinct word set therefore emits only
its prefix words; sets meeting on a prefix word become candidates, pass a
length filter and a positional filter and are verified with the exact
Jaccard value.  No candidate is
dropped without that exact test, and rare-first ordering keeps the per-word
candidate groups small.  Titles with identical word sets are grouped first,
so the join runs over distinct sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.text import word_set
from catalogflow.operators.graph import connected_components


def title_sets(table: DataFrame) -> DataFrame:
    """dataset_id and set_key (the sorted, '\\u0001'-joined word set) of non-empty titles."""
    words = F.array_sort(word_set(F.col("title")))
    return table.select("dataset_id", words.alias("words")).where(F.size("words") > 0).select(
        "dataset_id", "words", F.array_join("words", "\u0001").alias("set_key")
    )


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of distinct word sets (key_a < key_b) with Jaccard >= threshold, and the value.

    Prefix rows carry their set's words, so each candidate is scored right
    after the prefix join; pairs that share several prefix words are scored
    more than once and deduplicated after the threshold test, which keeps far
    fewer rows than deduplicating candidates first.
    """
    distinct = sets.select("set_key", "words").dropDuplicates(["set_key"])
    freq = distinct.select(F.explode("words").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("f"))
    tokens = distinct.select("set_key", "words", F.size("words").alias("n"), F.explode("words").alias("w"))
    order = Window.partitionBy("set_key").orderBy("f", "w")
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)).cast("int") + 1
    prefixes = (
        tokens.join(freq, "w")
        .withColumn("k", F.row_number().over(order))
        .where(F.col("k") <= prefix_len)
        .select("w", "set_key", "n", "k", "words")
    )
    a = prefixes.select("w", F.col("set_key").alias("key_a"), F.col("n").alias("n_a"), F.col("k").alias("k_a"),
                        F.col("words").alias("wa"))
    b = prefixes.select("w", F.col("set_key").alias("key_b"), F.col("n").alias("n_b"), F.col("k").alias("k_b"),
                        F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    jaccard = inter / (F.col("n_a") + F.col("n_b") - inter)
    # Positional bound: at the first word two sets share, their overlap is at
    # most 1 + the fewer words either has left, and Jaccard >= t needs an
    # overlap of t / (1 + t) * (n_a + n_b).  That first shared word lies in
    # both prefixes, so a similar pair always keeps at least one candidate;
    # the slack absorbs floating-point rounding at the boundary.
    reachable = (F.lit(1) + F.least(F.col("n_a") - F.col("k_a"), F.col("n_b") - F.col("k_b"))) * F.lit(
        1.0 + threshold
    ) >= F.lit(threshold) * (F.col("n_a") + F.col("n_b")) - F.lit(1e-9)
    return (
        a.join(b, "w")
        .where(
            (F.col("key_a") < F.col("key_b"))
            & (F.least("n_a", "n_b") >= F.lit(threshold) * F.greatest("n_a", "n_b"))
            & reachable
        )
        .select("key_a", "key_b", jaccard.alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
        .dropDuplicates(["key_a", "key_b"])
    )


def near_duplicate_pairs(table: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of datasets (id_a < id_b) whose title word sets have Jaccard >= threshold."""
    all_sets = title_sets(table)
    sets = all_sets.select("dataset_id", "set_key")
    sim = similar_sets(all_sets, threshold)
    # pairs across different similar sets
    left = sets.select(F.col("set_key").alias("key_a"), F.col("dataset_id").alias("x"))
    right = sets.select(F.col("set_key").alias("key_b"), F.col("dataset_id").alias("y"))
    across = sim.join(left, "key_a").join(right, "key_b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
    # pairs inside one word set (identical titles up to case and punctuation)
    same = (
        sets.alias("p")
        .join(sets.alias("q"), "set_key")
        .where(F.col("p.dataset_id") < F.col("q.dataset_id"))
        .select(F.col("p.dataset_id").alias("id_a"), F.col("q.dataset_id").alias("id_b"),
                F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(same)


def duplicate_groups(table: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Families of near-duplicate titles: connected components over similar pairs.

    Components are found over distinct word sets (identical sets are one
    vertex), then every dataset takes its set's family; group_id is the
    smallest dataset id of the family and group_size its member count.
    Datasets in no pair are left out.
    """
    all_sets = title_sets(table)
    sets = all_sets.select("dataset_id", "set_key")
    sim = similar_sets(all_sets, threshold)
    members = sets.groupBy("set_key").agg(F.count(F.lit(1)).alias("m"))
    self_edges = members.where(F.col("m") >= 2).select(F.col("set_key").alias("src"), F.col("set_key").alias("dst"))
    edges = sim.select(F.col("key_a").alias("src"), F.col("key_b").alias("dst"))
    comps = connected_components(edges)
    in_pairs = comps.select(F.col("vertex").alias("set_key"), "component").unionByName(
        self_edges.select(F.col("src").alias("set_key"), F.col("src").alias("component"))
    ).groupBy("set_key").agg(F.min("component").alias("component"))
    ds = sets.join(in_pairs, "set_key")
    family = ds.groupBy("component").agg(
        F.min("dataset_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return ds.join(family, "component").select("dataset_id", "group_id", "group_size")
