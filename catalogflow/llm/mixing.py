"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.session import ensure_checkpoint_dir

#: A word of a text, by which documents and sources are measured.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEEDS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most: float) -> DataFrame:
    """Share ``total_share`` of all words among sources by weight, none above ``most`` times its own size.

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, take the weights in turn.  What a source can't take
    goes to the others by weight: sources fill up in order of size per weight,
    so one pass of running sums over the rows per source finds all that are full.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("_room_per_weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    choice = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.col("_budget") - F.coalesce(F.sum("_room").over(filling), F.lit(0.0))) / (
        F.col("_weights") - F.coalesce(F.sum("_weight").over(filling), F.lit(0.0))
    )
    return (
        sizes.withColumn("_weight", choice[(F.row_number().over(ordered) - 1) % len(weights)])
        .withColumn("_room", F.col("source_size") * F.lit(float(most)))
        .withColumn("_room_per_weight", F.col("_room") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * total_share)
        .withColumn("_weights", F.sum("_weight").over(everything))
        .withColumn("_level", level)
        .withColumn("_full", F.col("_room_per_weight") <= F.col("_level"))
        .withColumn("_shared", F.min(F.when(~F.col("_full"), F.struct("_room_per_weight", "_level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("_full"), F.col("_room"))
            .otherwise(F.least("_room", F.col("_weight") * F.col("_shared._level")))
            .alias("target"),
        )
    )


def _copies(rate: Column, seed: Column | int, key: Column, most: float) -> Column:
    """floor(rate), plus one if the document's hash under ``seed`` falls below the fraction."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return F.least(F.floor(rate) + (draw < rate - F.floor(rate)).cast("long"), F.lit(int(most)))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most: int = MAX_REPEATS,
    seeds: int = SEEDS,
) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) enters the mix.

    A source's repetition rate is its target over its size in words.  Each
    document is taken floor(rate) times, and once more if its hash, seeded,
    falls below the fraction.  ``seeds`` such draws are summed per source in the
    same pass, and each source keeps the draw that lands nearest its target.
    Equal rows draw alike, reruns agree, and a source whose texts hold no word
    has the rate 0.  Returns row (all input columns as a struct), size,
    source_size, target, copies.
    """
    text_key = F.xxhash64("row.doc_id", "row.text")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), text_key.alias("key")
    )
    ensure_checkpoint_dir(docs.sparkSession)
    thin = rows.select(F.col("row.source").alias("source"), "size", "key").checkpoint()
    sizes = thin.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    targets = tables.sized_side(targets.checkpoint())
    drawn = (
        thin.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .groupBy(F.col("t.source").alias("source"), "target")
        .agg(*[F.sum(F.col("size") * _copies(F.col("rate"), s, F.col("key"), most)).alias(f"_{s}") for s in range(seeds)])
    )
    nearest = reduce(F.least, [F.struct(F.abs(F.col(f"_{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(seeds)])
    seeded = drawn.select("source", nearest["seed"].alias("seed"))
    plan = (
        targets.alias("t")
        .join(seeded.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
        .select("t.source", "source_size", "target", "rate", "seed")
        .checkpoint()
    )
    return (
        rows.join(tables.sized_side(plan), F.col("row.source").eqNullSafe(plan["source"]), "left")
        .select("row", "size", "source_size", "target", _copies(F.col("rate"), F.col("seed"), F.col("key"), most).alias("copies"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    return mix_sources(tables.documents(spark, tables_dir).select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
