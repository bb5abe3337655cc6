"""Search the stored catalog by keywords through an inverted word index.

The index is written once as tables: ``postings`` (word, dataset_id, times,
length), ordered by word so that a search reads only the files and row groups
that may hold its words, and ``totals`` (one row).  Further searches read these
tables and never the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.session import new_run_dir
from catalogflow.sources import tables

SAMPLE_QUERIES = ("water supply", "household toilets", "road survey 2015", "मासिक विवरण")
SEARCHED = ("title", "tags", "description")
#: How much a word's repeats count, and how much a text's length counts, as usual for BM25.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Lower-cased runs of letters, combining marks and decimal digits of any script, repeats kept."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def build_index(catalog: DataFrame, path: str) -> None:
    """Write the word index of ``catalog`` (dataset_id and the searched columns) to the new folder ``path``."""
    own = catalog.select("dataset_id", words(F.concat_ws("\n", *SEARCHED)).alias("words")).withColumn("length", F.size("words"))
    postings = own.select("dataset_id", "length", F.explode("words").alias("word")).groupBy("word", "dataset_id").agg(
        F.count("*").alias("times"), F.first("length").alias("length")
    )
    postings.repartitionByRange("word", "dataset_id").sortWithinPartitions("word").write.parquet(f"{path}/postings")
    own.agg(F.count("*").alias("datasets"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, index: str, queries: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` datasets of an index that match each query best: query, rank, dataset_id, score.

    Datasets with any of a query's words are ranked by BM25 over its distinct
    words, scores rounded to six decimals, ties by dataset_id.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    wanted = sorted({r.word for r in asked.select("word").collect()})
    found = spark.read.parquet(f"{index}/postings").where(F.col("word").isin(wanted))
    rarity = found.groupBy("word").agg(F.count("*").alias("having"))
    totals = F.broadcast(spark.read.parquet(f"{index}/totals"))
    weighted = F.broadcast(asked.join(rarity, "word").crossJoin(totals))  # one row per word asked for
    having, times = F.col("having"), F.col("times")
    weight = F.log(1 + (F.col("datasets") - having + 0.5) / (having + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    part = weight * (SATURATION + 1) * times / (times + damping)
    scored = found.join(weighted, "word").groupBy("query", "dataset_id").agg(F.round(F.sum(part), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "dataset_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "dataset_id", "score")


def catalog_search(spark: SparkSession, tables_dir: str, queries: Sequence[str] = SAMPLE_QUERIES, k: int = 20) -> DataFrame:
    """Index the stored catalog and search it."""
    index = new_run_dir(spark, "search")
    build_index(tables.catalog_snapshot(spark, tables_dir), index)
    return search(spark, index, queries, k)
