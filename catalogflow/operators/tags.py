"""Tag analytics over a catalog table: co-occurrence, yearly trends, tags that mark a sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.dates import year_of
from catalogflow.functions.text import clean_tag_pieces, strip_ws


def tag_sets(table: DataFrame) -> DataFrame:
    """dataset_id and its distinct clean tags, sorted by code point."""
    return table.select("dataset_id", F.array_sort(F.array_distinct(clean_tag_pieces(F.col("tags")))).alias("tags"))


def cooccurrence(table: DataFrame, min_datasets: int = 2) -> DataFrame:
    """Unordered tag pairs (tag_a < tag_b) carried together by at least ``min_datasets`` rows.

    Each row contributes the pairs of its own tag set; map-side partial counts
    collapse repeated pairs before the shuffle.
    """
    sets = tag_sets(table)
    pairs = sets.select(F.posexplode("tags").alias("i", "tag_a"), "tags").select(
        "i", "tag_a", F.posexplode("tags").alias("j", "tag_b")
    ).where(F.col("j") > F.col("i"))
    return (
        pairs.groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("datasets"))
        .where(F.col("datasets") >= min_datasets)
    )


def trend_by_year(table: DataFrame) -> DataFrame:
    """Per tag and year modified: occurrences, distinct datasets and their share of that year's rows."""
    dated = table.where(F.col("metadata_modified").isNotNull()).withColumn(
        "year", year_of(F.col("metadata_modified"))
    )
    per_year = dated.groupBy("year").agg(F.count(F.lit(1)).alias("_rows"))
    uses = dated.select("dataset_id", "year", F.explode(clean_tag_pieces(F.col("tags"))).alias("tag"))
    counts = uses.groupBy("tag", "year").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("dataset_id").alias("datasets")
    )
    # one row per year: a few hundred rows at most
    return counts.join(F.broadcast(per_year), "year").select(
        "tag", F.col("year").cast("int").alias("year"), "uses", "datasets",
        (F.col("datasets") / F.col("_rows")).alias("share_of_year"),
    )


def sector_lift(table: DataFrame, k: int = 5, min_datasets: int = 3) -> DataFrame:
    """The ``k`` tags that most mark each sector, by lift, among tags on at least ``min_datasets`` of its rows.

    Rows with a blank sector are left out; a row counts once per distinct
    tag.  Lift is the tag's share of the sector's rows over its share of all
    rows with a sector: ``datasets * total / (sector_datasets * tag_datasets)``.
    Ranking: lift, then datasets (both descending), then tag by code point.
    Counts come from one partially aggregated (sector, tag) table; per-tag
    and per-sector totals are sums over it and over the rows, and the
    ranking window sees one row per tag of a sector, not the sector's rows.
    """
    rows = table.select(strip_ws(F.col("sector")).alias("sector"), "tags").where(F.col("sector") != F.lit(""))
    pairs = rows.select("sector", F.explode(F.array_distinct(clean_tag_pieces(F.col("tags")))).alias("tag"))
    per_pair = pairs.groupBy("sector", "tag").agg(F.count(F.lit(1)).alias("datasets"))
    per_tag = per_pair.groupBy("tag").agg(F.sum("datasets").alias("tag_datasets"))
    per_sector = rows.groupBy("sector").agg(F.count(F.lit(1)).alias("sector_datasets"))
    total = per_sector.agg(F.sum("sector_datasets").alias("total"))
    lift = (
        F.col("datasets").cast("double") * F.col("total")
        / (F.col("sector_datasets").cast("double") * F.col("tag_datasets"))
    )
    order = Window.partitionBy("sector").orderBy(F.desc("lift"), F.desc("datasets"), F.asc("tag"))
    return (
        per_pair.where(F.col("datasets") >= F.lit(min_datasets))
        .join(per_tag, "tag")
        .join(per_sector, "sector")
        .crossJoin(F.broadcast(total))  # one row
        .withColumn("lift", lift)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(k))
        .select("sector", "tag", "datasets", "sector_datasets", "tag_datasets", "lift", "rank")
    )
