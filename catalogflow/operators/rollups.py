"""Grouped summaries of a stored catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.dates import month_start


def rollup(table: DataFrame) -> DataFrame:
    """Dataset counts per (organization, sector), per organization, per sector and overall.

    One grouping-sets aggregation with map-side partial counts; ``level``
    names the grouping and '' stays a value like any other.
    """
    agg = table.cube("organization", "sector").agg(
        F.grouping_id("organization", "sector").alias("_g"), F.count(F.lit(1)).alias("datasets")
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("org_sector"))
        .when(F.col("_g") == 1, F.lit("org"))
        .when(F.col("_g") == 2, F.lit("sector"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "organization", "sector", "datasets")


def monthly_trend(table: DataFrame) -> DataFrame:
    """New datasets per sector and month of creation, with a running total per sector."""
    monthly = (
        table.where(F.col("metadata_created").isNotNull())
        .groupBy("sector", month_start(F.col("metadata_created")).alias("month"))
        .agg(F.count(F.lit(1)).alias("created"))
    )
    # one row per sector and month: a sector's history is a few hundred rows
    w = Window.partitionBy("sector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("sector", "month", "created", F.sum("created").over(w).alias("cumulative"))
