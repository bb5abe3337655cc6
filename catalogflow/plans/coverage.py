"""Which publishers and sectors are thinner in one jurisdiction than elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_JURISDICTION, LANDED_FIELDS
from catalogflow.functions.fields import first_element
from catalogflow.functions.text import na_to_null, strip_ws
from catalogflow.operators.records import landed_matches
from catalogflow.sources import tables


def coverage_gaps(landed: DataFrame, jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """Datasets per organization and sector, here and elsewhere, as counts and as shares of all datasets there.

    A dataset is here if any of its records names ``jurisdiction``.  ``gap`` is how
    much larger a name's share is elsewhere; shares of no datasets are null.
    """
    first = lambda field: na_to_null(strip_ws(first_element(F.col(LANDED_FIELDS[field]))))
    names = F.array(*[F.struct(F.lit(kind).alias("kind"), first(kind).alias("name")) for kind in ("organization", "sector")])
    records = landed.select(first("uuid").alias("dataset_id"), F.coalesce(landed_matches(jurisdiction), F.lit(False)).alias("match"), names.alias("names"))
    datasets = records.where("dataset_id is not null").groupBy("dataset_id").agg(
        F.max("match").alias("here"), F.array_distinct(F.flatten(F.collect_set("names"))).alias("names")
    )
    sides = [F.count_if(F.col("here")).alias("here"), F.count_if(~F.col("here")).alias("elsewhere")]
    counts = datasets.select("here", F.explode("names").alias("n")).where("n.name is not null").groupBy("n.kind", "n.name").agg(*sides)
    totals = datasets.agg(*[side.alias(f"all_{name}") for side, name in zip(sides, ("here", "elsewhere"))])
    share = lambda side: F.when(F.col(f"all_{side}") > 0, F.col(side) / F.col(f"all_{side}"))
    shared = counts.crossJoin(F.broadcast(totals)).withColumns({f"{side}_share": share(side) for side in ("here", "elsewhere")})
    return shared.select("kind", "name", "here", "elsewhere", "here_share", "elsewhere_share", (F.col("elsewhere_share") - F.col("here_share")).alias("gap"))


def jurisdiction_coverage_gaps(spark: SparkSession, tables_dir: str, jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """Coverage gaps over all landed records."""
    return coverage_gaps(tables.landed_records(spark, tables_dir), jurisdiction)
