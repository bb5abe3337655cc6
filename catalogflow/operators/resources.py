"""Published resources of datasets: formats, sizes, growth and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.functions.dates import month_start, utc_day
from catalogflow.functions.text import normalise_format, strip_ws


def normalised(resources: DataFrame) -> DataFrame:
    """Resources with ``format_norm`` and the stripped ``dataset_key`` (case kept)."""
    return resources.withColumns(
        {"format_norm": normalise_format(F.col("format")), "dataset_key": strip_ws(F.col("dataset_id"))}
    )


def format_distribution(resources: DataFrame) -> DataFrame:
    """Per normalised format: distinct datasets and resources."""
    r = normalised(resources)
    return r.groupBy(F.col("format_norm").alias("format")).agg(
        F.count_distinct("dataset_key").alias("datasets"), F.count(F.lit(1)).alias("resources")
    )


def per_dataset(resources: DataFrame) -> DataFrame:
    """One row per stripped dataset id: resource count, sorted distinct known formats, sizes.

    Partial aggregation collapses each map task's resources of a dataset to one
    row before the shuffle, so a dataset with very many resources does not skew it.
    """
    r = normalised(resources)
    known = F.when(F.col("format_norm") != F.lit("UNKNOWN"), F.col("format_norm"))
    sized = F.col("size_bytes") >= 0
    return r.groupBy("dataset_key").agg(
        F.count(F.lit(1)).alias("resources"),
        F.array_sort(F.collect_set(known)).alias("formats"),
        F.sum(F.when(sized, F.col("size_bytes"))).alias("total_bytes"),
        F.count_if(~F.coalesce(sized, F.lit(False))).alias("unknown_size"),
    )


def enrich(catalog: DataFrame, resources: DataFrame) -> DataFrame:
    """Catalog rows with num_resources and formats filled from the matching resources."""
    agg = per_dataset(resources).withColumnsRenamed({"formats": "_formats", "resources": "_resources"})
    cols = [c for c in catalog.columns if c not in ("formats", "num_resources")]
    joined = catalog.join(agg, catalog["dataset_id"] == agg["dataset_key"], "left")
    formats = F.when(F.size("_formats") > 0, F.array_join("_formats", "|"))
    count = F.when(F.col("dataset_id").isNotNull(), F.coalesce(F.col("_resources"), F.lit(0)))
    out = joined.select(*[catalog[c] for c in cols], formats.alias("formats"), count.alias("num_resources"))
    return out.select(*catalog.columns)


def orphans(resources: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Resources whose stripped dataset id is not among ``known_ids`` (column ``dataset_key``)."""
    r = normalised(resources)
    return r.join(known_ids.distinct(), "dataset_key", "left_anti").select(
        "resource_id", "dataset_id", "format", "resource_url"
    )


def size_by_organization(resources: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per snapshot organization: matched resources, bytes of sized ones, unknown sizes."""
    agg = per_dataset(resources)
    joined = snapshot.select("dataset_id", "organization").join(
        agg, snapshot["dataset_id"] == agg["dataset_key"]
    )
    return joined.groupBy("organization").agg(
        F.sum("resources").cast("bigint").alias("resources"),
        F.coalesce(F.sum("total_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.sum("unknown_size").cast("bigint").alias("unknown_size"),
    )


def growth(resources: DataFrame) -> DataFrame:
    """New resources per normalised format and UTC month, with running totals per format."""
    r = normalised(resources).withColumn("month", month_start(utc_day(F.col("created_at"))))
    monthly = r.groupBy(F.col("format_norm").alias("format"), "month").agg(
        F.count(F.lit(1)).alias("added"),
        F.coalesce(F.sum(F.when(F.col("size_bytes") >= 0, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
    )
    # one row per format and month: a format's whole history is a handful of rows
    w = Window.partitionBy("format").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("format", "month", "added", F.sum("added").over(w).alias("cumulative"), "bytes")
