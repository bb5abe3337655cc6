"""The merged catalog and its resources as linked tables for reporting.

One load writes six tables to a folder of its own:

* ``organizations``, ``sectors`` and ``tags``: ``key`` and ``name``
* ``datasets``: one row per dataset, with ``organization_key`` and ``sector_key``
* ``dataset_tags``: one row per dataset and distinct tag
* ``resources``: every published resource; ``dataset_id`` is null where no dataset
  of the catalog has the ``published_id``

A key is a digest of the exact name.  Every load therefore gives a name the same
key, without looking it up or numbering anything in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.functions.dates import year_of
from catalogflow.functions.text import strip_ws
from catalogflow.operators.insights import explode_tags
from catalogflow.plans.stored import catalog_upsert
from catalogflow.session import new_run_dir
from catalogflow.sources import tables

# each link as (table, column, table it leads to, column there)
LINKS = [
    ("datasets", "organization_key", "organizations", "key"),
    ("datasets", "sector_key", "sectors", "key"),
    ("dataset_tags", "dataset_id", "datasets", "dataset_id"),
    ("dataset_tags", "tag_key", "tags", "key"),
    ("resources", "dataset_id", "datasets", "dataset_id"),
]


def _names(column: DataFrame) -> DataFrame:
    names = column.toDF("name").where(F.col("name").isNotNull()).distinct()
    return names.select(F.md5("name").alias("key"), "name")


def load_warehouse(catalog: DataFrame, resources: DataFrame, folder: str, previous: str | None = None) -> None:
    """Write the six tables of one load to ``folder`` and check their links.

    With the folder of a ``previous`` load, names that are no longer used stay in
    their tables.  The same input gives the same rows again.
    """
    spark = catalog.sparkSession
    tag_uses = explode_tags(catalog).select("dataset_id", "tag").distinct()
    names = {"organizations": catalog.select("organization"), "sectors": catalog.select("sector"), "tags": tag_uses.select("tag")}
    for table, column in names.items():
        known = _names(column)
        if previous:
            known = known.union(spark.read.parquet(f"{previous}/{table}")).distinct()
        known.write.parquet(f"{folder}/{table}")
    catalog.select(
        "dataset_id", F.md5("organization").alias("organization_key"), F.md5("sector").alias("sector_key"), "title",
        "description", "source_url", "metadata_created", "metadata_modified",
    ).write.parquet(f"{folder}/datasets")
    tag_uses.select("dataset_id", F.md5("tag").alias("tag_key")).write.parquet(f"{folder}/dataset_tags")
    published = resources.withColumnRenamed("dataset_id", "published_id")
    found = strip_ws(F.col("published_id")) == F.col("dataset_id")
    published.join(catalog.select("dataset_id"), found, "left").write.parquet(f"{folder}/resources")
    broken = broken_links(spark, folder)
    if broken:
        raise ValueError(f"links without a row: {broken}")


def broken_links(spark: SparkSession, folder: str) -> dict[str, int]:
    """How many rows of each link lead nowhere; links without such rows are left out."""
    counts = {}
    for table, column, target, key in LINKS:
        links = spark.read.parquet(f"{folder}/{table}").select(F.col(column).alias("link")).where("link is not null")
        rows = spark.read.parquet(f"{folder}/{target}").select(F.col(key).alias("link"))
        if lost := links.join(rows, "link", "left_anti").count():
            counts[f"{table}.{column}"] = lost
    return counts


def dataset_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dataset of a load with its names, tags and resource totals.

    Resources without a dataset add up to one more row, whose dataset_id is null.
    """
    table = {name: spark.read.parquet(f"{folder}/{name}") for name in ("organizations", "sectors", "tags", "datasets", "dataset_tags", "resources")}
    organizations = table["organizations"].toDF("organization_key", "organization")
    sectors = table["sectors"].toDF("sector_key", "sector")
    tags = table["dataset_tags"].join(table["tags"].toDF("tag_key", "tag"), "tag_key")
    tag_lists = tags.groupBy("dataset_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    size = F.when(F.col("size_bytes") >= 0, F.col("size_bytes"))
    totals = table["resources"].groupBy("dataset_id").agg(F.count(F.lit(1)).alias("resources"), F.sum(size).alias("total_bytes"))
    datasets = table["datasets"].join(organizations, "organization_key", "left").join(sectors, "sector_key", "left")
    return datasets.join(tag_lists, "dataset_id", "left").join(totals, "dataset_id", "full_outer").select(
        "dataset_id",
        "organization",
        "sector",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        year_of(F.col("metadata_modified")).cast("int").alias("year_modified"),
        F.coalesce("resources", F.lit(0)).cast("bigint").alias("resources"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def catalog_warehouse_load(spark: SparkSession, tables_dir: str, previous: str | None = None) -> DataFrame:
    """Load the merged catalog and its resources into linked tables and report them per dataset."""
    folder = new_run_dir(spark, "warehouse")
    load_warehouse(catalog_upsert(spark, tables_dir), tables.dataset_resources(spark, tables_dir), folder, previous)
    return dataset_report(spark, folder)
