"""The warehouse tables against totals taken row by row, and loads that follow each other."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from catalogflow.plans import warehouse
from catalogflow.plans.stored import catalog_upsert
from catalogflow.sources import tables


def test_a_link_that_leads_nowhere_is_found(spark):
    # made-up tables: one dataset's sector has no row
    root = tempfile.mkdtemp(prefix="warehouse-")
    for name in ("organizations", "sectors", "tags"):
        spark.createDataFrame([("k1", "x")], "key string, name string").write.parquet(f"{root}/{name}")
    spark.createDataFrame([("d1", "k1", "k2"), ("d2", None, "k1")], "dataset_id string, organization_key string, sector_key string").write.parquet(f"{root}/datasets")
    spark.createDataFrame([("d1", "k1")], "dataset_id string, tag_key string").write.parquet(f"{root}/dataset_tags")
    spark.range(1).select(F.lit(None).cast("string").alias("dataset_id")).write.parquet(f"{root}/resources")
    assert warehouse.broken_links(spark, root) == {"datasets.sector_key": 1}
