"""Datasets and resources per normalised format while resources stream in.

A resource delivered twice counts once.  State: the resources seen (by id),
the resource count per (format, dataset) and the totals per format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.operators.resources import normalised
from catalogflow.streaming.sources import run_available, table_stream
from catalogflow.streaming.state import KeyedLog

SEEN_SCHEMA = "resource_id bigint, format string, dataset_key string"
PAIR_SCHEMA = "format string, dataset_key string, resources bigint"
FORMAT_SCHEMA = "format string, datasets bigint, resources bigint"


def maintain(resource_stream: DataFrame, state_dir: str) -> KeyedLog:
    seen = KeyedLog(f"{state_dir}/seen", ["resource_id"], SEEN_SCHEMA)
    pairs = KeyedLog(f"{state_dir}/pairs", ["format", "dataset_key"], PAIR_SCHEMA)
    formats = KeyedLog(f"{state_dir}/formats", ["format"], FORMAT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = (
            normalised(batch)
            .select("resource_id", F.col("format_norm").alias("format"), "dataset_key")
            .dropDuplicates(["resource_id"])
            .join(seen.read(spark, before_batch=batch_id), "resource_id", "left_anti")
            .persist()
        )
        added = fresh.groupBy("format", "dataset_key").agg(F.count(F.lit(1)).alias("n"))
        old_pairs = pairs.read(spark, before_batch=batch_id)
        new_pairs = added.join(old_pairs, ["format", "dataset_key"], "left").select(
            "format", "dataset_key",
            (F.coalesce(F.col("resources"), F.lit(0)) + F.col("n")).alias("resources"),
            F.col("resources").isNull().alias("_new"),
        ).persist()
        per_format = new_pairs.groupBy("format").agg(F.count_if("_new").alias("d_new")).join(
            added.groupBy("format").agg(F.sum("n").alias("r_new")), "format"
        )
        old_formats = formats.read(spark, before_batch=batch_id)
        updated = per_format.join(old_formats, "format", "left").select(
            "format",
            (F.coalesce(F.col("datasets"), F.lit(0)) + F.col("d_new")).cast("bigint").alias("datasets"),
            (F.coalesce(F.col("resources"), F.lit(0)) + F.col("r_new")).cast("bigint").alias("resources"),
        )
        formats.write(updated, batch_id)
        pairs.write(new_pairs.drop("_new"), batch_id)
        seen.write(fresh, batch_id)
        new_pairs.unpersist()
        fresh.unpersist()

    run_available(resource_stream, handle, f"{state_dir}/checkpoint")
    return formats


def streaming_format_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the resources table and return the final counts per format."""
    from catalogflow.session import new_run_dir

    state = state_dir or new_run_dir(spark, "format_counts")
    return maintain(table_stream(spark, tables_dir, "dataset_resources"), state).read(spark)
