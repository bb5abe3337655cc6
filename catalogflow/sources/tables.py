"""Readers for the catalog's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_RESPONSES = "crawl_responses"
LANDED_RECORDS = "landed_records"
CATALOG_SNAPSHOT = "catalog_snapshot"
DATASET_RESOURCES = "dataset_resources"
ENDPOINT_ANSWERS = "endpoint_answers"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder; later selects prune its columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def crawl_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CRAWL_RESPONSES)


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_RECORDS)


def catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_SNAPSHOT)


def dataset_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DATASET_RESOURCES)


def endpoint_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ENDPOINT_ANSWERS)
