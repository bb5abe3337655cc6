"""Corpus tables and joins with a side whose size is checked first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.sources.tables import read_table

#: Thin rows (an id and a few numbers) up to this count are sent to every executor; more are shuffled.
BROADCAST_ROWS = 500_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pages")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings")


def sized_side(thin: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a thin join side for broadcast if it has at most ``limit`` rows; otherwise leave the join to a shuffle."""
    return F.broadcast(thin) if thin.count() <= limit else thin


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
