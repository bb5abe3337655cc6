"""Learned enrichments of the stored catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogflow.operators import learning
from catalogflow.sources import tables


def sector_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot dataset with its predicted sector; blank sectors are filled with it."""
    snap = tables.catalog_snapshot(spark, tables_dir)
    model = learning.train_sector_model(snap)
    return learning.predict_sectors(model, snap)


def tag_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags suggested for snapshot datasets from their most similar datasets."""
    return learning.suggest_tags(tables.catalog_snapshot(spark, tables_dir))


def description_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot dataset labelled with the topic of its description."""
    return learning.description_topics(tables.catalog_snapshot(spark, tables_dir))
