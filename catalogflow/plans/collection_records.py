"""Records of landed page files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.operators.records import raw_matches


def landed_page_records(landed: DataFrame) -> DataFrame:
    """One row per record of each landed page: crawl_id, page_no, pos, rec (variant)."""
    arr = F.try_variant_get(F.parse_json("content"), "$", "array<variant>")
    return landed.select(
        "crawl_id", "page_no", F.posexplode(arr).alias("pos", "rec")
    ).withColumn("pos", F.col("pos").cast("int"))


def matching_records(landed: DataFrame, jurisdiction: str) -> DataFrame:
    """The records of landed pages that match ``jurisdiction``, as JSON text."""
    recs = landed_page_records(landed)
    return recs.where(raw_matches(jurisdiction)).select(
        "crawl_id", "page_no", "pos", F.to_json("rec").alias("record")
    )
