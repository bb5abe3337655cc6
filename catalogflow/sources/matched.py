"""Matched-records output: every matching raw record of a collection, in order.

Records are neither flattened nor deduplicated.  Each line is a JSON object
``{"seq": n, "page_no": p, "pos": i, "record": {...}}`` with ``seq`` 1-based per run in
(page_no, pos) order, one folder per run.  Every collection writes to a new
folder, so a run that no longer matches leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.operators.ordering import with_sequence
from catalogflow.sources.pages import read_run_texts


def write_matched(records: DataFrame, path: str) -> None:
    """Write (crawl_id, page_no, pos, record JSON text) rows as numbered JSON lines."""
    numbered = with_sequence(
        records.select("crawl_id", "page_no", "pos", "record"),
        ["page_no", "pos"],
        "seq",
        group_by=["crawl_id"],
    )
    lines = numbered.select(
        "crawl_id",
        F.concat(
            F.lit('{"seq":'), F.col("seq").cast("string"),
            F.lit(',"page_no":'), F.col("page_no").cast("string"),
            F.lit(',"pos":'), F.col("pos").cast("string"),
            F.lit(',"record":'), F.col("record"), F.lit("}"),
        ).alias("value"),
    )
    lines.write.partitionBy("crawl_id").text(path)


def read_matched(spark: SparkSession, path: str) -> DataFrame:
    """The matched output back as crawl_id, seq, record (JSON text)."""
    raw = read_run_texts(spark, path)
    doc = F.parse_json(F.col("value"))
    return raw.select(
        "crawl_id",
        F.variant_get(doc, "$.seq", "bigint").alias("seq"),
        F.to_json(F.variant_get(doc, "$.record", "variant")).alias("record"),
    )


def read_matched_positions(spark: SparkSession, path: str) -> DataFrame:
    """The matched output back as crawl_id, page_no, pos, record (JSON text)."""
    raw = read_run_texts(spark, path)
    doc = F.parse_json(F.col("value"))
    return raw.select(
        "crawl_id",
        F.variant_get(doc, "$.page_no", "int").alias("page_no"),
        F.variant_get(doc, "$.pos", "int").alias("pos"),
        F.to_json(F.variant_get(doc, "$.record", "variant")).alias("record"),
    )
