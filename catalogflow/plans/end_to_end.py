"""Collection, landing, consolidation and analysis of every collection run, as one application.

For each run: the kept pages are landed whole; landed pages are scanned back;
a page whose records break consolidation is quarantined with its reason and
the run carries on; the matching records become that run's cleaned catalog;
and the catalog's four insights are computed and written.  Every stage is a
set-based Spark job over all runs at once, keyed by ``crawl_id``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BASE_URL, DEFAULT_BOUND, DEFAULT_JURISDICTION, DEFAULT_TARGET
from catalogflow.operators import insights as ins
from catalogflow.operators import records as rec
from catalogflow.operators.validation import page_rejection_reason
from catalogflow.plans.collection import collect
from catalogflow.session import new_run_dir
from catalogflow.sources import pages as page_files
from catalogflow.sources import tables

log = logging.getLogger(__name__)

RUN_ORDER = ["page_no", "pos"]

QUARANTINE_SCHEMA = "page_no int, file_name string, reason string, content string, crawl_id bigint"


def consolidate_landed(
    landed: DataFrame,
    jurisdiction: str,
    base_url: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Landed page files of many runs to one cleaned catalog per run (column crawl_id first).

    Pages that break consolidation are left out and, when ``quarantine_path``
    is given, written there with their reason.
    """
    arr = F.try_variant_get(F.parse_json("content"), "$", "array<variant>")
    pages = landed.select("crawl_id", "page_no", "file_name", "content", arr.alias("rows")).withColumn(
        "reason", page_rejection_reason(F.col("rows"), jurisdiction)
    )
    if quarantine_path is not None:
        bad = pages.where(F.col("reason").isNotNull()).select("crawl_id", "page_no", "file_name", "reason", "content")
        bad.write.partitionBy("crawl_id").parquet(quarantine_path)
    good = pages.where(F.col("reason").isNull()).select(
        "crawl_id", "page_no", F.posexplode("rows").alias("pos", "rec")
    )
    matched = good.where(rec.raw_matches(jurisdiction))
    flat = rec.flatten_raw(matched, base_url, keys=("crawl_id", "page_no", "pos"))
    catalog = rec.keep_first(rec.cleaned(flat), RUN_ORDER, group_by=["crawl_id"])
    return catalog.select("crawl_id", *rec.CATALOG_COLUMNS)


def run_all(
    responses: DataFrame,
    output_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    base_url: str = DEFAULT_BASE_URL,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
) -> dict[str, str]:
    """Run every stage for every run; returns the folders written."""
    spark = responses.sparkSession
    out = collect(responses, output_dir, jurisdiction, target, bound)
    landed = page_files.read_landed_pages(spark, out["pages"])
    quarantine = f"{out['root']}/quarantine"
    catalog = consolidate_landed(landed, jurisdiction, base_url, quarantine)
    catalog_path = f"{out['root']}/catalog"
    catalog.write.partitionBy("crawl_id").parquet(catalog_path)
    written = spark.read.schema(_catalog_schema()).parquet(catalog_path)
    insights = ins.analyze(ins.analysis_view(written), group_by=["crawl_id"])
    insights_path = f"{out['root']}/insights"
    insights.write.partitionBy("crawl_id", "insight").parquet(insights_path)
    return {**out, "quarantine": quarantine, "catalog": catalog_path, "insights": insights_path}


def _catalog_schema() -> str:
    from catalogflow.operators.records import CATALOG_SCHEMA

    return CATALOG_SCHEMA + ", crawl_id bigint"


def run_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    base_url: str = DEFAULT_BASE_URL,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
    output_dir: str | None = None,
) -> DataFrame:
    """The insights of every collection run: crawl_id, insight, label, value, rank."""
    out = run_all(
        tables.crawl_responses(spark, tables_dir),
        output_dir or new_run_dir(spark, "end_to_end"),
        jurisdiction, base_url, target, bound,
    )
    schema = "label string, value bigint, rank int, crawl_id bigint, insight string"
    return spark.read.schema(schema).parquet(out["insights"]).select(
        "crawl_id", "insight", "label", "value", "rank"
    )
