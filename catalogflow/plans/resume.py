"""Restartable collection: continue where a stopped job left off.

One table in the state folder holds the landed pages together with the response
each came from, so a page and the record of its landing are committed as one.
Each start works out the kept pages from all responses present, appends those
whose used response was never landed, and returns the matching records of the
kept pages.  That equals one uninterrupted collection over the same responses.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BOUND, DEFAULT_JURISDICTION, DEFAULT_TARGET
from catalogflow.plans.collection import kept_pages
from catalogflow.plans.collection_records import matching_records
from catalogflow.session import new_run_dir
from catalogflow.sources import tables
from catalogflow.sources.pages import page_contents
from catalogflow.sources.responses import resolve_pages

LANDED_SCHEMA = "crawl_id bigint, page_no int, file_name string, content string, attempt int, fetched_at timestamp"
IDENTITY = ["crawl_id", "page_no", "attempt", "fetched_at"]


def landed_pages(spark: SparkSession, state_dir: str) -> DataFrame:
    """All pages landed so far, with the response that each came from."""
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(f"{state_dir}/landed")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)


def resume(
    responses: DataFrame,
    state_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
) -> DataFrame:
    """Land what is missing in one commit and return the matching records of the pages kept now."""
    spark = responses.sparkSession
    kept = kept_pages(resolve_pages(responses, keep_body=False), jurisdiction, target, bound)
    missing = kept.join(landed_pages(spark, state_dir).select(*IDENTITY), IDENTITY, "left_anti")
    contents = page_contents(missing).join(missing.select(*IDENTITY), ["crawl_id", "page_no"])
    contents.write.mode("append").parquet(f"{state_dir}/landed")
    current = landed_pages(spark, state_dir).join(kept.select(*IDENTITY), IDENTITY, "left_semi")
    return matching_records(current, jurisdiction)


def resume_collection(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
    state_dir: str | None = None,
) -> DataFrame:
    """Start or continue a collection in ``state_dir``; returns crawl_id, page_no, pos, record."""
    return resume(tables.crawl_responses(spark, tables_dir), state_dir or new_run_dir(spark, "resume"),
                  jurisdiction, target, bound)
