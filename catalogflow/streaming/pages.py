"""Landing pages as their responses stream in, replacing a page when a later attempt arrives.

Each micro-batch is merged into a keyed page table (one row per run and page)
read as of the batches before it, so a replayed batch recomputes the same
result.  Only pages whose chosen response comes from this batch are landed, so
each page file is written once per chosen attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.functions.paging import page_file_name
from catalogflow.sources import pages as page_files
from catalogflow.sources.responses import PAGE_KEYS, page_rows, usable_attempts
from catalogflow.streaming.sources import run_available, table_stream
from catalogflow.streaming.state import KeyedLog

PAGE_SCHEMA = (
    "crawl_id bigint, page_no int, attempt int, fetched_at timestamp, record_count int, attempts bigint"
)


def page_table(state_dir: str) -> KeyedLog:
    return KeyedLog(f"{state_dir}/pages_state", PAGE_KEYS, PAGE_SCHEMA)


def merge_batch(batch: DataFrame, previous: DataFrame) -> DataFrame:
    """New page rows for the pages of ``batch``, plus the docs of pages whose choice moved.

    Returns crawl_id, page_no, attempt, fetched_at, record_count, attempts and
    ``doc`` (set only when this batch supplies the chosen response).
    """
    rows = usable_attempts(batch)
    order = F.when(F.col("usable"), F.struct("fetched_at", "attempt"))
    per_page = rows.groupBy(*PAGE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("attempt", "fetched_at", "doc"), order).alias("best"),
    )
    old = previous.select(*PAGE_KEYS, *[F.col(c).alias(f"old_{c}") for c in
                                        ("attempt", "fetched_at", "record_count", "attempts")])
    j = per_page.join(old, PAGE_KEYS, "left")
    newer = F.col("best").isNotNull() & (
        F.col("old_fetched_at").isNull()
        | (F.struct(F.col("best.fetched_at"), F.col("best.attempt"))
           > F.struct(F.col("old_fetched_at"), F.col("old_attempt")))
    )
    rows_arr = page_rows(F.col("best.doc"))
    count = F.coalesce(F.size(rows_arr), F.lit(0))
    return j.select(
        *PAGE_KEYS,
        F.when(newer, F.col("best.attempt")).otherwise(F.col("old_attempt")).alias("attempt"),
        F.when(newer, F.col("best.fetched_at")).otherwise(F.col("old_fetched_at")).alias("fetched_at"),
        F.when(newer, F.when(rows_arr.isNotNull(), count).otherwise(0)).otherwise(F.col("old_record_count"))
        .cast("int").alias("record_count"),
        (F.coalesce(F.col("old_attempts"), F.lit(0)) + F.col("n")).alias("attempts"),
        F.when(newer, F.col("best.doc")).alias("doc"),
    )


def land(responses_stream: DataFrame, state_dir: str) -> KeyedLog:
    """Land pages from the response stream into ``state_dir/pages``; returns the page table."""
    table = page_table(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = merge_batch(batch, table.read(spark, before_batch=batch_id)).persist()
        changed = merged.where(F.col("doc").isNotNull())
        # a page whose new response has no records lands as an empty array, in place of the earlier file
        rows = F.coalesce(page_rows(F.col("doc")), F.array().cast("array<variant>"))
        contents = page_files.page_contents(changed.select(*PAGE_KEYS, rows.alias("rows")))
        page_files.land_pages(contents, f"{state_dir}/pages")
        table.write(merged, batch_id)
        merged.unpersist()

    run_available(responses_stream, handle, f"{state_dir}/checkpoint")
    return table


def landed_pages_view(table: DataFrame) -> DataFrame:
    """The page table as reported: pages that have a usable response."""
    return table.where(F.col("attempt").isNotNull()).select(
        *PAGE_KEYS,
        page_file_name(F.col("page_no")).alias("file_name"),
        "record_count",
        "attempt",
        "fetched_at",
        "attempts",
    )


def streaming_page_landing(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the responses table, landing pages; returns the final page table."""
    from catalogflow.session import new_run_dir

    state = state_dir or new_run_dir(spark, "page_landing")
    return landed_pages_view(land(table_stream(spark, tables_dir, "crawl_responses"), state).read(spark))
