"""Request outcomes of collection runs in ten-minute windows, updated as responses stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.streaming.sources import run_available, table_stream
from catalogflow.streaming.state import KeyedLog

SCHEMA = (
    "crawl_id bigint, window_start timestamp, window_end timestamp, attempts bigint, ok bigint, "
    "throttled bigint, server_errors bigint, pages bigint"
)


def window_counts(responses: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming aggregation per run and tumbling 10-minute UTC window of fetched_at.

    ``lateness`` sets a watermark that bounds the kept state; without it every
    window stays open, so a late row always updates its window.
    """
    src = responses.withWatermark("fetched_at", lateness) if lateness else responses
    w = F.window("fetched_at", "10 minutes")
    return src.groupBy("crawl_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
        F.count_if(F.col("http_status").between(500, 599)).alias("server_errors"),
        # pages fetched by one run in ten minutes: a small set per window
        F.size(F.collect_set("page_no")).cast("bigint").alias("pages"),
    ).select(
        "crawl_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "attempts", "ok", "throttled", "server_errors", "pages",
    )


def track(responses_stream: DataFrame, state_dir: str, lateness: str | None = None) -> KeyedLog:
    """Run the windowed counts into a keyed table under ``state_dir``; returns the table."""
    table = KeyedLog(f"{state_dir}/windows", ["crawl_id", "window_start"], SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    run_available(window_counts(responses_stream, lateness), handle, f"{state_dir}/checkpoint", "update")
    return table


def streaming_crawl_health(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the responses table through the windowed counts and return the final windows."""
    from catalogflow.session import new_run_dir

    state = state_dir or new_run_dir(spark, "crawl_health")
    return track(table_stream(spark, tables_dir, "crawl_responses"), state).read(spark)
