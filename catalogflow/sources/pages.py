"""Landed page files: one UTF-8 JSON array file per kept page, in the run's own folder.

Layout: ``<root>/crawl_id=<run>/page_NNN.json``.  Tasks write the files
themselves: each goes to a temporary name first and is then renamed, so readers
never see half a page, and a repeated task or a later landing replaces the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.functions.paging import page_file_name

PAGE_FILE_PATTERN = r"page_(\d+)\.json"


def page_contents(pages: DataFrame, rows_col: str = "rows") -> DataFrame:
    """crawl_id, page_no, file_name and content (the JSON array text) of pages with an ``array<variant>``."""
    return pages.select(
        "crawl_id", "page_no", page_file_name(F.col("page_no")).alias("file_name"), F.to_json(F.col(rows_col)).alias("content")
    )


def land_pages(contents: DataFrame, path: str) -> None:
    """Write each page of ``contents`` to its own file, in parallel.

    ``path`` is a folder or an address that pyarrow's file systems reach from every
    task.  It is there afterwards even if no page was landed.
    """
    target = path if "://" in path else path.removeprefix("file:")
    store, root = fs.FileSystem.from_uri(target)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for page in batch.to_pylist():
                folder = f"{root}/crawl_id={page['crawl_id']}"
                store.create_dir(folder, recursive=True)
                partial = f"{folder}/.{page['file_name']}.{uuid.uuid4().hex}"
                with store.open_output_stream(partial) as out:
                    out.write(page["content"].encode())
                store.move(partial, f"{folder}/{page['file_name']}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["landed"])

    contents.mapInArrow(write, "landed long").agg(F.sum("landed")).collect()


def read_run_texts(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Text files below ``path`` in one folder per run: crawl_id, value and the files' metadata; no rows if no run wrote any."""
    texts = spark.read.option("wholetext", whole).text(path)
    run = F.col("crawl_id") if "crawl_id" in texts.columns else F.lit(None)
    return texts.select(run.cast("bigint").alias("crawl_id"), "value", F.col("_metadata.file_name").alias("file_name"))


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed page files back as crawl_id, page_no, file_name, content (the JSON array text)."""
    return read_run_texts(spark, path, whole=True).select(
        "crawl_id",
        F.regexp_extract("file_name", PAGE_FILE_PATTERN, 1).cast("int").alias("page_no"),
        "file_name",
        F.col("value").alias("content"),
    )
