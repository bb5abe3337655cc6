"""Streaming readers of the catalog tables and a runner for bounded streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` (``<name>.parquet`` or ``<name>/``).

    The schema is declared from the files present, so new files must share it.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # a single-file table: stream its folder, admitting only that file name
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which input was processed, so running again
    continues with new input only; a batch interrupted midway is replayed with
    the same batch id.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
