"""Keyed tables maintained by streaming jobs, stored as versioned micro-batch outputs.

Each micro-batch writes the new version of every key it changed into its own
``versions/batch_id=<n>`` folder, replacing that folder if the batch is
replayed after a failure.  Every ``compact_every`` batches the live rows are
also written whole as a base, ``bases/through=<n>``.  Reading takes the newest
base before the requested batch and, per key, the rows of the latest version
written after it, so a read costs the live rows plus at most
``compact_every`` batches of changes, however long the table has lived.
Older versions stay where they are (partition pruning skips them); nothing is
deleted.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMPACT_EVERY = 10


class KeyedLog:
    """A table keyed by ``keys`` whose value rows are versioned by micro-batch id.

    A key's value may span several rows (all rows of its latest version are
    live).  A version whose only row has ``_deleted`` set removes the key.
    Batch ids must be the consecutive ids a streaming query hands to
    ``foreachBatch``; bases are written after batches ``n`` with
    ``(n + 1) % compact_every == 0`` (``COMPACT_EVERY`` when not given).
    """

    def __init__(self, path: str, keys: list[str], schema: str, compact_every: int | None = None):
        compact_every = COMPACT_EVERY if compact_every is None else compact_every
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self.path = path
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every
        self.versions_path = f"{path}/versions"
        self.bases_path = f"{path}/bases"

    def _columns(self) -> list[str]:
        return [c.strip().split(" ")[0] for c in self.schema.split(",")]

    def _versions(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, batch_id bigint"
        try:
            return spark.read.schema(schema).parquet(self.versions_path)
        except AnalysisException:  # nothing written yet: the folder does not exist
            return spark.createDataFrame([], schema).limit(0)  # the limit lets the optimizer drop joins with it

    def _base(self, spark: SparkSession, through: int) -> DataFrame | None:
        try:
            return spark.read.schema(self.schema).parquet(f"{self.bases_path}/through={through}")
        except AnalysisException:  # no base was written for that batch
            return None

    def last_batch(self, spark: SparkSession) -> int | None:
        """The highest batch id stored, from the file listing (no data is read)."""
        ids = [int(m.group(1)) for f in self._versions(spark).inputFiles()
               if (m := re.search(r"batch_id=(\d+)", f))]
        return max(ids) if ids else None

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Live rows of the latest version of each key (before ``before_batch`` if given)."""
        if before_batch is None:
            last = self.last_batch(spark)
            before_batch = 0 if last is None else last + 1
        # newest compaction point strictly before the requested batch
        return self._read(spark, before_batch, (before_batch // self.compact_every) * self.compact_every - 1)

    def _read(self, spark: SparkSession, before_batch: int, through: int) -> DataFrame:
        """Live rows before ``before_batch``, starting from the base of batch ``through`` when it exists."""
        base = self._base(spark, through) if through >= 0 else None
        raw = self._versions(spark).where(F.col("batch_id") < F.lit(before_batch))
        if base is not None:
            raw = raw.where(F.col("batch_id") > F.lit(through))
        recent = raw
        if before_batch - (0 if base is None else through + 1) > 1:  # a single batch has one version of each key
            latest = F.max("batch_id").over(Window.partitionBy(*self.keys))
            recent = raw.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
        live = recent.where(~F.col("_deleted")).select(*self._columns())
        if base is None:
            return live
        touched = recent.select(*self.keys).distinct()
        # keys may be null; a null key replaces the base's null key like any other
        same_key = [base[k].eqNullSafe(touched[k]) for k in self.keys]
        return live.unionByName(base.join(touched, same_key, "left_anti"))

    def write(self, rows: DataFrame, batch_id: int, deleted_keys: DataFrame | None = None) -> None:
        """Store new versions of the keys in ``rows`` (and removals of ``deleted_keys``) as batch ``batch_id``."""
        cols = self._columns()
        out = rows.select(*cols).withColumn("_deleted", F.lit(False))
        if deleted_keys is not None:
            gone = deleted_keys.select(*self.keys)
            for c in cols:
                if c not in self.keys:
                    gone = gone.withColumn(c, F.lit(None))
            out = out.unionByName(
                gone.select(*[F.col(c).cast(rows.schema[c].dataType) for c in cols]).withColumn("_deleted", F.lit(True))
            )
        self.write_changes(out, batch_id)

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Store ``changes`` as batch ``batch_id``: new versions of keys, and removals where ``_deleted`` is set.

        One frame with both is computed once, where ``write`` computes its two frames separately.
        """
        values = [F.col(c) if c in self.keys else F.when(~F.col("_deleted"), F.col(c)).alias(c) for c in self._columns()]
        (
            changes.select(*values, "_deleted", F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.versions_path)
        )
        if (batch_id + 1) % self.compact_every == 0:
            spark = changes.sparkSession
            # start from the previous base, never from the one being (re)written
            self._read(spark, batch_id + 1, batch_id - self.compact_every).write.mode("overwrite").parquet(
                f"{self.bases_path}/through={batch_id}"
            )
