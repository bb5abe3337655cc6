"""Comparing and merging the stored catalog snapshot with a newly built catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogflow.operators.records import CATALOG_COLUMNS

COMPARED = [
    "title",
    "organization",
    "sector",
    "tags",
    "metadata_created",
    "metadata_modified",
    "description",
    "source_url",
]


def upsert(old: DataFrame, new: DataFrame, run_time: Column | None = None) -> DataFrame:
    """One row per dataset id of either side; the more recently modified version wins.

    An id on both sides takes the new row unless the old metadata_modified is
    strictly later (null is earlier than any date).  Old rows that are kept
    keep their loaded_at; every other row gets ``run_time``.
    """
    stamp = run_time if run_time is not None else F.current_timestamp()
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in CATALOG_COLUMNS], F.col("loaded_at").alias("o_loaded_at"))
    n = new.where(F.col("dataset_id").isNotNull()).select(*[F.col(c).alias(f"n_{c}") for c in CATALOG_COLUMNS])
    joined = o.join(n, F.col("o_dataset_id") == F.col("n_dataset_id"), "full_outer")
    old_later = F.col("o_metadata_modified").isNotNull() & (
        F.col("n_metadata_modified").isNull() | (F.col("o_metadata_modified") > F.col("n_metadata_modified"))
    )
    take_old = F.col("n_dataset_id").isNull() | (F.col("o_dataset_id").isNotNull() & old_later)
    cols = [F.when(take_old, F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in CATALOG_COLUMNS]
    loaded = F.when(take_old, F.col("o_loaded_at")).otherwise(stamp).alias("loaded_at")
    return joined.select(*cols, loaded)


def change_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """added / removed / modified / unchanged per non-null dataset id, with the differing columns."""
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in ["dataset_id", *COMPARED]])
    n = new.where(F.col("dataset_id").isNotNull()).select(
        *[F.col(c).alias(f"n_{c}") for c in ["dataset_id", *COMPARED]]
    )
    joined = o.join(n, F.col("o_dataset_id") == F.col("n_dataset_id"), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in COMPARED]),
        lambda x: x.isNotNull(),
    )
    both = F.col("o_dataset_id").isNotNull() & F.col("n_dataset_id").isNotNull()
    change = (
        F.when(F.col("o_dataset_id").isNull(), F.lit("added"))
        .when(F.col("n_dataset_id").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("modified"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        F.coalesce("n_dataset_id", "o_dataset_id").alias("dataset_id"),
        change.alias("change"),
        F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.datediff(F.col("n_metadata_modified"), F.col("o_metadata_modified")).alias("days_newer"),
    )


def staleness(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per organization of the new catalog: ids in both, how many the snapshot trails, max lag."""
    o = old.select("dataset_id", F.col("metadata_modified").alias("old_mod"))
    n = new.select("dataset_id", "organization", F.col("metadata_modified").alias("new_mod"))
    lag = F.datediff(F.col("new_mod"), F.col("old_mod"))
    behind = F.coalesce(F.col("old_mod") < F.col("new_mod"), F.lit(False))
    return (
        n.join(o, "dataset_id")
        .groupBy("organization")
        .agg(
            F.count(F.lit(1)).alias("matched"),
            F.count_if(behind).alias("behind"),
            F.max(F.when(behind, lag)).alias("max_lag_days"),
        )
    )
