"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.operators.ordering import top_k


def approx_distinct_per(table: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per non-null ``key``.

    With ``rsd=0.01`` the standard error is 1%, so the 5% bound holds at five
    standard errors.  The
    sketches merge map-side, so a hot key costs no more than any other.
    """
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx_datasets"))
    )


def frequent_items(items: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with their frequency.

    Counts are summed map-side, so each map task ships one row per distinct
    value it saw; that is already the size of a mergeable frequency sketch, and
    the counts are exact (zero error is within any stated bound).
    """
    counts = items.groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("frequency"))
    return top_k(counts, k, "frequency", column).select(column, "frequency")


def age_quantiles(
    table: DataFrame, as_of: dt.date, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of days since ``metadata_modified`` (rank error 1/accuracy); null without any date."""
    age = F.datediff(F.lit(as_of), F.col("metadata_modified"))
    sketch = table.agg(F.percentile_approx(age, list(quantiles), accuracy).alias("ages"))
    asked = F.posexplode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("i", "q")
    return sketch.select("ages", asked).select("q", F.get("ages", F.col("i")).cast("double").alias("age_days"))
