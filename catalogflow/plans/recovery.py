"""Recover the good records of pages that consolidation drops whole because of one bad record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BASE_URL, DEFAULT_JURISDICTION, RAW_FIELDS
from catalogflow.functions.fields import first_value_text, is_object, raw_field, variant_kind
from catalogflow.functions.text import strip_ws
from catalogflow.operators import records as rec
from catalogflow.operators.validation import page_rejection_reason
from catalogflow.session import new_run_dir
from catalogflow.sources import tables
from catalogflow.sources.responses import PAGE_KEYS, page_rows, resolve_pages

POSITION = [*PAGE_KEYS, "pos"]


def judged_elements(responses: DataFrame, jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """Every element of a rejected page with its outcome, and ``rec``, its ``dataset_id`` and the ``reason`` if it is bad.

    ``bad`` elements are those that get a page rejected, ``other`` ones belong to
    another jurisdiction, and ``known`` ones to a dataset that a good page or an
    earlier good element of a rejected page already shows.  The rest is
    ``recovered``: each dataset once, all elements without an id being one.
    """
    pages = resolve_pages(responses, keep_body=False).where("succeeded").withColumn("rows", page_rows(F.col("doc")))
    pages = pages.withColumn("rejected", page_rejection_reason(F.col("rows"), jurisdiction).isNotNull())
    uuid = raw_field(F.col("rec"), RAW_FIELDS["uuid"])
    has_id = is_object(F.col("rec")) & variant_kind(uuid).isin("array", "string")
    elements = pages.select(*PAGE_KEYS, "rejected", F.posexplode("rows").alias("pos", "rec")).withColumns(
        {
            "dataset_id": F.when(has_id, strip_ws(first_value_text(uuid))),
            "reason": F.when(F.col("rejected"), page_rejection_reason(F.array("rec"), jurisdiction)),
            "matches": F.coalesce(is_object(F.col("rec")) & rec.raw_matches(jurisdiction), F.lit(False)),
        }
    )
    usable = F.col("matches") & F.col("reason").isNull()
    shown = elements.where(usable).groupBy("dataset_id").agg(
        F.max(~F.col("rejected")).alias("good"), F.min(F.when(F.col("rejected"), F.struct(*POSITION))).alias("first")
    )
    held = elements.where("rejected").alias("e").join(shown.alias("s"), F.col("e.dataset_id").eqNullSafe(F.col("s.dataset_id")), "left")
    outcome = (
        F.when(F.col("reason").isNotNull(), "bad")
        .when(~F.col("matches"), "other")
        .when(F.col("good") | (F.struct(*POSITION) != F.col("first")), "known")
        .otherwise("recovered")
    )
    return held.select(*PAGE_KEYS, F.col("pos").cast("int").alias("pos"), "e.dataset_id", outcome.alias("outcome"), "reason", "rec")


def quarantine_recovery(
    spark: SparkSession, tables_dir: str, jurisdiction: str = DEFAULT_JURISDICTION, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """What became of each element of the rejected pages.

    Writes the recovered records, cleaned like all others, as catalog rows, and
    the bad elements with their reason to a quarantine table.
    """
    output = new_run_dir(spark, "recovery")
    judged_elements(tables.crawl_responses(spark, tables_dir), jurisdiction).write.parquet(f"{output}/elements")
    judged = spark.read.parquet(f"{output}/elements")
    recovered = rec.cleaned(rec.flatten_raw(judged.where("outcome = 'recovered'"), base_url, keys=POSITION))
    recovered.select(*rec.CATALOG_COLUMNS).write.parquet(f"{output}/catalog")
    judged.where("outcome = 'bad'").select(*POSITION, "reason", F.to_json("rec").alias("record")).write.parquet(f"{output}/quarantine")
    return judged.select(*POSITION, "dataset_id", "outcome")
