"""Catalog jobs over landed page records: consolidation, analysis and their steps.

Each public function takes a SparkSession and the folder holding the catalog
tables and returns a DataFrame.  Jobs that write (the catalog, the insights)
write into a fresh run folder under the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BASE_URL, DEFAULT_JURISDICTION, LANDED_FIELDS
from catalogflow.functions import build_source_url as source_url_of
from catalogflow.functions.dates import epoch_seconds_to_day
from catalogflow.functions.fields import first_element
from catalogflow.functions.text import join_keywords, na_to_null, strip_ws
from catalogflow.operators import insights as ins
from catalogflow.operators import records as rec
from catalogflow.operators.ordering import top_k as ranked_top_k
from catalogflow.session import fresh_dir, new_run_dir
from catalogflow.sources import tables

log = logging.getLogger(__name__)

ORDER = ["page_no", "pos"]


# ------------------------------------------------------------ catalog build


def catalog_with_order(
    landed: DataFrame,
    jurisdiction: str = DEFAULT_JURISDICTION,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """The cleaned catalog, still carrying the (page_no, pos) of the record each row kept.

    Repeated copies of one (page_no, pos) hold the same dataset id, so the
    keep-first step collapses them too; no separate distinct pass is needed.
    """
    matched = rec.jurisdiction_filter(landed, jurisdiction)
    flat = rec.flatten_landed(matched, base_url)
    return rec.keep_first(rec.cleaned(flat), ORDER)


def build_catalog(landed: DataFrame, jurisdiction: str = DEFAULT_JURISDICTION, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The cleaned one-jurisdiction catalog with the eleven catalog columns."""
    return catalog_with_order(landed, jurisdiction, base_url).select(*rec.CATALOG_COLUMNS)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.landed_records(spark, tables_dir)


def _catalog(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return build_catalog(_landed(spark, tables_dir), **params)


def write_catalog(catalog: DataFrame, path: str, source: DataFrame | None = None) -> bool:
    """Write the catalog as Parquet to a new folder; an empty catalog is not written.

    ``source`` (the matching records before deduplication) is checked for
    emptiness instead of the catalog when given: the check then stops at the
    first matching record instead of computing the deduplication.
    """
    probe = source if source is not None else catalog
    if probe.isEmpty():
        log.warning("No records to consolidate; nothing written to %s", path)
        return False
    catalog.write.parquet(path)
    return True


def empty_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], rec.CATALOG_SCHEMA)


def consolidate_catalog(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    base_url: str = DEFAULT_BASE_URL,
    output_dir: str | None = None,
) -> DataFrame:
    """Landed records to the cleaned catalog: filter, flatten, dates, strip, fill, keep first.

    Writes the catalog to a new folder and logs rows loaded,
    duplicates removed and rows saved.  Empty input writes nothing and gives
    an empty catalog.
    """
    landed = _landed(spark, tables_dir)
    catalog = build_catalog(landed, jurisdiction, base_url)
    path = fresh_dir(output_dir) if output_dir else new_run_dir(spark, "catalog")
    if not write_catalog(catalog, path, rec.jurisdiction_filter(landed, jurisdiction)):
        return empty_catalog(spark)
    written = spark.read.parquet(path)
    counts = consolidation_counts(landed, written, jurisdiction).first()
    log.info(
        "Consolidation: %d rows loaded, %d duplicates removed, %d rows saved",
        counts["loaded"], counts["removed"], counts["saved"],
    )
    return written


def consolidation_counts(landed: DataFrame, catalog: DataFrame, jurisdiction: str) -> DataFrame:
    """loaded (matching records, each (page_no, pos) once), removed and saved."""
    loaded = (
        rec.jurisdiction_filter(landed, jurisdiction)
        .select(*ORDER)
        .distinct()
        .agg(F.count(F.lit(1)).alias("loaded"))
    )
    saved = catalog.agg(F.count(F.lit(1)).alias("saved"))
    return loaded.crossJoin(saved).select(
        "loaded", (F.col("loaded") - F.col("saved")).alias("removed"), "saved"
    )


def run_counts(spark: SparkSession, tables_dir: str, jurisdiction: str = DEFAULT_JURISDICTION,
               base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row: records loaded, duplicates removed and rows saved by consolidation."""
    landed = _landed(spark, tables_dir)
    return consolidation_counts(landed, build_catalog(landed, jurisdiction, base_url), jurisdiction)


# ------------------------------------------------------------------ analysis


def analyze_catalog(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    base_url: str = DEFAULT_BASE_URL,
    output_dir: str | None = None,
) -> DataFrame:
    """The four insights of the consolidated catalog in long form: insight, label, value, rank.

    The catalog is built and written once, read once, and all four counts come
    from one aggregation; each insight is written as its own small table
    (a folder per insight).
    """
    path = fresh_dir(output_dir) if output_dir else new_run_dir(spark, "analysis")
    landed = _landed(spark, tables_dir)
    catalog = build_catalog(landed, jurisdiction, base_url)
    if not write_catalog(catalog, f"{path}/catalog", rec.jurisdiction_filter(landed, jurisdiction)):
        return spark.createDataFrame([], "insight string, label string, value bigint, rank int")
    written = spark.read.parquet(f"{path}/catalog")
    return write_insights(ins.analyze(ins.analysis_view(written)), f"{path}/insights")


def write_insights(insights: DataFrame, path: str) -> DataFrame:
    """Write each insight as a small table (one folder per insight) and read them back."""
    insights.write.partitionBy("insight").parquet(path)
    return insights.sparkSession.read.parquet(path).select(
        "insight", "label", "value", F.col("rank").cast("int").alias("rank")
    )


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ins.analysis_view(_catalog(spark, tables_dir))


def top_organizations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten organizations publishing the most distinct datasets in the catalog."""
    return ins.top_by_datasets(_view(spark, tables_dir), "organization", k, ids_unique=True)


def top_sectors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten sectors with the most distinct datasets in the catalog."""
    return ins.top_by_datasets(_view(spark, tables_dir), "sector", k, ids_unique=True)


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows per year last modified."""
    return ins.data_freshness(_catalog(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most used tags of the catalog."""
    return ins.top_tags(_view(spark, tables_dir), k)


def organization_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organization's datasets and their share of all catalog rows."""
    return ins.organization_share(_view(spark, tables_dir))


def staleness_summary(spark: SparkSession, tables_dir: str, recent_year: int = 2025,
                      cutoff_year: int = 2022) -> DataFrame:
    """Rows modified in a recent year and before a cutoff year, with shares."""
    return ins.staleness_summary(_catalog(spark, tables_dir), recent_year, cutoff_year)


def organization_freshness(spark: SparkSession, tables_dir: str, cutoff_year: int = 2022) -> DataFrame:
    """Per organization: datasets, newest and oldest modification, stale and undated rows."""
    return ins.organization_freshness(_view(spark, tables_dir), cutoff_year)


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of data-quality problems in the catalog, one row per check."""
    return ins.catalog_quality_report(_catalog(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plotted bars of the four insight charts in drawing order."""
    return ins.chart_series(analyze_catalog(spark, tables_dir))


def catalog_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten catalog rows in collection order."""
    return ins.catalog_preview(catalog_with_order(_landed(spark, tables_dir)), n)


# ---------------------------------------------------------- per-step views


def _distinct_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    # copies of one (page_no, pos) are identical, so any one stands for all
    return _landed(spark, tables_dir).dropDuplicates(ORDER)


def jurisdiction_filter(spark: SparkSession, tables_dir: str,
                        jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """Landed records naming the jurisdiction exactly, with their raw first id."""
    matched = rec.jurisdiction_filter(_landed(spark, tables_dir), jurisdiction).dropDuplicates(ORDER)
    return matched.select(*ORDER, first_element(F.col("uuid")).alias("dataset_raw"))


def flatten_record(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every landed record projected to the catalog columns, values raw and unstripped."""
    flat = rec.flatten_landed(_distinct_landed(spark, tables_dir), base_url)
    return flat.withColumnsRenamed({"metadata_created": "created", "metadata_modified": "modified"})


def strip_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened records with outer whitespace removed from every text column."""
    flat = rec.strip_strings(rec.flatten_landed(_distinct_landed(spark, tables_dir), DEFAULT_BASE_URL))
    return flat.select(*ORDER, "dataset_id", "title", "organization", "sector", "tags",
                       "description", "source_url")


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stripped records with nulls in six descriptive columns replaced by ''."""
    flat = rec.flatten_landed(_distinct_landed(spark, tables_dir), DEFAULT_BASE_URL)
    filled = rec.fill_missing(rec.strip_strings(flat))
    return filled.select(*ORDER, "dataset_id", "title", "organization", "sector", "tags",
                         "description", "source_url")


def build_source_url(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each landed record's page address from the base address and its alias."""
    alias = first_element(F.col(LANDED_FIELDS["alias"]))
    return _distinct_landed(spark, tables_dir).select(
        *ORDER, source_url_of(alias, base_url).alias("source_url")
    )


def join_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record's keywords joined into one tag string."""
    return _distinct_landed(spark, tables_dir).select(
        *ORDER, join_keywords(F.col(LANDED_FIELDS["keywords"])).alias("tags")
    )


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record's creation and modification days (UTC)."""
    return _distinct_landed(spark, tables_dir).select(
        *ORDER,
        epoch_seconds_to_day(first_element(F.col("created"))).alias("metadata_created"),
        epoch_seconds_to_day(first_element(F.col("changed"))).alias("metadata_modified"),
    )


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stripped dataset id over all landed records: the first record and its count."""
    landed = _landed(spark, tables_dir).select(
        *ORDER, strip_ws(first_element(F.col("uuid"))).alias("dataset_id")
    )
    order_key = F.struct(*[F.col(c) for c in ORDER])
    return (
        landed.groupBy("dataset_id")
        .agg(
            F.min(order_key).alias("_first"),
            F.count_distinct(*[F.col(c) for c in ORDER]).alias("occurrences"),
        )
        .select("dataset_id", "_first.page_no", "_first.pos", "occurrences")
    )


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k organizations with the most distinct datasets over all landed records."""
    landed = _landed(spark, tables_dir).select(
        na_to_null(strip_ws(first_element(F.col(LANDED_FIELDS["organization"])))).alias("organization"),
        na_to_null(strip_ws(first_element(F.col("uuid")))).alias("dataset_id"),
    )
    counts = ins.datasets_per(landed, "organization", ids_unique=False)
    return ranked_top_k(counts, k, "dataset_count", "organization").select(
        "rank", "organization", "dataset_count"
    )
