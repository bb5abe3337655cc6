"""Jobs over the stored catalog snapshot, published resources and landed records.

The snapshot is the catalog an earlier run wrote; the new catalog is the one
consolidation builds from landed records.  Jobs here compare and merge the
two, report on resources and tags, and find near-duplicate datasets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BASE_URL, DEFAULT_JURISDICTION, LANDED_FIELDS
from catalogflow.functions.fields import first_element
from catalogflow.functions.text import clean_tag_pieces, na_to_null, strip_ws
from catalogflow.operators import approx, landed as landed_ops, resources as res
from catalogflow.operators import rollups, similarity, snapshot as snap, tags
from catalogflow.operators import insights as ins
from catalogflow.operators import records as rec
from catalogflow.operators.graph import connected_components
from catalogflow.plans.catalog import build_catalog, catalog_with_order, write_catalog
from catalogflow.session import new_run_dir
from catalogflow.sources import tables


def _snapshot(spark, d):
    return tables.catalog_snapshot(spark, d)


def _resources(spark, d):
    return tables.dataset_resources(spark, d)


def _landed(spark, d):
    return tables.landed_records(spark, d)


def _new_catalog(spark, d, jurisdiction=DEFAULT_JURISDICTION, base_url=DEFAULT_BASE_URL):
    return build_catalog(_landed(spark, d), jurisdiction, base_url)


# ---------------------------------------------------------- snapshot vs new


def catalog_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the new catalog into the snapshot, keeping the more recently modified version.

    The merged table is written in one job commit to a new folder; running
    again with the merged table as the snapshot changes only loaded_at of the
    rows the run wrote.
    """
    merged = snap.upsert(_snapshot(spark, tables_dir), _new_catalog(spark, tables_dir))
    path = output_dir or new_run_dir(spark, "catalog_upsert")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """added / removed / modified / unchanged per dataset between snapshot and new catalog."""
    return snap.change_report(_snapshot(spark, tables_dir), _new_catalog(spark, tables_dir))


def snapshot_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organization: datasets in both, how many the snapshot trails, and the largest lag."""
    return snap.staleness(_snapshot(spark, tables_dir), _new_catalog(spark, tables_dir))


def latest_version_catalog(spark: SparkSession, tables_dir: str, jurisdiction: str = DEFAULT_JURISDICTION,
                           base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The catalog keeping each dataset's most recently modified record instead of the first."""
    matched = rec.jurisdiction_filter(_landed(spark, tables_dir), jurisdiction)
    flat = rec.flatten_landed(matched, base_url)
    return rec.keep_latest(rec.cleaned(flat), ["page_no", "pos"]).select(*rec.CATALOG_COLUMNS)


# --------------------------------------------------------------- resources


def format_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets and resources per normalised resource format."""
    return res.format_distribution(_resources(spark, tables_dir))


def catalog_enrich_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new catalog with formats and resource counts filled from published resources."""
    return res.enrich(_new_catalog(spark, tables_dir), _resources(spark, tables_dir))


def orphan_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources whose dataset is known neither to the snapshot nor to the landed records."""
    known = _snapshot(spark, tables_dir).select(strip_ws(F.col("dataset_id")).alias("dataset_key")).union(
        _landed(spark, tables_dir).select(strip_ws(first_element(F.col("uuid"))).alias("dataset_key"))
    ).where(F.col("dataset_key").isNotNull())
    return res.orphans(_resources(spark, tables_dir), known)


def resource_size_by_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched resources, declared bytes and unknown sizes per snapshot organization."""
    return res.size_by_organization(_resources(spark, tables_dir), _snapshot(spark, tables_dir))


def resource_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New resources per format and month with running totals."""
    return res.growth(_resources(spark, tables_dir))


# -------------------------------------------------------------- snapshot only


def year_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot dataset's year last modified."""
    return ins.year_modified(_snapshot(spark, tables_dir))


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence of each snapshot dataset."""
    return ins.explode_tags(_snapshot(spark, tables_dir))


def catalog_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot dataset counts by organization and sector with all subtotals."""
    return rollups.rollup(_snapshot(spark, tables_dir))


def monthly_publication_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New snapshot datasets per sector and month with running totals."""
    return rollups.monthly_trend(_snapshot(spark, tables_dir))


def tag_cooccurrence(spark: SparkSession, tables_dir: str, min_datasets: int = 2) -> DataFrame:
    """Tag pairs carried together by at least ``min_datasets`` snapshot datasets."""
    return tags.cooccurrence(_snapshot(spark, tables_dir), min_datasets)


def tag_cluster_components(spark: SparkSession, tables_dir: str, min_datasets: int = 3) -> DataFrame:
    """Tags grouped into clusters linked through frequent co-occurrence."""
    links = tags.cooccurrence(_snapshot(spark, tables_dir), min_datasets).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")
    )
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("tag"), F.col("component").alias("cluster"), "size"
    )


def tag_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag use per year last modified, with each tag's share of that year's datasets."""
    return tags.trend_by_year(_snapshot(spark, tables_dir))


def sector_tag_lift(spark: SparkSession, tables_dir: str, k: int = 5, min_datasets: int = 3) -> DataFrame:
    """The tags that most distinguish each sector of the snapshot from the rest of the catalog."""
    return tags.sector_lift(_snapshot(spark, tables_dir), k, min_datasets)


def title_near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of snapshot datasets whose title word sets have Jaccard similarity >= threshold."""
    return similarity.near_duplicate_pairs(_snapshot(spark, tables_dir), threshold)


def dataset_duplicate_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Families of snapshot datasets linked by chains of near-duplicate titles."""
    return similarity.duplicate_groups(_snapshot(spark, tables_dir), threshold)


def approx_modified_age_quantiles(spark: SparkSession, tables_dir: str,
                                  as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days since last modification."""
    return approx.age_quantiles(_snapshot(spark, tables_dir), as_of)


def catalog_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot read the way the analysis stage reads an exported CSV."""
    s = _snapshot(spark, tables_dir).drop("loaded_at")
    text = [f.name for f in s.schema.fields if f.dataType.simpleString() == "string"]
    return s.withColumns({c: na_to_null(F.col(c)) for c in text}).select(*rec.CATALOG_COLUMNS)


# ------------------------------------------------------------ landed reports


def _org_and_id(landed: DataFrame) -> DataFrame:
    return landed.select(
        na_to_null(strip_ws(first_element(F.col(LANDED_FIELDS["organization"])))).alias("organization"),
        na_to_null(strip_ws(first_element(F.col("uuid")))).alias("dataset_id"),
    )


def approx_datasets_per_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct datasets per organization over all landed records."""
    return approx.approx_distinct_per(_org_and_id(_landed(spark, tables_dir)), "organization", "dataset_id")


def approx_top_tags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent keywords over all landed records, every jurisdiction."""
    recs = landed_ops.distinct_records(_landed(spark, tables_dir))
    pieces = recs.select(F.explode(F.col("keywords")).alias("kw")).where(F.col("kw").isNotNull())
    items = pieces.select(F.explode(clean_tag_pieces(F.col("kw"))).alias("tag"))
    return approx.frequent_items(items, "tag", k)


def page_match_counts(spark: SparkSession, tables_dir: str, jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """Records and jurisdiction matches per landed page."""
    return landed_ops.page_match_counts(_landed(spark, tables_dir), jurisdiction)


def jurisdiction_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct datasets and records per jurisdiction name over all landed records."""
    return landed_ops.jurisdiction_breakdown(_landed(spark, tables_dir))


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets held by several landed records and how their versions differ."""
    return landed_ops.duplicate_id_report(_landed(spark, tables_dir))


def multi_state_datasets(spark: SparkSession, tables_dir: str, jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """Records naming the jurisdiction and at least two more, with the other names."""
    return landed_ops.multi_state_datasets(_landed(spark, tables_dir), jurisdiction)


def organization_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization names that differ only in case or spacing."""
    return landed_ops.organization_name_variants(_landed(spark, tables_dir))


def raw_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records in page order, each position once, numbered 1-based."""
    from catalogflow.operators.ordering import with_sequence

    recs = landed_ops.distinct_records(_landed(spark, tables_dir)).select(
        F.regexp_extract("source_file", r"page_(\d+)\.json", 1).cast("int").alias("page_no"),
        "pos",
        "source_file",
        first_element(F.col("uuid")).alias("dataset_raw"),
    )
    return with_sequence(recs, ["page_no", "pos"], "seq").select(
        "page_no", "pos", "seq", "source_file", "dataset_raw"
    )
