"""Collection jobs over recorded API responses (``crawl_responses``).

The collector pages through the portal's catalog sorted by jurisdiction,
retrying each request up to five times, keeps pages until a stop rule fires,
lands every kept page unfiltered and saves the records of one jurisdiction.
These jobs replay that logic over the recorded responses of every run at
once: the used response of each page, the kept pages of each run, the landed
page files and the matched records.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BOUND, DEFAULT_JURISDICTION, DEFAULT_TARGET, RAW_FIELDS
from catalogflow.functions.fields import first_value_json, first_value_text, is_object, raw_field
from catalogflow.functions.text import strip_ws
from catalogflow.operators import collection as coll
from catalogflow.operators import crawl
from catalogflow.operators.ordering import with_sequence
from catalogflow.operators.validation import page_rejection_reason, record_problems
from catalogflow.session import ensure_checkpoint_dir, fresh_dir, new_run_dir
from catalogflow.sources import matched as matched_sink
from catalogflow.sources import pages as page_files
from catalogflow.sources import tables
from catalogflow.sources.responses import PAGE_KEYS, envelope_rows as explode_envelope
from catalogflow.sources.responses import page_rows, resolve_pages
from catalogflow.plans.collection_records import matching_records

log = logging.getLogger(__name__)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.crawl_responses(spark, tables_dir)


def _used(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_pages(_responses(spark, tables_dir), keep_doc=True, keep_body=False)


# ------------------------------------------------------------ used responses


def paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested page of each run resolved to the response used, after retries and restarts."""
    return resolve_pages(_responses(spark, tables_dir), keep_doc=False, keep_body=True).select(
        "crawl_id", "page_no", "request_offset", "succeeded", "attempt", "fetched_at", "attempts", "body"
    )


def envelope_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of ``data.rows`` of each used response, with its JSON text."""
    return explode_envelope(_used(spark, tables_dir)).select(
        *PAGE_KEYS, "pos", F.to_json("rec").alias("record")
    )


def first_or_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON text of the first value of six fields of every object record."""
    recs = explode_envelope(_used(spark, tables_dir)).where(is_object(F.col("rec")))
    r = F.col("rec")
    return recs.select(
        *PAGE_KEYS,
        "pos",
        first_value_json(raw_field(r, RAW_FIELDS["uuid"])).alias("uuid"),
        first_value_json(raw_field(r, RAW_FIELDS["title"])).alias("title"),
        first_value_json(raw_field(r, RAW_FIELDS["organization"])).alias("organization"),
        first_value_json(raw_field(r, RAW_FIELDS["sector"])).alias("sector"),
        first_value_json(raw_field(r, RAW_FIELDS["created"])).alias("created"),
        first_value_json(raw_field(r, RAW_FIELDS["changed"])).alias("changed"),
    )


def _raw_id(rec) -> F.Column:
    """First uuid value: a list's first element or a bare string, unstripped."""
    uuid = raw_field(rec, RAW_FIELDS["uuid"])
    is_list = F.try_variant_get(uuid, "$", "array<variant>").isNotNull()
    is_text = F.schema_of_variant(uuid) == F.lit("STRING")
    return F.when(is_list | is_text, first_value_text(uuid))


def union_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all pages of all runs, numbered in (crawl_id, page_no, pos) order, repeats kept."""
    recs = explode_envelope(_used(spark, tables_dir)).select(
        *PAGE_KEYS, "pos", _raw_id(F.col("rec")).alias("dataset_raw")
    )
    return with_sequence(recs, ["crawl_id", "page_no", "pos"], "seq").select(
        "seq", *PAGE_KEYS, "pos", "dataset_raw"
    )


def record_validation_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every raw record with at least one shape problem, written next to the landed pages."""
    recs = explode_envelope(_used(spark, tables_dir))
    report = recs.select(*PAGE_KEYS, "pos", record_problems(F.col("rec")).alias("problems")).where(
        F.size("problems") > 0
    )
    path = f"{fresh_dir(output_dir) if output_dir else new_run_dir(spark, 'collect')}/record_validation"
    report.write.parquet(path)
    schema = "crawl_id bigint, page_no int, pos int, problems array<string>"
    return spark.read.schema(schema).parquet(path)


def skip_bad_pages(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Pages consolidation must reject, with a reason; they are written to a quarantine folder."""
    used = _used(spark, tables_dir)
    rows = page_rows(F.col("doc"))
    bad = used.where(F.size(rows) > 0).select(
        *PAGE_KEYS,
        page_rejection_reason(rows, jurisdiction).alias("reason"),
        F.to_json(rows).alias("content"),
    ).where(F.col("reason").isNotNull())
    path = fresh_dir(output_dir) if output_dir else new_run_dir(spark, "quarantine")
    bad.write.partitionBy("crawl_id").parquet(path)
    schema = "page_no int, reason string, content string, crawl_id bigint"
    return spark.read.schema(schema).parquet(path).select("crawl_id", "page_no", "reason")


# --------------------------------------------------------------- stop rules


def _summaries(used: DataFrame, jurisdiction: str, bound: str | None) -> DataFrame:
    return coll.page_summaries(used, jurisdiction, bound)


def past_sort_bound(spark: SparkSession, tables_dir: str, bound: str = DEFAULT_BOUND,
                    jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """For each used page with records, its last jurisdiction and whether it sorts past ``bound``."""
    s = _summaries(_used(spark, tables_dir), jurisdiction, bound)
    return s.where(F.col("records") > 0).select(*PAGE_KEYS, "last_jurisdiction", "past")


def collection_cutoff(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
) -> DataFrame:
    """For each run, the last kept page, pages and matches kept, and why collection stops."""
    ensure_checkpoint_dir(spark)
    s = _summaries(_used(spark, tables_dir), jurisdiction, bound).checkpoint()
    return coll.collection_cutoff(s, target, use_bound=bound is not None)


def collection_progress(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
) -> DataFrame:
    """Per kept page: matches, running total over the run and the page's last jurisdiction."""
    ensure_checkpoint_dir(spark)
    s = _summaries(_used(spark, tables_dir), jurisdiction, bound).checkpoint()
    cut = coll.collection_cutoff(s, target, use_bound=bound is not None)
    return coll.collection_progress(coll.kept_page_keys(cut, s))


# ------------------------------------------------------------- collection


def kept_pages(used: DataFrame, jurisdiction: str, target: int | None, bound: str | None) -> DataFrame:
    """The non-empty pages that each run keeps, with their records and the response used.

    ``used`` has the used response of each page with its ``doc``; it is read twice.
    The stop rules run on one small row per page.  Only their outcome, the keys of
    the kept pages, meets the page bodies, which stay where the choice of the
    used response put them.
    """
    ensure_checkpoint_dir(used.sparkSession)
    summaries = _summaries(used, jurisdiction, bound).checkpoint()
    cut = coll.collection_cutoff(summaries, target, use_bound=bound is not None)
    keys = coll.kept_page_keys(cut, summaries.select(*PAGE_KEYS)).checkpoint()
    rows = page_rows(F.col("doc"))
    return used.join(keys, PAGE_KEYS, "left_semi").select(*PAGE_KEYS, "attempt", "fetched_at", rows.alias("rows")).where(F.size("rows") > 0)


def collect(
    responses: DataFrame,
    output_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
) -> dict[str, str]:
    """Replay collection over recorded responses: land kept pages, write matched records.

    Every call writes to a folder of its own below ``output_dir``, so nothing of
    an earlier, longer run is read again.  Returns the folders written: ``pages``
    (one JSON array file per kept page in each run's folder) and ``matched``
    (every matching record, in order).
    """
    root = fresh_dir(output_dir)
    with ExitStack() as done:

        def stored(frame: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> DataFrame:
            done.callback(frame.persist(level).unpersist)
            return frame

        used = stored(resolve_pages(responses, keep_doc=True, keep_body=False))
        contents = stored(page_files.page_contents(kept_pages(used, jurisdiction, target, bound)), StorageLevel.MEMORY_AND_DISK)
        page_files.land_pages(contents, f"{root}/pages")
        used.unpersist()
        # numbering sorts the records, which reads them once more for a sample
        matched_sink.write_matched(stored(matching_records(contents, jurisdiction)), f"{root}/matched")
    return {"root": root, "pages": f"{root}/pages", "matched": f"{root}/matched"}


def collect_records(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
    output_dir: str | None = None,
) -> DataFrame:
    """Matching records of the kept pages of every run: crawl_id, page_no, pos, record."""
    out = collect(_responses(spark, tables_dir), output_dir or new_run_dir(spark, "collect"),
                  jurisdiction, target, bound)
    return matched_sink.read_matched_positions(spark, out["matched"])


def full_jurisdiction_scan(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Every matching record of every run with the target and bound rules switched off."""
    return collect_records(spark, tables_dir, jurisdiction, target=None, bound=None,
                           output_dir=output_dir or new_run_dir(spark, "full_scan"))


def raw_page_sink(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
    output_dir: str | None = None,
) -> DataFrame:
    """The landed page files read back: crawl_id, page_no, file_name, record_count, content."""
    out = collect(_responses(spark, tables_dir), output_dir or new_run_dir(spark, "collect"),
                  jurisdiction, target, bound)
    landed = page_files.read_landed_pages(spark, out["pages"])
    return landed.select(
        "crawl_id",
        "page_no",
        "file_name",
        F.size(F.try_variant_get(F.parse_json("content"), "$", "array<variant>")).alias("record_count"),
        "content",
    )


def matched_json_sink(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
    output_dir: str | None = None,
) -> DataFrame:
    """The matched-records output read back: crawl_id, seq (1-based per run), record."""
    out = collect(_responses(spark, tables_dir), output_dir or new_run_dir(spark, "collect"),
                  jurisdiction, target, bound)
    return matched_sink.read_matched(spark, out["matched"])


# ------------------------------------------------------------ crawl health


def crawl_retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: attempts, failures by status, exhausted and restarted pages."""
    return crawl.crawl_retry_stats(_responses(spark, tables_dir))


def crawl_failed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each run that never got a usable response."""
    return crawl.crawl_failed_pages(_responses(spark, tables_dir))


def page_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's page number and landed file name derived from its offset."""
    return crawl.page_labels(_responses(spark, tables_dir))


def run_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of runs with the datasets they share and hold alone."""
    recs = explode_envelope(_used(spark, tables_dir))
    ids = recs.select("crawl_id", strip_ws(_raw_id(F.col("rec"))).alias("dataset_id"))
    return crawl.run_overlap(ids)

