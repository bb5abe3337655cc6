"""Catalog export and the named-step chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogflow.constants import DEFAULT_BASE_URL, DEFAULT_JURISDICTION
from catalogflow.operators import records as rec
from catalogflow.plans.catalog import build_catalog
from catalogflow.session import fresh_dir, new_run_dir
from catalogflow.sources import csv as csv_io
from catalogflow.sources import tables


def catalog_csv_sink(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the consolidated catalog as CSV and read it back, every column as text."""
    path = fresh_dir(output_dir) if output_dir else new_run_dir(spark, "catalog_csv")
    csv_io.write_catalog_csv(build_catalog(tables.landed_records(spark, tables_dir)), path)
    return csv_io.read_catalog_csv_text(spark, path)


def transform_chain(
    spark: SparkSession,
    tables_dir: str,
    steps: rec.Steps | None = None,
    jurisdiction: str = DEFAULT_JURISDICTION,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Apply named table-to-table steps, in order and logged, to the flattened records.

    ``steps`` maps names to functions.  Without it the records are cleaned and the
    first row per dataset id is kept.
    """
    matched = rec.jurisdiction_filter(tables.landed_records(spark, tables_dir), jurisdiction)
    flat = rec.flatten_landed(matched, base_url)
    consolidation = {"clean": rec.cleaned, "keep first": lambda df: rec.keep_first(df, ["page_no", "pos"])}
    return rec.apply_steps(flat, consolidation if steps is None else steps)
