"""Catalog CSV export and its reader, in the dialect a pandas round trip expects.

Written with a header, minimal quoting, doubled quotes, newlines inside quoted
fields, no trimming, and both null and '' as an empty field.  Read back with
the same quote and escape and multi-line records.  The export is a folder of
part files, each with its header, so it is written in parallel; read the
folder as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.functions.text import na_to_null
from catalogflow.operators.records import CATALOG_COLUMNS, CATALOG_SCHEMA

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Export the catalog as CSV, replacing the previous export."""
    catalog.select(*CATALOG_COLUMNS).write.options(**WRITE_OPTIONS).csv(path)


def read_catalog_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The export with every column as text; empty fields read as null."""
    schema = ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The export the way the analysis reads it: declared types, NA tokens as null."""
    raw = spark.read.schema(CATALOG_SCHEMA).options(**READ_OPTIONS).csv(path)
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return raw.withColumns({c: na_to_null(F.col(c)) for c in text})
