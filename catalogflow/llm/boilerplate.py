"""Remove lines that stand on many distinct sites, such as menus, notices and footers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from catalogflow.llm import tables
from catalogflow.session import ensure_checkpoint_dir

#: A line on at least so many distinct sites is boilerplate.
MIN_SITES = 10
#: Size of a sketch: 2 to this power registers, for a standard error of about 1.04 / sqrt(registers).
SKETCH_BITS = 8


def _line_places(docs: DataFrame) -> DataFrame:
    """One row per line with a character other than white space: its text's key, site, place and hash."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("doc"),
        F.xxhash64("source").alias("site"),
        F.posexplode(F.split("text", "\n")).alias("pos", "line"),
    ).select("doc", "site", "pos", F.regexp_replace("line", r"^\s+|\s+$", "").alias("line")).where("line != ''").select(
        "doc", "site", "pos", F.xxhash64("line").alias("line")
    )


def widespread_lines(places: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines of ``places`` (doc, site, pos, line) on at least ``min_sites`` distinct sites, with their first place.

    A HyperLogLog sketch of the sites per line tells most lines apart.  Where the
    estimate lies within four standard errors of the bound, the sites are counted
    exactly.  Returns line, first (doc, pos).
    """
    error = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
    sketched = (
        places.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min(F.struct("doc", "pos")).alias("first"))
        .select("line", "first", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - error))
        .checkpoint()
    )
    near = sketched.where(F.col("sites") <= min_sites * (1 + error))
    counted = (
        places.join(tables.sized_side(near.select("line")), "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    sure = sketched.where(F.col("sites") > min_sites * (1 + error))
    return sure.select("line", "first").union(near.join(counted, "line", "left_semi").select("line", "first"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Remove from ``docs`` (doc_id, text, source) the lines that stand on at least ``min_sites`` distinct sites.

    Lines are compared without outer white space.  One place of each such line
    stays, so no content is lost.  All rows stay, with all their columns; a text
    may become empty.  A null source counts as one site; null texts and blank
    lines stay as they are; rows equal in doc_id and text are treated alike.  Adds
    n_lines_removed, in place of a column of that name.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    places = _line_places(docs).checkpoint()
    widespread = tables.sized_side(widespread_lines(places, min_sites).checkpoint())
    removed = (
        places.join(widespread, "line")
        .where(F.struct("doc", "pos") != F.col("first"))
        .groupBy("doc")
        .agg(F.collect_set("pos").alias("gone"))
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    marked = rows.join(removed, F.xxhash64("row.doc_id", "row.text") == F.col("doc"), "left")
    text = _without_lines(F.col("row.text"), F.col("gone")).alias("text")
    others = [c for c in docs.columns if c != "n_lines_removed"]
    return marked.select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in others],
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_removed"),
    )


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines at the given places."""
    return pd.Series(
        [
            text if places is None else "\n".join(np.delete(np.array(text.split("\n"), object), places))
            for text, places in zip(texts, gone)
        ],
        dtype=object,
    )


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without boilerplate lines."""
    return remove_boilerplate(tables.documents(spark, tables_dir))
