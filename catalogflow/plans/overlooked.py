"""Datasets about a jurisdiction that its catalog misses, found by the places they name.

The catalog holds what the jurisdiction field assigns to the jurisdiction.  Other
records may still be about it: their title, description or keywords name it or one
of its districts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_JURISDICTION, LANDED_FIELDS
from catalogflow.functions.fields import first_element, list_has_exact
from catalogflow.functions.text import strip_ws
from catalogflow.operators.landed import ORDER
from catalogflow.sources import tables

NAMES_PER_PASS = 100_000


def place_names(landed: DataFrame, jurisdiction: str) -> DataFrame:
    """The jurisdiction and its districts, in lower case: ``place``.

    A district is the first element of a jurisdiction list that has the
    jurisdiction second.
    """
    names = F.col(LANDED_FIELDS["jurisdiction"])
    districts = landed.where(F.get(names, 1) == jurisdiction).select(first_element(names).alias("place"))
    own = landed.sparkSession.createDataFrame([(jurisdiction,)], "place string")
    return districts.union(own).select(F.lower(strip_ws(F.col("place"))).alias("place")).where("place != ''").distinct()


def _in_word(text: str, at: int) -> bool:
    """Whether a letter, combining mark or digit stands at a position."""
    if not 0 <= at < len(text):
        return False
    category = unicodedata.category(text[at])
    return category[0] in "LM" or category == "Nd"


def named_in(names: list[str], texts: Column) -> Column:
    """Those of ``names`` that an array of texts contains as whole words.

    An automaton finds all names in one pass over each text, however many there are.
    """

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for name in names:
            automaton.add_word(name, name)
        automaton.make_automaton()

        def found(texts) -> list[str]:
            return list({
                name
                for text in texts if text
                for end, name in automaton.iter(text)
                if not _in_word(text, end + 1) and not _in_word(text, end - len(name))
            })

        for batch in batches:
            yield batch.map(found)

    return F.pandas_udf(search, "array<string>")(texts)


def datasets_naming_places(landed: DataFrame, jurisdiction: str, names_per_pass: int = NAMES_PER_PASS) -> DataFrame:
    """Datasets without a record of the jurisdiction that name one of its places.

    Output: dataset_id, places (sorted), and page_no and pos of the first record
    that names one.  Names are searched ``names_per_pass`` at a time, which bounds
    the automaton; a jurisdiction's districts take one pass.  Only the names found
    are shuffled, never the texts.
    """
    names = [row.place for row in place_names(landed, jurisdiction).toLocalIterator()]
    keywords = F.coalesce(F.col("keywords"), F.array().cast("array<string>"))
    texts = F.concat(F.array(first_element(F.col("title")), first_element(F.col("body_value"))), keywords)
    records = landed.withColumn("dataset_id", strip_ws(first_element(F.col("uuid")))).where("dataset_id is not null")
    assigned = list_has_exact(F.col(LANDED_FIELDS["jurisdiction"]), jurisdiction)
    others = records.where(~assigned).select("dataset_id", *ORDER, F.transform(texts, F.lower).alias("texts"))
    named = None
    for start in range(0, len(names), names_per_pass):
        found = others.select("dataset_id", *ORDER, F.explode(named_in(names[start : start + names_per_pass], F.col("texts"))).alias("place"))
        named = found if named is None else named.union(found)
    places = named.groupBy("dataset_id", "place").agg(F.min(F.struct(*ORDER)).alias("first"))
    missed = places.join(records.where(assigned).select("dataset_id"), "dataset_id", "left_anti")
    return missed.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list("place")).alias("places"), F.min("first").alias("first")
    ).select("dataset_id", "places", "first.page_no", "first.pos")


def overlooked_datasets(spark: SparkSession, tables_dir: str, jurisdiction: str = DEFAULT_JURISDICTION) -> DataFrame:
    """Datasets about the jurisdiction whose jurisdiction field doesn't name it."""
    return datasets_naming_places(tables.landed_records(spark, tables_dir), jurisdiction)
