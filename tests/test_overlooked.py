"""Datasets that name a place of the jurisdiction, against a search with one pattern per name."""

import os

import pyarrow.parquet as pq
import pytest
import regex
from catalogflow.plans.overlooked import datasets_naming_places, overlooked_datasets

JURISDICTION = "field_asset_jurisdiction_name"


def test_word_edges_overlapping_names_and_several_passes(spark):
    # made-up records; the first two make "Ram" and "Ram Nagar" districts of "Up"
    rows = [
        (1, 0, ["a"], ["Ram", "Up"], ["x"], None, None),
        (1, 1, ["b"], ["Ram Nagar ", "Up"], ["x"], None, None),
        (1, 2, ["c"], None, ["In RAM NAGAR, today"], None, None),
        (1, 3, ["d"], [], ["Ramp, raḿ, 7ram and upper"], None, ["program"]),
        (1, 4, ["e"], ["Elsewhere"], None, ["(up)"], [None, "ram"]),
        (1, 5, [" a "], None, ["Ram"], None, None),
        (1, 6, None, None, ["Ram"], None, None),
    ]
    schema = f"page_no int, pos int, uuid array<string>, {JURISDICTION} array<string>, title array<string>, body_value array<string>, keywords array<string>"
    landed = spark.createDataFrame(rows, schema)
    for names_per_pass in (1, 100):
        got = sorted(map(tuple, datasets_naming_places(landed, "Up", names_per_pass).collect()))
        assert got == [("c", ["ram", "ram nagar"], 1, 2), ("e", ["ram", "up"], 1, 4)]
    assert datasets_naming_places(landed.limit(0), "Up").count() == 0
