"""Collection queries against a page-by-page restatement of the collector's rules."""

import os
import tempfile

import pytest

from compare import tables_dir
from catalogflow.plans import collection as C

SCALES = ["sf0.01", "odd"]


def test_collecting_reads_each_response_once(spark):
    responses = spark.read.parquet(os.path.join(tables_dir("odd"), "crawl_responses.parquet"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    C.collect(responses.mapInArrow(counted, responses.schema), tempfile.mkdtemp(prefix="collect-"), target=None, bound=None)
    assert read.value == responses.count()
