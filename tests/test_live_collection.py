"""Collection in waves from recorded endpoints against a request-by-request restatement."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from catalogflow.plans import live
from catalogflow.sources.recorded_endpoint import RecordedPagesSource, store_answers


def test_many_runs_are_asked_for_few_pages_past_their_stops(spark, monkeypatch):
    # made-up answers: each run's first page already sorts past the bound
    body = '{"data": {"rows": [{"field_asset_jurisdiction:name": ["West Bengal"]}]}}'
    rows = [(run, 50 * page, 1, 0, 200, body) for run in range(6) for page in range(8)]
    answers = spark.createDataFrame(rows, "source_id long, request_offset long, attempt_no int, delay_ms long, http_status int, body string")
    folder = tempfile.mkdtemp(prefix="live-")
    monkeypatch.setattr(live, "WAVE_SECONDS", 0.05, raising=False)  # ten requests at this rate
    out = live.collect_in_waves(spark, store_answers(answers, f"{folder}/answers"), folder, source=RecordedPagesSource, rate=200)
    asked = spark.read.parquet(out["responses"] + "/*").select("crawl_id", "page_no").collect()
    assert sorted(map(tuple, asked)) == [(run, page) for run in range(6) for page in (1, 2)]
    assert {(r.pages_kept, r.reason) for r in spark.read.parquet(out["ends"]).collect()} == {(1, "past_bound")}
