"""Small made-up collection runs with results worked out by hand."""

import datetime as dt
import json
import os
import tempfile

from catalogflow.operators import approx, graph, insights
from catalogflow.plans import collection, end_to_end, resume
from catalogflow.sources import pages as page_files
from catalogflow.streaming import pages
from catalogflow.streaming.sources import table_stream

SCHEMA = (
    "crawl_id bigint, page_no int, request_offset bigint, page_size int, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)
HERE = "Ujjal Pradesh"


def _record(uuid, jurisdiction=HERE, **fields):
    return {"uuid": [uuid], "field_asset_jurisdiction:name": [jurisdiction]} | fields


def _response(run, page, records, minute=0, attempt=1, status=200, body=None):
    body = json.dumps({"data": {"rows": records}}) if body is None else body
    return (run, page, 50 * (page - 1), 50, attempt, dt.datetime(2024, 1, 1, run, minute), status, body)


FIRST = _record("d1", title=[" Rain "], keywords=["water", " rain "], changed=[1577836800],
                **{"field_ministry_department:name": ["Ministry of Rain"], "node_alias": ["/catalog/rain"]})
AGAIN = _record(" d1 ", title=["Rain, newer"], keywords=["late"], changed=[1700000000])
OTHER = _record("d2", keywords={"roads": 1}, changed="junk", **{"field_sector:name": "Transport"})
BAD = _record("d3") | {"keywords": 7}


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def _folder(spark, responses):
    folder = tempfile.mkdtemp(prefix="made-up-")
    spark.createDataFrame(responses, SCHEMA).write.parquet(f"{folder}/crawl_responses.parquet")
    return folder


def test_insights_of_each_run(spark):
    folder = _folder(spark, [
        _response(1, 1, [FIRST, _record("d9", "Agra")]),
        _response(1, 2, [AGAIN, OTHER]),
        _response(2, 1, [BAD, FIRST]),  # one bad record rejects its page
        _response(2, 2, [OTHER]),
    ])
    assert _rows(end_to_end.run_end_to_end(spark, folder)) == sorted([
        (1, "top_organizations", "Ministry of Rain", 1, 1),
        (1, "top_sectors", "Transport", 1, 1),
        (1, "data_freshness", "2020", 1, 1),
        (1, "top_tags", "rain", 1, 1),
        (1, "top_tags", "roads", 1, 2),
        (1, "top_tags", "water", 1, 3),
        (2, "top_sectors", "Transport", 1, 1),
        (2, "top_tags", "roads", 1, 1),
    ], key=repr)


def test_restart_drops_a_match_that_a_later_response_lost(spark):
    state = tempfile.mkdtemp(prefix="resume-")
    before = [_response(1, 1, [FIRST]), _response(2, 1, [OTHER])]
    found = resume.resume(spark.createDataFrame(before, SCHEMA), state)
    assert [(r.crawl_id, r.page_no, r.pos) for r in found.orderBy("crawl_id").collect()] == [(1, 1, 0), (2, 1, 0)]
    after = spark.createDataFrame([*before, _response(1, 1, [_record("d5", "Agra")], minute=9, attempt=2)], SCHEMA)
    for _ in range(2):  # a start with nothing new lands nothing
        assert [(r.crawl_id, r.page_no, r.pos) for r in resume.resume(after, state).collect()] == [(2, 1, 0)]
        assert resume.landed_pages(spark, state).count() == 3


def test_a_shorter_second_run_leaves_nothing_of_the_first(spark):
    out = tempfile.mkdtemp(prefix="collect-")
    long = _folder(spark, [_response(1, 1, [FIRST]), _response(1, 2, [OTHER]), _response(2, 1, [FIRST])])
    short = _folder(spark, [_response(1, 1, [OTHER])])
    assert collection.raw_page_sink(spark, long, output_dir=out).count() == 3
    assert [(r.crawl_id, r.file_name, r.record_count) for r in collection.raw_page_sink(spark, short, output_dir=out).collect()] == [(1, "page_001.json", 1)]
    assert collection.matched_json_sink(spark, short, output_dir=out).count() == 1


def test_a_repeated_key_counts_with_its_last_value(spark):
    body = '{"data":{"rows":[{"uuid":["old"],"uuid":["new"]}]}}'
    rows = collection.union_pages(spark, _folder(spark, [_response(1, 1, None, body=body)]))
    assert [r.dataset_raw for r in rows.collect()] == ["new"]


def test_an_empty_later_response_replaces_the_landed_page(spark):
    state = tempfile.mkdtemp(prefix="land-")
    for minute, records in ((0, [FIRST]), (5, [])):
        folder = _folder(spark, [_response(1, 1, records, minute=minute, attempt=minute + 1)])
        path = f"{state}/in/crawl_responses.parquet"
        spark.read.parquet(f"{folder}/crawl_responses.parquet").write.mode("append").parquet(path)
        table = pages.land(table_stream(spark, f"{state}/in", "crawl_responses", 1), state).read(spark)
    assert [(r.attempt, r.record_count, r.attempts) for r in table.collect()] == [(6, 0, 2)]
    assert [r.content for r in page_files.read_landed_pages(spark, f"{state}/pages").collect()] == ["[]"]
    assert os.listdir(f"{state}/pages/crawl_id=1") == ["page_001.json"]


def test_retry_statistics(spark):
    folder = _folder(spark, [
        _response(1, 1, None, minute=1, status=503, body=""),
        _response(1, 1, [FIRST], minute=2, attempt=2),
        _response(1, 1, [FIRST], minute=7, attempt=1),  # attempts start again: the run was restarted
        _response(1, 2, None, minute=3, status=429, body=None),
    ])
    got = collection.crawl_retry_stats(spark, folder).first().asDict()
    assert {k: got[k] for k in ("pages", "attempts", "restarted", "status_429", "status_5xx")} == {
        "pages": 2, "attempts": 4, "restarted": 1, "status_429": 1, "status_5xx": 1
    }
    assert (got["first_at"], got["last_at"]) == (dt.datetime(2024, 1, 1, 1, 1), dt.datetime(2024, 1, 1, 1, 7))


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("cast((id * 37) % 301 as string) src", "cast(((id + 1) * 37) % 301 as string) dst")
    found = graph.connected_components(edges.union(spark.createDataFrame([("x", "y"), ("z", "z")], "src string, dst string"))).collect()
    assert {r.component for r in found if r.vertex not in "xy"} == {"0"}
    assert len(found) == 303 and {r.component for r in found if r.vertex in "xy"} == {"x"}


def test_age_quantiles_without_dates_are_null(spark):
    undated = spark.createDataFrame([(None,)], "metadata_modified date")
    assert [(r.q, r.age_days) for r in approx.age_quantiles(undated, dt.date(2025, 1, 1)).collect()] == [(0.5, None), (0.9, None), (0.99, None)]


def test_insights_read_the_catalog_once(spark):
    path = tempfile.mkdtemp(prefix="catalog-") + "/catalog"
    rows = [("d1", "Ministry of Rain", "Water", "rain|rain", dt.date(2020, 1, 1))]
    spark.createDataFrame(rows, "dataset_id string, organization string, sector string, tags string, metadata_modified date").write.parquet(path)
    out = insights.analyze(insights.analysis_view(spark.read.parquet(path)))
    assert "FileScan" not in out._jdf.queryExecution().toString()
    assert ("top_tags", "rain", 2, 1) in _rows(out)
