"""Jobs that find nothing return no rows."""

import json
import tempfile

import pytest

from catalogflow.plans import collection, end_to_end

SCHEMA = (
    "crawl_id bigint, page_no int, request_offset bigint, page_size int, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)


def _record(dataset, place, **fields):
    return {"uuid": [dataset], "field_asset_jurisdiction:name": place} | fields


def _response(page, minute, records, attempt=1):
    body = json.dumps({"data": {"rows": records}})
    return f"(7L, {page}, {50 * (page - 1)}L, 50, {attempt}, timestamp'2025-01-01 00:{minute:02}:00', 200, '{body}')"


def _folder(spark, rows):
    """Made-up responses as a table folder."""
    folder = tempfile.mkdtemp(prefix="responses-")
    values = f"select * from values {', '.join(rows)}" if rows else "select 1L, 1, 1L, 1, 1, now(), 1, '' where false"
    columns = [part.split()[0] for part in SCHEMA.split(", ")]
    spark.sql(values).toDF(*columns).selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in SCHEMA.split(", ")]).write.parquet(f"{folder}/crawl_responses.parquet")
    return folder


JOBS = [collection.collect_records, collection.full_jurisdiction_scan, collection.matched_json_sink, collection.raw_page_sink, end_to_end.run_end_to_end]


@pytest.mark.parametrize("job", JOBS)
def test_nothing_collected(spark, job):
    cases = {
        "no response": [],
        "no kept page": [_response(1, 1, [])],
        "no match": [_response(1, 1, [_record("a", ["x", "Elsewhere"])])],
    }
    for name, rows in cases.items():
        found = job(spark, _folder(spark, rows))
        assert found.count() == (job is collection.raw_page_sink and name == "no match"), name
