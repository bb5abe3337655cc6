"""The paged data source: retries, exhaustion, file names, and collection in waves."""

import json
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from catalogflow.plans.live import collect_in_waves, stored_responses
from catalogflow.sources import matched as matched_sink
from catalogflow.sources import pages as page_files
from catalogflow.sources.paged_http import CatalogPagesReader, CatalogPagesSource, fetch_pages

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks can't import the tests


class StoredReader(CatalogPagesReader):
    """Answers from files: ``<offset>.json``, after the failures listed in ``<offset>.status``."""

    def fetch(self, url, params, timeout):
        self.asked = getattr(self, "asked", {})
        at = os.path.join(url, str(params["offset"]))
        n = self.asked[at] = self.asked.get(at, -1) + 1
        if not os.path.exists(f"{at}.json"):
            return 404, None
        failures = open(f"{at}.status").read().split() if os.path.exists(f"{at}.status") else []
        return (int(failures[n]), "{}") if n < len(failures) else (200, open(f"{at}.json", encoding="utf-8").read())


class StoredPages(CatalogPagesSource):
    @classmethod
    def name(cls):
        return "stored_pages"

    def reader(self, schema):
        return StoredReader(self.options)


def _record(i, jurisdiction):
    # made-up catalog records for the test
    return {"uuid": [f"d{i}"], "title": [f"Title {i}"], "field_asset_jurisdiction:name": jurisdiction}


def _site(pages, failures=None):
    folder = tempfile.mkdtemp(prefix="site-")
    for offset, rows in pages.items():
        with open(os.path.join(folder, f"{offset}.json"), "w", encoding="utf-8") as f:
            json.dump({"data": {"rows": rows}}, f)
    for offset, codes in (failures or {}).items():
        with open(os.path.join(folder, f"{offset}.status"), "w") as f:
            f.write(" ".join(map(str, codes)))
    return {"url": folder, "source": StoredPages, "retry_delay": 0, "rate": 0, "page_size": 2}


def test_retries_until_success(spark):
    site = _site({0: [_record(1, ["Ujjal Pradesh"])]}, {0: [503, 503, 429, 500]})
    rows = fetch_pages(spark, 1, 1, **site).orderBy("attempt").collect()
    assert [(r.attempt, r.http_status) for r in rows] == [(1, 503), (2, 503), (3, 429), (4, 500), (5, 200)]


def test_five_failures_raise_when_asked(spark):
    site = _site({0: []}, {0: [503] * 9})
    with pytest.raises(Exception):
        fetch_pages(spark, 1, 1, on_exhausted="raise", **site).collect()
    rows = fetch_pages(spark, 1, 1, **site).collect()
    assert len(rows) == 5 and all(r.http_status == 503 for r in rows)


def test_landed_pages_are_files_named_by_page(spark):
    out = tempfile.mkdtemp(prefix="land-")
    for text in ('{"a":"é"}', '{"a":2}'):  # the second landing replaces the file
        rows = spark.createDataFrame([(1, 1000), (1, 7)], "crawl_id bigint, page_no int").withColumn("rows", F.array(F.parse_json(F.lit(text))))
        page_files.land_pages(page_files.page_contents(rows), out)
    assert sorted(os.listdir(f"{out}/crawl_id=1")) == ["page_007.json", "page_1000.json"]
    assert json.load(open(f"{out}/crawl_id=1/page_007.json", encoding="utf-8")) == [{"a": 2}]
    assert {(r.page_no, r.file_name, r.content) for r in page_files.read_landed_pages(spark, out).collect()} == {
        (7, "page_007.json", '[{"a":2}]'), (1000, "page_1000.json", '[{"a":2}]')
    }


def _waves(spark, site, **kwargs):
    return collect_in_waves(spark, {1: site.pop("url")}, tempfile.mkdtemp(prefix="waves-"), **kwargs, **site)


def test_waves_stop_at_the_target_and_discard_overshoot(spark):
    site = _site({2 * i: [_record(2 * i, ["Ujjal Pradesh"]), _record(2 * i + 1, ["Agra"])] for i in range(12)})
    result = _waves(spark, site, wave_pages=4, target=5, bound=None)
    fetched = stored_responses(spark, result["responses"]).select("page_no").distinct().count()
    assert fetched == 8  # two waves: the target is reached on page 5
    landed = page_files.read_landed_pages(spark, result["pages"])
    assert sorted(r.page_no for r in landed.collect()) == [1, 2, 3, 4, 5]
    assert matched_sink.read_matched(spark, result["matched"]).count() == 5


def test_waves_stop_at_an_empty_page(spark):
    site = _site({0: [_record(0, ["Ujjal Pradesh"])], 2: [], 4: [_record(4, ["Ujjal Pradesh"])]})
    result = _waves(spark, site, wave_pages=2)
    assert [r.page_no for r in page_files.read_landed_pages(spark, result["pages"]).collect()] == [1]
    assert [tuple(r) for r in spark.read.parquet(result["ends"]).collect()] == [(1, 1, 1, "empty_page")]


def test_all_tasks_together_keep_the_rate(spark):
    site = _site({2 * i: [_record(i, ["Agra"])] for i in range(20)}, {0: [503, 503]}) | {"rate": 10, "parallel": 4}
    times = sorted(r.fetched_at.timestamp() for r in fetch_pages(spark, 1, 20, **site).collect())
    assert len(times) == 22
    assert all(late - early > 0.9 for early, late in zip(times, times[10:]))  # no 11 requests in much less than a second
