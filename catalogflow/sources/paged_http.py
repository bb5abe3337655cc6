"""A paged catalog endpoint as a Spark data source.

``CatalogPagesSource`` (format name ``catalog_pages``) requests pages with
``offset``/``limit`` parameters sorted by jurisdiction and yields one row per
attempt in the shape of ``crawl_responses``.  Up to ``parallel`` tasks request at
once; a failed request is repeated up to ``max_attempts`` times with a fixed delay.

``rate`` limits the requests per second of all tasks together.  Time is cut into
turns of ``1 / rate`` seconds that the tasks own in rotation, and a task sends a
request only at the start of a turn of its own.  So tasks keep to one limit
without talking to each other, as long as their machines' clocks agree.

A reader with another ``fetch`` requests pages in another way.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = (
    "crawl_id bigint, page_no int, request_offset bigint, page_size int, attempt int, "
    "fetched_at timestamp, http_status int, body string"
)

DEFAULT_RATE = 2  # requests per second


class PageRequests(InputPartition):
    """The pages, as (crawl_id, url, page_no), that one of ``tasks`` tasks requests in turn."""

    def __init__(self, pages: list[tuple[int, str, int]], task: int, tasks: int):
        self.pages = pages
        self.task = task
        self.tasks = tasks


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str | None]:
    query = urllib.parse.urlencode(params)
    request = urllib.request.Request(f"{url}?{query}", headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError) as err:
        return 599, str(err)


def usable(status: int, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body, parse_constant=_not_json), dict)
    except (ValueError, RecursionError):
        return False


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


class Pace:
    """Waits for the turns that one of several tasks owns; a rate of 0 sets no limit."""

    def __init__(self, rate: float, task: int, tasks: int):
        self.rate, self.task, self.tasks = rate, task, tasks
        self.last = -1

    def wait(self) -> None:
        if not self.rate:
            return
        now = time.time()
        turn = max(math.floor(now * self.rate), self.last) + 1
        self.last = turn + (self.task - turn) % self.tasks
        time.sleep(self.last / self.rate - now)


class CatalogPagesReader(DataSourceReader):
    fetch = staticmethod(http_transport)

    def __init__(self, options: dict):
        first, pages = int(options.get("first_page", "1")), int(options.get("pages", "1"))
        single = [[int(options.get("crawl_id", "0")), options.get("url", ""), first]]
        runs = json.loads(options["runs"]) if "runs" in options else single
        self.pages = [(run, url, start + i) for i in range(pages) for run, url, start in runs]
        self.page_size = int(options.get("page_size", "50"))
        self.parallel = int(options.get("parallel", "8"))
        self.max_attempts = int(options.get("max_attempts", "5"))
        self.retry_delay = float(options.get("retry_delay", "2"))
        self.rate = float(options.get("rate", DEFAULT_RATE))
        self.timeout = float(options.get("timeout", "30"))
        self.sort_field = options.get("sort_field", "field_asset_jurisdiction:name")
        self.on_exhausted = options.get("on_exhausted", "record")

    def partitions(self):
        tasks = max(1, min(self.parallel, len(self.pages)))
        return [PageRequests(self.pages[i::tasks], i, tasks) for i in range(tasks)]

    def read(self, partition: PageRequests):
        pace = Pace(self.rate, partition.task, partition.tasks)
        for crawl_id, url, page in partition.pages:
            offset = (page - 1) * self.page_size
            params = {"offset": offset, "limit": self.page_size, f"sort[{self.sort_field}]": "asc"}
            for attempt in range(1, self.max_attempts + 1):
                pace.wait()
                status, body = self.fetch(url, params, self.timeout)
                fetched = _dt.datetime.now(_dt.timezone.utc)
                yield (crawl_id, page, offset, self.page_size, attempt, fetched, status, body)
                if usable(status, body):
                    break
                if attempt < self.max_attempts:
                    time.sleep(self.retry_delay)
                elif self.on_exhausted == "raise":
                    raise RuntimeError(f"page {page} failed {self.max_attempts} times (last status {status})")


class CatalogPagesSource(DataSource):
    """Spark data source ``catalog_pages``: one row per request attempt of a page range."""

    @classmethod
    def name(cls) -> str:
        return "catalog_pages"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return CatalogPagesReader(self.options)


def fetch_pages(
    spark: SparkSession, first_page: int, pages: int, source: type[DataSource] = CatalogPagesSource, **options
) -> DataFrame:
    """Request ``pages`` pages starting at ``first_page`` (options as in the reader).

    The option ``runs``, a JSON list of [crawl_id, url, first page], requests that
    many pages of each of several runs instead.
    """
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("first_page", first_page).option("pages", pages)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
