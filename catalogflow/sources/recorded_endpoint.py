"""Recorded answers of paged endpoints, requested like the endpoints themselves.

A collection can so be rehearsed with other settings, or repeated, without any
load on a portal.  ``store_answers`` files each endpoint's answers in a folder of
its own, and ``RecordedPagesSource`` requests pages from such a folder.  The n-th
request for an offset gets its n-th answer and, once they run out, the last one
again; an offset without answers gives an empty page.  An answer that took longer
than the time limit counts as given up, without waiting for it.
"""

from __future__ import annotations

from functools import cached_property

import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame

from catalogflow.sources.paged_http import CatalogPagesReader, CatalogPagesSource

EMPTY_PAGE = '{"data":{"rows":[]}}'
TIMED_OUT = 599


def store_answers(answers: DataFrame, path: str) -> dict[int, str]:
    """Write ``endpoint_answers`` rows, repeated rows once; returns each endpoint's folder."""
    keys = ["source_id", "request_offset", "attempt_no"]
    ordered = answers.dropDuplicates(keys).repartitionByRange(*keys[:2]).sortWithinPartitions(*keys)
    ordered.write.partitionBy("source_id").parquet(path)
    return {r.source_id: f"{path}/source_id={r.source_id}" for r in answers.select("source_id").distinct().collect()}


class RecordedPagesReader(CatalogPagesReader):
    @cached_property
    def requests(self) -> dict[tuple[str, int], int]:
        """How often this task has requested each page."""
        return {}

    def fetch(self, url: str, params: dict, timeout: float) -> tuple[int, str | None]:
        offset = params["offset"]
        n = self.requests[url, offset] = self.requests.get((url, offset), 0) + 1
        store, folder = fs.FileSystem.from_uri(url if "://" in url else url.removeprefix("file:"))
        answers = ds.dataset(folder, filesystem=store).to_table(filter=ds.field("request_offset") == offset)
        if not answers.num_rows:
            return 200, EMPTY_PAGE
        answer = answers.sort_by("attempt_no").slice(min(n, answers.num_rows) - 1, 1).to_pylist()[0]
        return (TIMED_OUT, None) if answer["delay_ms"] > timeout * 1000 else (answer["http_status"], answer["body"])


class RecordedPagesSource(CatalogPagesSource):
    """Spark data source ``recorded_pages``: ``catalog_pages`` with stored answers as the endpoint."""

    @classmethod
    def name(cls) -> str:
        return "recorded_pages"

    def reader(self, schema):
        return RecordedPagesReader(self.options)
