"""Collection from live paged endpoints, several runs at once, in waves of parallel requests.

Each wave requests the next few pages of every run that still goes on and stores
the answers before the stop rules see them, so no answer is lost in a crash and a
run is asked for less than one wave of pages past its stop.  The more runs go on,
the fewer pages of each a wave needs to keep the requests flowing, so requests past
a stop stay rare however many runs there are.  How far a run has come
follows from the stored answers alone: a collection started again in the same
folder goes on behind the last page it has.
"""

from __future__ import annotations

import json
import logging
import math
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.constants import DEFAULT_BOUND, DEFAULT_JURISDICTION, DEFAULT_TARGET
from catalogflow.operators import collection as coll
from catalogflow.plans.collection import collect
from catalogflow.session import ensure_checkpoint_dir, fresh_dir, new_run_dir
from catalogflow.sources import matched as matched_sink
from catalogflow.sources import tables
from catalogflow.sources.paged_http import DEFAULT_RATE, RESPONSE_SCHEMA, fetch_pages
from catalogflow.sources.recorded_endpoint import RecordedPagesSource, store_answers
from catalogflow.sources.responses import PAGE_KEYS, resolve_pages

log = logging.getLogger(__name__)


class Progress(NamedTuple):
    """How far a run has come; its reason is ``end`` as long as more pages may follow."""

    crawl_id: int
    pages: int = 0
    matched: int = 0
    reason: str = "end"


WAVE_SECONDS = 30  # of requests at the permitted rate, since judging a wave's answers takes some ten seconds
PROGRESS_SCHEMA = "crawl_id bigint, pages_kept bigint, matched bigint, reason string"


def advance(
    responses: DataFrame, runs: dict[int, Progress], jurisdiction: str, target: int | None, bound: str | None
) -> dict[int, Progress]:
    """The progress of ``runs`` after further responses.

    Pages are numbered on from those a run has, and its matches so far count as
    matches of the first of them, so only the new responses need to be read.
    """
    spark = responses.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.createDataFrame(list(runs.values()), "crawl_id bigint, had bigint, had_matched bigint, reason string")
    new_page = (F.col("page_no") - F.col("had")).cast("int")
    pages = coll.page_summaries(resolve_pages(responses, keep_body=False), jurisdiction, bound).join(before.drop("reason"), "crawl_id")
    pages = pages.withColumn("matched", F.col("matched") + F.when(new_page == 1, F.col("had_matched")).otherwise(0))
    pages = pages.withColumn("page_no", new_page).drop("had", "had_matched").checkpoint()
    after = dict(runs)
    for cut in coll.collection_cutoff(pages, target, use_bound=bound is not None).collect():
        had = runs[cut.crawl_id]
        after[cut.crawl_id] = Progress(
            cut.crawl_id, had.pages + cut.pages_kept, cut.matched if cut.pages_kept else had.matched, cut.reason
        )
    return after


def stored_responses(spark: SparkSession, path: str) -> DataFrame:
    """All answers stored by the waves so far."""
    try:
        return spark.read.schema(RESPONSE_SCHEMA).option("recursiveFileLookup", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RESPONSE_SCHEMA)


def pages_per_run(runs: int, most: int, rate: float) -> int:
    """How many pages, up to ``most``, a wave requests of each run: as few as fill ``WAVE_SECONDS`` at ``rate``."""
    return min(most, math.ceil(rate * WAVE_SECONDS / runs)) if rate else most


def collect_in_waves(
    spark: SparkSession,
    endpoints: dict[int, str],
    output_dir: str,
    wave_pages: int = 8,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
    rate: float = DEFAULT_RATE,
    **options,
) -> dict[str, str]:
    """Collect one run per endpoint (crawl_id to address), then land kept pages and matches.

    A wave requests at most ``wave_pages`` pages of a run, and fewer where many runs go on.
    ``rate`` limits the requests per second of all tasks together.  ``options`` go to
    the data source too: ``parallel``, ``retry_delay``, ``timeout`` and others.  Returns the
    folders written: those of ``collect``, ``responses`` with every answer, and
    ``ends`` with the reason why each run ended.  A run that an exhausted page
    ended is also logged as a warning.
    """
    responses = f"{output_dir}/responses"
    runs = {run: Progress(run) for run in endpoints}
    earlier = stored_responses(spark, responses)
    if not earlier.isEmpty():
        runs = advance(earlier, runs, jurisdiction, target, bound)
    while going := [run for run in runs.values() if run.reason == "end"]:
        pages = json.dumps([[run.crawl_id, endpoints[run.crawl_id], run.pages + 1] for run in going])
        wave = fresh_dir(responses)
        count = pages_per_run(len(going), wave_pages, rate)
        fetch_pages(spark, 1, count, runs=pages, rate=rate, **options).write.parquet(wave)
        runs = advance(spark.read.schema(RESPONSE_SCHEMA).parquet(wave), runs, jurisdiction, target, bound)
    for run in runs.values():
        if run.reason == "no_response":
            log.warning("run %s ended before page %s, which got no usable answer", run.crawl_id, run.pages + 1)
    out = collect(stored_responses(spark, responses), output_dir, jurisdiction, target, bound)
    spark.createDataFrame(list(runs.values()), PROGRESS_SCHEMA).write.parquet(f"{out['root']}/ends")
    return {**out, "responses": responses, "ends": f"{out['root']}/ends"}


def live_page_collection(
    spark: SparkSession,
    tables_dir: str,
    jurisdiction: str = DEFAULT_JURISDICTION,
    target: int | None = DEFAULT_TARGET,
    bound: str | None = DEFAULT_BOUND,
    output_dir: str | None = None,
    wave_pages: int = 8,
    rate: float = 200,
    retry_delay: float = 0,
) -> DataFrame:
    """Matching records collected from the recorded endpoints: source_id, page_no, pos, attempt, record.

    Recorded answers bear a high rate and need no delay between attempts; both can be set.
    """
    root = output_dir or new_run_dir(spark, "live")
    endpoints = store_answers(tables.endpoint_answers(spark, tables_dir), f"{fresh_dir(root)}/answers")
    out = collect_in_waves(
        spark, endpoints, root, wave_pages, jurisdiction, target, bound,
        source=RecordedPagesSource, rate=rate, retry_delay=retry_delay,
    )
    used = resolve_pages(stored_responses(spark, out["responses"]), keep_doc=False, keep_body=False)
    records = matched_sink.read_matched_positions(spark, out["matched"])
    return records.join(used.select(*PAGE_KEYS, "attempt"), PAGE_KEYS).select(
        F.col("crawl_id").alias("source_id"), "page_no", "pos", "attempt", "record"
    )
