"""Streaming jobs fed in shuffled micro-batches end where the batch jobs end."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catalogflow.plans import catalog as C
from catalogflow.plans import collection as K
from catalogflow.plans import stored as P
from catalogflow.streaming import crawl_health, format_counts, pages, top_tags
from catalogflow.streaming.sources import table_stream
from compare import assert_same_rows, spark_rows, tables_dir


def _split(scale, name, parts=4, repeat_fraction=0.0, seed=7):
    """Copy a table into ``parts`` files with rows shuffled; optionally deliver some rows twice."""
    import random

    rows = pq.read_table(os.path.join(tables_dir(scale), f"{name}.parquet"))
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    extra = order[: int(len(order) * repeat_fraction)]
    order = order + extra
    folder = tempfile.mkdtemp(prefix="stream-")
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target)
    size = (len(order) + parts - 1) // parts
    for i in range(parts):
        chunk = rows.take(pa.array(order[i * size:(i + 1) * size]))
        pq.write_table(chunk, os.path.join(target, f"part-{i:03d}.parquet"))
    return folder


def test_crawl_health_windows(spark):
    folder = _split("odd", "crawl_responses")
    state = tempfile.mkdtemp(prefix="state-")
    got = crawl_health.track(table_stream(spark, folder, "crawl_responses", 1), state).read(spark)
    responses = spark.read.parquet(os.path.join(tables_dir("odd"), "crawl_responses.parquet"))
    from pyspark.sql import functions as F

    expected = crawl_health.window_counts(responses)
    assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    assert got.where(F.col("attempts") > 0).count() == got.count()


def test_page_landing_keeps_latest_usable_attempt(spark):
    folder = _split("sf0.01", "crawl_responses")
    state = tempfile.mkdtemp(prefix="state-")
    table = pages.land(table_stream(spark, folder, "crawl_responses", 1), state).read(spark)
    got = pages.landed_pages_view(table)
    used = K.paged_source(spark, tables_dir("sf0.01")).where("succeeded")
    assert_same_rows(
        spark_rows(got.select("crawl_id", "page_no", "attempt", "fetched_at", "attempts")),
        spark_rows(used.select("crawl_id", "page_no", "attempt", "fetched_at", "attempts")),
    )


def test_top_tags_with_copies_arriving_out_of_order(spark):
    folder = _split("sf0.01", "landed_records", parts=5, repeat_fraction=0.05)
    state = tempfile.mkdtemp(prefix="state-")
    counts = top_tags.maintain(table_stream(spark, folder, "landed_records", 1), state).read(spark)
    assert_same_rows(spark_rows(top_tags.ranked(counts)), spark_rows(C.top_tags(spark, tables_dir("sf0.01"))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_format_counts_count_each_resource_once(spark, scale):
    folder = _split(scale, "dataset_resources", parts=3, repeat_fraction=0.1)
    state = tempfile.mkdtemp(prefix="state-")
    got = format_counts.maintain(table_stream(spark, folder, "dataset_resources", 1), state).read(spark)
    expected = P.format_distribution(spark, tables_dir(scale))
    assert_same_rows(spark_rows(got.select("format", "datasets", "resources")), spark_rows(expected))


def test_keyed_log_compaction_matches_replayed_history(spark):
    """Reads through bases equal a plain replay of every batch, at every point in time."""
    import random

    from catalogflow.streaming.state import KeyedLog

    rng = random.Random(11)
    log = KeyedLog(tempfile.mkdtemp(prefix="keyed-"), ["k"], "k string, v bigint", compact_every=3)
    expected = {}
    history = []
    for batch in range(11):
        changed = {}
        for _ in range(rng.randint(0, 6)):
            key = rng.choice(["a", "b", "c", "d", None, ""])
            changed[key] = [rng.randint(0, 3) for _ in range(rng.randint(1, 2))]
        removed = [k for k in expected if rng.random() < 0.2 and k not in changed]
        rows = spark.createDataFrame([(k, v) for k, vs in changed.items() for v in vs], "k string, v bigint")
        gone = spark.createDataFrame([(k,) for k in removed], "k string")
        if batch == 5:  # a replayed batch first writes something else, then the real rows
            log.write(spark.createDataFrame([("z", 9)], "k string, v bigint"), batch)
        log.write(rows, batch, gone)
        for k in removed:
            expected.pop(k)
        expected.update(changed)
        history.append({k: sorted(vs) for k, vs in expected.items()})
    for before in range(1, 12):
        got = {}
        for r in log.read(spark, before_batch=before).collect():
            got.setdefault(r.k, []).append(r.v)
        assert {k: sorted(vs) for k, vs in got.items()} == history[before - 1], before
    assert log.last_batch(spark) == 10
    assert sorted(os.listdir(os.path.join(log.path, "bases"))) == ["through=2", "through=5", "through=8"]


def test_keyed_log_of_one_batch_is_read_without_a_shuffle(spark, capsys):
    """Only from the second batch on can one version of a key replace another."""
    from catalogflow.streaming.state import KeyedLog

    log = KeyedLog(tempfile.mkdtemp(prefix="keyed-"), ["k"], "k string, v bigint")
    for batch, shuffled in enumerate([False, True]):
        log.write(spark.createDataFrame([("a", batch), (None, 5)], "k string, v bigint"), batch)
        live = log.read(spark)
        live.explain()
        assert ("Exchange" in capsys.readouterr().out) == shuffled
        assert sorted(live.collect(), key=repr) == [("a", batch), (None, 5)]
