"""Catalog search, coverage gaps and page recovery against plain restatements."""

import math
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from catalogflow.plans import catalog_sql, coverage, recovery, search
from compare import assert_same_rows, duck_rows, spark_rows, tables_dir
from test_empty_results import _folder, _record, _response


def _words(text):
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text).lower().split()


def test_search_ranks_like_a_scan_of_the_whole_catalog(spark, sf):
    rows = pq.read_table(f"{tables_dir('sf0.01')}/catalog_snapshot.parquet").to_pylist()
    counts = {r["dataset_id"]: Counter(_words("\n".join((r["title"], r["tags"], r["description"])))) for r in rows}
    mean = sum(map(Counter.total, counts.values())) / len(counts)
    having = Counter(word for own in counts.values() for word in own)
    expected = []
    for query in search.SAMPLE_QUERIES:
        scores = []
        for dataset_id, own in counts.items():
            if asked := [w for w in set(_words(query)) if w in own]:
                weight = lambda w: math.log(1 + (len(counts) - having[w] + 0.5) / (having[w] + 0.5))
                score = sum(weight(w) * 2.2 * own[w] / (own[w] + 0.3 + 0.9 * own.total() / mean) for w in asked)
                scores.append((-round(score, 6), dataset_id))
        expected += [(query, i, dataset_id, -score) for i, (score, dataset_id) in enumerate(sorted(scores)[:20], 1)]
    assert_same_rows(spark_rows(search.catalog_search(spark, sf)), expected, 1e-6)


def test_coverage_gaps(spark, sf, duck_sf):
    assert_same_rows(spark_rows(coverage.jurisdiction_coverage_gaps(spark, sf)), duck_rows(duck_sf, catalog_sql.COVERAGE_GAPS))


def test_each_dataset_of_rejected_pages_is_recovered_once(spark):
    here, there = ["x", "Ujjal Pradesh"], ["x", "Elsewhere"]
    rows = [
        _response(1, 1, [_record("a", here), _record("a", there)]),
        _response(2, 2, [_record(" a", here), _record("b", here), 5, _record("c", there)]),
        _response(3, 3, [_record("b", here), _record("c", here), _record("d", None), _record("", here, uuid=None), _record("", here, uuid=None)]),
    ]
    found = recovery.quarantine_recovery(spark, _folder(spark, rows))
    got = {(r.page_no, r.pos): (r.dataset_id, r.outcome) for r in found.collect()}
    assert got == {
        (2, 0): ("a", "known"),
        (2, 1): ("b", "recovered"),
        (2, 2): (None, "bad"),
        (2, 3): ("c", "other"),
        (3, 0): ("b", "known"),
        (3, 1): ("c", "recovered"),
        (3, 2): ("d", "bad"),
        (3, 3): (None, "recovered"),
        (3, 4): (None, "known"),
    }
