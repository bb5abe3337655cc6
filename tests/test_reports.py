"""Reports without reference SQL, checked against direct Python restatements."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from catalogflow.plans import stored as P


def _rows(scale, table):
    return pq.read_table(os.path.join(tables_dir(scale), f"{table}.parquet")).to_pylist()


def _problems(rec):
    if not isinstance(rec, dict):
        return ["not_object"]
    out = []
    for key in ["uuid", "title", "keywords", "created", "changed", "node_alias", "field_asset_jurisdiction:name"]:
        if key not in rec:
            out.append(f"{key}:absent")
        elif rec[key] is None:
            out.append(f"{key}:null")
        elif not isinstance(rec[key], list):
            out.append(f"{key}:scalar")
        elif not rec[key]:
            out.append(f"{key}:empty")

    def valid(key):
        listed = rec.get(key) if isinstance(rec.get(key), list) else [rec.get(key)]
        v = next(iter(listed), None)
        ok = isinstance(v, int) and not isinstance(v, bool) and abs(v) <= 9223372036.854775807
        return v, ok

    (c, c_ok), (m, m_ok) = valid("created"), valid("changed")
    if c is not None and not c_ok:
        out.append("created:bad")
    if m is not None and not m_ok:
        out.append("changed:bad")
    if c_ok and m_ok and m < c:
        out.append("changed:before_created")
    return out


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_tag_clusters_are_connected_components(spark, sf):
    pairs = P.tag_cooccurrence(spark, sf, 3).collect()
    comp = _union_find([(r.tag_a, r.tag_b) for r in pairs])
    sizes = collections.Counter(comp.values())
    expected = {t: (c, sizes[c]) for t, c in comp.items()}
    got = {r.tag: (r.cluster, r.size) for r in P.tag_cluster_components(spark, sf).collect()}
    assert got == expected


def test_duplicate_groups_are_components_of_similar_pairs(spark, sf):
    pairs = P.title_near_duplicates(spark, sf).collect()
    comp = _union_find([(r.id_a, r.id_b) for r in pairs])
    sizes = collections.Counter(comp.values())
    expected = {d: (c, sizes[c]) for d, c in comp.items()}
    got = {r.dataset_id: (r.group_id, r.group_size) for r in P.dataset_duplicate_groups(spark, sf).collect()}
    assert got == expected


def test_approximate_results_stay_within_their_bounds(spark, sf):
    from catalogflow.plans import catalog as C

    exact = {r.organization: r.dataset_count for r in C.top_k(spark, sf, k=10_000).collect()}
    approx = {r.organization: r.approx_datasets for r in P.approx_datasets_per_organization(spark, sf).collect()}
    assert set(approx) == set(exact)
    for org, n in exact.items():
        assert abs(approx[org] - n) <= (5 if n < 100 else 0.05 * n)
    snap = spark.read.parquet(os.path.join(sf, "catalog_snapshot.parquet"))
    ages = sorted(r.a for r in snap.where("metadata_modified IS NOT NULL").select(
        F.datediff(F.lit("2027-01-01").cast("date"), "metadata_modified").alias("a")).collect())
    n = len(ages)
    for r in P.approx_modified_age_quantiles(spark, sf).collect():
        lo, hi = r.q * n - 0.01 * n, r.q * n + 0.01 * n
        ranks = [i + 1 for i, a in enumerate(ages) if a == r.age_days]
        assert any(lo <= k <= hi for k in ranks)


def test_upsert_prefers_later_modification_and_is_idempotent(spark, sf):
    from catalogflow.operators import snapshot as snap_ops
    from catalogflow.plans.catalog import build_catalog
    from catalogflow.sources import tables

    old = tables.catalog_snapshot(spark, sf)
    new = build_catalog(tables.landed_records(spark, sf))
    merged = snap_ops.upsert(old, new).persist()
    ids = old.select("dataset_id").union(new.where("dataset_id IS NOT NULL").select("dataset_id")).distinct()
    assert merged.count() == ids.count() == merged.select("dataset_id").distinct().count()
    o = old.alias("o")
    n = new.alias("n")
    both = o.join(n, "dataset_id")
    expect_old = both.where(F.col("o.metadata_modified").isNotNull() & (
        F.col("n.metadata_modified").isNull() | (F.col("o.metadata_modified") > F.col("n.metadata_modified"))))
    kept_old = merged.join(expect_old.select("dataset_id", F.col("o.loaded_at").alias("ol")), "dataset_id")
    assert kept_old.where(F.col("loaded_at") != F.col("ol")).count() == 0
    again = snap_ops.upsert(merged, new)
    cols = [c for c in merged.columns if c != "loaded_at"]
    assert again.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    assert merged.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_sector_lift_matches_a_brute_force_count(spark):
    from catalogflow.operators.tags import sector_lift

    # made-up rows: blank and null sectors, padded sectors, repeated and padded tags, tied lifts
    rows = [
        ("Water", "rain|rain| dam "), (" Water ", "dam|river"), ("Water", "river"), ("Water", None),
        ("Roads", "bus|dam"), ("Roads", "bus"), ("Roads", "rain||bus"), ("", "rain"), ("  ", "dam"),
        (None, "river"), ("Health", "clinic|dam"), ("Health", "clinic|rain"), ("Health", "beds"),
    ]
    df = spark.createDataFrame(rows, "sector string, tags string")
    got = [tuple(r) for r in sector_lift(df, k=2, min_datasets=2).collect()]

    kept = [(s.strip(), {t.strip() for t in (tags or "").split("|") if t.strip()})
            for s, tags in rows if s is not None and s.strip()]
    total = len(kept)
    expected = []
    for sector in {s for s, _ in kept}:
        mine = [t for s, t in kept if s == sector]
        scored = []
        for tag in set().union(*mine):
            n = sum(tag in t for t in mine)
            n_tag = sum(tag in t for _, t in kept)
            if n >= 2:
                scored.append((sector, tag, n, len(mine), n_tag, n * total / (len(mine) * n_tag)))
        scored.sort(key=lambda r: (-r[5], -r[2], r[1]))
        expected += [(*r, i + 1) for i, r in enumerate(scored[:2])]
    assert sorted(got) == sorted(expected)
    assert {(r[0], r[1]) for r in got} == {("Water", "dam"), ("Water", "river"), ("Roads", "bus"),
                                            ("Health", "clinic")}


@pytest.mark.parametrize("threshold", [0.5, 0.6, 2 / 3, 0.75, 0.8, 0.9, 1.0])
def test_similar_sets_match_all_pairs(spark, threshold):
    """The filtered join finds exactly the pairs an all-pairs comparison finds, boundary values included."""
    import random

    from catalogflow.operators.similarity import similar_sets

    rng = random.Random(int(threshold * 1000))
    vocab = [f"w{i}" for i in range(9)]
    sets = {tuple(sorted(rng.sample(vocab, rng.randint(1, 7)))) for _ in range(150)}
    rows = [("\u0001".join(s), list(s)) for s in sets]
    df = spark.createDataFrame(rows, "set_key string, words array<string>")
    got = {(r.key_a, r.key_b): r.similarity for r in similar_sets(df, threshold).collect()}
    expected = {}
    for ka, wa in rows:
        for kb, wb in rows:
            if ka < kb:
                inter = len(set(wa) & set(wb))
                jac = inter / (len(wa) + len(wb) - inter)
                if jac >= threshold:
                    expected[(ka, kb)] = jac
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) < 1e-12 for k, v in expected.items())
