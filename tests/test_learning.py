"""Learned enrichments: held-out accuracy, complete labelling, suggestion scores."""

import re
import threading

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from catalogflow.operators import learning as L
from catalogflow.sources import tables


def test_sector_model_beats_or_matches_the_prior_on_held_out_rows(spark, sf):
    snap = tables.catalog_snapshot(spark, sf)
    labelled = snap.where(F.col("sector") != "")
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = L.train_sector_model(train)
    pred = L.predict_sectors(model, test)
    acc = pred.select(F.avg((F.col("sector") == F.col("predicted_sector")).cast("double"))).first()[0]
    top = train.groupBy("sector").count().orderBy(F.desc("count"), "sector").first()["sector"]
    base = test.select(F.avg((F.col("sector") == top).cast("double"))).first()[0]
    assert acc >= base - 0.02


def test_sector_model_learns_a_clear_signal(spark):
    # made-up rows: the word in the title decides the sector
    rows = []
    for i in range(200):
        sector = ["Water", "Roads", "Health"][i % 3]
        word = {"Water": "reservoir", "Roads": "highway", "Health": "clinic"}[sector]
        rows.append((f"d{i}", f"{word} report {i}", "", "", sector))
    rows += [("blank1", "reservoir levels", "", "", ""), ("blank2", "clinic visits", "", "", "")]
    df = spark.createDataFrame(rows, "dataset_id string, title string, tags string, description string, sector string")
    pred = L.predict_sectors(L.train_sector_model(df), df)
    assert pred.count() == df.count()
    filled = {r.dataset_id: r.filled_sector for r in pred.where(F.col("dataset_id").startswith("blank")).collect()}
    assert filled == {"blank1": "Water", "blank2": "Health"}
    acc = pred.where(F.col("sector") != "").select(
        F.avg((F.col("sector") == F.col("predicted_sector")).cast("double"))
    ).first()[0]
    assert acc > 0.95


def test_topics_label_every_dataset(spark, sf):
    snap = tables.catalog_snapshot(spark, sf)
    topics = L.description_topics(snap, k=4, max_iter=5)
    assert topics.count() == snap.count()
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    described = {r.dataset_id: set(re.findall(r"[^\W_]+", r.description.lower())) - stop for r in snap.collect()}
    got = {r.dataset_id: r for r in topics.collect()}
    assert {d for d, r in got.items() if r.topic is None} == {d for d, words in described.items() if not words}
    assert all(0 <= r.topic < 4 and len(r.topic_terms) == 5 for r in got.values() if r.topic is not None)


def test_topics_tell_different_words_apart(spark):
    # made-up descriptions from two vocabularies
    pools = [["river", "rainfall", "reservoir", "canal", "flood"], ["school", "teacher", "pupil", "exam", "library"]]
    rows = [(f"d{i}", " ".join(pools[i % 2][(i + k) % 5] for k in range(4))) for i in range(80)]
    got = L.description_topics(spark.createDataFrame(rows, "dataset_id string, description string"), k=2).collect()
    topics = [{r.topic for r in got if int(r.dataset_id[1:]) % 2 == side} for side in (0, 1)]
    assert sorted(map(len, topics)) == [1, 1] and topics[0] != topics[1]
    assert {frozenset(r.topic_terms) for r in got} == {frozenset(pool) for pool in pools}


def test_suggested_tags_come_from_similar_datasets(spark):
    # made-up rows: a and b share a title and a description; b lacks a's tag "rain"
    rows = [
        ("a", "Rainfall in Agra for 2020", "rain|water", "monthly totals"),
        ("b", "Rainfall in Agra for 2020", "water", "monthly totals"),
        ("c", "Bus routes", "transport", "routes"),
    ]
    df = spark.createDataFrame(rows, "dataset_id string, title string, tags string, description string")
    got = {(r.dataset_id, r.tag): (r.score, r.title_neighbours, r.description_neighbours)
           for r in L.suggest_tags(df).collect()}
    assert got == {("b", "rain"): (1.0, 1, 1)}


def test_description_alone_finds_a_neighbour(spark):
    # made-up rows: different titles, the same description
    rows = [
        ("h1", "Hospital beds by district", "health|beds", "beds in government hospitals"),
        ("h2", "Bed capacity 2021", "beds", "Beds in government hospitals."),
    ]
    df = spark.createDataFrame(rows, "dataset_id string, title string, tags string, description string")
    got = {(r.dataset_id, r.tag): (r.score, r.title_neighbours, r.description_neighbours)
           for r in L.suggest_tags(df).collect()}
    assert got == {("h2", "health"): (1.0, 0, 1)}


def _brute_force_suggestions(rows, threshold, min_score):
    """Every membership of every id compared with every other one, in plain Python."""
    import re

    def words(text):
        return frozenset(w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w)

    def tags(text):
        return {t.strip() for t in (text or "").split("|") if t.strip()}

    ids = {r[0] for r in rows if r[0] is not None}
    own = {d: set().union(*[tags(r[2]) for r in rows if r[0] == d]) for d in ids}
    num, den, counts = {}, {}, {}
    for col, which in [(1, 0), (3, 1)]:
        members = {(r[0], words(r[col])) for r in rows if r[0] is not None and words(r[col])}
        for d, s in members:
            for e, t in members:
                if (d, s) == (e, t):
                    continue
                w = len(s & t) / len(s | t)
                if w < threshold:
                    continue
                den[d] = den.get(d, 0.0) + w
                counts.setdefault(d, [0, 0])[which] += 1
                for tag in own[e]:
                    num[(d, tag)] = num.get((d, tag), 0.0) + w
    out = {}
    for (d, tag), n in num.items():
        if tag not in own[d] and den[d] > 0 and n / den[d] >= min_score:
            out[(d, tag)] = (round(n / den[d], 9), *counts[d])
    return out


def test_suggestions_match_a_brute_force_count(spark):
    import random

    rng = random.Random(5)
    vocab = ["rain", "fall", "agra", "bus", "route", "2020", "2021", "école", "district"]
    tag_pool = ["water", "transport", "climate", " padded ", "", "health"]
    # made-up rows, with a null id, a repeated row, an id on two rows, blank text and a large same-title group
    rows = []
    for i in range(60):
        title = " ".join(rng.sample(vocab, rng.randint(1, 4)))
        desc = " ".join(rng.sample(vocab, rng.randint(0, 3)))
        tagstr = "|".join(rng.sample(tag_pool, rng.randint(0, 3)))
        rows.append((f"d{i % 45}", title, tagstr, desc))
    rows += [(None, "rain fall", "water", "rain"), rows[3], ("blank", "", "water", None)]
    rows += [(f"g{i}", "Same Title Here", "climate" if i % 3 else "", f"note {i}") for i in range(40)]
    df = spark.createDataFrame(rows, "dataset_id string, title string, tags string, description string")
    got = {(r.dataset_id, r.tag): (round(r.score, 9), r.title_neighbours, r.description_neighbours)
           for r in L.suggest_tags(df, threshold=0.5, min_score=0.3, description_threshold=0.5).collect()}
    expected = _brute_force_suggestions(rows, 0.5, 0.3)
    assert any(d.startswith("g") for d, _ in expected)
    assert got == expected


def test_work_does_not_grow_with_pairs_of_a_large_group(spark):
    # made-up rows: one description for all, "water" on two of three datasets, and a tag of its own on each
    n = 30000
    i = F.col("id")
    df = spark.range(n).select(
        F.concat(F.lit("d"), i).alias("dataset_id"), F.concat(F.lit("t"), i).alias("title"),
        F.concat(F.lit("own"), i, F.when(i % 3 > 0, "|water").otherwise("")).alias("tags"), F.lit("monthly totals").alias("description"),
    )
    limit = threading.Timer(120, spark.interruptAll)  # every tag for every member would take many times as long
    limit.start()
    try:
        got = L.suggest_tags(df).groupBy("tag", "score", "title_neighbours", "description_neighbours").count().collect()
    finally:
        limit.cancel()
    assert list(map(tuple, got)) == [("water", n * 2 // 3 / (n - 1), 0, n - 1, n // 3)]
