"""Operators on documents, against brute-force versions, exact round trips and held-out labels."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogflow.llm import boilerplate, language, licenses, mixing, ngram_join, packing, quality, tables, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows(frame, *columns):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=repr)


# ---------------------------------------------------------------- licences


def test_license_phrases_match_a_scan_of_every_place(spark, sf):
    docs = tables.documents(spark, sf)
    got = {r.doc_id: r for r in licenses.license_scan(spark, sf).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        r, starts = got[doc_id], [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_license_scan_of_odd_rows(odd_docs, no_docs):
    assert licenses.license_matches(odd_docs).where("n_base > 0 or labels != ''").count() == 0
    assert licenses.license_matches(odd_docs).count() == 10 and licenses.license_matches(no_docs).count() == 0


# ----------------------------------------------------------------- packing


def test_packed_pieces_are_the_tokenizers_ids_without_gaps(spark, sf):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.sequence_packing(spark, sf).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in tables.documents(spark, sf).select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(2048, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 2048))]
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
        total += end
    assert len(sequences) <= 1.01 * total / 2048 + 1


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 400)
    bins, offsets = packing.best_fit(lengths, 100)
    rooms, expected = [], []
    for item in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[item]]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[item])
        expected.append(100 - room)
    assert list(offsets[np.argsort(-lengths, kind="stable")]) == expected and len(set(bins)) == len(rooms)


def test_packing_of_odd_rows(odd_docs, no_docs):
    packed = packing.packed_documents(odd_docs)
    assert packed.where("piece = 0").count() == 10
    assert packed.where("doc_id in (2, 3)").select("length").distinct().collect() == [(1,)]
    assert packing.packed_documents(no_docs).count() == 0


# ------------------------------------------------------------- boilerplate


def test_lines_of_many_sites_go_but_for_one_place(spark):
    # made-up sites: a menu on 12 of them, a note on 10, another on 9, one site that repeats a line
    rows = [(i, f"Menu\n own {i}\nNote \nOther" if i < 9 else f"Menu\nown {i}\n\n" + "Note" * (i < 10), f"s{i}") for i in range(12)]
    rows += [(100 + i, "Again\nAgain", "s1") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in boilerplate.remove_boilerplate(docs).collect()}
    lines = Counter(line.strip() for r in got.values() for line in r.text.split("\n"))
    assert (lines["Menu"], lines["Note"], lines["Other"], lines["Again"]) == (1, 1, 9, 60)
    assert all(f"own {i}" in got[i].text for i in range(12))
    assert sum(r.n_lines_removed for r in got.values()) == 11 + 9


def test_boilerplate_in_odd_rows(odd_docs, no_docs):
    kept = boilerplate.remove_boilerplate(odd_docs, 3)
    assert _rows(kept.drop("n_lines_removed")) == _rows(odd_docs)
    assert boilerplate.remove_boilerplate(no_docs).columns == [*odd_docs.columns, "n_lines_removed"]
    assert boilerplate.remove_boilerplate(no_docs).count() == 0


# --------------------------------------------------------- near duplicates


def _near_copies(spark):
    """Made-up texts: families with a few changed words, exact copies, and a passage that strangers share."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijk", k=6))
    shared, texts = [word() for _ in range(30)], []
    for family in range(25):
        base = [word() for _ in range(rng.randint(5, 200))]
        for _ in range(rng.choice([1, 2, 3, 20])):
            copy = base.copy()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(shared + [word() for _ in range(60)]))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts


@pytest.mark.parametrize("small, block", [(256, 1024), (4, 8)])  # the second splits buckets and deals out blocks
def test_links_and_classes_match_all_pairs(spark, monkeypatch, small, block):
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", small)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    docs, texts = _near_copies(spark)
    sets = [frozenset(zip(*(t.split()[k:] for k in range(5)))) or frozenset([t]) for t in texts]
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = {s: {t for t in set(sets) if t != s and similar(s, t)} for s in set(sets)}
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min(classes[j] for j in range(len(sets)) if sets[j] == sets[i] or sets[j] in links[sets[i]]) for i in range(len(sets))]
        if all(classes[i] == classes[j] for i in range(len(sets)) for j in range(len(sets)) if sets[j] in links[sets[i]]):
            break
    got = {r.doc_id: r for r in ngram_join.similar_documents(docs).collect()}
    found, true = sum(r.n_links for r in got.values()), sum(len(links[s]) for s in sets)
    assert 0.98 * true <= found <= true
    assert sum(got[i].class_id != classes[i] for i in got) <= 1


def test_one_document_of_each_class_stays(odd_docs, no_docs):
    kept = ngram_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert [r[0] for r in _rows(kept, "doc_id")] == [1, 2, 3, 4, 7, 9, None]
    assert ngram_join.drop_near_duplicates(no_docs).count() == 0


# ----------------------------------------------------------------- quality


def _repeated(words):
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_quality_counts_match_a_count_by_hand(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "a a a a", "a b c a b c", "x\ny\nx\n\n\n x", "é\u00a0# b|c\x0b$"]
    texts += ["".join(rng.choices(["a", "b", "c", " ", " ", "\n", "\t", "#"], k=rng.randint(1, 200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert r.n_repeat_words == _repeated(words), repr(text)


def test_symbol_soup_is_an_outlier_and_prose_stays(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("aeiourstlnm", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 300)))
    rows = [(i, prose() if i % 20 else prose().replace(" ", " #$ "), "en", f"s{i % 2}") for i in range(600)]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("not kept").collect()} == {i for i in range(600) if i % 20 == 0}


def test_a_text_padded_with_repeats_is_an_outlier_and_one_repeated_line_stays(spark):
    rng = random.Random(4)
    line = lambda n: " ".join("".join(rng.choices("aeiourstlnm", k=rng.randint(3, 9))) for _ in range(n))

    def text(i):
        lines = [line(12) for _ in range(10)]
        if i % 100 == 0:  # 84 new words, then one line of 6 words ten times
            return "\n".join(lines[:7] + [line(6)] * 10)
        return "\n".join(lines + lines[:1] if i % 10 == 1 else lines)

    rows = [(i, text(i), "en", f"s{i % 2}") for i in range(600)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.where("base_failed").count() == 0
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(0, 600, 100))


def test_quality_of_odd_rows(odd_docs, no_docs):
    judged = quality.judge_quality(odd_docs)
    assert judged.count() == 10 and judged.where("kept is null or base_failed is null").count() == 0
    assert quality.judge_quality(no_docs).count() == 0


# ---------------------------------------------------------------- toxicity


def test_toxic_labels_held_out_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.toxicity_scores(spark, folder).where("held_out").join(tables.labels(spark, folder), "doc_id")
    right, told, toxic = scored.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert right / told > 0.8 and right / toxic > 0.8


def _plain_kneser_ney(counted, other):
    """The log-probability of a word under the counted words, straight from the model's definition."""
    marked = lambda word: b"\1" * (toxicity.ORDER - 1) + word + b"\2"
    levels = {}
    for n in range(1, toxicity.ORDER + 1):
        levels[n] = Counter()
        if n <= toxicity.SHARED:  # how many different bytes stand before an n-gram, in either class
            for gram in {marked(w)[i - n : i + 1] for w in [*counted, *other] for i in range(toxicity.ORDER - 1, len(marked(w)))}:
                levels[n][gram[1:]] += 1
        else:
            for word, times in counted.items():
                for i in range(toxicity.ORDER - 1, len(marked(word))):
                    levels[n][marked(word)[i - n + 1 : i + 1]] += times

    def chance(text, i):
        p = 1 / 256
        for n in range(1, toxicity.ORDER + 1):
            follow = {g: c for g, c in levels[n].items() if g[:-1] == text[i - n + 1 : i]}
            if total := sum(follow.values()):
                p = (max(follow.get(text[i - n + 1 : i + 1], 0) - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(follow) * p) / total
        return p

    return lambda word: sum(np.log(chance(marked(word), i)) for i in range(toxicity.ORDER - 1, len(marked(word))))


def test_word_scores_match_a_plain_kneser_ney_model():
    toxic, ordinary = Counter({b"mean": 3, b"men": 1, b"rude": 2}), Counter({b"meal": 4, b"men": 2, "été".encode(): 1})
    model = toxicity.ToxicityModel(*toxicity.count_grams(toxic, ordinary))
    first, second = _plain_kneser_ney(toxic, ordinary), _plain_kneser_ney(ordinary, toxic)
    asked = [*toxic, *ordinary, b"unseen", b"m", "é".encode()]
    assert np.allclose(model.word_scores(asked), [first(word) - second(word) for word in asked])


def test_long_texts_are_judged_like_short_ones(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = tables.documents(spark, folder), tables.labels(spark, folder)
    model = toxicity.learned_model(spark, folder)
    held_out = docs.join(labels.where(tables.id_fold(F.col("doc_id"), 4) == 2), "doc_id").select("doc_id", "toxic", "text")
    told = toxicity.score_toxicity(held_out, model).where(F.col("score") >= toxicity.TOXIC_SCORE).select("doc_id")
    ordinary = [r.text for r in held_out.where("toxic = 0").join(told, "doc_id", "left_anti").orderBy("doc_id").collect()]
    toxic = [r.text for r in held_out.where("toxic = 1").join(told, "doc_id").orderBy("doc_id").collect()]
    rng = random.Random(8)
    joined = [(0, " ".join(rng.choices(ordinary, k=count))) for count in (10, 50, 200) for _ in range(20)]
    joined += [(1, " ".join(rng.choices(toxic, k=50))) for _ in range(20)]
    scored = toxicity.score_toxicity(spark.createDataFrame(joined, "toxic int, text string"), model)
    calls = {r[0]: r[1] for r in scored.groupBy("toxic").agg(F.avg((F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))).collect()}
    assert calls[0] <= 0.03 and calls[1] == 1


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, 0), (7, 0), (8, 1), (9, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    for model in (None, toxicity.train_toxicity(odd_docs, labels), toxicity.train_toxicity(no_docs, labels)):
        assert toxicity.score_toxicity(odd_docs, model).where("score between 0 and 1").count() == 10
        assert toxicity.drop_toxic(odd_docs, model).columns == odd_docs.columns
        assert toxicity.drop_toxic(no_docs, model).count() == 0
        clashing = odd_docs.withColumn("score", F.lit("x")).withColumn("evidence", F.lit("y"))
        assert toxicity.score_toxicity(clashing, model).where("score between 0 and 1 and evidence = 'y'").count() == 10


# ---------------------------------------------------------------- language


def test_languages_held_out_are_told(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    told = language.language_predictions(spark, folder).where("held_out").join(tables.documents(spark, folder), "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_rows(odd_docs, no_docs):
    network = language.train_network(odd_docs)
    told = language.detect_languages(odd_docs, network)
    assert told.count() == 10
    assert [r[0] for r in _rows(told.where("lang_pred = 'und'"), "doc_id")] == [2, 3, 9, None]
    assert language.train_network(no_docs) is None
    assert language.detect_languages(no_docs, None).count() == 0


# ------------------------------------------------------------------ mixing


def _targets_by_hand(sizes):
    """Share 150% of all sizes by weight; what is above twice a source's size goes to the others, until none is."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_sources_come_near_their_targets(spark, sf):
    got = mixing.source_mix(spark, sf).join(tables.documents(spark, sf).select("doc_id", "source", "text"), "doc_id").collect()
    assert all(r.size == len(WORD.findall(r.text or "")) and r.taken in (0, r.size, 2 * r.size) for r in got)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = _targets_by_hand(sizes)
    assert all(r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - targets[s]) <= 0.05 * sizes[s] for s in sizes)
    assert _rows(mixing.source_mix(spark, sf)) == _rows(mixing.source_mix(spark, sf))


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).count() == 10 and mixing.mix_sources(no_docs).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
