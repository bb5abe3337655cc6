"""Find licence phrases and notices in whole texts through a positional index of rare words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.llm.text import words

#: Short phrases that name a licence wherever their words stand in a row, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: More licence phrases, and the key phrases of longer notices: (label, text, key phrases that must stand in it).
NOTICES = [
    ("gpl", "gnu general public license", ("gnu general public license",)),
    ("gpl", "gnu gpl v3", ("gnu gpl v3",)),
    ("lgpl", "gnu lesser general public license", ("gnu lesser general public license",)),
    ("mpl-2", "mozilla public license version 2 0", ("mozilla public license version 2 0",)),
    ("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files to deal in the software without restriction",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "the following conditions are met"),
    ),
]
#: Highest-IDF words of a template that are looked up; half of them must agree on where it starts.
LOOKUPS = 4
#: Words by which a key phrase of a longer notice may stand off its place, for notices with small edits.
DRIFT = 10


@dataclass
class _Template:
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]
    base: bool
    anchors: list[tuple[bytes, int]] = field(default_factory=list)

    @classmethod
    def of(cls, label: str, text: str, keys: tuple[str, ...], base: bool) -> _Template:
        own = words(text.encode())
        placed = []
        for key in keys:
            part = words(key.encode())
            placed.append((next(i for i in range(len(own)) if own[i : i + len(part)] == part), part))
        return cls(label, own, placed, base)


class LicenseIndex:
    """Postings of each template's rarest words: word -> (template, place in the template)."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str, tuple[str, ...]]]) -> None:
        self.templates = [_Template.of(label, text, (text,), True) for text, label in phrases.items()]
        self.templates += [_Template.of(label, text, keys, False) for label, text, keys in notices]
        self.vocabulary = {w for t in self.templates for w in t.words}
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.idf: dict[bytes, float] = {}

    def rank(self, idf: dict[bytes, float]) -> LicenseIndex:
        """Choose the words to look up by their inverse document frequency."""
        self.idf, postings = idf, defaultdict(list)
        for number, template in enumerate(self.templates):
            by_rarity = sorted(enumerate(template.words), key=lambda x: (-idf[x[1]], x[0]))
            template.anchors = [(word, at) for at, word in by_rarity[:LOOKUPS]]
            for word, at in template.anchors:
                postings[word].append((number, at))
        self.postings = dict(postings)
        return self

    def find(self, text: list[bytes]) -> list[tuple[_Template, int, float]]:
        """Each template that stands in ``text``, with its first word's place and the share of its words there."""
        present = self.postings.keys() & set(text)
        reachable = Counter(number for word in present for number, _ in self.postings[word])
        reachable = {n for n, votes in reachable.items() if 2 * votes >= len(self.templates[n].anchors)}
        wanted = {word for word in present if any(n in reachable for n, _ in self.postings[word])}
        if not wanted:
            return []
        places = defaultdict(list)
        for at, word in enumerate(text):
            if word in wanted:
                places[word].append(at)
        starts = Counter(
            (number, at - offset)
            for word in sorted(wanted, key=self.idf.get, reverse=True)
            for number, offset in self.postings[word]
            if number in reachable
            for at in places[word]
        )
        found = []
        for (number, start), votes in starts.items():
            template = self.templates[number]
            if 2 * votes >= len(template.anchors) and self._verified(template, text, start):
                near = set(text[max(start, 0) : start + len(template.words) + DRIFT])
                share = sum(w in near for w in template.words) / len(template.words)
                found.append((template, start, share))
        return found

    @staticmethod
    def _verified(template: _Template, text: list[bytes], start: int) -> bool:
        drift = DRIFT if len(template.keys) > 1 else 0
        return all(
            any(text[at : at + len(key)] == key for at in range(max(start + offset - drift, 0), start + offset + drift + 1))
            for offset, key in template.keys
        )


def _document_frequencies(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """IDF of each licence word over all texts; one row per word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                seen.update(vocabulary.intersection(words(text.as_py())))
        seen[b""] = rows
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": pa.array(seen.values(), pa.int64())})

    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in counted.collect()}
    total = found.get(b"", 0)
    return {word: math.log((total + 1) / (found.get(word, 0) + 1)) for word in vocabulary}


def license_matches(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: list[tuple[str, str, tuple[str, ...]]] | None = None,
) -> DataFrame:
    """The licences that each text of ``docs`` (doc_id, text) names.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters.  Returns one row per input row: doc_id, n_words, n_base (places of
    ``phrases``), first_word and last_word (smallest and largest such place, null
    without any), base_labels, labels (with those of ``notices``), and score, the
    largest share of a matched template that stands in the text.  A null or empty
    text has no words, empty labels and the score 0.
    """
    index = LicenseIndex(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    index.rank(_document_frequencies(texts, index.vocabulary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                own = words(text.as_py())
                found = index.find(own)
                places = [start for template, start, _ in found if template.base]
                rows.append(
                    {
                        "n_words": len(own),
                        "n_base": len(places),
                        "first_word": min(places, default=None),
                        "last_word": max(places, default=None),
                        "base_labels": ",".join(sorted({t.label for t, _, _ in found if t.base})),
                        "labels": ",".join(sorted({t.label for t, _, _ in found})),
                        "score": max((share for _, _, share in found), default=0.0),
                    }
                )
            out = pa.RecordBatch.from_pylist(rows, schema=columns)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out.columns], names=["doc_id", *columns.names])

    columns = pa.schema(
        [(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")]
        + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return license_matches(tables.documents(spark, tables_dir))
