"""Tell the language of whole texts with a small byte-level convolutional network."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogflow.llm import tables

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: At most so many documents of each language are trained on, one window of each.
DOCUMENTS_PER_LANGUAGE = 1000
UNDETERMINED = "und"
#: ASCII letters in lower case, digits as 0, white space and control characters as a space, the rest as it is.
INPUT_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 32 if b <= 32 or b == 127 else b for b in range(256)
)
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def windows(raw: bytes) -> np.ndarray:
    """A text's bytes as rows of ``WINDOW`` bytes, the last one filled with zeros."""
    rows = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.translate(INPUT_BYTES).ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def has_letter(raw: bytes | None) -> bool:
    return bool(raw) and (bool(_ASCII_LETTER.search(raw)) or any(c.isalpha() for c in raw.decode("utf-8", "replace")))


class ByteNetwork:
    """Filters of several widths over bytes, their maxima over a window, and a softmax over languages."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = rng.normal(0, 0.1, (len(self.bias), len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 3e-3) -> ByteNetwork:
        """Train with Adam on windows ``x`` of languages ``y`` (indices)."""
        rng = np.random.default_rng(1)
        params = [*self.filters, self.bias, self.dense, self.offset]
        means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for start in range(0, len(x), batch):
                rows = order[start : start + batch]
                step += 1
                for p, g, m, s in zip(params, self._gradients(x[rows], y[rows]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        places, tops = [], []
        for width, table in zip(WIDTHS, self.filters):
            n = WINDOW - width + 1
            response = sum(table[k][x[:, k : k + n]] for k in range(width))
            places.append(response.argmax(1))
            tops.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(tops, 1) + self.bias, 0)
        error = _softmax(hidden @ self.dense + self.offset)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.dense.T) * (hidden > 0)
        grads, rows, columns = [], np.arange(len(x))[:, None], np.arange(FILTERS)[None]
        for i, (width, table, place) in enumerate(zip(WIDTHS, self.filters, places)):
            grad = np.zeros_like(table)
            for k in range(width):
                np.add.at(grad[k], (x[rows, place + k], columns), back[:, i * FILTERS : (i + 1) * FILTERS])
            grads.append(grad)
        return [*grads, back.sum(0), hidden.T @ error, error.sum(0)]

    def compile(self) -> ByteNetwork:
        """Sum the filters over pairs of bytes, so that a place takes three look-ups."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(1 << 16, FILTERS)
        self.first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], 1)
        self.third, self.last = three[2], pair(four[2], four[3])
        return self

    def predict(self, x: np.ndarray, block: int = 64) -> np.ndarray:
        """Probabilities of the languages for each window."""
        out = np.empty((len(x), len(self.languages)), np.float32)
        for at in range(0, len(x), block):
            part = x[at : at + block]
            pairs = part[:, :-1].astype(np.intp) << 8 | part[:, 1:]
            response = self.first[pairs]
            response[:, :-1, FILTERS : 2 * FILTERS] += self.third[part[:, 2:]]
            response[:, :-2, 2 * FILTERS :] += self.last[pairs[:, 2:]]
            two = response[:, :, :FILTERS].max(1)
            three = response[:, :-1, FILTERS : 2 * FILTERS].max(1)
            four = response[:, :-2, 2 * FILTERS :].max(1)
            hidden = np.maximum(np.concatenate([two, three, four], 1) + self.bias, 0)
            out[at : at + block] = _softmax(hidden @ self.dense + self.offset)
        return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_network(labelled: DataFrame, most: int = DOCUMENTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on one window of at most ``most`` documents of each language of ``labelled`` (text, lang).

    The documents and the places of their windows are chosen by hash.  Returns
    None if no row has both a text and a language.
    """
    pick = F.xxhash64("text")
    start = F.pmod(pick, F.greatest(F.length("text") - WINDOW, F.lit(1)).cast("long")).cast("int") + 1
    drawn = (
        labelled.where("text is not null and lang is not null and text != ''")
        .select("lang", pick.alias("pick"), F.col("text").substr(start, F.lit(WINDOW)).cast("binary").alias("part"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("pick")))
        .where(F.col("n") <= most)
        .select("lang", "n", "part")
        .toPandas()
        .sort_values(["lang", "n"])
    )
    drawn = drawn[[has_letter(bytes(part)) for part in drawn["part"]]]
    if not len(drawn):
        return None
    languages = sorted(drawn["lang"].unique())
    x = np.concatenate([windows(bytes(part)[:WINDOW]) for part in drawn["part"]])
    return ByteNetwork(languages).fit(x, np.searchsorted(languages, drawn["lang"]))


def detect_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add lang_pred and score to ``docs`` and drop its ``text``.

    A whole text is cut into windows; their probabilities are averaged by length.
    Null texts and texts without any letter are ``und`` with the score 0.
    """
    kept = [f for f in docs.schema if f.name != "text"]

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = network.compile() if network else None
        for batch in batches:
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            for row, text in enumerate(batch.column("text")):
                raw = text.as_py()
                if ready and has_letter(raw):
                    weights = np.full(-(-len(raw) // WINDOW), WINDOW, np.float64)
                    weights[-1] = len(raw) - WINDOW * (len(weights) - 1)
                    chances = weights @ ready.predict(windows(raw)) / len(raw)
                    names[row], scores[row] = ready.languages[chances.argmax()], min(chances.max(), 1.0)
            columns = [batch.column(f.name) for f in kept] + [pa.array(names), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        detect, f"{schema}, lang_pred string, score double"
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = tables.documents(spark, tables_dir)
    held_out = tables.id_fold(F.col("doc_id"), 3) == 1
    network = train_network(docs.where(~held_out).select("text", "lang"))
    return detect_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
