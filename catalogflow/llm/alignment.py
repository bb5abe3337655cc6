"""Align two tokenizers' tokens of the same texts, and score how usual each link between their tokens is."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.llm.byte_pairs import SPACE, BytePairEncoder, distinct_spans, read_ranks
from catalogflow.llm.text import slices
from catalogflow.session import new_run_dir

#: Linked id pairs up to this count are sent to every executor, the most frequent first; links of rarer ones are shuffled.
FREQUENT_PAIRS = 500_000
_SPACE = "▁"
#: Different words that are tokenised as one text.
_WORDS = 512


class _PieceEncoder:
    """Token ids of texts from a SentencePiece model, and the bytes that each id stands for."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(token) for token in self.tokens])
        #: Whether spaces only begin tokens, so that words can be encoded one by one.
        self.by_word = not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, which begins with a space, and whether they stand for its exact bytes."""
        found = self.model.encode([text[1:] for text in texts], num_threads=1)
        exact = [b"".join(map(self.tokens.__getitem__, ids)) == text.encode() for ids, text in zip(found, texts)]
        return [np.array(ids, np.int32) for ids in found], exact


def _hop(cuts: np.ndarray, values: np.ndarray, right: bool) -> np.ndarray:
    """Bisect: the index of the nearest of ``cuts`` at or beyond each value, to the right or to the left."""
    return np.searchsorted(cuts, values) if right else np.searchsorted(cuts, values, "right") - 1


def _shared_cut(a: np.ndarray, b: np.ndarray, spans: np.ndarray, right: bool) -> tuple[np.ndarray, np.ndarray]:
    """In each span, the shared cut nearest its middle on one side, as indexes into ``a`` and ``b``; -1 if there is none.

    From the middle of the span's cuts in ``a``, each hop bisects the other
    sequence for the next cut, until both agree or the span ends.
    """
    start_a, end_a, start_b, end_b = spans
    i = (start_a + end_a - 1) // 2 - (not right)
    found_a, found_b = np.full(len(i), -1), np.full(len(i), -1)
    left = np.flatnonzero((i >= start_a) & (i < end_a - 1))
    while len(left):
        j = _hop(b, a[i[left]], right)
        left, j = (x[(j >= start_b[left]) & (j < end_b[left] - 1)] for x in (left, j))
        same = b[j] == a[i[left]]
        found_a[left[same]], found_b[left[same]] = i[left[same]], j[same]
        left, j = left[~same], j[~same]
        i[left] = _hop(a, b[j], right)
        left = left[(i[left] >= start_a[left]) & (i[left] < end_a[left] - 1)]
    return found_a, found_b


def shared_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the smallest groups of tokens that cover the same bytes end, as numbers of tokens of either sequence.

    ``a`` and ``b`` are the rising byte offsets at which tokens end, texts one
    after the other; ``ends_a`` and ``ends_b`` tell how many tokens come up to the
    end of each text.  Divide and conquer, for all spans of a level together: a
    span is cut at a shared end near its middle and both halves are searched in
    turn; a span without one is a group.
    """
    spans = np.stack([np.append(0, ends_a[:-1]), ends_a, np.append(0, ends_b[:-1]), ends_b])
    spans = spans[:, ends_a > spans[0]]
    groups = [np.empty((2, 0), np.int64)]
    while spans.shape[1]:
        single = (spans[1] - spans[0] < 2) | (spans[3] - spans[2] < 2)
        groups.append(spans[1::2, single])
        spans = spans[:, ~single]
        cut_a, cut_b = _shared_cut(a, b, spans, True)
        other = np.flatnonzero(cut_a < 0)
        cut_a[other], cut_b[other] = _shared_cut(a, b, spans[:, other], False)
        groups.append(spans[1::2, cut_a < 0])
        spans, cut_a, cut_b = spans[:, cut_a >= 0], cut_a[cut_a >= 0] + 1, cut_b[cut_a >= 0] + 1
        halves = np.stack([spans[0], cut_a, spans[2], cut_b]), np.stack([cut_a, spans[1], cut_b, spans[3]])
        spans = np.stack(halves, 2).reshape(4, -1)
    ends = np.concatenate(groups, 1)
    return tuple(ends[:, np.argsort(ends[0], kind="stable")])


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


class _Aligner:
    def __init__(self, rank_file: str, model_file: str) -> None:
        self.first, self.second = BytePairEncoder(read_ranks(rank_file)), _PieceEncoder(model_file)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The groups and the links of each text."""
        spaced = [" " + text if text and _SPACE not in text else "" for text in texts]
        found = self._by_word(spaced) if self.second.by_word else None
        groups, links = found or self._aligned(spaced, np.cumsum([len(text.encode()) for text in spaced]))
        ends = links.offsets.to_numpy()
        linked, place = np.unique((np.repeat(np.arange(len(texts)), np.diff(ends)) << 40) | links.values.to_numpy(), return_inverse=True)
        columns = [(linked >> 20) & 0xFFFFF, linked & 0xFFFFF, np.bincount(place)]
        pairs = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], names=["a", "b", "times"])
        return [groups, _lists(np.searchsorted(linked >> 40, np.arange(len(texts)), "right"), pairs)]

    def _by_word(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray] | None:
        """Align every different word once; None if a word's tokens don't stand for its bytes.

        Words begin at a space between two other characters, where both tokenizers
        always begin a token.
        """
        joined, ends = "".join(texts), np.cumsum([len(text) for text in texts])
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        if not len(points):
            return None
        filled = self.first.classes[points] != SPACE
        begins = points == ord(" ")
        begins[1:-1] &= filled[:-2] & filled[2:]
        begins[ends[ends < len(points)]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(points))
        first, place = distinct_spans(points, starts, sizes)
        # words before white space at a text's end stay texts of their own, all others follow each other
        closed = filled[(starts + sizes - 1)[first]]
        order = np.argsort(~closed, kind="stable")
        words = [joined[start : start + size] for start, size in zip(starts[first[order]].tolist(), sizes[first[order]].tolist())]
        runs = ["".join(words[at : min(at + _WORDS, closed.sum())]) for at in range(0, closed.sum(), _WORDS)]
        found = self._aligned([*runs, *words[closed.sum() :]], np.cumsum([len(word.encode()) for word in words]), True)
        if found is None:
            return None
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        place, per_text = pa.array(rank[place]), np.searchsorted(starts, ends)
        taken = [column.take(place) for column in found]
        return tuple(_lists(column.offsets.to_numpy()[per_text], column.values) for column in taken)

    def _aligned(self, texts: list[str], ends: np.ndarray, exact: bool = False) -> tuple[pa.ListArray, pa.ListArray] | None:
        """Groups and links (as ``a << 20 | b``) of the texts' tokens, listed up to each of the byte offsets ``ends``.

        Texts whose second tokens stand for other bytes have none; with ``exact``, there is no result then.
        """
        ids, same = self.second.encode(texts)
        if exact and not all(same):
            return None
        if not all(same):
            texts, ids = ([x if kept else x[:0] for x, kept in zip(column, same)] for column in (texts, ids))
            ends = np.cumsum([len(text.encode()) for text in texts])
        ids_a, ends_a = self.first.encode(texts)
        ids_b, ends_b = np.concatenate([*ids, np.empty(0, np.int32)]), np.cumsum([len(own) for own in ids], dtype=np.int64)
        a, b = np.cumsum(self.first.sizes[ids_a]), np.cumsum(self.second.sizes[ids_b])
        group_a, group_b = shared_groups(a, b, ends_a, ends_b)
        groups = pa.StructArray.from_arrays([_lists(group_a, pa.array(ids_a)), _lists(group_b, pa.array(ids_b))], names=["a", "b"])
        # every stretch between neighbouring ends of either sequence lies in one token of each: one link
        order = np.argsort(np.concatenate([a, b]), kind="stable")
        stretches, of_a = np.concatenate([a, b])[order], order < len(a)
        new = np.diff(stretches, prepend=-1) > 0
        before = np.cumsum(of_a) - of_a
        links = (ids_a[before[new]].astype(np.int64) << 20) | ids_b[(np.arange(len(order)) - before)[new]]
        return (
            _lists(np.searchsorted(a[group_a - 1], ends, "right"), groups),
            _lists(np.searchsorted(stretches[new], ends, "right"), pa.array(links)),
        )


def align_documents(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Align the tokens that two tokenizers make of each text of ``docs`` (doc_id, text) with a space before it.

    ``rank_file`` is a byte-level BPE vocabulary (tokenizer a) and ``model_file`` a
    SentencePiece model (tokenizer b), both with fewer than 2**20 ids.  ``groups``
    holds each text's smallest runs of tokens that cover the same bytes, in
    order; ``links`` holds each pair of ids whose tokens share a byte, and how
    often.  Both are empty if the text is null or empty, or if the tokens of b
    don't stand for its exact bytes.  Repeated rows stay; other columns are left
    out.  Returns doc_id, groups, links.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(rank_file, model_file)
        for batch in slices(batches, "text"):
            found = aligner.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names=["doc_id", "groups", "links"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_type}, groups array<struct<a: array<int>, b: array<int>>>, links array<struct<a: int, b: int, times: int>>"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows of ``aligned`` (links) each pair of ids is linked, and whether no other pair of its a is in more.

    Returns a, b, documents, best.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("documents"))
    highest = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def link_sums(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """For each ``row`` of ``aligned`` (row, links) how many links are their a's best, and the sum of all links' counts.

    The ``frequent`` most frequent pairs of ``counts`` are sent to every executor:
    all of them as a rule, since vocabularies bound their number.  Only links of
    rarer pairs are shuffled, so no pair that many rows share fills a task.  Rows
    without links are left out.  Returns row, n_best, count_sum.
    """
    often, rare = counts, None
    if counts.count() > frequent:
        often = counts.orderBy(F.desc("documents"), "a", "b").limit(frequent).checkpoint()
        rare = counts.join(F.broadcast(often), ["a", "b"], "left_anti")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    known = links.join(F.broadcast(often), ["a", "b"])
    if rare is not None:
        others = links.join(F.broadcast(often), ["a", "b"], "left_anti")
        known = known.unionByName(others.join(rare, ["a", "b"]))
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    return known.groupBy("row").agg(F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))


def alignment_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's numbers of tokens, groups and links, how usual its links are, and a digest of its groups.

    The tokenizers are byte_bpe_50k.tiktoken and piece_bpe_32k.model in
    ``tokenizer_dir``, by default $TOKENIZER_DIR.
    """
    folder, job = tokenizer_dir or os.environ["TOKENIZER_DIR"], new_run_dir(spark, "alignment")
    aligned = align_documents(tables.documents(spark, tables_dir), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    listed = lambda ids: F.array_join(ids.cast("array<string>"), ",")
    groups = F.array_join(F.transform("groups", lambda group: F.concat(listed(group.a), F.lit("|"), listed(group.b))), ";")
    aligned.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        *[F.size(F.flatten(F.col("groups")[side])).cast("long").alias(f"n_{side}") for side in ("a", "b")],
        F.size("groups").cast("long").alias("n_groups"),
        F.aggregate("links", F.lit(0).cast("long"), lambda total, link: total + link.times).alias("n_links"),
        F.when(F.size("groups") > 0, F.sha2(groups.cast("binary"), 256)).otherwise("").alias("groups_sha256"),
        "links",
    ).write.parquet(f"{job}/aligned")
    stored = spark.read.parquet(f"{job}/aligned")
    link_counts(stored).write.parquet(f"{job}/pairs")
    sums = link_sums(stored, spark.read.parquet(f"{job}/pairs"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return stored.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256"
    )
