"""Encode and decode texts with a byte-level BPE vocabulary, many distinct pieces at a time."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.llm.text import slices, span_hashes

#: No merge; larger than every rank.
_NONE = np.int32(2**31 - 1)
#: Widths of the padded matrices, in bytes; longer pieces merge one by one with a heap.
WIDTHS = (4, 8, 12, 16, 24, 32, 48, 64, 128, 256)
#: Cells of one padded matrix, and bytes of pieces that an encoder remembers.
MATRIX_CELLS, REMEMBERED_BYTES = 1 << 17, 1 << 26
_LETTER, _NUMBER, _SIGN, SPACE = range(4)


def _character_classes() -> np.ndarray:
    """The class of every code point: letter, number, other sign or white space.

    tiktoken tells them itself, since Unicode versions differ between libraries:
    a pattern that matches one class only leaves all other characters out.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    one_byte = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, _SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER), (r"\s", SPACE)):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=one_byte, special_tokens={}).encode_ordinary(every)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), "<u4")] = kind
    return classes


def piece_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the vocabulary's split pattern cuts a text, given as code points.

    Runs of letters, of numbers and of other signs are pieces, each with one
    space before it; so are English contractions and the remaining white space.
    """
    kinds = classes[points]
    starts = np.ones(len(points), bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    after = np.flatnonzero(starts[1:] & (kinds[:-1] == SPACE)) + 1
    starts[after - 1] = True
    starts[after] = points[after - 1] != ord(" ")
    quotes = np.flatnonzero(starts & (points == ord("'")))
    if len(quotes):
        ahead = np.append(points, np.zeros(2, "<u4"))
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (one == ord("l")) & (two == ord("l")) | (two == ord("e")) & ((one == ord("r")) | (one == ord("v")))
        starts[quotes[short | long] + 1] = False
        ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        starts[ends[ends < len(points)]] = True
    return np.flatnonzero(starts)


def distinct_spans(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One index for each different span of ``points``, and for every span its place among them."""
    _, first, place = np.unique(span_hashes(points, starts, starts + sizes), return_index=True, return_inverse=True)
    alike = points[np.arange(len(points)) + np.repeat(starts[first[place]] - starts, sizes)] == points if len(starts) else points
    if not alike.all():  # different spans of one hash: each span stands for itself
        return np.arange(len(starts)), np.arange(len(starts))
    return first, place


class _PairTable:
    """An open-addressing hash table from two neighbouring token ids to the id of their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.shift = np.uint64(64 - max(4, int(4 * len(left)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.merged, self.probes = np.full(size, -1, np.int64), np.full(size, _NONE), 0
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        while len(keys):
            self.probes += 1
            free = self.keys[slots] < 0
            _, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slots[placed]], self.merged[slots[placed]] = keys[placed], merged[placed]
            keys, merged, slots = (np.delete(x, placed) for x in (keys, merged, (slots + 1) & (size - 1)))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, ``_NONE`` where two tokens don't merge or one is padding (-1)."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.merged[slots], _NONE)
        open_rows = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0) & (keys >= 0))
        for step in range(1, self.probes):
            if not len(open_rows):
                break
            at = (slots[open_rows] + step) & (len(self.keys) - 1)
            hit = self.keys[at] == keys[open_rows]
            out[open_rows[hit]] = self.merged[at[hit]]
            open_rows = open_rows[~hit & (self.keys[at] >= 0)]
        return out


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file and their merge ranks, which are also their ids."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Token ids of texts, for a vocabulary whose ids are merge ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        self.pairs = _PairTable(*np.array(splits, np.int32).reshape(-1, 3).T)
        self.classes = _character_classes()
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids end."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum([0, *map(len, texts)])
        starts = [start + piece_starts(points[start:end], self.classes) for start, end in zip(ends, ends[1:])]
        per_text, starts = np.array([len(own) for own in starts], np.int64), np.concatenate([*starts, np.empty(0, np.int64)])
        sizes = np.diff(starts, append=len(points))
        first, place = distinct_spans(points, starts, sizes)
        pieces = [joined[start : start + size] for start, size in zip(starts[first].tolist(), sizes[first].tolist())]
        if new := [piece for piece in pieces if piece not in self.known]:
            raw = [piece.encode() for piece in new]
            self.known.update(zip(new, self._merge(raw)))
            self.held += sum(map(len, raw)) + 200 * len(new)
        found = [self.known[piece] for piece in pieces]
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, taken = np.frombuffer(b"".join(found), "<i4"), counts[place]
        after = np.cumsum(taken)
        ids = ids[np.arange(taken.sum()) + np.repeat((np.cumsum(counts) - counts)[place] - after + taken, taken)]
        return ids, np.append(0, after)[np.cumsum(per_text)]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        out = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for row, piece in enumerate(pieces):
            if piece in self.ranks:
                out[row], sizes[row] = self.ranks[piece].to_bytes(4, "little"), 0
            elif len(piece) > WIDTHS[-1]:
                out[row] = self._merge_long(piece)
        for least, width in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((sizes > least) & (sizes <= width))
            for at in range(0, len(rows), MATRIX_CELLS // width):
                self._merge_rows(pieces, rows[at : at + MATRIX_CELLS // width], width, out)
        return out

    def _merge_rows(self, pieces: list[bytes], rows: np.ndarray, width: int, out: list[bytes]) -> None:
        """Merge the leftmost pair of lowest rank in every row, round by round, until no row has a pair left.

        Each round takes one token from each row, so the matrix narrows by a column.
        It starts with a spare one, so that a row of one token still has a pair to look at.
        """
        width += 1
        padded = np.frombuffer(b"".join(pieces[row].ljust(width, b"\0") for row in rows), np.uint8).reshape(-1, width)
        lengths = np.array([len(pieces[row]) for row in rows])
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[padded], np.int32(-1))
        merged = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            place = merged.argmin(1)
            best = merged[np.arange(len(rows)), place]
            done = best == _NONE
            if done.any():
                for row, own, length in zip(rows[done].tolist(), ids[done], lengths[done].tolist()):
                    out[row] = own[:length].tobytes()
                rows, ids, merged, lengths, place, best = (x[~done] for x in (rows, ids, merged, lengths, place, best))
                if not len(rows):
                    break
            every, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[every, place] = best
            ids = ids[np.arange(width + 1) != place[:, None] + 1].reshape(-1, width)
            merged = merged[np.arange(width) != place[:, None]].reshape(-1, width - 1)
            lengths -= 1
            before, after = np.flatnonzero(place > 0), np.flatnonzero(place < width - 1)
            merged[before, place[before] - 1] = self.pairs.find(ids[before, place[before] - 1], best[before])
            merged[after, place[after]] = self.pairs.find(best[after], ids[after, place[after] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, in time that grows little faster than its length."""
        n, tokens = len(piece), [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(self.ranks[piece[i : i + 2]], i, 2) for i in range(n - 1) if piece[i : i + 2] in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if not tokens[i] or j >= n or len(tokens[i]) + len(tokens[j]) != size:
                continue
            tokens[i], tokens[j], after[i] = tokens[i] + tokens[j], b"", after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (rank := self.ranks.get(tokens[left] + tokens[right])) is not None:
                    heapq.heappush(heap, (rank, left, len(tokens[left]) + len(tokens[right])))
        return np.array([self.ranks[token] for token in tokens if token], "<i4").tobytes()


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """The token ids of each text of ``docs`` (doc_id, text), special tokens' strings being ordinary text.

    Each match of the vocabulary's split pattern is encoded by itself.  A null or
    empty text has no ids, repeated rows stay, and other columns are left out.
    Returns doc_id, ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(read_ranks(rank_file))
        for batch in slices(batches, "text"):
            ids, ends = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add to ``encoded`` (doc_id, ids) the bytes that its ids stand for, as ``decoded``; none for no ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
        for batch in slices(batches, "ids"):
            decoded = pa.array([b"".join(map(tokens.__getitem__, ids or [])) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes decoded from them.

    The vocabulary defaults to byte_bpe_multi_50k.tiktoken in $TOKENIZER_DIR.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(tables.documents(spark, tables_dir), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
