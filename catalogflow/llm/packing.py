"""Pack tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogflow.llm import tables
from catalogflow.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
#: Tokens packed by one task; a partly filled last sequence per task is the only loss against packing all at once.
SHARD_TOKENS = 8_000_000
_LETTERS, _DIGITS, _SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r" \t-\r\x85\xa0"
#: The tokenizer's words for lower-case text in Latin-1: contractions, letters, one digit, other signs.
LATIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}{_SPACES}]+")


class _Ids:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    Texts in Latin-1 go through a faster byte-pair encoder with the tokenizer's
    own vocabulary, in which a NUL stands for the end of a word; it gives the
    same ids.  The tokenizer itself encodes every other text.
    """

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        printed = sorted(pre_tokenizers.ByteLevel.alphabet())
        themselves = {c: ord(c) for c in printed if ord(c) < 256}
        others = [b for b in range(256) if chr(b) not in themselves]
        byte_of = themselves | dict(zip((c for c in printed if ord(c) > 255), others))
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab().items():
            if token not in special:
                characters = token.removesuffix("</w>")
                ranks[bytes(byte_of[c] for c in characters) + b"\0" * (characters != token)] = rank
        self.latin = tiktoken.Encoding("latin", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> bytes:
        if "\0" in text or "<|" in text or not (text.isascii() or max(text) <= "ÿ"):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = LATIN_WORD.findall(text.lower())
        return self.latin.encode_to_numpy("\0".join(words) + "\0").astype("<u4").tobytes() if words else b""


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document of ``docs`` (doc_id, text) into pieces of at most ``most`` tokens.

    A document is its token ids and a closing separator, so a null or empty text
    is one piece of one token.  Returns doc_id, piece, start, length, ids_crc32.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = _Ids(tokenizer_file), np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            origin, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                found = ids.of(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(found), 4 * most)):
                    part = found[at : at + 4 * most]
                    origin.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(origin, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset in it for each length.

    The leaves of a segment tree are the possible remaining capacities, each
    with its open bins; an inner node counts the bins below it.  The tightest
    bin for a length is the first filled leaf from that length on, found in
    steps logarithmic in the capacity.
    """
    leaves = 1 << capacity.bit_length()
    count = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(leaves)]
    bins, offsets, n_bins = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        node = leaves + length
        while node > 1 and not count[node]:
            node = node + 1 if not node & 1 else (node + 1) >> 1
            if node & (node - 1) == 0:
                node = 0
        if node:
            while node < leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
            room = node - leaves
            chosen = open_bins[room].pop()
            while node:
                count[node] -= 1
                node >>= 1
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[item], offsets[item] = chosen, capacity - room
        if rest := room - length:
            open_bins[rest].append(chosen)
            node = leaves + rest
            while node:
                count[node] += 1
                node >>= 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Place pieces (with a ``length``) into as few sequences of ``capacity`` tokens as best-fit decreasing finds.

    Pieces are dealt evenly to shards of about ``shard_tokens`` tokens, so any
    number of them packs in bounded memory.  Adds sequence_id and offset.
    ``pieces`` must be stored (checkpointed or read from a table), since the
    deal follows its row order.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, -(-total // shard_tokens))
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        shard = rows.column("_shard").to_numpy()
        for one in np.unique(shard):
            own = rows.filter(pa.array(shard == one)).select(columns)
            bins, offsets = best_fit(own.column("length").to_numpy(), capacity)
            own = own.append_column("sequence_id", pa.array((int(one) << 32) + bins))
            yield from own.append_column("offset", pa.array(offsets)).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    return dealt.repartition(shards, "_shard").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack them; the tokenizer's file defaults to word_bpe_49k.json in $TOKENIZER_DIR."""
    ensure_checkpoint_dir(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path).checkpoint())


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packed_documents(tables.documents(spark, tables_dir))
