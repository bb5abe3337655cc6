"""Token ids and token alignments, against the tokenizers' own libraries and brute force."""

import hashlib
import os
import random

import numpy as np
import pytest

from catalogflow.llm import alignment, byte_pairs, tables

FOLDER = os.environ["TOKENIZER_DIR"]
MULTI = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up parts of odd texts: contractions, white space of many kinds, other scripts, strings of special tokens.
PARTS = ["'", "s", "t", "re", "ll", "'S", " ", "  ", "\n", " ", "\x85", "é", "१", "7", "-", "日本", "😀", "́", "the ", "ing", "<|endoftext|>", "<s>", "\0"]


def _odd_texts(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(count)]


@pytest.fixture(scope="module")
def tiktoken_ids():
    import tiktoken

    encoding = tiktoken.Encoding("multi", pat_str=SPLIT, mergeable_ranks=byte_pairs.read_ranks(MULTI), special_tokens={})
    return encoding.encode_ordinary


def test_ids_are_those_of_the_tokenizers_library(tiktoken_ids):
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    texts = ["", *_odd_texts(3000, 1), *(every[k : k + 40] for k in range(0, len(every), 40))]
    texts += ["ab" * 3000, " " * 2000 + "x", "日本語" * 700, "".join(random.Random(2).choices("abcdeXYZ", k=9000))]
    ids, ends = byte_pairs.BytePairEncoder(byte_pairs.read_ranks(MULTI)).encode(texts)
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == [tiktoken_ids(text) for text in texts]


def test_spans_of_one_hash_are_told_apart(monkeypatch, tiktoken_ids):
    monkeypatch.setattr(byte_pairs, "span_hashes", lambda points, starts, ends: ends - starts)
    ids, _ = byte_pairs.BytePairEncoder(byte_pairs.read_ranks(MULTI)).encode(["one two six", "ten"])
    assert ids.tolist() == tiktoken_ids("one two six") + tiktoken_ids("ten")


def test_digests_of_whole_documents(spark, sf, tiktoken_ids):
    got = {r.doc_id: r for r in byte_pairs.token_digests(spark, sf).collect()}
    for doc_id, text in tables.documents(spark, sf).select("doc_id", "text").collect():
        ids = tiktoken_ids(text or "")
        assert got[doc_id][1:] == (
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )


def test_odd_rows_come_back_from_their_ids(odd_docs, no_docs):
    back = byte_pairs.decode_documents(byte_pairs.encode_documents(odd_docs, MULTI), MULTI)
    texts = sorted((str(r.doc_id), r.text or "") for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.decoded.decode()) for r in back.collect()) == texts
    assert byte_pairs.encode_documents(no_docs, MULTI).count() == 0


@pytest.fixture(scope="module")
def brute_force():
    """A text's groups and links from the libraries' tokens and a comparison of all of them."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    first_bytes = {rank: token for token, rank in byte_pairs.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).items()}

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(text):
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        ends = []
        for ids, of in ((a, first_bytes.__getitem__), (b, piece_bytes)):
            if b"".join(map(of, ids)) != (" " + text).encode():
                return [], {}
            ends.append(np.cumsum([len(of(i)) for i in ids]).tolist())
        groups, links, i, j = [], {}, 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            next_i, next_j = ends[0].index(cut) + 1, ends[1].index(cut) + 1
            groups.append((a[i:next_i], b[j:next_j]))
            for x in range(i, next_i):
                for y in range(j, next_j):
                    if max([0, *ends[0]][x], [0, *ends[1]][y]) < min(ends[0][x], ends[1][y]):
                        links[a[x], b[y]] = links.get((a[x], b[y]), 0) + 1
            i, j = next_i, next_j
        return groups, links

    return align


@pytest.mark.parametrize("by_word", [True, False])
def test_groups_and_links_match_a_comparison_of_all_tokens(spark, sf, brute_force, by_word):
    aligner = alignment._Aligner(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    aligner.second.by_word = by_word
    documents = [r.text for r in tables.documents(spark, sf).where("length(text) < 1500").limit(100).collect()]
    texts = [None, "", "a▁b", "tail \n ", *_odd_texts(1000, 3), *documents]
    for text, groups, links in zip(texts, *(column.to_pylist() for column in aligner.align(texts))):
        expected = brute_force(text or "")
        assert [(g["a"], g["b"]) for g in groups] == expected[0]
        assert {(link["a"], link["b"]): link["times"] for link in links} == expected[1]


@pytest.mark.parametrize("frequent", [0, 7, 10_000])
def test_link_sums_with_few_and_many_frequent_pairs(spark, frequent):
    # made-up links: one pair in all rows, others in a few
    rows = [(i, [(1, 1, 2), (1, 2 + i % 3, 1), (i % 7, 9, 3)]) for i in range(1, 30)] + [(99, [])]
    stored = spark.createDataFrame(rows, "row long, links array<struct<a: int, b: int, times: int>>")
    count = {}
    for pair in {(i, a, b) for i, links in rows for a, b, _ in links}:
        count[pair[1:]] = count.get(pair[1:], 0) + 1
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    expected = {
        i: (sum(t for a, b, t in links if count[a, b] == best[a]), sum(t * count[a, b] for a, b, t in links)) for i, links in rows if links
    }
    got = alignment.link_sums(stored, alignment.link_counts(stored), frequent).collect()
    assert {r.row: (r.n_best, r.count_sum) for r in got} == expected


def test_alignment_of_odd_rows(odd_docs, no_docs):
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    rows = alignment.align_documents(odd_docs, *files).collect()
    assert len(rows) == 10 and all(not r.groups and not r.links for r in rows if r.doc_id in (2, 3))
    assert all(r.groups and r.links for r in rows if r.doc_id not in (2, 3))
    assert alignment.align_documents(no_docs, *files).count() == 0
