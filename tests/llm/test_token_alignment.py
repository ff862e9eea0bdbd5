"""Token alignment against plain loops over the tokens that both libraries give. The texts are made up for these tests."""

import collections
import hashlib
import os
import random

import numpy as np
import sentencepiece
import tokenizers

from tarmac.llm import bpe, token_alignment as ta

TEXTS = ["Hello  world's\n\n end ", "a<|endoftext|>b<s></s>", "\0<|endoftext|>", "aaaaaaa" * 9, "日本語 ñandú 12345", " lead", "trail   ", "x",
         "under▁score", "tabs\tand\r\nlines", "ab" * 500, "naïve façade", "🙂🙃 ok", None, "", "   ", "x", "the the the cat", "<0x41> A"]


def plain(texts):
    """n_a, n_b, n_groups, n_links, groups, and the linked pairs of each text."""
    a = tokenizers.Tokenizer.from_file(bpe.default_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], ta.PIECES))
    symbols, rows = bpe.byte_symbols(), []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        raw = ([bytes(symbols[c] for c in a.id_to_token(i)) for i in ids[0]],
               [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or any(b"".join(side) != (" " + text).encode() for side in raw):
            rows.append((0, 0, 0, 0, "", []))
            continue
        spans = []
        for side in raw:
            at, own = 0, []
            for token in side:
                own.append((at, at + len(token)))
                at += len(token)
            spans.append(own)
        pairs = [(x, y) for x, (s, e) in zip(ids[0], spans[0]) for y, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, last = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids[k], spans[k]) if last < e <= cut) for k in (0, 1)))
            last = cut
        rows.append((len(ids[0]), len(ids[1]), len(cuts), len(pairs), ";".join(groups), pairs))
    return rows


def expected(texts):
    rows = plain(texts)
    count = collections.Counter(pair for row in rows for pair in row[5])
    best = collections.defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(*row[:4], hashlib.sha256(row[4].encode()).hexdigest() if row[4] else "", sum(count[p] for p in row[5]),
             sum(count[p] == best[p[1]] for p in row[5])) for row in rows]


def test_statistics_equal_plain_loops_in_one_and_in_many_blocks(spark, monkeypatch):
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices("ab é▁日\n'1. ", k=draw.randint(1, 40))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "count_sum", "n_best"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in ta.link_statistics(docs).collect()}
    assert got == dict(enumerate(expected(texts)))
    assert ta.link_statistics(docs.limit(0)).count() == 0


def test_small_blocks_and_forgotten_words_change_nothing(monkeypatch):
    monkeypatch.setattr(ta, "CACHED_WORDS", 3)
    with open(bpe.default_file(), encoding="utf-8") as f, open(os.path.join(os.environ["TOKENIZER_DIR"], ta.PIECES), "rb") as g:
        aligner = ta.Aligner(f.read(), g.read())
    texts = [t or "" for t in TEXTS]
    for some in (texts, texts[:3], texts[3:]):
        found, rows = ta.Alignment(some, aligner.a, aligner.b), plain(some)
        assert found.groups(aligner.names) == [row[4].encode() for row in rows]
        i, j, _ = found.links()
        assert list(zip(found.a[i], found.b[j])) == [pair for row in rows for pair in row[5]]
        assert sum(found.n_group_links()) == len(found.group_links()[0])


def test_sparse_product_equals_the_dense_one():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 2, (7, 5)), draw.integers(0, 2, (5, 9))
    sparse = [ta.Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
    product = np.zeros((7, 9), int)
    rows, columns, values = sparse[0].times(sparse[1])
    product[rows, columns] = values
    assert (product == a @ b).all()
    assert (np.diff(sparse[0].transpose().starts) == a.sum(0)).all()


def test_tokens_links_and_groups_of_a_text(spark):
    docs = spark.createDataFrame([(1, "naïve façade"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in ta.aligned_tokens(docs).collect()}
    want = plain(["naïve façade"])[0]
    r = rows[1]
    assert [(r.tokens_a[i], r.tokens_b[j]) for i, j in zip(r.link_a, r.link_b)] == want[5]
    assert sum(r.link_bytes) == len(" naïve façade".encode()) and len(r.group_a) == len(r.group_b) == want[2]
    assert (r.group_a[-1], r.group_b[-1]) == want[:2] and rows[2].tokens_a == rows[2].link_a == []
