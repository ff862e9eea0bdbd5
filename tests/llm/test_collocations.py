"""Phrase mining against a plain count of all phrases. The texts are made up for these tests."""

import random
import re
from collections import Counter

from tarmac.llm import collocations as co


def plain(rows, min_count, top):
    """(lang, rank) -> (phrase, a, l, r, n, score)."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = {}
    for lang, own in counts.items():
        wanted = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in wanted.items():
            if any(len(q) > len(p) and f >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, f in wanted.items()):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        result |= {(lang, i + 1): (p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}
    return result


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(2)
    words = ["New", "york", "city", "the", "The", "of", "Ärger", "ärger", "a b", "\x1cx", "🙂"]
    glue = [" "] * 12 + ["\t", "  ", ". ", "\n", "!", "\x0b"]
    texts = ["".join(w + g for w, g in zip(draw.choices(words, range(11, 0, -1), k=n), draw.choices(glue, k=n))) for n in draw.choices(range(60), k=300)]
    rows = [(draw.choice(["en", "de", None]), t) for t in texts + ["one two three four five six"] * 40 + [None, ""]]
    docs = spark.createDataFrame([(*row, "no") for row in rows], "lang string, text string, phrase string").repartition(3)
    for min_count, top in ((12, 50), (30, 2000)):
        got = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in co.collocations(docs, min_count=min_count, top=top).collect()}
        assert got == plain(rows, min_count, top) and got
    assert co.collocations(docs.limit(0)).count() == 0


def test_small_chunks_and_a_full_bitmap_change_nothing(spark, monkeypatch):
    rows = [("en", "red green blue. red green")] * 30 + [("en", "blue red green blue")] * 5
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = co.collocations(docs, min_count=5).collect()
    monkeypatch.setattr(co, "CHUNK_BYTES", 10)
    monkeypatch.setattr(co, "_listed", lambda bitmap, hashes: hashes == hashes)
    assert co.collocations(docs, min_count=5).collect() == want and want


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 10**13 + 7, 10**13 + 9, 10**14 + 3, 10**16 + 1
    phrases = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r)], "lang string, phrase string, length int, n bigint")
    totals = spark.createDataFrame([("en", n)], "lang string, total bigint")
    assert co.scored(phrases, totals).first().score == 1000 * a * n // (l * r)

