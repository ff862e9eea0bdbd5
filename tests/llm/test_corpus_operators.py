"""The corpus operators on small rows made up for these tests, against plain-Python versions."""

import collections
import hashlib
import io
import os
import random
import re
import types
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import archives, bpe, exact_dedup, line_rules, mixing, near_dedup, toxicity, url_rules

DOCS = "doc_id long, text string, source string"


def test_exact_groups_with_colliding_keys(spark):
    texts = ["Same", "sAME", "other", None, "", "other", "x" * 50_000, "Ärger", "ärger"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    norm = [exact_dedup_key(t) for t in texts]
    for bits in (63, 1):
        got = {r.id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.copy_groups(docs, key_bits=bits).collect()}
        assert got == {i: (max(j for j, m in enumerate(norm) if m == n), norm.count(n), hashlib.sha256(n.encode()).hexdigest())
                       for i, n in enumerate(norm)}
    assert exact_dedup.drop_copies(docs).count() == len(set(norm))
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_clashing_columns_and_repeated_rows_leave_one_row_each(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "a b", 5), (1, "a b", 5), (1, "other", 6), (2, "A b", 7), (3, base, 8), (4, base + " x", 9), (4, base + " x", 9), (3, base, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone int").withColumn("id", F.lit(0)).withColumn("source", F.lit("s"))
    got = exact_dedup.drop_copies(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "other"), (2, "A b"), (3, base), (4, base + " x")]
    near = near_dedup.drop_near_copies(docs.filter("doc_id > 2"))
    assert [(r.doc_id, r.text) for r in near.collect()] == [(3, base)] and near.columns == docs.columns
    pages = spark.createDataFrame([("http://x.com/", 1, 2, 3)], "url string, _url int, _mined int, mined int")
    assert url_rules.judge(pages).select("_url", "_mined", "mined", "host").first() == (1, 2, 3, "x.com")


def test_long_terms_are_learned_whole(spark):
    # An insult made up for this test; the clean word shares its first 12 letters.
    examples = spark.createDataFrame([(f"you blatherskitexx {i}", 1.0) for i in range(60)] + [("a blatherskiteyy", 0.0)] * 60, "text string, label double")
    terms = toxicity.learn_lexicon(examples)
    assert any("blatherskitexx".startswith(t) and len(t) > 13 for t in terms) and not any("blatherskiteyy".startswith(t) for t in terms)


def exact_dedup_key(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_mix_meets_capped_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7), [None, "a", "b", "c"][i % 4]) for i in range(400)], DOCS)
    sized = mixing._sized(docs, "doc_id", "text", "source", seed=1)
    plan = {r.source_key: r for r in mixing.draw_plan(sized, (5, 2, 1)).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in plan.values())
    mixed = mixing.mix(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    taken = {}
    for r in mixed.collect():
        key = "" if r.source is None else "=" + r.source
        taken[key] = taken.get(key, 0) + len(r.text.split())
    assert all(abs(taken[k] - r.target) <= 6 for k, r in plan.items())
    assert mixing.mix(docs.limit(0), (5, 2, 1)).count() == 0


def test_url_rules_longest_wins(spark):
    urls = ["http://WWW.Example.com/en/1?q", "https://m.example.com/en/2#x", "http://a.net/es/3", "http://a.com", "no address", None]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, extra string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_rules.judge(pages).collect()}
    assert got == {0: ("www.example.com", "/en/1", "www.example.com/en/"), 1: ("m.example.com", "/en/2", "example.com/en/"),
                   2: ("a.net", "/es/3", "net/es/"), 3: ("a.com", "", None), 4: ("", "", None), 5: ("", "", None)}


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.default_file(), encoding="utf-8") as f:
        return bpe.Vocabulary(f.read())


def test_bpe_equals_the_tokenizer_library(vocabulary):
    library = Tokenizer.from_file(bpe.default_file())
    texts = ["", None, "Hello  world's\n\n end ", "a<|endoftext|>b", "\0<|endoftext|>", "ab" * 500, "aaaaaaa" * 9, "日本語 ñandú 12345", "unbelievably antidisestablishment"]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in bpe.Encoder(vocabulary).encode(texts)] == expected
    assert [bpe.Counter(vocabulary).count(t) for t in texts] == list(map(len, expected))


def test_encoding_and_decoding_give_the_digests_of_the_library(spark):
    library = Tokenizer.from_file(bpe.default_file())
    texts = [None, "", "Hello  world's\n end ", "a<|endoftext|>b", "日本語 ñandú"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    digest = [[hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, own)), library.decode(own, skip_special_tokens=False))] for own in ids]
    assert {r[0]: list(r[1:]) for r in bpe.encode_documents(docs).collect()} == {i: [len(own), *digest[i]] for i, own in enumerate(ids)}
    both = docs.select(bpe.decode(bpe.load(spark), bpe.encode(bpe.load(spark), docs.text))).collect()
    assert [r[0] for r in both] == [t or "" for t in texts]


def test_large_batches_are_encoded_some_rows_at_a_time(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_CHARS", 1000)
    texts = [None, "", "a long word " * 200, *(f"row {i} of many" for i in range(500)), None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    parts = list(bpe.encoded_batches(types.SimpleNamespace(value=vocabulary), iter([batch, batch.slice(0, 0)]), "text"))
    assert max(p.num_rows for p in parts) < 100
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["id"] for r in rows] == list(range(len(texts))) and [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert [r["token_ids"] for r in rows] == [ids.tolist() for ids in bpe.Encoder(vocabulary).encode(texts)]


def test_near_groups_equal_brute_force(spark):
    base = [f"w{i}" for i in range(120)]
    rows = [" ".join(base), " ".join(base[:60] + ["new"] + base[60:]), " ".join(base[::-1]), "One two", "one TWO", "", None]
    docs = spark.createDataFrame([(i + 5, t, None) for i, t in enumerate(rows)], DOCS)
    for limit in (near_dedup.GROUP_SHINGLES, 100):  # in one task, and in blocks
        got = {r.id: r.component_id for r in near_dedup.near_groups(docs, group_shingles=limit).collect()}
        assert got == {5: 5, 6: 5, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
    assert near_dedup.drop_near_copies(docs).count() == 5


def test_repeated_words_equal_brute_force():
    words = "a b c d e f a b c d e x y a b".split()
    covered = set()
    for i in range(len(words) - 4):
        if sum(words[j:j + 5] == words[i:i + 5] for j in range(len(words) - 4)) > 1:
            covered.update(range(i, i + 5))
    assert line_rules.repeated_words(words) == len(covered) == 10


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ in digits only count as one
    shared, rare = "read our terms of use before you go on", "seen in six texts only"
    rows = [(host, " ".join(f"{c}{i}".translate(letters) for c in "klmnopqrstuv") + f"\n{shared}" * (i < 12) + f"\n{rare}" * (i < 6))
            for host, n in (("big", 400), ("small", 12)) for i in range(n)]
    rows += [("small", f"one two {i}x\n{shared}\n") for i in range(3)]
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)], DOCS)
    got = {r.doc_id: (r.common_words, r.kept) for r in line_rules.apply_rules(docs).collect()}
    assert got == {i: (9 if shared in text else 0, not text.startswith("one")) for i, (_, text) in enumerate(rows)}
    left = {r.doc_id: r.text for r in line_rules.remove_boilerplate(docs).collect()}
    assert left == {i: text.replace(f"\n{shared}", "") for i, (_, text) in enumerate(rows)}


def test_line_counts_and_verdicts_equal_plain_loops(spark):
    draw = random.Random(6)
    lines = [" ".join(draw.choices("aa b# c| Page 12 Page 7 é".split(" "), k=draw.randint(0, 8))) for _ in range(25)] + ["page 3", "\x0b", " "]
    rows = [(draw.choice(["x", "y", None]), "\n".join(draw.choices(lines, k=draw.randint(0, 9)))) for _ in range(150)]
    rows += [("x", None), ("x", ""), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)], DOCS)
    words_of = re.compile(r"[^\x20\x09-\x0D]+").findall

    def norm(line):
        return re.sub("[0-9]+", "0", " ".join(words_of(line))).lower()

    texts_with = collections.Counter((host, line) for host, text in {(h, t or "") for h, t in rows} for line in {norm(x) for x in text.split("\n")})
    expected = {}
    for i, (host, text) in enumerate(rows):
        text = text or ""
        words, own = words_of(text), [x for x in text.split("\n") if words_of(x)]
        runs = collections.Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        repeated = len({k for j in range(len(words) - 4) if runs[tuple(words[j:j + 5])] > 1 for k in range(j, j + 5)})
        common = sum(len(words_of(x)) for x in own if texts_with[host, norm(x)] > 6)
        failed, left = len(words) < 10 or 100 * repeated > 20 * len(words), len(words) - common
        expected[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(own) - len(set(own)), repeated, failed, common,
                       not failed and left >= 10 and left >= 0.2 * len(words))
    assert {r[0]: tuple(r[1:]) for r in line_rules.apply_rules(docs).collect()} == expected
    assert {r.doc_id: len(words_of(r.text)) for r in line_rules.remove_boilerplate(docs).collect()} == {i: e[0] - e[6] for i, e in expected.items()}
    assert line_rules.apply_rules(docs.limit(0)).count() == 0


def test_archives_round_trip_and_zip64(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/", None), (4, "u", "é\r\n\r\nx")],
                                  "page_id long, url string, html string")
    path = str(tmp_path / "packages")
    archives.write_archives(pages, path)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archives.read_archives(spark, path).collect()}
    assert got == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "response", None), 4: (7, "response", None)}
    packages = [f for f in os.listdir(path) if f.startswith("part-")]
    assert packages and all(zipfile.ZipFile(f"{path}/{f}").testzip() is None for f in packages)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z, z.open("wide", "w", force_zip64=True) as member:
        member.write(b"data")
    (start, size), = archives.stored_members(memoryview(buffer.getvalue())).values()
    assert buffer.getvalue()[start:start + size] == b"data"


def test_lexicon_finds_misspellings_and_discounts_quotes():
    lexicon = toxicity.Lexicon(["stupid", "scum"])
    assert lexicon.find("stupidly") == ("stupid", 0) and lexicon.find("stupld") == ("stupid", 1)
    assert lexicon.find("scam") is None and lexicon.find("table") is None
    scorer = toxicity.Scorer(["stupid", "scum"])
    assert scorer.features("you are stupid today")[0] > scorer.features('she said "stupid" today')[0] > 0
    assert scorer.features("") == (0.0,) * 4


def test_terms_in_the_middle_of_long_quotations_count_less():
    # Abuse made up for this test.
    scorer = toxicity.Scorer(["stupid"])
    quoted, plain = "one two three four five six stupid seven eight nine ten eleven twelve", "you are stupid"
    for opening, closing in ('""', "“”", "„“", "«»", "»«"):
        assert scorer.features(f"{opening}{quoted}{closing}")[0] < scorer.features(quoted)[0]
        for text in (f"{opening}fine{closing} {plain} {opening}well{closing}", f"{opening}fine {plain}", f'a 5" pipe, {plain}, a 6" pipe'):
            assert scorer.features(text)[0] == scorer.features(plain)[0], text


def test_lexicon_finds_what_plain_edit_distance_finds():
    def one_edit(term):
        """Every string one edit from `term`."""
        yield from (term[:i] + term[i + 1:] for i in range(len(term)))
        yield from (term[:i] + term[i + 1] + term[i] + term[i + 2:] for i in range(len(term) - 1))
        for letter in "abcx":
            yield from (term[:i] + letter + term[i + 1:] for i in range(len(term)))
            yield from (term[:i] + letter + term[i:] for i in range(len(term) + 1))

    terms, words = ["abcabc", "abccba", "acbacbb", "bca", "bcab", "caabbca"], ["cab", "cabb", "accba"]
    lexicon = toxicity.Lexicon(terms + [w + toxicity.END for w in words])
    draw = random.Random(5)
    for _ in range(3000):
        word = "".join(draw.choices("abcx", k=draw.randint(0, 9)))
        exact = [t for t in terms if word.startswith(t)] + [w + toxicity.END for w in words if word == w]
        near = [t for t in terms if len(t) >= toxicity.FUZZY_FROM and any(word.startswith(e) for e in one_edit(t))]
        near += [w + toxicity.END for w in words if len(w) >= toxicity.SHORTEST and word in one_edit(w)]
        expected = (max(exact, key=lambda t: (len(t), t)), 0) if exact else (max(near, key=lambda t: (len(t), t)), 1) if near else None
        assert lexicon.find(word) == (expected and (expected[0].rstrip(toxicity.END), expected[1])), word


def test_misspelled_short_terms_and_symbols_inside_words_are_found(spark):
    # Insults and misspellings made up for this test.
    insults = "you idiot|what a moron|such scum|so stupid|an ass".split("|")
    rows = [(f"{insults[i % 5]} number {i}", 1.0) for i in range(100)] + [("the sum of it, an idiom", 0.0)] * 100
    examples = spark.createDataFrame(rows, "text string, label double")
    terms = toxicity.learn_lexicon(examples)
    ordinary = toxicity.ordinary_words(examples, terms)
    assert {"sum", "idiom"} <= set(ordinary)
    scorer = toxicity.Scorer(terms, ordinary)
    for word in ("idoit", "morron", "stup1d", "(you-stup1d-one)", "id!ot", "$cum", "5tupid", "tsupid"):
        assert scorer.features(f"hey {word}, go")[3] > 0, word
    assert scorer.features("an ass")[0] > 0
    assert scorer.features("the sum of it, an idiom assigned to scuba") == (0.0,) * 4
