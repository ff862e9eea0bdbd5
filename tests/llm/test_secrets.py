"""Secret scans against the plain patterns and a plain count of owners. All credentials are made up for these tests."""

import hashlib
import random
import re

from tarmac.llm import secrets

SCHEMA = "doc_id long, text string, source string, spans string"
KEY = "Zq8vT2mK9xLw4RbN7cYs"


def plain(text):
    text, found = text or "", []
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [span for *_, span in sorted(found)]


def certain(spans):
    return [s for s in spans.split(",") if s.split(":")[0] in secrets.CERTAIN]


def test_certain_kinds_equal_the_plain_patterns(tmp_path, spark):
    draw = random.Random(4)
    parts = ["password", "PassWD", "toKen", "toKen", "ſecret", "secret", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "\t", "AKIA", "AKIAAKIA", "ABCD1234",
             "0123456789abcdef", "deadbeef", "x", "é", "\n", "changeme", "a.b-c_d/e+f=", "🙂"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(3000)] + [None, "", "x" * 100_000, "password: token: abcdefghij"]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets.scanned_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text)
        assert certain(got[i].spans) == want, text
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]


def test_widely_copied_examples_are_not_live(spark):
    own, example = "token = 7f3a9c1e5b2d8046af17", f"see {KEY} there"
    rows = [(i, example, f"owner{i}/manual") for i in range(30)] + [(50, f"{own} and {KEY[::-1]}", "me/app"), (51, own, "me/fork"), (51, own, "me/fork")]
    rows += [(60, "https://bob:Hunter2Zx9qLw@host/ and password: password", None)]
    docs = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    got = {r.doc_id: ([(secrets.KINDS[s.kind], s.start) for s in r.spans], [(secrets.KINDS[s.kind], s.start) for s in r.live]) for r in secrets.scan(docs).collect()}
    assert all(got[i] == ([], []) for i in range(30))
    assert got[50] == ([("assign", 0), ("random", 33)],) * 2 and got[51] == ([("assign", 0)],) * 2
    assert got[60] == ([("address", 0), ("assign", 36)], [("address", 0)])
    assert secrets.scan(docs).count() == len(rows) and secrets.scan(docs.limit(0)).count() == 0
