"""Find credentials in texts, and tell live-looking ones from examples by who has them.

Patterns propose candidates. A candidate's value is hashed and counted over the whole
corpus: in how many repositories, and of how many owners, does it occur? An example
from a manual is copied widely, a live credential belongs to one owner. A few patterns are
specific enough to report every match; matches of the looser ones are
reported only when they look live.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.common import scratch_table
from tarmac.operators.joins import skew_join
from tarmac.session import read_table, spread

#: Patterns whose matches are always reported, with the group that holds the secret and its least length.
#: Leftmost matches are taken first and then tested for length, so a short match still covers its characters.
CERTAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
#: Patterns whose matches are reported when they look live: passwords in addresses, private keys, bearer tokens, and long random strings.
LOOSE = {
    "address": (re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:([^\s:/@]{4,100})@"), 1, 4),
    "private": (re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----([^-]{40,})-----END"), 1, 40),
    "bearer": (re.compile(r"\b[Bb]earer\x20+([A-Za-z0-9+/_.=-]{16,})"), 1, 16),
    "random": (re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,200}(?![A-Za-z0-9+/_-])"), 0, 20),
}
KINDS = (*CERTAIN, *LOOSE)
SPAN = "struct<start:int,kind:int,end:int,value:bigint,random:boolean>"
#: Bits per character from which a value looks random: English words have about 3 at this length, random hex digits 3.7.
RANDOM_BITS = 3.0


def looks_random(value: str, bits: float = RANDOM_BITS) -> bool:
    """Whether a value has a digit and its characters are spread as in a random string."""
    counts = Counter(value).values()
    return any("0" <= c <= "9" for c in value) and -sum(n * math.log2(n / len(value)) for n in counts) >= bits * len(value)


def _matches(text: str, kind: str) -> Iterator[tuple[int, int, str]]:
    pattern, group, least = CERTAIN.get(kind) or LOOSE[kind]
    return ((*m.span(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least)


def find(text: str) -> list[tuple[int, int, int, int, bool]]:
    """Candidates (start, number in KINDS, end, hash of the secret, whether it looks random), by start and kind.

    Loose matches need a random look and must not overlap a certain match or an earlier loose one.
    """
    found = [(start, k, end, value) for k, kind in enumerate(CERTAIN) for start, end, value in _matches(text, kind)]
    taken = [(start, end) for start, _, end, _ in found]
    for k, kind in enumerate(LOOSE, len(CERTAIN)):
        for start, end, value in _matches(text, kind):
            if (kind == "private" or looks_random(value, 3.5)) and all(end <= s or e <= start for s, e in taken):
                taken.append((start, end))
                found.append((start, k, end, value))
    return [(start, k, end, xxhash.xxh3_64_intdigest(value) - (1 << 63), looks_random(value)) for start, k, end, value in sorted(found)]


def candidates(text: Column) -> Column:
    """`find` as a column; NULL counts as empty."""
    def spans(texts: pa.Array) -> pa.Array:
        names = ("start", "kind", "end", "value", "random")
        return pa.array([[dict(zip(names, span)) for span in find(x.as_py() or "")] for x in texts],
                        pa.list_(pa.struct(list(zip(names, (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()))))))

    return F.arrow_udf(spans, f"array<{SPAN}>")(text)


def ownership(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners per value: value, n_repos, n_owners.

    `spans` has value, repo and owner. Repeats are removed before the values meet, so a value
    copied a million times arrives once per repository and task.
    """
    repos = spans.groupBy("value", "owner", "repo").agg(F.lit(1).alias("one"))
    return (repos.groupBy("value", "owner").agg(F.count("*").alias("n_repos"))
            .groupBy("value").agg(F.sum("n_repos").alias("n_repos"), F.count("*").alias("n_owners")))


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
         max_owners: int = 1, max_repos: int = 3) -> DataFrame:
    """Every row's secrets: the id, `spans` (every reported span) and `live` (those that look live).

    A span is a struct of start and end (characters), kind (its number in KINDS), the hash of its value, and
    random. It looks live when its value looks random and occurs with at most `max_owners` owners, in at most
    `max_repos` repositories. The owner is what stands before the first `/` of the repository's
    name; rows without a repository share one. NULL and empty texts have no spans, repeated
    rows stay, an empty table gives an empty result, and other columns are ignored.
    """
    rows = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo")))
    rows = scratch_table(rows.select(F.monotonically_increasing_id().alias("row"), "id", "repo", candidates(F.col("text")).alias("found")), "secret-candidates")
    spans = rows.select("row", "repo", F.substring_index("repo", "/", 1).alias("owner"), F.explode("found").alias("span")).withColumn("value", F.col("span.value"))
    seen = skew_join(spans.select("row", "value", "span"), ownership(spans), "value", row_id=["row", "span"])
    live = seen.filter((F.col("n_owners") <= max_owners) & (F.col("n_repos") <= max_repos) & F.col("span.random"))
    live = live.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("live"))
    reported = F.filter("found", lambda s: (s["kind"] < len(CERTAIN)) | F.array_contains("live", s))
    return (rows.join(live, "row", "left").withColumn("live", F.coalesce("live", F.array().cast(f"array<{SPAN}>")))
            .select(F.col("id").alias(id_col), reported.alias("spans"), "live"))


def _of_kind(spans: str, number: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == number)


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, live.

    base_sha256 is the digest of the spans of these three kinds; `spans` has all, and `live` those that look live.
    """
    found = scan(read_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["kind"] < len(CERTAIN))
    counts = [F.size(_of_kind("spans", k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(CERTAIN)]
    return found.select("doc_id", *counts, F.sha2(written_spans(certain).cast("binary"), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"), written_spans(F.col("live")).alias("live"))
