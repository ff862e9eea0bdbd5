"""Mine phrases whose words occur together more often than their parts would by chance.

Counting follows the stripes pattern. Every prefix has a stripe: a counter of the words
that follow it. Tasks fill stripes for their own texts, and Spark merges them element by
element. A stripe is kept as one row per following word (the prefix and that word, written as a phrase),
so a prefix followed by very many words spreads over many tasks. The merged stripes answer all later questions: an element is the count
of a phrase (its prefix with one more word) and so the total of the next longer prefix, and
the greatest element shows whether a longer phrase subsumes its prefix.

Phrases grow by one word a round. A phrase can only be frequent if both of its parts of one
word less are, so a round skips phrases whose parts are not in a bitmap of
the frequent ones. The bitmap has a fixed size. Where two phrases share a bit, some rare ones
are counted in vain, but no frequent one is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tarmac.llm.common import scratch_table
from tarmac.session import read_table, spread

#: Characters that end a piece; a phrase never reaches across one.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of text counted at a time, and bits of the bitmap of frequent phrases.
CHUNK_BYTES = 8_000_000
BITS = 1 << 27
STRIPES = "lang string, phrase string, n bigint"
_BREAKS = bytes.maketrans(ENDS + b"\t", b"." * len(ENDS) + b" ")


def _numbered(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of a text as numbers, and the words that they stand for; 0 is the end of a piece."""
    words = text.translate(_BREAKS).lower().replace(b".", b" . ").split()  # `lower` and `split` of bytes know ASCII only
    number = defaultdict(lambda: len(number), {b".": 0})
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words)), list(number)


def _listed(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes & np.uint64(BITS - 1)
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _word_hashes(lang: str, words: Iterable[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64)


def _longer(shorter: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of the same phrases without their last word, and of that word."""
    return shorter * np.uint64(0x9E3779B97F4A7C15) + words


def stripes(lang: str, text: bytes, length: int, frequent: np.ndarray | None) -> tuple[list[bytes], np.ndarray]:
    """Stripe elements of one text: phrases of `length` words (a prefix and the word after it) and their counts.

    `frequent` is a bitmap of the frequent phrases of one word less.
    """
    numbers, words = _numbered(text)
    size = max(len(numbers) - length + 1, 0)
    inside = np.ones(size, bool)
    for i in range(length):
        inside &= numbers[i:i + size] != 0
    at = np.flatnonzero(inside)
    if frequent is not None:
        hashes = _word_hashes(lang, words)[numbers]
        shorter = reduce(lambda h, i: _longer(h[:len(numbers) - i], hashes[i:]), range(length - 1), np.zeros(len(numbers), np.uint64))
        at = at[_listed(frequent, shorter[at])]
        at = at[_listed(frequent, shorter[at + 1])]
    runs = numbers[at]
    for i in range(1, length):  # numbers of the phrases so far stay below the number of places, so the products fit
        runs = np.unique(runs * len(words) + numbers[at + i], return_inverse=True)[1]
    _, first, counts = np.unique(runs, return_index=True, return_counts=True)
    parts = [[words[i] for i in numbers[at[first] + k].tolist()] for k in range(length)]
    return list(map(b" ".join, zip(*parts))), counts


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined as separate pieces, about CHUNK_BYTES at a time; the batches hold languages and texts."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held[lang].append((text.as_py() or "").encode())
            size[lang] += len(held[lang][-1])
            if size[lang] >= CHUNK_BYTES:
                yield lang, b".".join(held.pop(lang))
                size[lang] = 0
    for lang, texts in held.items():
        yield lang, b".".join(texts)


def merged_stripes(texts: DataFrame, length: int, frequent) -> DataFrame:
    """The stripes of all prefixes of `length` - 1 words, merged element by element; `texts` has lang and text."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            phrases, counts = stripes(lang, text, length, frequent and frequent.value)
            for i in range(0, len(phrases), 100_000):
                part = pa.array(phrases[i:i + 100_000], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), part, pa.array(counts[i:i + 100_000])], ["lang", "phrase", "n"])

    return texts.mapInArrow(rows, STRIPES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _hash(lang: F.Column, phrase: F.Column) -> F.Column:
    """The hash by which `stripes` looks a phrase up."""
    def hashes(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        zero = np.zeros(1, np.uint64)
        words = ([_word_hashes(lang, [w]) for w in phrase.encode().split(b" ")] for lang, phrase in zip(langs.to_pylist(), phrases.to_pylist()))
        return pa.array(np.array([reduce(_longer, own, zero)[0] for own in words], np.uint64).view(np.int64))

    return F.arrow_udf(hashes, "bigint")(lang, phrase)


def _bitmap(found: DataFrame):
    """A broadcast bitmap (BITS / 8 bytes) with a bit for each phrase's hash."""
    bit = F.pmod("hash", F.lit(BITS)) + 1
    found = found.select(F.inline(F.array(F.struct(_hash(F.col("lang"), F.col("phrase")).alias("hash")))))
    parts = found.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    size = len(parts[0].bits) if parts else 4096
    whole = np.zeros((BITS // 8 // size, size), np.uint8)
    for part in parts:
        whole[part.part - 1] = np.frombuffer(part.bits, np.uint8)
    return found.sparkSession.sparkContext.broadcast(whole.reshape(-1))


def frequent_phrases(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to `longest` words found `min_count` times or more (lang, phrase, length, n), and the words per language (lang, total)."""
    totals, levels, frequent = None, [], None
    for length in range(1, longest + 1):
        merged = merged_stripes(texts, length, frequent)
        if length == 1:
            merged = scratch_table(merged, "words")
            totals = merged.groupBy("lang").agg(F.sum("n").alias("total"))
        level = scratch_table(merged.filter(F.col("n") >= min_count).select("lang", "phrase", F.lit(length).alias("length"), "n"), f"phrases-{length}")
        levels.append(level)
        if length < longest:
            frequent = _bitmap(level)
    return reduce(DataFrame.unionByName, levels), totals


def _part(start, size) -> F.Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def scored(phrases: DataFrame, totals: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Phrases of two words and more with their score: lang, phrase, a, l, r, n, score.

    Cut in two, a phrase of count a whose parts have counts l and r scores 1000 a n / (l r) among
    the n words of its language, rounded down. Its weakest cut counts, the first of equal ones.
    A phrase is left out when a longer one that contains it has at least `covered_percent` of its count.
    It is enough to look at phrases longer by one word, as no still longer one is more frequent.
    """
    long = phrases.filter("length > 1")
    shorter = F.explode(F.array(_part(F.lit(1), F.col("length") - 1), _part(F.lit(2), F.col("length") - 1))).alias("phrase")
    longer = long.filter("length > 2").select("lang", F.col("n").alias("longer"), shorter).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = long.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.col("length")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # products of decimals are exact where 64-bit numbers would overflow
    score = F.expr("(1000BD * CAST(a AS DECIMAL(18)) * CAST(total AS DECIMAL(18))) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("total").alias("n"))).alias("w")
    return (cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a").agg(weakest)
            .select("lang", "phrase", "a", "w.l", "w.r", "w.n", "w.score"))


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, covered_percent: int = 100, top: int | None = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language that score highest: lang, rank, phrase, a, l, r, n, score (see `scored`).

    Texts are lower-cased (A-Z only) and cut into pieces at ENDS, and pieces into words at spaces and tabs.
    Ties go to the more frequent phrase, then to the first in byte order. A NULL language is
    `und`, a NULL text is empty, repeated rows count, an empty table gives an empty
    result, and other columns are ignored. `top=None` returns every phrase.
    """
    texts = spread(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")))
    found = scored(*frequent_phrases(texts, longest, min_count), covered_percent)
    order = F.desc("score"), F.desc("a"), "phrase"
    if top is not None:  # a first cut in 64 parts of each language, so that no task sorts all of its phrases
        part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order))
        found = found.withColumn("part", part).filter(F.col("part") <= top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of each language in `documents`."""
    return collocations(read_table(spark, folder, "documents"))
