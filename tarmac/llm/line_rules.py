"""Text quality rules, with boilerplate found by how many documents of a host share a line.

Lines are normalised (lower case, digits as 0, single spaces) and hashed. A line
that occurs in more distinct texts of its host than the limit allows is
boilerplate. The limit is a number of texts, the same for large and small hosts. Such
lines are removed from every document that has them, and a document
left with too few words is rejected. Exact copies of a text count once, so copies of
a good page do not condemn its lines.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.common import WORD, scratch_table
from tarmac.operators.joins import skew_join
from tarmac.session import read_table, spread

WORDS, SYMBOLS = re.compile(WORD), re.compile(r"[#*$%&|<>]")
DIGITS = re.compile(r"[0-9]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5


def repeated_words(words: list[str], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of `window` words found at least twice in the text, its first place included."""
    if len(words) <= window:
        return 0
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = ids
    for width in range(1, window):  # runs of width + 1 words, numbered anew so that numbers stay small
        runs = np.unique(runs[:-1] * len(number) + ids[width:], return_inverse=True)[1]
    twice = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def _line_key(line: str) -> int:
    return _hash(DIGITS.sub("0", " ".join(WORDS.findall(line))).lower())


def _line_words(text: str) -> dict[int, int]:
    """Words per normalised line (its hash), summed over its places in the text; lines without words are left out."""
    found: dict[int, int] = {}
    for line in text.split("\n"):
        if words := len(WORDS.findall(line)):
            key = _line_key(line)
            found[key] = found.get(key, 0) + words
    return found


def _counts(text: str) -> tuple[int, ...]:
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated_words(words)


def measured_text(text: Column) -> Column:
    """A struct of COUNTS of a text and its `lines`: hash and words of each distinct normalised line. NULL counts as empty."""
    def measure(texts: pa.Array) -> pa.Array:
        texts = [x.as_py() or "" for x in texts]
        counts = list(zip(*map(_counts, texts))) or [()] * len(COUNTS)
        lines = pa.array([list(_line_words(text).items()) for text in texts], pa.map_(pa.int64(), pa.int64()))
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in counts), lines], [*COUNTS, "lines"])

    return F.arrow_udf(measure, "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",lines:map<bigint,bigint>>")(text)


def without_lines(text: Column, lines: Column) -> Column:
    """A text without the lines whose hashes `lines` lists; NULL texts are empty."""
    def left(texts: pa.Array, removed: pa.Array) -> pa.Array:
        def clean(text: str, gone: set[int]) -> str:
            return "\n".join(line for line in text.split("\n") if not WORDS.search(line) or _line_key(line) not in gone) if gone else text

        return pa.array([clean(x.as_py() or "", set(r.as_py() or ())) for x, r in zip(texts, removed)], pa.string())

    return F.arrow_udf(left, "string")(text, lines)


def measured_rows(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Every row numbered, with its host, a hash of its text, COUNTS and lines; no texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = spread(docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit("")).alias("host")))
    measured = rows.select(F.monotonically_increasing_id().alias("row"), "id", "host", F.xxhash64("text").alias("text_key"), F.inline(F.array(measured_text(F.col("text")))))
    return scratch_table(measured, "line-counts")


def boilerplate_lines(rows: DataFrame, max_documents: int) -> DataFrame:
    """Boilerplate lines of `measured_rows` as structs of host and line: those that more than `max_documents` distinct texts of the host have."""
    texts = rows.groupBy("host", "text_key").agg(F.first(F.map_keys("lines")).alias("lines"))
    counts = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    return scratch_table(counts.filter(F.col("n") > max_documents).select(F.struct("host", "line").alias("at")), "line-common")


def _lines_found(rows: DataFrame, max_documents: int) -> DataFrame:
    """Boilerplate lines in each row: row, line, words. A line that very many rows have is spread over tasks."""
    each = rows.select("row", "host", F.explode("lines").alias("line", "words")).select("row", "words", F.struct("host", "line").alias("at"))
    return skew_join(each, boilerplate_lines(rows, max_documents), "at", row_id=["row"]).select("row", "at.line", "words")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_documents: int = 6) -> DataFrame:
    """Every row's id and its text without boilerplate lines.

    A NULL host is a host of its own; a NULL text is empty. `apply_rules` judges by the same lines without moving texts.
    """
    rows = measured_rows(docs, id_col, text_col, host_col)
    lines = _lines_found(rows, max_documents).groupBy("row").agg(F.collect_list("line").alias("gone"))
    lines = rows.join(lines, "row").groupBy("host", "text_key").agg(F.first("gone").alias("gone"))
    host = F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), host.alias("host")).withColumn("text_key", F.xxhash64("text"))
    cleaned = texts.join(lines.hint("merge"), ["host", "text_key"], "left")
    return cleaned.select(F.col("id").alias(id_col), without_lines(F.col("text"), F.col("gone")).alias(text_col))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                max_documents: int = 6, min_words: int = 10, min_left: float = 0.2) -> DataFrame:
    """Counts and verdict per row: the id, COUNTS, base_failed, common_words, kept.

    Base rules fail a text of fewer than `min_words` words or with over 20% of its
    words in repeated runs. A text is also rejected when its boilerplate lines leave fewer than
    `min_words` words or less than `min_left` of it. NULL texts are empty, repeated rows get the same
    verdict, an empty table gives an empty result, and other columns are ignored.
    """
    rows = measured_rows(docs, id_col, text_col, host_col)
    common = _lines_found(rows, max_documents).groupBy("row").agg(F.sum("words").alias("common_words"))
    left = F.col("n_words") - F.col("common_words")
    return (rows.drop("lines").join(common, "row", "left").withColumn("common_words", F.coalesce("common_words", F.lit(0)))
            .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (left >= min_left * F.col("n_words")))
            .select(F.col("id").alias(id_col), *COUNTS, "base_failed", "common_words", "kept"))


def checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document: doc_id, the counts, base_failed, common_words, kept."""
    return apply_rules(read_table(spark, folder, "documents"))
