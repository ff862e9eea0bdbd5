"""Helpers shared by the corpus operators: scratch tables and the definition of a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tarmac.session import new_run_dir

#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it back.

    Later steps then read finished files: a lost executor costs no recomputation,
    and Spark knows the table's size, so it broadcasts it only when it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_rows(docs: DataFrame, id_col: str, key: Column, verdicts: DataFrame) -> DataFrame:
    """The rows of `docs` that `verdicts` (id, key, kept) keep, one for each id and key.

    Usually ids are unique and tell which rows go, so texts are not shuffled. Only rows whose id occurs more
    than once are compared by `key`.
    """
    ids = scratch_table(verdicts.groupBy("id").agg(F.count("*").alias("n"), F.count_if("kept").alias("k")).filter("n > 1 OR k = 0"), "dropped-ids")
    single = docs.join(ids, docs[id_col].eqNullSafe(ids["id"]), "left_anti")
    several = ids.filter("k > 0")
    if several.isEmpty():
        return single
    rows = docs.join(several, docs[id_col].eqNullSafe(several["id"]), "left_semi").select(F.struct("*").alias("row"), F.col(id_col).alias("id"), key.alias("key"))
    stay = verdicts.filter("kept").select("id", "key").distinct()
    stay = rows.join(stay, rows["id"].eqNullSafe(stay["id"]) & (rows["key"] == stay["key"]), "left_semi")
    return single.unionByName(stay.dropDuplicates(["id", "key"]).select("row.*"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_SPACE))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its id written as text, modulo `folds`."""
    return F.crc32(key.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training rows (text, label 0.0 or 1.0): at most `max_rows` labelled rows for which `usable` holds.

    The rows with the lowest hash of their id are taken, whatever their label or
    order. Only these ids are broadcast (16 bytes each), so texts are not shuffled.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("label")).filter("label IN (0, 1)")
    chosen = known.filter(usable).orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    return docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), "_id")


def logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
