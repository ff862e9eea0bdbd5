"""Exact deduplication through an extendible-hash index kept in shared files.

The index maps a 63-bit key of each normalised text to the groups of equal texts.
A directory over the top bits of the key decides which bucket holds a key: a
bucket with more keys than its capacity is split by doubling the directory there,
so a crowded region gets more buckets and a sparse one stays whole. Buckets are
consecutive key ranges, and each range has an owner task.

Keys only propose. The owner of a key puts its texts into a chain and compares each text with the one before
it, byte by byte. Equal texts are one link of the chain, and texts that only collide are links of their own.
Copies are first folded together in a fixed number of parts, so the owner of a text that makes
up a third of all rows gets a few rows of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tarmac.llm.common import ascii_lower, kept_rows, scratch_table
from tarmac.session import read_table

KEY_BITS = 63
#: The directory can double this often: at most 65,536 slots.
MAX_DEPTH = 16
#: Parts in which the copies of one text are folded before they reach their owner.
PARTS = 32


def _key(text: Column, key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits)


def bucket_directory(keys: DataFrame, capacity: int | None = None, key_bits: int = KEY_BITS) -> DataFrame:
    """Directory slots (slot, bucket) for distinct `keys`: the largest ranges that hold at most `capacity` keys.

    Without a capacity, buckets are sized for the session's shuffle partitions.
    A range that is still overfull at the last doubling stays one bucket.
    """
    depth_bits = min(MAX_DEPTH, key_bits)
    slots = keys.groupBy(F.shiftright("key", key_bits - depth_bits).alias("slot")).agg(F.count("*").alias("n"))
    slots = scratch_table(slots, "dedup-slots")
    if capacity is None:
        total = slots.agg(F.sum("n")).first()[0] or 0
        capacity = max(1, 2 * total // int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    start = F.shiftleft(F.expr(f"shiftright(slot, {depth_bits} - depth)"), 0)
    nodes = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth_bits))).alias("depth")).withColumn("node", start)
    fits = nodes.groupBy("depth", "node").agg(F.sum("n").alias("held")).filter((F.col("held") <= capacity) | (F.col("depth") == depth_bits))
    return (nodes.join(fits, ["depth", "node"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "node")).alias("home"))
            .select("slot", F.expr(f"shiftleft(home.node, {depth_bits} - home.depth)").alias("bucket")))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int | None = None, key_bits: int = KEY_BITS) -> DataFrame:
    """One row per row of `docs`: id, text_sha256, keep_id, group_size.

    Texts are equal when identical after lower-casing A-Z; a NULL text counts as
    empty. The largest id of a group stays. Rows that repeat an id count as rows of
    their group. An empty table gives an empty result. Fewer `key_bits` make more keys collide,
    which changes the work but never the groups.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    entries = scratch_table(
        docs.select(F.col(id_col).alias("id"), text.alias("t"))
        .select("id", _key(F.col("t"), key_bits).alias("key"), F.sha2(F.col("t").cast("binary"), 256).alias("text_sha256")),
        "dedup-entries")
    shared = scratch_table(entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "dedup-keys")

    texts = docs.select(F.col(id_col).alias("id"), text.alias("t")).withColumn("key", _key(F.col("t"), key_bits))
    folded = (texts.join(shared, "key", "left_semi").groupBy(F.pmod(F.hash("id"), F.lit(PARTS)).alias("part"), "key", "t")
              .agg(F.max("id").alias("keep_id"), F.count("*").alias("n")))
    slot = F.shiftright("key", key_bits - min(MAX_DEPTH, key_bits))
    owned = folded.withColumn("slot", slot).join(bucket_directory(shared, capacity, key_bits), "slot").repartitionByRange("bucket", "key")
    chain = Window.partitionBy("bucket", "key").orderBy("t")
    new_link = F.when(F.col("t") == F.lag("t").over(chain), 0).otherwise(1)
    linked = owned.withColumn("new", new_link).withColumn("link", F.sum("new").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
    index = scratch_table(
        linked.withColumn("text_sha256", F.when(F.col("new") == 1, F.sha2(F.col("t").cast("binary"), 256)))
        .groupBy("bucket", "key", "link").agg(F.max("text_sha256").alias("text_sha256"), F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")),
        "dedup-index")
    grouped = entries.join(index, ["key", "text_sha256"], "left")
    return grouped.select("id", "text_sha256",
                          F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, in its own columns; also when a row with its id and text occurs twice."""
    groups = copy_groups(docs, id_col, text_col).select("id", F.col("text_sha256").alias("key"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
    key = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary"), 256)
    return kept_rows(docs, id_col, key, scratch_table(groups, "dedup-groups"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The copy group of every document: doc_id, keep_id, group_size, kept, text_sha256."""
    return copy_groups(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
