"""Find near-duplicate texts with an LSH forest and confirm every link on full shingle sets.

Each text becomes its set of word shingles. Texts with equal sets are folded
together first. The others get MinHash signatures, cut into the sort keys of
several trees. In each tree, texts that share a minimum prefix form a region;
within it, the neighbours in signature order are those with the longest common
prefix. So the depth at which texts are compared follows how crowded a region is, and
the number of candidates grows with the number of texts, not of pairs.

Candidates whose signatures agree well enough form loose groups. Within a group, links
are decided on the full sets: starting from one text, all texts linked to it are found
at once and taken off the rest, until nothing is left to link. A group too large
for one task is cut into blocks that are compared two by two.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from tarmac.llm.common import LOWER, UPPER, WORD, kept_rows, scratch_table
from tarmac.session import read_table, spread

WORDS, ASCII_LOWER = re.compile(WORD), str.maketrans(UPPER, LOWER)
#: Trees of the forest, hashes that make a region, and further hashes that order it. Texts
#: with similarity 0.8 share a region in at least one tree but for 3 in a million pairs.
TREES, REGION, ORDER = 24, 4, 2
HASHES = TREES * (REGION + ORDER)
#: Following neighbours that each text is compared with in a tree.
NEIGHBOURS = 3
#: Shingles of a loose group that one task compares (some 100 MB).
GROUP_SHINGLES = 4_000_000
CACHED_WORDS = 100_000

_numbers = np.random.default_rng(20)
_FACTORS = _numbers.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _numbers.integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_word_hashes: dict[str, int] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of `size` words; fewer words make one shingle, none make none."""
    words = WORDS.findall((text or "").translate(ASCII_LOWER))
    if not words:
        return np.empty(0, np.uint64)
    if len(_word_hashes) > CACHED_WORDS:
        _word_hashes.clear()
    for word in set(words):
        if word not in _word_hashes:
            _word_hashes[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs + hashes[i:i + len(runs)] * _PLACES[i % 64]
    return np.unique(_mixed(runs))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest value of each hash. Shingles are random numbers already, so multiplying by odd factors reorders them well enough."""
    lowest, short = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32), shingles.astype(np.uint32)
    for start in range(0, len(short), 256):  # blocks that stay in the processor's cache
        np.minimum(lowest, (short[start:start + 256, None] * _FACTORS).min(axis=0), out=lowest)
    return lowest


def _fixed_lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def signatures(text: Column, size: int) -> Column:
    """n_shingles, a key of the shingle set, the region and order keys of each tree, and one byte of every hash."""
    def sign(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(x.as_py(), size) for x in texts]
        hashes = np.array([_signature(s) for s in sets], np.uint64).reshape(len(sets), TREES, REGION + ORDER)
        region = np.zeros((len(sets), TREES), np.uint64)
        for i in range(REGION):
            region = _mixed(region + hashes[:, :, i] * _PLACES[i])
        region = _mixed(region + np.arange(TREES, dtype=np.uint64))
        order = hashes[:, :, REGION] << np.uint64(32) | hashes[:, :, REGION + 1]
        sums = [_mixed(s).sum(dtype=np.uint64).tobytes() + _mixed(s ^ np.uint64(0x5555)).sum(dtype=np.uint64).tobytes() for s in sets]
        sketch = [row.tobytes() for row in (hashes.reshape(len(sets), HASHES) >> np.uint64(8)).astype(np.uint8)]
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), pa.array(sums, pa.binary()), _fixed_lists(region.view(np.int64)),
             _fixed_lists(order.view(np.int64)), pa.array(sketch, pa.binary())], ["n_shingles", "set_key", "regions", "orders", "sketch"])

    return F.arrow_udf(sign, "struct<n_shingles:bigint,set_key:binary,regions:array<bigint>,orders:array<bigint>,sketch:binary>")(text)


def _agreement(a: Column, b: Column) -> Column:
    """Share of equal bytes of two sketches: close to the similarity of their sets."""
    def share(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(len(side), HASHES) for side in (left, right)]
        return pa.array((rows[0] == rows[1]).mean(axis=1) if len(left) else np.empty(0))

    return F.arrow_udf(share, "double")(a, b)


def candidate_pairs(sets: DataFrame, least_agreement: float) -> DataFrame:
    """Pairs (a, b) of ids that are neighbours in some tree and whose sketches agree. `sets` has id, regions, orders, sketch."""
    keys = F.explode(F.arrays_zip("regions", "orders")).alias("k")
    in_order = Window.partitionBy("region").orderBy("order", "id")
    pairs = (sets.select("id", keys).select("id", F.col("k.regions").alias("region"), F.col("k.orders").alias("order"))
             .withColumn("next", F.array_compact(F.array(*(F.lead("id", n).over(in_order) for n in range(1, NEIGHBOURS + 1)))))
             .filter(F.size("next") > 0).select("id", F.explode("next").alias("other"))
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    sketches = sets.select("id", "sketch")
    return (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
            .filter(_agreement(F.col("sketch_a"), F.col("sketch_b")) >= least_agreement).select("a", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has an edge (a, b): columns id, root.

    Alternates two steps that tie all neighbours of an id to their smallest one, until the edges form stars.
    Every round is written to the shared folder, so no plan grows and no lost executor undoes it.
    """
    links = scratch_table(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.unionByName(lowest.filter("low < a").select("a", F.col("low").alias("b"))).distinct()
        larger = scratch_table(larger, "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = scratch_table(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set it is linked with, directly or through others.

    Sets are linked when they share at least `percent` of their union.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    own = [numbers[i:j] for i, j in zip(starts, starts[1:])]
    root, rest = np.full(len(sets), -1), np.arange(len(sets))
    marked = np.zeros(numbers.max() + 1, bool)
    flat, at = numbers, starts[:-1]
    while len(rest):
        first, rest = rest[0], rest[1:]
        root[first], waiting, stale = first, [first], True
        while waiting and len(rest):
            if stale:
                flat = np.concatenate([own[i] for i in rest])
                at = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            i = waiting.pop()
            marked[own[i]] = True
            common = np.add.reduceat(marked[flat], at, dtype=np.int64)
            marked[own[i]] = False
            linked = 100 * common >= percent * (sizes[i] + sizes[rest] - common)
            stale = bool(linked.any())
            root[rest[linked]] = first
            waiting.extend(rest[linked].tolist())
            rest = rest[~linked]
    return root


def confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Links (a, b) confirmed on full sets that connect all truly similar texts of each loose group.

    `docs` has id and text; `groups` has id, root and n_shingles. A group of more than
    `group_shingles` is cut into blocks by hash; each task then takes two blocks.
    """
    totals = groups.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(2 * F.col("total") / group_shingles).cast("int")
    placed = (groups.join(totals, "root").withColumn("blocks", F.when(F.col("total") <= group_shingles, 1).otherwise(blocks))
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "root", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b")))

    def link(table: pa.Table) -> pa.Table:
        ids = np.array(table["id"].to_pylist(), np.int64)
        ids, first = np.unique(ids, return_index=True)
        texts = table["text"]
        roots = link_sets([shingle_set(texts[i].as_py(), size) for i in first.tolist()], percent)
        linked = roots != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]})

    # One plan at every size: texts move once by id, then those of loose groups by group.
    return docs.join(placed.hint("merge"), "id").groupBy("root", "block_a", "block_b").applyInArrow(link, "a bigint, b bigint")


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                least_agreement: float = 0.6, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per row of `docs`: id, n_shingles, component_id (the smallest id it is linked with, itself included).

    Texts are linked when their sets of `size`-word shingles (A-Z lower-cased) share at
    least `percent` of their union. Texts without words, NULL ones included, have no
    shingles and link with nothing. Ids are whole numbers; repeated rows are in one component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = scratch_table(spread(texts).select("id", signatures(F.col("text"), size).alias("s")).select("id", "s.*"), "near-signatures")
    sets = scratch_table(signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy("set_key")
                         .agg(F.min_by(F.struct("id", "n_shingles", "regions", "orders", "sketch"), "id").alias("s")).select("set_key", "s.*"),
                         "near-sets")
    loose = connected(candidate_pairs(sets, least_agreement))
    groups = scratch_table(loose.join(sets.select("id", "n_shingles"), "id"), "near-loose")
    linked = connected(confirmed_links(texts, groups, size, percent, group_shingles))
    classes = scratch_table(sets.select("set_key", "id").join(linked, "id", "left")
                            .select("set_key", F.coalesce("root", "id").alias("component_id")), "near-classes")
    return (signed.select("id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("set_key")).alias("set_key"))
            .join(classes, "set_key", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each component, that of the smallest id, in its own columns; also when a row with that id occurs twice.

    A text without words is a component of its own. An empty table gives an empty result.
    """
    groups = near_groups(docs, size, percent, id_col, text_col)
    groups = groups.select("id", F.lit("").alias("key"), F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    return kept_rows(docs, id_col, F.lit(""), scratch_table(groups, "near-verdicts"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document on four-word shingles: doc_id, n_shingles, component_id, kept."""
    return near_groups(read_table(spark, folder, "documents"), size=4).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
