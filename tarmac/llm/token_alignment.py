"""Align the tokens that two tokenizers make of the same text, to carry labels or embeddings from one to the other.

A token-byte incidence matrix has a row per token and a column per byte. The product
of one tokenizer's matrix and the other's transpose links every two tokens that share a
byte. Where tokens of both end at the same byte, the text is cut into groups. The
product of the two group incidences links every two tokens of a group.

How often two vocabulary entries are linked in the whole corpus tells which links are
dependable. Each text keeps its distinct linked pairs as numbers that hold within a
block of texts. A block's pairs are joined with the corpus counts, and the counts
return to the block, so no count table is broadcast and no text is read twice.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tarmac.llm import bpe
from tarmac.llm.common import scratch_table
from tarmac.session import read_table, spread

PIECES = "piece_bpe_32k.model"
#: Words remembered per tokenizer and worker, and characters aligned at a time and kept per block; all only bound memory.
CACHED_WORDS = 300_000
CHUNK_CHARS = 1_000_000
BLOCK_CHARS = 8_000_000
PAIR = 1 << 32  # a linked pair is written as one number: entry of the first vocabulary * PAIR + entry of the second


@dataclass
class Csr:
    """A sparse 0/1 matrix in compressed rows: row i has the columns `columns[starts[i]:starts[i + 1]]`."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, ends: np.ndarray, width: int) -> Csr:
        """Row i covers the columns from the end of row i - 1 up to `ends[i]`."""
        return cls(np.concatenate([[0], ends]).astype(np.int64), np.arange(width), width)

    def transpose(self) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        if (self.columns[1:] < self.columns[:-1]).any():
            rows = rows[np.argsort(self.columns, kind="stable")]
        return Csr(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))]), rows, len(self.starts) - 1)

    def times(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Non-zero entries (row, column, value) of the product, by Gustavson's rule.

        Row i of the product is the sum of the rows of `other` that row i of this matrix names.
        """
        sizes = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        skipped = np.repeat(other.starts[self.columns] - np.cumsum(sizes) + sizes, sizes)
        keys = rows * other.width + other.columns[skipped + np.arange(len(rows))]
        if (keys[1:] < keys[:-1]).any():
            keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        return keys[first] // max(other.width, 1), keys[first] % max(other.width, 1), np.diff(np.append(first, len(keys)))


#: A space before white space: only there do the tokens of one word depend on the next.
_WIDE_GAP = re.compile(r" \s")
_WORD_STARTS = re.compile(r"(?<!\s)(?= )")


def words_of(text: str) -> list[str]:
    """Space + text cut before spaces, so that each word encodes on its own; the first space of each word is left out.

    A gap of several white-space characters stays whole, as tokens may cover all of it.
    """
    if _WIDE_GAP.search(text) or text[:1].isspace():
        return [word[1:] for word in _WORD_STARTS.split(" " + text) if word]
    return text.split(" ")


class WordEncoder:
    """Token ids of texts given as lists of words. Words are remembered."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], entries: list[bytes], end: str):
        self.encode_words, self.known = encode, {}
        self.entries, self.sizes = pa.array(entries, pa.large_binary()), np.array([len(e) for e in entries])
        #: How an id is written inside a group and at the end of its side of the group.
        self.names = [f"{i}{after}" for i in range(len(entries)) for after in (",", end)]

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        used = set(chain.from_iterable(texts))
        fresh = [w for w in used if w not in self.known]
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known, fresh = {}, list(used)
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(fresh, self.encode_words(fresh)))
        packed = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        return np.frombuffer(b"".join(packed), np.int32), np.array([len(p) // 4 for p in packed], np.int64)


def byte_level_encoder(file: str) -> WordEncoder:
    """Encoder of space + text by a `tokenizers` file (its content). Strings of special tokens are plain text."""
    library = tokenizers.Tokenizer.from_str(file)
    library.encode_special_tokens = True
    library.no_truncation()
    library.no_padding()
    special, symbols = {token.content for token in library.get_added_tokens_decoder().values()}, bpe.byte_symbols()
    names = [library.id_to_token(i) or "" for i in range(1 + max(library.get_vocab().values()))]
    return WordEncoder(lambda words: (e.ids for e in library.encode_batch_fast([" " + w for w in words], add_special_tokens=False)),
                       [n.encode() if n in special else bytes(symbols[c] for c in n) for n in names], "|")


def piece_encoder(model: bytes) -> WordEncoder:
    """Encoder by a `sentencepiece` model (its content) that puts a space before the text."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces, space = [library.id_to_piece(i) for i in range(library.get_piece_size())], [library.piece_to_id("▁")]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("pieces of this model reach from one word into the next")
    # The library puts the first space back, except before an empty text.
    return WordEncoder(lambda words: (ids or space for ids in library.encode(words, num_threads=1)),
                       [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], ";")


def _taken(entries: pa.Array, picks: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The picked byte strings joined, and where each starts (with the end of the last)."""
    found = entries.take(pa.array(picks))
    starts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
    return memoryview(found.buffers()[2] or b"").cast("B"), starts


def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


class Alignment:
    """Tokens, links and groups of some texts. An empty text, or one that its tokens do not spell, has none."""

    def __init__(self, texts: list[str], a: WordEncoder, b: WordEncoder):
        raw = [(" " + text).encode() for text in texts]
        spelt = np.fromiter(map(bool, texts), bool, len(texts))
        words, sides = [words_of(text) if text else [] for text in texts], []
        for side in (a, b):
            ids, counts = side.encode(words)
            joined, starts = _taken(side.entries, ids)
            at = starts[_bounds(counts)].tolist()
            spelt &= np.fromiter((joined[i:j] == text for i, j, text in zip(at, at[1:], raw)), bool, len(raw))
            sides.append((ids, counts))
        (self.a, self.n_a), (self.b, self.n_b) = ((ids[np.repeat(spelt, n)], np.where(spelt, n, 0)) for ids, n in sides)
        ends = np.cumsum(a.sizes[self.a]), np.cumsum(b.sizes[self.b])
        width = int(ends[0][-1]) if len(self.a) else 0
        self.by_byte = tuple(Csr.of_runs(e, width) for e in ends)
        self.cuts = np.intersect1d(*ends, assume_unique=True)
        #: Rows are groups, columns are tokens.
        self.by_group = tuple(Csr.of_runs(np.searchsorted(e, self.cuts, "right"), len(e)) for e in ends)
        text_ends = np.cumsum([len(r) if ok else 0 for r, ok in zip(raw, spelt)])
        self.n_groups = np.diff(np.searchsorted(self.cuts, text_ends, "right"), prepend=0)
        self.names = a.names, b.names

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in `a` and `b` of every two tokens that share bytes, and how many they share."""
        a, b = self.by_byte
        return a.times(b.transpose())

    def group_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of every two tokens that share a group. A long stretch without a common end has very many."""
        a, b = self.by_group
        return a.transpose().times(b)

    def n_group_links(self) -> np.ndarray:
        """How many `group_links` each text has, from the row sums of both incidences."""
        a, b = self.by_group
        return np.diff(_bounds(np.diff(a.starts) * np.diff(b.starts))[_bounds(self.n_groups)])

    def groups(self, names: pa.Array) -> list[bytes]:
        """Each text's groups written as `a1,a2|b1;a3|b2,b3`; empty without tokens. `names` are those of both encoders."""
        a, b = self.by_group
        picks = np.empty(len(self.a) + len(self.b), np.int64)
        # in each group, the tokens of `a` come first
        for side, ids, before, base in ((a, self.a, b.starts[:-1], 0), (b, self.b, a.starts[1:], len(self.names[0]))):
            last = np.zeros(len(ids), np.int64)
            last[side.starts[1:] - 1] = 1
            picks[np.arange(len(ids)) + np.repeat(before, np.diff(side.starts))] = base + 2 * ids.astype(np.int64) + last
        data, starts = _taken(names, picks)
        at = starts[_bounds(self.n_a + self.n_b)].tolist()
        return [bytes(data[i:max(i, j - 1)]) for i, j in zip(at, at[1:])]


class Aligner:
    """Aligns batches of texts in a Python worker."""

    def __init__(self, file: str, model: bytes):
        self.a, self.b = byte_level_encoder(file), piece_encoder(model)
        self.names = pa.array(chain(self.a.names, self.b.names), pa.large_binary())

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Alignment, int]]:
        """Ids, alignment and number of characters of about CHUNK_CHARS characters at a time; the batches hold ids and texts."""
        for batch in batches:
            texts, start, size = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK_CHARS or i + 1 == batch.num_rows:
                    yield batch.column(0).slice(start, i + 1 - start), Alignment(texts, self.a, self.b), size
                    texts, start, size = [], i + 1, 0


@lru_cache(maxsize=1)
def _aligner(file: str, model: bytes) -> Aligner:
    """One aligner per Python worker, kept between tasks."""
    return Aligner(file, model)


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(_bounds(counts).astype(np.int32)), pa.array(values))


class _Block:
    """The linked pairs of a run of texts, numbered anew."""

    def __init__(self):
        self.ids, self.counts, self.digests, self.pairs, self.size = [], [], [], [], 0

    def add(self, ids: pa.Array, found: Alignment, size: int, names: pa.Array) -> None:
        i, j, _ = found.links()
        self.pairs.append(found.a[i].astype(np.int64) * PAIR + found.b[j])
        n_links = np.diff(np.searchsorted(i, _bounds(found.n_a)))
        self.ids.append(ids)
        self.counts.append(np.stack([found.n_a, found.n_b, found.n_groups, n_links, found.n_group_links()]).astype(np.int64))
        self.digests += [hashlib.sha256(text).hexdigest() if text else "" for text in found.groups(names)]
        self.size += size

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row per text with its distinct pairs as numbers, then one with the pairs that the numbers stand for."""
        counts, block = np.concatenate(self.counts, axis=1), uuid.uuid4().hex
        number, pairs = pd.factorize(np.concatenate(self.pairs))
        times = np.bincount(number, minlength=len(pairs))
        of_text = np.repeat(np.arange(counts.shape[1]), counts[3])
        own, own_times = np.unique(of_text * len(pairs) + number, return_counts=True)
        per_text = np.bincount(own // max(len(pairs), 1), minlength=counts.shape[1])
        n, ids = counts.shape[1], pa.concat_arrays(self.ids)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([block] * n), *map(pa.array, counts), pa.array(self.digests, pa.string()),
             _lists((own % max(len(pairs), 1)).astype(np.int32), per_text), _lists(own_times.astype(np.int32), per_text), pa.nulls(n, pa.list_(pa.int64()))], schema=schema)
        one = np.array([len(pairs)])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, ids.type), pa.array([block]), *(pa.nulls(1, pa.int64()) for _ in COUNTS), pa.nulls(1, pa.string()),
             pa.nulls(1, pa.list_(pa.int32())), _lists(times.astype(np.int32), one), _lists(pairs, one)], schema=schema)


def load(spark: SparkSession, byte_level_file: str | None = None, piece_file: str | None = None):
    """Read both vocabulary files on the driver and broadcast them (a few megabytes)."""
    with open(byte_level_file or bpe.default_file(), encoding="utf-8") as f:
        file = f.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        return spark.sparkContext.broadcast((file, f.read()))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))


def aligned_tokens(docs: DataFrame, files=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's tokens of both vocabularies, their links and their groups.

    Columns: the id, tokens_a, tokens_b, link_a and link_b (positions of two tokens that
    share link_bytes bytes), group_a and group_b (how many tokens of each side come up to the
    end of each group). NULL, empty and not exactly spelt texts have none.
    """
    files, kind = files or load(docs.sparkSession), "array<int>"

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for ids, found, _ in aligner.chunks(batches):
            i, j, shared = found.links()
            starts = _bounds(found.n_a), _bounds(found.n_b), _bounds(found.n_groups)
            n_links = np.diff(np.searchsorted(i, starts[0]))
            group = [np.asarray(side.starts[1:]) - np.repeat(begin[:-1], found.n_groups) for side, begin in zip(found.by_group, starts)]
            columns = [(found.a, found.n_a), (found.b, found.n_b), (i - np.repeat(starts[0][:-1], n_links), n_links),
                       (j - np.repeat(starts[1][:-1], n_links), n_links), (shared, n_links), (group[0], found.n_groups), (group[1], found.n_groups)]
            yield pa.RecordBatch.from_arrays([ids, *(_lists(v.astype(np.int32), n) for v, n in columns)], ["id", *names])

    names = ["tokens_a", "tokens_b", "link_a", "link_b", "link_bytes", "group_a", "group_b"]
    texts = _texts(docs, id_col, text_col)
    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType)])
    for name in names:
        schema = schema.add(name, T.ArrayType(T.IntegerType()))
    return texts.mapInArrow(rows, schema).withColumnRenamed("id", id_col)


def link_statistics(docs: DataFrame, files=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each text's tokens align, judged by how often their entries are linked in all of `docs`.

    Columns: the id, COUNTS, groups_sha256 (of the groups as `Alignment.groups` writes them),
    count_sum (the corpus count of each link's pair, summed over links) and n_best (links
    whose pair is the most frequent one of its second entry, ties included). NULL, empty and
    not exactly spelt texts have zeros and ''. Repeated rows stay and count; an empty table
    gives an empty result; other columns are ignored.
    """
    files, texts = files or load(docs.sparkSession), _texts(docs, id_col, text_col)
    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("block", T.StringType()), *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("groups_sha256", T.StringType()), T.StructField("numbers", T.ArrayType(T.IntegerType())),
                           T.StructField("times", T.ArrayType(T.IntegerType())), T.StructField("pairs", T.ArrayType(T.LongType()))])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        aligner, block, arrow = _aligner(*files.value), _Block(), to_arrow_schema(schema)
        for ids, found, size in aligner.chunks(batches):
            block.add(ids, found, size, aligner.names)
            if block.size >= BLOCK_CHARS:
                yield from block.rows(arrow)
                block = _Block()
        if block.ids:
            yield from block.rows(arrow)

    aligned = scratch_table(texts.mapInArrow(rows, schema), "aligned-tokens")
    each = (aligned.filter("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("number", "p"))
            .select("block", "number", F.col("p.pairs").alias("pair"), F.col("p.times").cast("long").alias("times")))
    counts = each.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair") % PAIR)
    highest = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("highest")))  # one row per entry of the second vocabulary
    known = each.drop("times").join(counts.join(highest, "b"), "pair").select(F.col("block").alias("home"), "number", "n", (F.col("n") == F.col("highest")).alias("best"))

    def look_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        number = known["number"].to_numpy()
        count, best = np.zeros((2, 1 + max(number, default=0)), np.int64)
        count[number], best[number] = known["n"].to_numpy(), known["best"].to_numpy()
        numbers, times = (texts[c].combine_chunks() for c in ("numbers", "times"))
        ends = _bounds(np.array(numbers.value_lengths()))
        own, often = numbers.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [pa.array(np.diff(_bounds(table[own] * often)[ends])) for table in (count, best)]
        return pa.Table.from_arrays([*(texts[c] for c in kept), *sums], [*kept, "count_sum", "n_best"])

    kept = ["id", *COUNTS, "groups_sha256"]
    result = T.StructType([schema[c] for c in kept]).add("count_sum", "long").add("n_best", "long")
    of_text = aligned.filter("pairs IS NULL").select(*kept, "block", "numbers", "times")
    return of_text.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(look_up, result).withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of every document: doc_id, counts, groups_sha256, count_sum, n_best."""
    return link_statistics(read_table(spark, folder, "documents"))
