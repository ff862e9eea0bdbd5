"""Byte-level BPE: encode texts by speculating and verifying, decode ids, count tokens.

Encoding proposes tokens by greedy longest match and then tests every adjacent
pair. Two neighbours are compatible when, replaying the merges of both tokens, no
merge across their border would have come first. If all pairs of a word are
compatible, the proposal is the BPE result. Only the other words are merged step by
step.

Counting uses a shortcut: vocabulary strings that are proven to encode alone as one
token count as one without any merging.

A vocabulary is a `tokenizers` JSON file. The driver reads it once and broadcasts it
(about 50,000 entries); executors need no copy of the file.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tarmac.session import read_table, spread

VOCABULARY = "byte_bpe_50k.json"
#: How a text is split into pre-tokens before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.iinfo(np.int64).max
NO_MERGE = (NEVER, -1)
#: Bytes beyond which a word is merged with a heap.
LONG_WORD = 200
#: Words remembered per Python worker, and characters split at a time; both only bound memory.
CACHED_WORDS = 300_000
CHUNK_CHARS = 250_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def unknown_letters() -> str:
    """Characters that `regex` takes for letters or digits and the vocabulary's own splitter does not (a newer Unicode)."""
    import unicodedata

    from tokenizers.pre_tokenizers import ByteLevel

    split, wordlike = ByteLevel(add_prefix_space=False).pre_tokenize_str, regex.compile(r"[\p{L}\p{N}]")
    unsure = (chr(c) for c in chain(range(0x80, 0xD800), range(0xE000, 0x110000)) if unicodedata.category(chr(c)) == "Cn")
    return "".join(c for c in unsure if wordlike.match(c) and len(split(f"a{c}1{c}")) == 4)


def _ranges(letters: str) -> str:
    """A pattern for one of `letters`, written as ranges: quick to test where a long list is not."""
    codes = np.array([ord(c) for c in letters])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file, with the tables that verify proposals."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, symbols = spec["model"], byte_symbols()
        if model["type"] != "BPE" or spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("expected a byte-level BPE vocabulary without a normalizer")
        raw = {token: bytes(symbols[c] for c in token) for token in model["vocab"]}
        self.ids = {raw[token]: i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max(chain(self.ids.values(), self.special.values()))
        self.tokens: list[bytes | None] = [None] * size
        for token, i in chain(self.ids.items(), ((t.encode(), i) for t, i in self.special.items())):
            self.tokens[i] = token
        #: Rank at which a token is made (-1: a single byte) and the two tokens that it is made of.
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (self.ids[raw[t]] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[self.tokens[a] + self.tokens[b]]
            self.merges[a, b] = (rank, whole)
        self.byte_ids = [self.ids.get(bytes([b]), -1) for b in range(256)]
        for token, i in self.ids.items():
            self._derive(token, i)
        #: Proven: these strings encode alone as one token.
        self.whole = {token: i for token, i in self.ids.items() if len(token) == 1 or self.made[i] >= 0}
        #: The longest token that begins with these four bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.whole:
            if len(token) > 3:
                self.reach[token[:4]] = max(self.reach.get(token[:4], 4), len(token))
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pair_keys = pairs[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()], np.int64)[order]
        self.unknown_letters = unknown_letters()

    def _derive(self, token: bytes, i: int) -> None:
        if len(token) > 1:
            last: list[tuple[int, int, int]] = []
            if self.merge(token, last) == [i]:
                self.made[i], self.left[i], self.right[i] = last[-1]

    def merge(self, word: bytes, log: list | None = None) -> list[int]:
        """Exact BPE: always apply the merge of lowest rank, leftmost first."""
        if len(word) > LONG_WORD:
            return self._merge_long(word, log)
        merges = self.merges
        parts = [self.byte_ids[b] for b in word]
        next_merge = [merges.get(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while next_merge and (best := min(next_merge)) is not NO_MERGE:
            i = next_merge.index(best)
            if log is not None:
                log.append((best[0], parts[i], parts[i + 1]))
            parts[i:i + 2] = [best[1]]
            del next_merge[i]
            if i:
                next_merge[i - 1] = merges.get((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(next_merge):
                next_merge[i] = merges.get((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def _merge_long(self, word: bytes, log: list | None) -> list[int]:
        """The same with a heap, for words whose pairs are too many to scan at each merge."""
        parts: list[int | None] = [self.ids[word[i:i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.merges[pair][0], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merges[a, b][1], None, after[j]
            if log is not None:
                log.append((rank, a, b))
            if after[i] < len(parts):
                before[after[i]] = i
            for p in (before[i], i):
                q = after[p] if p >= 0 else len(parts)
                if q < len(parts) and (pair := (parts[p], parts[q])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair][0], p, *pair))
        return [p for p in parts if p is not None]

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match over the proven tokens."""
        found, at, whole, reach = [], 0, self.whole, self.reach
        while at < len(word):
            end = at + reach.get(word[at:at + 4], 3)
            while (token := whole.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = min(end, len(word))
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, whether no merge across their border comes before those inside them."""
        size, good = len(self.tokens), np.ones(len(a), bool)
        x, y, at = a.astype(np.int64), b.astype(np.int64), np.arange(len(a))
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            keys = x * size + y
            slot = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[slot] == keys, self.pair_ranks[slot], NEVER)
            broken = (rank < x_until) & (rank <= y_until) & (rank < NEVER)
            good[at[broken]] = False
            go = ~broken & ((self.made[x] >= 0) | (self.made[y] >= 0))
            x, y, at, x_until, y_until = x[go], y[go], at[go], x_until[go], y_until[go]
            undo_x = self.made[x] > self.made[y]
            x_until, y_until = np.where(undo_x, self.made[x], x_until), np.where(undo_x, y_until, self.made[y])
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return good

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids (packed 32-bit) of pre-tokens: proposals that pass every pair check, exact merging for the rest."""
        raw = [w.encode() for w in words]
        proposals = list(map(self.propose, raw))
        ends = np.cumsum(np.fromiter(map(len, proposals), np.int64, len(words)))
        flat = np.fromiter(chain.from_iterable(proposals), np.int32, int(ends[-1]) if len(ends) else 0)
        inside = np.ones(len(flat), bool)
        inside[ends - 1] = False
        inside = np.flatnonzero(inside)
        failing = inside[~self.compatible(flat[inside], flat[inside + 1])]
        packed, bounds = flat.tobytes(), (4 * np.concatenate([[0], ends])).tolist()
        found = [packed[i:j] for i, j in zip(bounds, bounds[1:])]
        for i in np.unique(np.searchsorted(ends, failing, "right")).tolist():
            found[i] = np.array(self.merge(raw[i]), np.int32).tobytes()
        return found


class Splitter:
    """Cuts texts into pre-tokens; special tokens stay whole."""

    def __init__(self, vocabulary: Vocabulary):
        self.words = regex.compile(SPLIT)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.unknown = regex.compile(_ranges(vocabulary.unknown_letters)) if vocabulary.unknown_letters else None

    def _plain(self, text: str) -> list[str]:
        if self.unknown is None or _is_latin(text) or not self.unknown.search(text):
            return self.words.findall(text)
        masked = self.unknown.sub("•", text)
        return [text[m.start():m.end()] for m in self.words.finditer(masked)]

    def split(self, text: str) -> list[str]:
        """Pre-tokens in order. Special tokens come out as themselves and match no other pre-token."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([f"\0{part}"] if i % 2 else self._plain(part))]


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in lists of about CHUNK_CHARS characters; NULL is empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


class Encoder:
    """Encodes texts in one Python worker, remembering words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.splitter = vocabulary, Splitter(vocabulary)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        special = self.vocabulary.special
        self.known |= {w: np.int32(special[w[1:]]).tobytes() for w in words if w[:1] == "\0" and w[1:] in special}
        fresh = [w for w in words if w not in self.known]
        self.known |= zip(fresh, self.vocabulary.encode_words(fresh))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; a NULL text has none."""
        for chunk in _chunks(texts):
            split = [self.splitter.split(text) for text in chunk]
            words = set(chain.from_iterable(split))
            fresh = {w for w in words if w not in self.known}
            if len(self.known) + len(fresh) > CACHED_WORDS:
                self.known, fresh = {}, words
            self._learn(fresh)
            for own in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32)


class Counter(dict):
    """Token counts of pre-tokens: one for each proven string, by exact merging for the rest."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.splitter = vocabulary, Splitter(vocabulary)
        self._restart()

    def _restart(self) -> None:
        self.clear()
        for token in self.vocabulary.whole:
            try:
                self[token.decode()] = 1
            except UnicodeDecodeError:  # part of a character: never a pre-token
                continue
        self.update((f"\0{token}", 1) for token in self.vocabulary.special)

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self.vocabulary.merge(word.encode()))
        return n

    def count(self, text: str | None) -> int:
        if len(self) > CACHED_WORDS:
            self._restart()
        return sum(map(self.__getitem__, self.splitter.split(text or "")))


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def load(spark: SparkSession, file: str | None = None):
    """Read a vocabulary file on the driver and broadcast it (about 50,000 tokens)."""
    with open(file or default_file(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(Vocabulary(f.read()))


_WORKERS: dict[tuple[type, int], object] = {}


def _worker(kind: type, vocabulary):
    """One encoder or counter per Python worker and vocabulary, kept between batches."""
    key = kind, vocabulary.value.__dict__.setdefault("_token", id(vocabulary.value))
    if key not in _WORKERS:
        _WORKERS.clear()
        _WORKERS[key] = kind(vocabulary.value)
    return _WORKERS[key]


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each row's begin."""
    return np.concatenate([np.empty(0, np.int32), *rows]), np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)


def _texts(vocabulary, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts that ids stand for; bytes that are no UTF-8 become U+FFFD."""
    tokens = pa.array([token or b"" for token in vocabulary.value.tokens], pa.large_binary())
    texts: list[str] = []
    rows = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(ids), CHUNK_CHARS)), len(starts) - 1)).tolist()
    for first, last in zip([0, *rows], rows):  # some rows at a time: the offsets of all tokens would take more memory than the texts
        found = tokens.take(pa.array(ids[starts[first]:starts[last]]))  # its buffer holds the bytes of these tokens in order
        at = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())]).astype(np.int64)[starts[first:last + 1] - starts[first]].tolist()
        data = memoryview(found.buffers()[2] or b"")
        texts += [str(data[i:j], "utf-8", "replace") for i, j in zip(at, at[1:])]
    return pa.array(texts, pa.string())


def encode(vocabulary, text: Column) -> Column:
    """Token ids (array<int>) of a text; a NULL or empty text has none."""
    def ids(texts: pa.Array) -> pa.Array:
        flat, starts = _flat(list(_worker(Encoder, vocabulary).encode(x.as_py() for x in texts)))
        return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat))

    return F.arrow_udf(ids, "array<int>")(text)


def decode(vocabulary, ids: Column) -> Column:
    """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD. NULL gives an empty text."""
    def text(rows: pa.Array) -> pa.Array:
        return _texts(vocabulary, rows.flatten().to_numpy(), np.cumsum([0, *(n or 0 for n in rows.value_lengths().to_pylist())]))

    return F.arrow_udf(text, "string")(ids)


def _parts(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of about CHUNK_CHARS bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    full = np.searchsorted(sizes, np.arange(CHUNK_CHARS, sizes[-1] if len(sizes) else 0, CHUNK_CHARS)) + 1
    ends = np.unique(np.append(full, len(sizes))).tolist()
    for first, last in zip([0, *ends], ends):
        yield batch.slice(first, last - first)


def encoded_batches(vocabulary, batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Batches with token_ids and the text decoded from them, some rows at a time: a worker never holds the ids of a whole batch."""
    encoder = _worker(Encoder, vocabulary)
    for part in chain.from_iterable(_parts(batch, text_col) for batch in batches):
        flat, starts = _flat(list(encoder.encode(x.as_py() for x in part[text_col])))
        ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(flat))
        yield pa.RecordBatch.from_arrays([*part.columns, ids, _texts(vocabulary, flat, starts)], names=[*part.schema.names, "token_ids", "decoded"])


def round_trip(vocabulary, rows: DataFrame, text_col: str = "text") -> DataFrame:
    """`rows` with the token_ids of a text column and the text decoded from them; NULL counts as empty.

    One Python function does both, so a task holds one copy of the vocabulary.
    """
    schema = StructType([*rows.schema, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return rows.mapInArrow(lambda batches: encoded_batches(vocabulary, batches, text_col), schema)


def count_tokens(vocabulary, text: Column) -> Column:
    """Number of tokens of a text; 0 for a NULL or empty text."""
    def counts(texts: pa.Array) -> pa.Array:
        counter = _worker(Counter, vocabulary)
        return pa.array((counter.count(x.as_py()) for x in texts), pa.int64())

    return F.arrow_udf(counts, "bigint")(text)


def encode_documents(docs: DataFrame, file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The digest of every document's token ids and of the text decoded from them.

    Columns: the id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256. Repeated rows stay; an empty table gives an empty result.
    """
    texts = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    encoded = round_trip(load(docs.sparkSession, file), texts)
    return encoded.select(
        F.col("id").alias(id_col), F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return encode_documents(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Size of every document in tokens: doc_id, n_bytes, n_tokens, over_limit (more than `limit` tokens).

    NULL and empty texts have 0 of both, repeated rows stay, and an empty table gives an empty result.
    """
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          count_tokens(load(spark), F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
