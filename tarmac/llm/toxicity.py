"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

The lexicon holds word beginnings and whole words that labelled toxic texts use far
more than others. It is kept as a trie and intersected with a Levenshtein automaton of
each word, so "stup1d" finds "stupid". Short terms are compared with whole words, and
ordinary words that only look like a term are left out. Each hit is weighed by the words around it: a term
inside quotation marks or beside a reporting word counts less than plain abuse.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.common import fold, labelled_sample, logistic, scratch_table
from tarmac.session import read_table, spread

WORD = regex.compile(r"[\p{L}\p{M}]+")
SHORTEST = 4
#: Beginnings of fewer letters must match exactly.
FUZZY_FROM = 6
#: Ends a term that is a whole word. Such terms may be misspelled from SHORTEST letters on.
END = " "
WINDOW = 4
#: Words that report what someone else said (English, German, French, Spanish).
REPORTING = frozenset("said says wrote writes called quote quoted sagte schrieb nannte zitat dit écrit appelé citation dijo escribió llamó cita".split())
QUOTE = regex.compile("[\"“”„«»]")
#: Per quotation mark, the marks that it closes.
CLOSES = {'"': '"', "”": "“„", "“": "„", "»": "«", "«": "»"}
#: A straight mark opens a quotation only after one of these or at the start.
BEFORE_QUOTE = " ([{:=-–—/>"
FEATURES = ("abuse", "terms", "density", "near_misses")
CACHED_WORDS = 500_000
#: Longer tokens, as in scripts without spaces, are searched each time; a context reaches as far into them.
LONGEST_KEPT = 64


@dataclass(eq=False)
class _State:
    """Places in the trie that the letters read so far may have reached: (term beginning, edits, letter that must follow).

    The last is empty except between two swapped letters.
    """

    places: frozenset[tuple[str, int, str]]
    #: The best term complete here: (-edits, letters, term).
    hit: tuple[int, int, str] | None
    next: dict[str, _State] = field(default_factory=dict)


class Lexicon:
    """Finds the term that a word begins with, or is, with one edit allowed: a letter wrong, missing, too many, or two swapped.

    The trie of all terms is intersected with a Levenshtein automaton. A joint state
    is worked out when a word first reaches it and then kept, so most words cost a
    few look-ups. Digits and symbols inside a word are read as wrong letters.
    """

    def __init__(self, terms: Iterable[str]):
        self.terms = frozenset(terms)
        self.letters: dict[str, set[str]] = {}
        for term in self.terms:
            for n, letter in enumerate(term):
                self.letters.setdefault(term[:n], set()).add(letter)
        self.alphabet = frozenset("".join(self.terms))
        self._restart()

    def _restart(self) -> None:
        self.states: dict[frozenset[tuple[str, int, str]], _State] = {}
        self.start = self._state({("", 0, "")})

    def _after(self, node: str) -> set[str]:
        return self.letters.get(node, set())

    def _state(self, places: set[tuple[str, int, str]]) -> _State:
        key = frozenset(p for p in places if p[1] == 0 or (p[0], 0, "") not in places)
        if key not in self.states:
            complete = {(node, edits) for node, edits, due in key if not due and node in self.terms}
            complete |= {(node + last, 1) for node, edits, _ in key if edits == 0
                         for last in self._after(node) if last != END and node + last in self.terms}
            hits = [(-edits, len(term), term) for term, edits in complete
                    if edits == 0 or len(term) >= (SHORTEST + 1 if term.endswith(END) else FUZZY_FROM)]
            self.states[key] = _State(key, max(hits, default=None))
        return self.states[key]

    def _step(self, state: _State, letter: str) -> _State:
        letter = letter if letter in self.alphabet else ""
        if letter not in state.next:
            places = {(node + letter, edits, "") for node, edits, due in state.places if not due and letter in self._after(node)}
            places |= {(node, edits, "") for node, edits, due in state.places if due and due == letter}
            for node in (node for node, edits, _ in state.places if edits == 0):
                if letter != END:
                    places.add((node, 1, ""))  # a letter too many
                for other in self._after(node) - {END}:
                    if letter != END:
                        places.add((node + other, 1, ""))  # a wrong letter
                    if letter in self._after(node + other):
                        places.add((node + other + letter, 1, ""))  # a letter left out
                        if letter != END:
                            places.add((node + other + letter, 1, other))  # two letters swapped
            state.next[letter] = self._state(places)
        return state.next[letter]

    def search(self, token: str, start: int, ends: Container[int]) -> tuple[str, int, int] | None:
        """The term that token[start:] begins with, its edits (0 or 1) and where it ends. Words of the token end at `ends`.

        The fewest edits and then the longest term win.
        """
        if len(self.states) > CACHED_WORDS:
            self._restart()
        best, at, state = None, start, self.start
        for i in range(start, len(token)):
            state = state.next.get(token[i]) or self._step(state, token[i])
            if not state.places:
                break
            hits = [state.hit, (state.next.get(END) or self._step(state, END)).hit] if i + 1 in ends else [state.hit]
            for hit in hits:
                if hit and (best is None or hit > best):
                    best, at = hit, i + 1
        return best and (best[2].rstrip(END), -best[0], at)

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that `word` begins with, or is, and its edits."""
        found = self.search(word, 0, {len(word)})
        return found and found[:2]


def quotations(text: str) -> list[tuple[int, int]]:
    """Places (opening mark, closing mark) of the quotations in a text, starts and ends rising. Marks never closed count for nothing."""
    opened: dict[str, int] = {}
    spans: list[tuple[int, int]] = []
    for match in QUOTE.finditer(text):
        mark, at = match[0], match.start()
        may_open, may_close = mark != "”", True
        if mark == '"':
            may_open = at == 0 or text[at - 1] in BEFORE_QUOTE
            may_close = not may_open or text[at + 1:at + 2] in ("", " ")
        opener = next((o for o in CLOSES.get(mark, "") if o in opened), None) if may_close else None
        if opener:
            start = opened.pop(opener)
            while spans and spans[-1][0] > start:
                spans.pop()  # a quotation within this one
            spans.append((start, at))
        elif may_open:
            opened[mark] = at
    return spans


@dataclass(frozen=True)
class Hit:
    """A term found in a token, at token[start:end]."""

    term: str
    edits: int
    start: int
    end: int


class Scorer:
    """Turns texts into FEATURES, remembering the tokens between white space. `ordinary` words are no misspelled terms."""

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = ()):
        self.lexicon = Lexicon(terms)
        self.ordinary = frozenset(ordinary)
        self.known: dict[str, tuple[Hit, ...]] = {}

    def _search(self, token: str) -> tuple[Hit, ...]:
        spans = [(0, len(token))] if token.isalpha() else [m.span() for m in WORD.finditer(token)]
        ends = [end for _, end in spans]
        known_ends, found, done = set(ends), [], 0
        for start, _ in spans:
            if start >= done and (best := self.lexicon.search(token, start, known_ends)):
                term, edits, at = best
                end = ends[min(bisect_left(ends, at), len(ends) - 1)]
                if not edits or token[start:end] not in self.ordinary:
                    found.append(Hit(term, edits, start, end))
                    done = end
        hits = tuple(found)
        if len(token) <= LONGEST_KEPT:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[token] = hits
        return hits

    def hits(self, tokens: list[str]) -> list[tuple[int, Hit]]:
        """Every hit with the number of its token."""
        known, found = self.known, []
        for i, token in enumerate(tokens):
            hits = known.get(token)
            if hits is None:
                hits = self._search(token)
            if hits:
                found += [(i, hit) for hit in hits]
        return found

    def features(self, text: str) -> tuple[float, ...]:
        tokens = text.lower().split()
        found = self.hits(tokens)
        if not found:
            return (0.0,) * len(FEATURES)
        spans = quotations(" ".join(tokens)) if QUOTE.search(text) else []
        starts = list(accumulate((len(token) + 1 for token in tokens), initial=0)) if spans else []
        abuse = near = 0.0
        for i, hit in found:
            at = bisect_left(spans, (starts[i] + hit.start,)) if spans else 0
            weight = self._context(tokens, i, hit) * (0.4 if at and spans[at - 1][1] >= starts[i] + hit.end else 1.0)
            if hit.edits:
                near += weight
            else:
                abuse += weight
        return (math.log1p(abuse), len({hit.term for _, hit in found if not hit.edits}), min(1.0, 10 * abuse / len(tokens)),
                math.log1p(near))

    @staticmethod
    def _context(tokens: list[str], i: int, hit: Hit) -> float:
        """1 for a plain hit, less beside a reporting word."""
        before = " ".join([*tokens[max(0, i - WINDOW):i], tokens[i][max(0, hit.start - LONGEST_KEPT):hit.start]])
        after = " ".join([tokens[i][hit.end:hit.end + LONGEST_KEPT], *tokens[i + 1:i + WINDOW + 1]])
        return 1.0 if REPORTING.isdisjoint(WORD.findall(before + " " + after)) else 0.4


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of (text, label): documents of each label that have a word with each beginning, or each whole word; the empty one counts all."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            words = {w for w in WORD.findall(text.as_py().lower()) if len(w) <= LONGEST_KEPT}
            seen = {w[:n] for w in words for n in range(SHORTEST, len(w) + 1)}
            seen |= {w + END for w in words if len(w) > 1}
            counts[int(label.as_py())].update(seen | {""})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
                                          "toxic": pa.array([counts[1][t] for t in terms], pa.int64())})


def learn_lexicon(examples: DataFrame, min_evidence: float = 16.0, min_precision: float = 0.6) -> list[str]:
    """Word beginnings, and whole words followed by END, that mark toxic texts, from rows of (text, label).

    Evidence is the log-likelihood ratio of a term's use in toxic texts against
    its use in all. Of nested beginnings, the best one stays. Whole words are added
    where no beginning long enough to be misspelled covers them. The terms reach the driver. Each needs several examples
    as evidence, so a bounded sample of examples bounds them too.
    """
    counts = scratch_table(examples.mapInArrow(_beginnings, "term string, clean bigint, toxic bigint")
                           .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxic-terms")
    total = counts.filter("term = ''").first()
    if total is None or not total.toxic or not total.clean:
        return []
    base, n = total.toxic / (total.toxic + total.clean), F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / n / base)
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - base))).otherwise(0.0))
    strong = (counts.withColumn("whole", F.col("term").endswith(END)).filter((F.col("term") != "") & (F.col("toxic") >= min_precision * n) & (F.col("toxic") > 0))
              .withColumn("evidence", evidence).filter(F.col("evidence") >= min_evidence)
              .orderBy(F.desc("evidence"), F.length("term").desc(), "term"))
    chosen: list[str] = []
    taken: set[str] = set()
    for term in (row.term for row in strong.filter("NOT whole").select("term").collect()):
        if term not in taken and not any(term[:i] in chosen for i in range(SHORTEST, len(term))):
            chosen.append(term)
            taken.update(term[:i] for i in range(SHORTEST, len(term) + 1))
    long = {term for term in chosen if len(term) >= FUZZY_FROM}
    words = (row.term for row in strong.filter("whole").select("term").collect())
    return chosen + [word for word in words if not any(word[:i] in long for i in range(FUZZY_FROM, len(word)))]


def ordinary_words(examples: DataFrame, terms: list[str], min_precision: float = 0.6) -> list[str]:
    """Words one edit from a term that are no misspellings, as "crown" beside "clown", from rows of (text, label).

    At least two clean texts have such a word, and too few of the texts that have it are toxic.
    """
    def lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(terms)
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                tokens = text.as_py().lower().split()
                rows += [(word, int(label.as_py())) for word in {tokens[i][hit.start:hit.end] for i, hit in scorer.hits(tokens) if hit.edits}]
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in rows], pa.string()), "toxic": pa.array([t for _, t in rows], pa.int64())})

    counts = (examples.select("text", "label").mapInArrow(lookalikes, "word string, toxic bigint")
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")))
    clean = F.col("n") - F.col("toxic")
    return [row.word for row in counts.filter((clean >= 2) & (F.col("toxic") < min_precision * F.col("n")))
            .orderBy(clean.desc(), "word").select("word").collect()]


_SCORERS: dict[tuple[tuple[str, ...], tuple[str, ...]], Scorer] = {}


def toxic_features(terms: list[str], text: Column, ordinary: Iterable[str] = ()) -> Column:
    """A struct of FEATURES of a text; all 0 for NULL, empty texts and texts without a term."""
    key = tuple(terms), tuple(ordinary)

    def features(texts: pa.Array) -> pa.Array:
        if key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[key] = Scorer(*key)
        scorer = _SCORERS[key]
        rows = [scorer.features(x.as_py() or "") for x in texts]
        columns = zip(*rows) if rows else [()] * len(FEATURES)
        return pa.StructArray.from_arrays([pa.array(map(float, c), pa.float64()) for c in columns], list(FEATURES))

    return F.arrow_udf(features, "struct<" + ",".join(f"{f}:double" for f in FEATURES) + ">")(text)


def toxicity_score(examples: DataFrame, terms: list[str], ordinary: Iterable[str] = ()):
    """Fit a logistic model to rows of (text, label); returns a function from a text column to its score (0 to 1).

    Without both labels or any term, the score is the smoothed share of toxic examples.
    """
    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("ones")).first()
    if not terms or totals.ones in (0, totals.n):
        share = (totals.ones + 1) / (totals.n + 2)
        return lambda features: F.lit(share)
    rows = scratch_table(examples.select("label", toxic_features(terms, F.col("text"), ordinary).alias("f")), "toxic-examples")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("label", "f.*"))
    model = LogisticRegression(regParam=0.001, maxIter=60).fit(vectors)
    weights = dict(zip(FEATURES, map(float, model.coefficients)))
    return lambda features: logistic(sum((F.col(f"{features}.{f}") * w for f, w in weights.items()), F.lit(float(model.intercept))))


def scored_toxicity(spark: SparkSession, folder: str, max_rows: int = 20_000) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.7 on).

    Ids whose CRC-32 leaves remainder 1 modulo 3 are held out of training, which uses at most `max_rows` texts.
    Every row gets a score, also one with a NULL or empty text. An empty table gives an empty result.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    usable = fold(F.col("_id"), 3) != 1
    examples = scratch_table(spread(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", usable, max_rows)), "toxic-sample")
    examples = spread(examples)
    terms = learn_lexicon(examples)
    ordinary = ordinary_words(examples, terms) if terms else []
    score = toxicity_score(examples, terms, ordinary)
    scored = spread(docs).select("doc_id", toxic_features(terms, F.col("text"), ordinary).alias("f"))
    return (scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score("f").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
