"""Toxicity scores from a learned lexicon, its misspellings and their context.

The lexicon is learned from labelled documents: words, and stems with many
different endings, that toxic documents use far more often than others. It is
kept as a trie; Levenshtein automata of one error run over the whole trie at
once and are turned into one table, so that every word of a text is looked up,
misspelled or not, a character at a time over all words together.

Each hit is judged by the window of words around it: marks of quotation on
both sides make it a quotation, other hits nearby make it abuse. A logistic
model over these counts gives the score of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import flat_bytes, slices
from quarry.llm.samples import rows_per_class

QUOTES = "\"“”„«»‹›"
CONTEXT = 6        # words on either side of a hit
LEAST_FUZZY = 5    # shorter words have too many neighbours to allow for an error
FEATURES = ("exact", "misspelled", "quoted", "together", "density")

_PLANE = 0x34000  # no letters from here on
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else k for k, c in enumerate(map(chr, range(_PLANE)))])
_ALPHA = np.array([chr(k).isalpha() for k in range(_PLANE)])
_SPACE = np.array([chr(k).isspace() for k in range(_PLANE)])
_QUOTE = np.isin(np.arange(_PLANE), [ord(q) for q in QUOTES])


@dataclass(frozen=True)
class Lexicon:
    """``words`` match whole, with up to one error; ``stems`` match the start of a word exactly.

    Words that start with a stem are kept too, for their misspellings. ``known`` are
    harmless words that are one error away from others, and no misspellings of them.
    """

    words: tuple[str, ...]
    stems: tuple[str, ...]
    known: tuple[str, ...] = ()


class Automaton:
    """All words within one error of the lexicon, as a table of states by character."""

    MISS, EXACT, FUZZY = 0, 1, 2

    def __init__(self, lexicon: Lexicon):
        letters = sorted(set("".join(lexicon.words + lexicon.stems + lexicon.known)))
        # 0: between words, 1: a letter that the lexicon doesn't use
        self._letter = np.where(_ALPHA, 1, 0).astype(np.int32)
        for k, c in enumerate(letters, 2):
            self._letter[_LOWER == ord(c)] = k
        number = {c: k for k, c in enumerate(letters, 2)}
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        stems: set[int] = set()
        harmless: set[int] = set()
        whole, starts, known = set(lexicon.words), set(lexicon.stems), set(lexicon.known)
        for word in (*lexicon.words, *lexicon.stems, *lexicon.known):
            node = 0
            for c in word:
                node = children[node].setdefault(number[c], len(children))
                if node == len(children):
                    children.append({})
            if word in whole:
                ends[node] = len(word)
            if word in starts:
                stems.add(node)
            if word in known:
                harmless.add(node)

        def step(state: frozenset, c: int) -> frozenset:
            after = set()
            for node, errors in state:
                if (same := children[node].get(c)) is not None:
                    after.add((same, errors))
                if not errors:
                    after.add((node, 1))  # a letter too many
                    for child in children[node].values():
                        after.add((child, 1))  # a wrong letter
                        if (next_ := children[child].get(c)) is not None:
                            after.add((next_, 1))  # a missing letter
            if any(node in stems and not errors for node, errors in after):
                return frozenset({(-1, 0)})
            return frozenset(x for x in after if not (x[1] and (x[0], 0) in after))

        def kind(state: frozenset) -> int:
            if (-1, 0) in state or any(n in ends and not e for n, e in state):
                return self.EXACT
            if any(n in harmless and not e for n, e in state):
                return self.MISS
            near = [n for n, e in state if e] + [c for n, e in state if not e for c in children[n].values()]
            return self.FUZZY if any(ends.get(n, 0) >= LEAST_FUZZY for n in near) else self.MISS

        dead, found, root = frozenset(), frozenset({(-1, 0)}), frozenset({(0, 0)})
        states, table = {dead: 0, found: 1, root: 2}, [[0] * (len(letters) + 2), [1] * (len(letters) + 2)]
        queue = [root]
        for state in queue:  # grows while it is read
            near = {c for node, errors in state for c in children[node]}
            near |= {c for node, errors in state if not errors for child in children[node].values() for c in children[child]}
            row = [0] * (len(letters) + 2)
            for c in (1, *sorted(near)):
                after = step(state, c)
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                if c == 1:  # stands for every letter that leads nowhere from here
                    row[1:] = [states[after]] * (len(letters) + 1)
                row[c] = states[after]
            table.append(row)
        self._table = np.array(table, np.int32)
        self._kind = np.array([kind(s) for s in states], np.uint8)

    def words(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and kind of every word in a row of code points.

        A digit or mark within a word cuts it in two. If neither part is a hit but
        both are one together, with that character as the error, the first part is
        the hit and reaches to the end of the second.
        """
        within = np.minimum(points, _PLANE - 1)
        letters = self._letter[within]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], letters > 0, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2].copy()
        kinds = self._kinds(letters, starts, ends)
        cut = np.flatnonzero((starts[1:] == ends[:-1] + 1) & (kinds[1:] == self.MISS) & (kinds[:-1] == self.MISS))
        cut = cut[~_SPACE[within[ends[cut]]]]
        letters[ends[cut]] = 1
        cut = cut[self._kinds(letters, starts[cut], ends[cut + 1]) != self.MISS]
        kinds[cut], ends[cut] = self.FUZZY, ends[cut + 1]
        return starts, ends, kinds

    def _kinds(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        state = np.full(len(starts), 2, np.int32)
        active, at = np.arange(len(starts)), starts.copy()
        while len(active):
            state[active] = after = self._table[state[active], letters[at]]
            going = (after > 1) & (at + 1 < ends[active])
            active, at = active[going], at[going] + 1
        return self._kind[state]


def _features(automaton: Automaton, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts by line of ``text``; the lines are whole documents without line breaks."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lines = np.concatenate(([0], np.flatnonzero(points == 10) + 1))
    starts, ends, kinds = automaton.words(points)
    out = np.zeros((len(lines), len(FEATURES)))
    hits = np.flatnonzero(kinds)
    line = np.searchsorted(lines, starts, "right") - 1
    n_words = np.bincount(line, minlength=len(lines))
    if len(hits):
        own = line[hits]
        first = np.searchsorted(line, own)  # the document's first word
        last = np.searchsorted(line, own, "right") - 1
        left, right = np.maximum(hits - CONTEXT, first), np.minimum(hits + CONTEXT, last)
        quotes = np.flatnonzero((points < _PLANE) & _QUOTE[np.minimum(points, _PLANE - 1)])
        between = lambda a, b: np.searchsorted(quotes, b) > np.searchsorted(quotes, a)
        # The mark may stand before the first or after the last word of the window.
        quoted = (between(np.maximum(starts[left] - 1, lines[own]), starts[hits])
                  & between(ends[hits], ends[right] + 1))
        near = np.searchsorted(hits, right, "right") - np.searchsorted(hits, left) - 1
        exact = kinds[hits] == Automaton.EXACT
        for k, x in enumerate((exact & ~quoted, ~exact & ~quoted, quoted, near * ~quoted)):
            out[:, k] = np.log1p(np.bincount(own, x.astype(float), len(lines)))
        out[:, 4] = 10 * np.bincount(own, ~quoted, len(lines)) / np.maximum(n_words, 10)
    return out, n_words


def _by_batch(automaton: Automaton, texts: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    for first, last in slices(offsets, 2 << 20):
        whole = data[offsets[first]:offsets[last]].copy()
        whole[whole == 10] = 32
        joined = np.insert(whole, offsets[first + 1:last] - offsets[first], 10).tobytes().decode("utf-8", "replace")
        out[first:last] = _features(automaton, joined)[0]
    return out


def learn_lexicon(labelled: DataFrame, n_toxic: int, n_clean: int, least_ratio: float = 30.0) -> Lexicon:
    """Words and stems that toxic documents (``toxic`` 1) use at least ``least_ratio`` times as often.

    A stem stands for five or more such words that share its four to six
    letters. One toxic document in 500, and three at least, must use a word, which bounds
    the lexicon by what the documents hold and not by a rank. Words that two or more other documents use are not taken for misspellings.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    used = (labelled.select("toxic", F.explode(words).alias("word")).where(F.length("word").between(3, 40))
            .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    ratio = ((F.col("bad") + 0.5) / (n_toxic + 1)) / ((F.col("good") + 0.5) / (n_clean + 1))
    telling = (ratio >= least_ratio) & (F.col("bad") >= max(3, 0.002 * n_toxic))
    stems = (used.where(F.length("word") > 4)
             .select("bad", "good", F.explode(F.transform(F.sequence(F.lit(4), F.least(F.lit(6), F.length("word") - 1)),
                                                          lambda n: F.substring("word", F.lit(1), n))).alias("word"))
             .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"),
                                  F.sum((F.col("bad") > 0).cast("int")).alias("words")).where(F.col("words") >= 5))
    best = lambda rows: [r.word for r in rows.where(telling).orderBy(F.desc("bad"), "word").collect()]
    kept: list[str] = []
    for stem in sorted(best(stems), key=len):
        if not stem.startswith(tuple(kept)):
            kept.append(stem)
    lexicon = Lexicon(tuple(best(used)), tuple(kept))
    automaton = Automaton(lexicon)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = " ".join(batch.column(0).to_pylist())
            found = zip(*automaton.words(np.frombuffer(text.encode("utf-32-le"), np.uint32)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([text[a:b] for a, b, kind in found if kind == Automaton.FUZZY], pa.string())], ["word"])

    known = used.where("good > 1").select("word").mapInArrow(similar, "word string").collect()
    return replace(lexicon, known=tuple(sorted({r.word for r in known})))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def learn_toxicity(labelled: DataFrame, most_docs: int = 6000) -> ToxicityModel:
    """A model from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Fitted on at most ``most_docs`` documents of either label, chosen by a hash
    of their ids. Rows without a text or label are left out. Without toxic or
    without other examples every score is the share of toxic ones.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int")).where(F.col("text").isNotNull())
    sample = rows_per_class(rows, "doc_id", "toxic", most_docs)
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    share = np.log((n_toxic + 0.5) / (n_clean + 0.5)) if n_toxic + n_clean else -3.0
    if not n_toxic or not n_clean:
        return ToxicityModel(Lexicon((), ()), np.zeros(len(FEATURES)), float(share))
    lexicon = learn_lexicon(sample, n_toxic, n_clean)
    automaton = Automaton(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(_by_batch(automaton, batch.column("text")).tolist())], ["toxic", "x"])

    measured = sample.mapInArrow(measure, "toxic int, x array<double>").groupBy("toxic", "x").count().collect()
    x, y = np.array([r.x for r in measured]), np.array([r.toxic for r in measured], float)
    n = np.array([r["count"] for r in measured], float)
    # Labelled documents seldom hold misspellings, so each counts once more as if all its terms were misspelled.
    errors = x.copy()
    errors[:, 0], errors[:, 1] = 0, np.log1p(np.expm1(x[:, 0]) + np.expm1(x[:, 1]))
    x, y, n = np.vstack((x, errors)), np.tile(y, 2), np.tile(n, 2) / 2
    w = np.zeros(len(FEATURES) + 1)
    w[-1] = share
    x1 = np.column_stack((x, np.ones(len(x))))
    for _ in range(30):  # Newton's method; the small penalty keeps separable data finite
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        penalty = np.array([0.05] * len(FEATURES) + [1e-6])
        slope = x1.T @ (n * (p - y)) + penalty * w
        bend = (x1 * (n * p * (1 - p))[:, None]).T @ x1 + np.diag(penalty + 1e-9)
        move = np.linalg.solve(bend, slope)
        w -= move * min(1, 4 / max(np.abs(move).max(), 1e-9))
    return ToxicityModel(lexicon, w[:-1], float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) for every whole text.

    One row per input row; null and empty texts get the score of a text without hits.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    automaton = Automaton(model.lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_by_batch(automaton, batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents whose score stays under ``threshold``, unchanged, in one pass over the text."""
    automaton = Automaton(model.lexicon)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(_by_batch(automaton, batch.column("text"))) < threshold))

    return docs.mapInArrow(keep, docs.schema)
