"""Language identification by rank-order profiles.

A profile lists a language's most frequent character sequences, most frequent
first. A document's own list is compared with each profile: every sequence
adds the number of places it is out of place, or the longest distance if the
profile lacks it. The nearest profile names the language.

Sequences are one to four UTF-8 bytes, lower-cased over A-Z, with every run
of other ASCII characters as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.arrays import flat_bytes
from quarry.llm.samples import rows_per_class

UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of one text, as numbers in ascending order, and their counts."""
    b = _LETTERS[text]
    if len(b) > 1:
        b = b[np.concatenate(([True], (b[1:] != 32) | (b[:-1] != 32)))]
    one = b.astype(np.uint32)
    two = (one[:-1] << np.uint32(8)) | one[1:]
    three = (two[:-1] << np.uint32(8)) | one[2:]
    four = (three[:-1] << np.uint32(8)) | one[3:]
    every = np.sort(np.concatenate((one[one != 32], two, three, four)))
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, int)
    return every[first], np.diff(np.append(first, len(every)))


def most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` keys with the highest counts, highest first; the smaller key wins a tie."""
    order = ((np.uint64(0xFFFFFFFF) - counts.astype(np.uint64)) << np.uint64(32)) | keys
    if len(order) > size:
        order = np.partition(order, size - 1)[:size]
    return (np.sort(order) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


@dataclass(frozen=True)
class Profiles:
    languages: list[str]
    size: int
    keys: np.ndarray   # every sequence of any profile, ascending
    places: np.ndarray  # by sequence and language; ``size`` where the profile lacks it

    def nearest(self, text: np.ndarray) -> tuple[str, float]:
        """The language, and how near it is: 1 for its own profile, 0 if nothing is shared."""
        own = most_frequent(*grams(text), self.size)
        if not self.languages or not len(own):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        places = np.where((self.keys[at] == own)[:, None], self.places[at], self.size)
        away = np.where(places == self.size, self.size, np.abs(places - np.arange(len(own))[:, None]))
        distances = away.sum(axis=0)
        best = int(np.argmin(distances))
        return self.languages[best], float(1 - distances[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = 400, most_docs: int = 2000) -> Profiles:
    """Profiles from ``doc_id``, ``text`` and ``lang``.

    They are fitted on at most ``most_docs`` documents of each language,
    chosen by a hash of their ids. Rows without a text or language are left
    out; without any rows there are no profiles.
    """
    rows = labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(1))
            languages = np.array(batch.column(2).to_pylist(), object)
            for language in sorted(set(languages)):
                parts = [grams(data[offsets[i]:offsets[i + 1]]) for i in np.flatnonzero(languages == language)]
                keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(keys), pa.string()), pa.array(keys.astype(np.int64)),
                     pa.array(counts)], ["lang", "gram", "n"])

    counted = (rows_per_class(rows, "doc_id", "lang", most_docs)
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
               .withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram")))
               .where(F.col("place") <= size))
    top: dict[str, list[int]] = {}
    for row in counted.orderBy("lang", "place").collect():
        top.setdefault(row.lang, []).append(row.gram)
    languages = sorted(top)
    keys = np.array(sorted({g for kept in top.values() for g in kept}), np.uint32)
    places = np.full((len(keys), len(languages)), size, np.int32)
    for k, language in enumerate(languages):
        places[np.searchsorted(keys, np.array(top[language], np.uint32)), k] = np.arange(len(top[language]))
    return Profiles(languages, size, keys, places)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The nearest language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1).

    One row per input row. A text that is null or has no letter is ``und``
    with score 0. A tie goes to the language that sorts first.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(1))
            letters = batch.column(2).to_pylist()
            found = [profiles.nearest(data[a:b]) if has else (UNKNOWN, 0.0)
                     for a, b, has in zip(offsets[:-1], offsets[1:], letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", has_letter).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")
