import hashlib
import random

import numpy as np
import pytest

from corpus_pipeline import without_near_duplicates
from quarry.llm import near_dedup, repeated_windows, suffix_dedup
from quarry.llm.near_dedup import chunks_for, drop_near_duplicates, near_duplicates, parities
from quarry.llm.suffix_dedup import drop_repeated_bytes, repeated_bytes_report
from quarry.llm.window_dedup import drop_repeated_words
from tests.llm.helpers import DDL, WORD, odd_documents, prose, texts_of


def _covered(sequences: dict, size: int) -> dict:
    """Which units of each document a window covers that also starts in an earlier one."""
    seen, out = {}, {}
    for doc_id, units in sorted(sequences.items()):
        out[doc_id] = np.zeros(len(units), bool)
        for k in range(len(units) - size + 1):
            if seen.setdefault(units[k:k + size], doc_id) < doc_id:
                out[doc_id][k:k + size] = True
    return out


@pytest.mark.parametrize("shard_bytes", [8 << 20, 4000])
def test_repeated_bytes_match_a_plain_search(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_windows, "SHARD_BYTES", shard_bytes)
    docs = odd_documents(spark)
    texts = {k: t.encode() for k, t in texts_of(docs).items()}
    covered = _covered(texts, 50)
    for row in drop_repeated_bytes(docs).collect():
        own = covered[row.doc_id]
        assert bytes(row.kept) == bytes(b for b, c in zip(texts[row.doc_id], own) if not c)
        assert (row.n_bytes, row.n_removed) == (len(own), own.sum())
        assert row.n_spans == np.count_nonzero(np.diff(np.concatenate(([0], own.astype(int)))) == 1)
    kept = {r.doc_id: r.kept_sha256 for r in repeated_bytes_report(docs).collect()}
    assert kept[1] == hashlib.sha256(texts[1]).hexdigest()


def test_suffix_arrays_merge_by_binary_search(monkeypatch):
    rng = np.random.default_rng(5)
    strings = [bytes(rng.integers(200, 203, n).astype(np.uint8)) for n in rng.integers(3, 40, 300)]
    data, offsets = np.frombuffer(b"".join(strings), np.uint8), np.concatenate(([0], np.cumsum([len(s) for s in strings])))
    ids = rng.integers(0, 1000, len(strings))
    first = {}
    for s, i in zip(strings, ids):
        for k in range(len(s) - 5):
            first[s[k:k + 6]] = min(i, first.get(s[k:k + 6], i))
    for size in (1 << 20, 500):
        monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", size)
        found = list(zip(*suffix_dedup._suffix_classes(6)(data, offsets, ids)))
        assert len(found) == sum(max(0, len(s) - 5) for s in strings)
        assert all(first[strings[s][p:p + 6]] == least for s, p, least in found)


@pytest.mark.parametrize("shard_bytes", [8 << 20, 4000])
def test_repeated_words_match_a_plain_search(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_windows, "SHARD_BYTES", shard_bytes)
    docs = odd_documents(spark)
    words = {k: tuple(WORD.findall(t)) for k, t in texts_of(docs).items()}
    covered = _covered(words, 13)
    for row in drop_repeated_words(docs).collect():
        own = covered[row.doc_id]
        assert row.kept == " ".join(w for w, c in zip(words[row.doc_id], own) if not c)
        assert (row.n_words, row.n_removed) == (len(own), own.sum())


def _groups_by_all_pairs(texts: dict) -> dict:
    """The shingle count and the smallest linked id of every document."""
    sets = {}
    for doc_id, text in texts.items():
        w = WORD.findall(text.lower())
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_near_duplicates_match_all_pairs(spark):
    docs = odd_documents(spark)
    expected = _groups_by_all_pairs(texts_of(docs))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == expected
    kept = drop_near_duplicates(docs.withColumnRenamed("lang", "node"))
    own = {k for k, row in expected.items() if row[2]}
    assert {r.doc_id for r in kept.collect()} == own and len(own) < len(expected) and "node" in kept.columns


def test_near_duplicates_among_many_edited_copies(spark):
    """Copies of one text with some words replaced: linked ones, chains of them, and many that are just too unlike."""
    rng, base, texts = random.Random(5), WORD.findall(prose(21, 130)), {}
    for doc_id in range(150):
        words = list(texts[doc_id - 1] if doc_id % 4 == 3 else base)
        for k in rng.sample(range(len(words)), doc_id % 6):
            words[k] = f"w{rng.randrange(40)}"
        texts[doc_id] = words
    texts = {k: " ".join(words) for k, words in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == _groups_by_all_pairs(texts)
    assert 20 < sum(kept for _, _, kept in got.values()) < 140


def test_large_groups_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Groups with a third of the rows: near copies, and texts that share a passage without being alike."""
    rng, base, passage = random.Random(8), WORD.findall(prose(22, 120)), WORD.findall(prose(23, 70))
    texts = {}
    for doc_id in range(900):
        words = list(base) if doc_id % 3 else passage + WORD.findall(prose(100 + doc_id, 22))
        for k in rng.sample(range(len(words)), rng.randrange(4) if doc_id % 3 else 0):
            words[k] = f"w{rng.randrange(4000)}"
        texts[doc_id] = " ".join(words)
    compared, confirmed = [], near_dedup._confirmed

    def counting(pairs, *rest):
        pairs = near_dedup.stored(pairs)
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_confirmed", counting)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _groups_by_all_pairs(texts)
    assert sum(compared) < 30 * len(texts), compared  # of 404,550 pairs


def test_another_text_with_the_id_of_a_near_copy_stays(spark):
    text = prose(31, 90)
    docs = spark.createDataFrame([(1, text), (2, text), (2, prose(32, 90)), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text == text) for r in drop_near_duplicates(docs).collect()) == [(0, True), (1, True), (2, False)]


def test_corpus_drops_copies_alike_in_four_fifths(spark, tmp_dir):
    words = [f"w{k}" for k in range(104)]
    # One changed word in the middle changes 5 of 100 shingles: two leave 90 of 110 (82%), three 85 of 115 (74%).
    edited = lambda *at: " ".join("other" if k in at else w for k, w in enumerate(words))
    docs = spark.createDataFrame([(1, edited()), (2, edited(30, 60)), (3, edited(20, 50, 80))], "doc_id long, text string")
    assert {r.doc_id for r in without_near_duplicates(spark, docs, tmp_dir).collect()} == {1, 3}
    assert (chunks_for(85), chunks_for(80)) == (12, 14)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    for run in (drop_repeated_bytes, drop_repeated_words, near_duplicates):
        assert run(none).count() == 0


def test_parities_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(5)
    for n in (0, 1, 40, 3000):
        a = np.unique(rng.integers(0, 2 ** 64, n, np.uint64))
        b = np.union1d(a[n // 8:], rng.integers(0, 2 ** 64, 7, np.uint64))
        bits = sum(int(x).bit_count() for x in (parities(a) ^ parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b)) and bits % 2 == len(np.setxor1d(a, b)) % 2
