import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from quarry.llm import token_alignment
from quarry.llm.token_alignment import align_tokens, byte_letters, common_ends
from tests.llm.helpers import DDL, odd_documents, prose


@pytest.fixture()
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _aligned_plainly(texts: list, byte_level: str, sentence_piece: str) -> list:
    """The same figures from whole encodings, one document and one link at a time."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=sentence_piece)
    a.encode_special_tokens = True
    letters, documents = byte_letters(), []
    for text in texts:
        left = [(i, bytes(letters[c] for c in a.id_to_token(i)))
                for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        groups, n, m = [], 0, 0
        if text and all(b"".join(w for _, w in side) == (" " + text).encode() for side in (left, right)):
            while left:
                i = j = 1
                n, m = len(left[0][1]), len(right[0][1])
                while n != m:
                    if n < m:
                        n, i = n + len(left[i][1]), i + 1
                    else:
                        m, j = m + len(right[j][1]), j + 1
                groups.append(([k for k, _ in left[:i]], [k for k, _ in right[:j]]))
                left, right = left[i:], right[j:]
        documents.append(groups)
    links = [[(x, y) for g, h in groups for x in g for y in h] for groups in documents]
    count = Counter(pair for own in links for pair in set(own))
    most = {}
    for (x, _), n in count.items():
        most[x] = max(n, most.get(x, 0))
    written = [";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups) for groups in documents]
    return [(sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(own),
             sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own),
             sha256(w.encode()).hexdigest() if groups else "")
            for groups, own, w in zip(documents, links, written, strict=True)]


@pytest.mark.parametrize("shard_bytes", [4 << 20, 3000])
def test_alignment_matches_whole_encodings(spark, monkeypatch, vocabularies, shard_bytes):
    monkeypatch.setattr(token_alignment, "SHARD_BYTES", shard_bytes)
    docs = [(r.doc_id, r.text) for r in odd_documents(spark).collect()]
    odd = ["two  spaces, three   spaces \n and a break \n\n x ", " leading", "trailing ", " ", "<|endoftext|> <s> </s> <unk>",
           "a▁b keeps no bytes", "nbsp  x 　 y z", "ÀÉ 12345 don't we'll 👩‍👩‍👧 한국어", "=" * 700, " " * 300 + "x",
           "\t tab\r\n", "日本語の文章です。" * 30, prose(5, 300).upper()]
    docs += [(None if k == 3 else 500 + k, t) for k, t in enumerate(odd + odd[:4])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = align_tokens(frame.selectExpr("*", "1 AS shard", "'x' AS pieces"), *vocabularies)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = _aligned_plainly([t for _, t in docs], *vocabularies)
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(map(key, map(tuple, got.collect()))) == sorted(
        key((d, *row)) for (d, _), row in zip(docs, expected, strict=True))


def test_common_ends():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 7, 400):
        a, b = (np.unique(rng.integers(0, 900, size)) for _ in "ab")
        assert common_ends(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_no_documents(spark, vocabularies):
    assert align_tokens(spark.createDataFrame([], DDL), *vocabularies).count() == 0


def test_pieces_aligned_in_parts_give_the_same_links(vocabularies):
    encoders = token_alignment.Encoders(*(open(path, "rb").read() for path in vocabularies))
    pieces = sorted(set(f"{prose(1, 60)} naïve 日本 a\tb <s> ﬁ".split()))
    whole, parts = token_alignment.Aligned(encoders, pieces), token_alignment.Aligned.in_parts(encoders, pieces, 7)
    for name in ("whole", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "link_pair", "link_piece", "link_times"):
        assert np.array_equal(getattr(whole, name), getattr(parts, name)), name
