"""Exact token counts of documents of any length.

A huge document is encoded in overlapping chunks. Two neighbouring chunks are
spliced at a boundary in their overlap that both encodings share and that is
proven stable: no piece of the vocabulary holds the two characters around it,
so no merge can ever cross it and the tokens on either side do not depend on
the other side. If an overlap has no such boundary it is widened, and in the
end the chunk itself grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = "▁"  # how the vocabulary writes a space


class ChunkedEncoder:
    """Counts the tokens of a SentencePiece BPE model without encoding long texts at once."""

    def __init__(self, model: bytes, chunk: int = 1 << 16, overlap: int = 256):
        from sentencepiece import SentencePieceProcessor

        if overlap < 2 or chunk <= overlap:
            raise ValueError("a chunk must be longer than the overlap, and the overlap hold two characters")
        self._encoder = SentencePieceProcessor(model_proto=model)
        self._chunk, self._overlap = chunk, overlap
        ids = range(self._encoder.get_piece_size())
        pieces = [self._encoder.id_to_piece(i) for i in ids]
        # A character outside the vocabulary becomes one token per byte; later bytes add no width.
        byte = {i: int(pieces[i][3:5], 16) for i in ids if self._encoder.is_byte(i)}
        self._later_byte = np.array([0x80 <= byte.get(i, 0) < 0xC0 for i in ids])
        self._width = np.array([1 if i in byte else len(p) for i, p in enumerate(pieces)])
        self._width[self._later_byte] = 0
        self._joined = {p[k:k + 2] for i, p in enumerate(pieces) if i not in byte for k in range(len(p) - 1)}
        # The proof needs characters to reach the merges as they are, and bytes for unknown ones.
        self._splits = bool(byte) and self._encoder.normalize("ﬁ Ａ  b") == f"{SPACE}ﬁ{SPACE}Ａ{SPACE * 2}b"

    def count(self, text: str) -> int:
        if len(text) <= self._chunk or not self._splits:
            return len(self._encoder.encode(text))
        total = done = start = 0
        end = self._chunk
        left = self._starts(text, start, end)
        while end < len(text):
            overlap = self._overlap
            while True:
                again = max(done, end - overlap)
                stop = min(len(text), again + self._chunk + overlap)
                right = self._starts(text, again, stop)
                cut = self._stable(text, left, right, max(done, again), end)
                if cut is not None or again == done:
                    break
                overlap *= 4
            if cut is None:  # no stable boundary since the last one: the chunk itself must grow
                end = min(len(text), end + (end - start))
                left = self._starts(text, start, end)
                continue
            total += int(np.count_nonzero((left >= done) & (left < cut)))
            done, start, end, left = cut, again, stop, right
        return total + int(np.count_nonzero(left >= done))

    def _starts(self, text: str, start: int, end: int) -> np.ndarray:
        """Where each token of text[start:end] starts in the text."""
        ids = np.array(self._encoder.encode(text[start:end]), np.int64)
        ends = np.cumsum(self._width[ids])
        if ends[-1] != end - start + 1:  # the encoder puts one space in front
            raise ValueError("the tokens do not add up to the text")
        starts = ends - self._width[ids] - 1 - self._later_byte[ids]
        return start + np.maximum(starts, 0)

    def _stable(self, text: str, left: np.ndarray, right: np.ndarray, after: int, end: int) -> int | None:
        for p in np.intersect1d(left, right)[::-1].tolist():
            if after < p < end and text[p - 1:p + 1].replace(" ", SPACE) not in self._joined:
                return p
        return None


def count_tokens(docs: DataFrame, model_path: str | Path, limit: int = 4096,
                 chunk: int = 1 << 16, overlap: int = 256) -> DataFrame:
    """Tokens of every whole text, without begin, end or other added tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens), one row per input row, repeated rows and null ids
    included. Null and empty texts have no bytes and no tokens. The model
    file is read where the job is started and sent along with it.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkedEncoder(model.value, chunk, overlap)
        for batch in batches:
            texts = batch.column(1)
            tokens = np.array([encoder.count(t.as_py()) if t.is_valid else 0 for t in texts], np.int64)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_bytes, pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
