"""A small convolutional network over characters, in numpy.

One convolution over one-hot character classes, the largest response of every
filter over the whole window, and a logistic output, trained by Adam.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_KINDS = np.zeros(256, np.int64)  # 0: padding
for _kind, _chars in enumerate((b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t", b"\r\n", b"=:", b"\"'`", b"+/", b"_-.", b",;!?()[]{}<>|&#$%*@^~\\"), 1):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = 13
N_KINDS = 14


@dataclass
class CharNetwork:
    """``windows`` are equally long rows of bytes; 0 is padding."""

    filters: np.ndarray  # (span * kinds, filters)
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    span: int
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = 0.5

    @classmethod
    def new(cls, span: int = 5, n_filters: int = 24, seed: int = 7) -> CharNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.2, (span * N_KINDS, n_filters)), np.zeros(n_filters),
                   rng.normal(0, 0.2, n_filters), np.zeros(1), span)

    def _pieces(self, windows: np.ndarray) -> np.ndarray:
        kinds = np.eye(N_KINDS, dtype=np.float32)[_KINDS[windows]]
        view = np.lib.stride_tricks.sliding_window_view(kinds, self.span, axis=1)
        return view.transpose(0, 1, 3, 2).reshape(len(windows), -1, self.span * N_KINDS)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        if not len(windows):
            return np.zeros(0)
        parts = [np.maximum((self._pieces(w) @ self.filters + self.shift).max(axis=1), 0) @ self.weights
                 for w in np.array_split(windows, len(windows) // 512 + 1)]
        return np.concatenate(parts) + self.bias[0]

    def probability(self, windows: np.ndarray) -> np.ndarray:
        """The calibrated probability that each window shows a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(windows) + self.intercept, -30, 30)))

    def fit(self, windows: np.ndarray, labels: np.ndarray, passes: int = 12, rate: float = 0.01,
            batch: int = 64, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        values = [self.filters, self.shift, self.weights, self.bias]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for some in np.array_split(order, max(1, len(order) // batch)):
                pieces = self._pieces(windows[some])
                out = pieces @ self.filters + self.shift
                at = out.argmax(axis=1)
                top = np.take_along_axis(out, at[:, None], 1)[:, 0]
                used = np.maximum(top, 0)
                error = (1 / (1 + np.exp(-np.clip(used @ self.weights + self.bias, -30, 30))) - labels[some]) / len(some)
                back = error[:, None] * self.weights * (top > 0)
                chosen = np.take_along_axis(pieces, at[:, :, None], 1)  # the piece each filter answered to
                slopes = [np.einsum("nf,nfk->kf", back, chosen), back.sum(0), used.T @ error, error.sum(keepdims=True)]
                step += 1
                for v, g, m, s in zip(values, slopes, first, second, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def averaged(self, networks: list[CharNetwork], sizes: list[int]) -> CharNetwork:
        """The mean of networks that went on from this one, weighted by the number of windows each has seen."""
        mean = lambda name: np.average([getattr(n, name) for n in networks], axis=0, weights=sizes)
        return replace(self, **{name: mean(name) for name in ("filters", "shift", "weights", "bias")})

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, times: np.ndarray, least_recall: float) -> None:
        """Fit the probabilities to held-out labels, then take the highest threshold that
        still finds ``least_recall`` of the held-out secrets. ``times`` says how many
        windows have each logit and label."""
        a, b, total, secrets = 1.0, 0.0, times.sum(), times[labels > 0].sum()
        target = np.where(labels > 0, (secrets + 1) / (secrets + 2), 1 / (total - secrets + 2))
        for _ in range(500):
            error = (1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30))) - target) * times / total
            a, b = max(a - 0.05 * float((error * logits).sum()), 1e-3), b - 0.05 * float(error.sum())
        self.slope, self.intercept = a, b
        order = np.argsort(logits[labels > 0])
        found, below = logits[labels > 0][order], np.cumsum(times[labels > 0][order])
        if len(found):
            least = found[np.searchsorted(below, int((1 - least_recall) * secrets), "right")]
            self.threshold = float(1 / (1 + np.exp(-np.clip(a * least + b, -30, 30))))
        else:
            self.threshold = 1.0
