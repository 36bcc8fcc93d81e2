"""Word and shingle access shared by the text operators.  Words are runs of bytes other than ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def segments(data: bytes, size: int = _SEGMENT) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes, cut before white space, so that memory for a long text stays bounded."""
    start = 0
    while len(data) - start > size:
        ahead = np.frombuffer(data, np.uint8, offset=start + size)
        cut = next(
            (i + int(at[0]) for i in range(0, len(ahead), size) if len(at := np.flatnonzero(_SPACES[ahead[i : i + size]]))),
            len(ahead),
        )
        yield data[start : start + size + cut]
        start += size + cut
    if start < len(data):
        yield data[start:]


def word_spans(codes: np.ndarray, outside: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``outside`` tells for each byte value whether it separates words."""
    edges = np.flatnonzero(np.diff(~outside[codes], prepend=False, append=False))
    return edges[::2], edges[1::2]


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


_powers = _Powers()


class SpanHashes:
    """64-bit hashes of any byte spans of one segment; a span's hash depends only on its bytes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h ^ (h >> np.uint64(31))
