"""Word hashes of whole Arrow text columns, computed with numpy inside Spark tasks.

A *word* is a run of bytes that a table of 256 flags accepts; the two tables
below cover words split at white space and words of letters and digits. Upper
case A-Z counts as lower case, other characters as they are. Texts are UTF-8, so
a flag that is equal for all bytes from 0x80 on treats every non-ASCII character
alike.

Words get 64-bit polynomial hashes with random byte values: equal words have
equal hashes in every task, and different words share one with a chance of about
2 ** -64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Words between ASCII white space (space, tab, line feed to carriage return).
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of digits, letters and all non-ASCII characters.
ALNUM = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
ANY = np.ones(256, bool)

_FOLD = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_VALUES = np.random.default_rng(20_240_501).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes hashed at once; a longer text is still hashed whole.
CHUNK_BYTES = 1 << 18
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of some texts, in order.

    ``hashes``, ``starts`` and ``ends`` have one value per word (byte positions
    in ``data``); the words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words and their bounds per text.

        A text with fewer words, but not none, has one shingle: all its words.
        """
        counts = np.diff(self.bounds)
        n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate(([0], np.cumsum(n)))
        padded = np.concatenate((self.hashes, np.zeros(size, np.uint64)))
        rolled = np.zeros(len(self.hashes), np.uint64)
        for k in range(size):
            rolled += padded[k : k + len(rolled)] * np.uint64(pow(_INVERSE, 3 * k + 1, 2**64))
        first = np.repeat(self.bounds[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
        out = rolled[first]
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            own = self.hashes[self.bounds[i] : self.bounds[i + 1]]
            out[bounds[i]] = sum(int(h) * pow(_INVERSE, 3 * k + 1, 2**64) for k, h in enumerate(own)) % 2**64 ^ len(own)
        return mixed(out), bounds


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """One hash per byte span; bytes that ``flags`` leaves out count as nothing."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(np.where(flags, _VALUES[_FOLD], 0).astype(np.uint64)[data] * _power(_BASE, n), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_INVERSE, n + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of all words; none runs on into the next text."""
    n = len(data)
    inside = flags[data]
    edge = np.empty(n + 1, bool)
    edge[0], edge[n] = True, True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:n])
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    keep = inside[starts] if n else np.zeros(0, bool)
    return starts[keep], ends[keep]


def _hashed(data: np.ndarray, offsets: np.ndarray, flags: np.ndarray) -> Words:
    starts, ends = word_spans(data, offsets, flags)
    hashes = span_hashes(data, starts, ends, flags)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def word_blocks(texts: pa.Array, flags: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """``(first, end, words)`` for each run of texts; NULL texts have no words.

    What an earlier job remembered in this worker is let go, as hashing needs none of it.
    """
    _remembered.clear()
    for first, end, data, offsets in text_blocks(texts):
        yield first, end, _hashed(data, offsets, flags)


def text_blocks(texts: pa.Array, run: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, end, bytes, offsets)`` for runs of whole texts of about ``run`` bytes each; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run, "right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


_remembered: dict = {}


def remembered(key, build: Callable):
    """What ``build()`` gave for ``key`` in this worker.

    A worker remembers one such thing at a time, so what an earlier job needed does not
    take memory from the next one.
    """
    if key not in _remembered:
        _remembered.clear()
        _remembered[key] = build()
    return _remembered[key]


class DistinctWords:
    """Numbers for words, so that slow work is done once per distinct word and worker.

    ``learn`` gets the new words as texts, in the order of their numbers. When more
    than ``limit`` words are known, ``forget`` is called and numbering starts afresh:
    that bounds the memory of a worker and changes no result.
    """

    def __init__(self, learn: Callable[[list[str]], None], forget: Callable[[], None], limit: int = 400_000):
        self.learn, self.forget, self.limit = learn, forget, limit
        self.known: dict[int, int] = {}

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each byte span; spans that differ only in the case of A-Z share one."""
        hashes, first, inverse = np.unique(
            span_hashes(data, starts, ends, ANY), return_index=True, return_inverse=True
        )
        if len(self.known) > self.limit:
            self.known.clear()
            self.forget()
        at = np.fromiter((self.known.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.known) + np.arange(len(new))
            self.known.update(zip(hashes[new].tolist(), at[new].tolist(), strict=True))
            raw = data.tobytes()
            self.learn([raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in first[new].tolist()])
        return at[inverse]


class Rows:
    """A table of fixed-width numpy rows that grows."""

    def __init__(self, dtype, width: tuple[int, ...] = ()):
        self.values, self.used = np.zeros((1024, *width), dtype), 0

    def add(self, rows: np.ndarray) -> None:
        need = self.used + len(rows)
        if need > len(self.values):
            self.values = np.concatenate((self.values, np.zeros((need, *self.values.shape[1:]), self.values.dtype)))
        self.values[self.used : need] = rows
        self.used = need
