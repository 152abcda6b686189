"""Words of whole texts as numbers: vectorised hashes of words and of runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so that its powers have inverses modulo 2^64
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, log_size: int) -> np.ndarray:
    out = np.full(1 << log_size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal runs hash alike wherever they are."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    log_size = max(12, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, log_size)[:len(values)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, log_size)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts: one hash each, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray  # of each text, and the number of words at the end
    rows: range  # of the texts in their batch

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start (among all words) and hash of every run of ``size`` words within a text."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        total = int(counts.sum())
        starts = np.repeat(self.first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(total)
        return starts, run_hashes(self.hashes, starts, starts + size)


def _byte_groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + GROUP_BYTES, "right")) - 1)
        yield i, j
        i = j


# Maps ASCII capitals to small letters and ASCII punctuation to spaces.
PLAIN_BYTES = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256)], np.uint8)


def hashed_words(texts: pa.Array, fold: np.ndarray | None = None) -> Iterator[Words]:
    """Words (runs of bytes other than ASCII white space) of a binary column, some texts at a time.

    Null texts have no words.  ``fold`` replaces each byte by another one first.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for i, j in _byte_groups(offsets):
        part, own = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        part = part if fold is None else fold[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = (part != 32) & ((part < 9) | (part > 13))
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True  # a word ends with its text
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        yield Words(run_hashes(_BYTE_VALUES[part], starts, ends), np.searchsorted(starts, own), range(i, j))


def minimisers(hashes: np.ndarray, window: int, first: np.ndarray) -> np.ndarray:
    """Places of the smallest hash in each run of ``window`` neighbouring hashes of one text.

    ``first`` holds where each text's hashes begin, and their number at the end.
    Equal runs of text choose equal places, and every run of ``window`` hashes holds
    a chosen one.  Texts with fewer hashes have one run.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    # The smallest of a run is the smaller of two overlapping powers of two.
    ends = np.repeat(first[1:], np.diff(first))
    best = np.arange(n)
    span = 1
    while span < window:
        step = min(span, window - span)
        other = np.minimum(np.arange(n) + step, ends - 1)
        best = np.where(hashes[best[other]] < hashes[best], best[other], best)
        span += step
    # A run that would cross the end of a text is covered by the one that ends there.
    whole = np.arange(n) + window <= ends
    whole[first[:-1][np.diff(first) > 0]] = True
    return np.unique(best[whole])
