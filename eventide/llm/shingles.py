"""Hash the words of many texts at once, straight from their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Text that is hashed at a time.
CHUNK_BYTES = 4_000_000

#: Bytes that separate words: space and the ASCII controls from tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256)
LOWER[0x41:0x5B] += 0x20

_rng = np.random.default_rng(11)
#: A random number for each byte, and an odd factor for each place in a word.
BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
STEP = np.uint64(0xD6E8FEB86659FD93)
STEP_INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))
BLOCK = 1 << 16


def scatter(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def powers(factor: np.uint64, n: int) -> np.ndarray:
    """1, factor, factor squared and so on, modulo 2 to the 64."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, factor, np.uint64)]))


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices with about ``size`` bytes of text, which is column 1."""
    for batch in batches:
        ends = np.cumsum(np.array(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0), dtype=np.int64))
        cuts = np.searchsorted(ends, np.arange(size, int(ends[-1]) if len(ends) else 0, size)) + 1
        edges = sorted({0, *cuts.tolist(), len(ends)})
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]))


class Words:
    """The words of a batch of texts: their hashes, byte places, and first word by text.

    ``first`` has one entry more than there are texts.  Null texts have no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        base = int(offsets[0])
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[base:int(offsets[-1])]
        self.text_start = offsets - base
        letter = ~SPACE[self.data]
        # A word starts after white space or at the start of a text, and ends likewise.
        before = np.zeros(len(letter) + 1, dtype=bool)
        before[1:] = letter
        before[self.text_start] = False
        self.start = np.flatnonzero(letter & ~before[:-1])
        after = np.zeros(len(letter) + 1, dtype=bool)
        after[:-1] = letter
        after[self.text_start] = False
        self.end = np.flatnonzero(letter & ~after[1:]) + 1
        self.first = np.searchsorted(self.start, self.text_start)
        self.hash = self._hashes(BYTE_CODE[LOWER] if lower else BYTE_CODE)

    def _hashes(self, code: np.ndarray) -> np.ndarray:
        """For each word, the sum of its bytes' codes times a power of ``STEP`` by place."""
        out, at = np.empty(len(self.start), np.uint64), 0
        while at < len(self.start):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + BLOCK, side="right")))
            n = int(self.end[to - 1] - low)
            up, down = _POWERS if n <= BLOCK else (powers(STEP, n), powers(STEP_INVERSE, n))
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(code[self.data[low:low + n]] * up[:n], out=sums[1:])
            start, end = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = scatter((sums[end] - sums[start]) * down[start])
            at = to
        return out

    def runs(self, size: int) -> np.ndarray:
        """Hash of the run of ``size`` words from each word on; only those within a text count."""
        out = np.zeros(len(self.hash), np.uint64)
        n = len(out) - size + 1
        for k in range(size if n > 0 else 0):
            out[:n] = out[:n] * STEP + self.hash[k:k + n]
        return scatter(out)


_POWERS = (powers(STEP, BLOCK), powers(STEP_INVERSE, BLOCK))
