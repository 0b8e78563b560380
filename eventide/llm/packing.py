"""Pack tokenized documents into training sequences with little padding.

Documents are cut into pieces: full windows first, then what is left over.  Leftovers
are dealt to windows by multiway differencing (Karmarkar-Karp): the two partial
partitions with the widest gaps between their windows are merged, largest sums onto
smallest, until one partition is left.  If a window exceeds the capacity, the
partition is built again with one window more.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.shingles import Words, chunks
from eventide.session import configure, read_table

#: Token ids that a task remembers.
CACHE_IDS = 8_000_000
#: Text that is encoded at a time.
ENCODE_BYTES = 1_000_000
#: Parts that are encoded at a time; the tokenizer takes about a kilobyte for each.
LEARN_PARTS = 5_000
#: Marks that are split off after a letter of these.
MARK, LETTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
MARK[list(b".,;:!?#$%&*")] = LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
#: Windows that are filled together.
GROUP_WINDOWS = 128
#: One document in so many is left in small pieces that level the windows, and their least length.
FILLER_SHARE, FILLER_TOKENS = 16, 16
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"


class Parts(Words):
    """The words of texts, with marks after a word's last letter as words of their own."""

    def _hashes(self, code: np.ndarray) -> np.ndarray:
        solid = np.maximum.accumulate(np.where(MARK[self.data], np.int32(-1), np.arange(len(self.data), dtype=np.int32)))[self.end - 1] if len(self.end) else self.end
        cut = (solid >= self.start) & (solid < self.end - 1)
        cut[cut] = LETTER[self.data[solid[cut]]]
        self.start, self.end = (np.sort(np.append(x, solid[cut] + 1)) for x in (self.start, self.end))
        self.first = np.searchsorted(self.start, self.text_start)
        out = super()._hashes(code)
        # Case tells special tokens from others.
        for i in np.unique(np.searchsorted(self.end, np.flatnonzero(self.data == ord("<")), side="right")).tolist():
            out[i] = int.from_bytes(blake2b(self.word(i), digest_size=8).digest())
        return out

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


class WordTokenizer:
    """Token ids of whole texts, for a vocabulary that drops white space and ends each word
    with a suffix.

    No token crosses white space, nor the border between a letter and the marks after it, so
    each distinct part is encoded once.  Its ids are remembered in a few arrays, by its hash.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.start, self.length = np.empty(0, np.int32), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def _ids_of(self, parts: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``parts`` and the number of each; ``plain`` ones have letters alone."""
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(parts):  # else a letter normalizes to more than letters
                return ids, np.diff(ends, prepend=0)
        each = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.array([i for x in each for i in x], dtype=np.uint32), np.array([len(x) for x in each])

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Remember the ids of ``parts``, given their hashes in ascending order."""
        plain = np.array([p.isalpha() for p in parts], dtype=bool)
        order = np.argsort(~plain, kind="stable")
        ids, length = [], np.zeros(len(parts), np.int32)
        for some in (order[:plain.sum()], order[plain.sum():]):
            for low in range(0, len(some), LEARN_PARTS):
                batch = some[low:low + LEARN_PARTS]
                new, length[batch] = self._ids_of([parts[i] for i in batch.tolist()], bool(plain[batch[0]]))
                ids.append(new)
        start = np.zeros(len(parts), np.int32)
        start[order] = len(self.ids) + np.cumsum(length[order]) - length[order]
        at = np.searchsorted(self.known, hashes)
        self.known, self.start, self.length = (np.insert(old, at, new) for old, new in ((self.known, hashes), (self.start, start), (self.length, length)))
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and the place of each text's first id."""
        if len(self.ids) > CACHE_IDS:
            self._forget()
        parts = Parts(texts, lower=True)
        distinct, first, which = np.unique(parts.hash, return_index=True, return_inverse=True)
        new = np.append(self.known, 0)[np.searchsorted(self.known, distinct)] != distinct
        if new.any():
            self._learn(distinct[new], [parts.word(i).decode() for i in first[new].tolist()])
        at = np.searchsorted(self.known, distinct)[which]
        length = self.length[at].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(length)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.start[at] - ends[:-1], length)], ends[parts.first]


def cut(doc_id: int | None, n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows, then the rest.  The rest of one
    document in ``FILLER_SHARE`` is halved again and again, down to ``FILLER_TOKENS``."""
    pieces = [(s, capacity) for s in range(0, n_tokens - capacity + 1, capacity)]
    start = len(pieces) * capacity
    if zlib.crc32(str(doc_id).encode()) % FILLER_SHARE == 0:
        while n_tokens - start >= 2 * FILLER_TOKENS:
            half = (n_tokens - start + 1) // 2
            pieces.append((start, half))
            start += half
    return pieces + [(start, n_tokens - start)] * (start < n_tokens)


def pieces_of(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each piece of each document, without its ids but with their checksum."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Each task has its own, so that an idle Python worker keeps no words.
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in chunks(batches, ENCODE_BYTES):
            all_ids, first = tokenizer.encode(batch.column(1))
            rows = []
            for doc_id, low, high in zip(batch.column(0).to_pylist(), first.tolist(), first[1:].tolist()):
                ids = np.append(all_ids[low:high], np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, s, n, zlib.crc32(ids[s:s + n]), len(ids)) for s, n in cut(doc_id, len(ids), capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, PIECES)


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Deal pieces to ``windows`` with nearly equal sums; returns the window of each piece.

    A partial partition keeps the sums of its used windows in ascending order and, for each,
    a node of a forest whose leaves are pieces.
    """
    n = len(lengths)
    left, right = [-1] * n, [-1] * n
    # (minus the gap between largest and smallest window, tie-break, sums, nodes)
    heap = [(-int(x), i, [int(x)], [i]) for i, x in enumerate(lengths)]
    heapq.heapify(heap)
    tie = n
    while len(heap) > 1:
        _, _, a, an = heapq.heappop(heap)
        _, _, b, bn = heap[0]
        # The largest of b goes onto the smallest window of a: an empty one while there is any.
        free = windows - len(a)
        sums, nodes = a + b[max(0, len(b) - free):], an + bn[max(0, len(b) - free):]
        for i, (x, node) in enumerate(zip(reversed(b[:max(0, len(b) - free)]), reversed(bn[:max(0, len(b) - free)]))):
            sums[i] += x
            left.append(nodes[i])
            right.append(node)
            nodes[i] = len(left) - 1
        order = sorted(range(len(sums)), key=sums.__getitem__)
        sums, nodes = [sums[i] for i in order], [nodes[i] for i in order]
        gap = sums[-1] - (sums[0] if len(sums) == windows else 0)
        heapq.heapreplace(heap, (-gap, tie, sums, nodes))
        tie += 1
    out = np.zeros(n, dtype=np.int64)
    for window, root in enumerate(heap[0][3] if heap else []):
        stack = [root]
        while stack:
            node = stack.pop()
            if node < n:
                out[node] = window
            else:
                stack += [left[node], right[node]]
    return out


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, none over ``capacity``, with as few windows as differencing finds."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = difference(lengths, windows)
        if np.bincount(window, lengths).max(initial=0) <= capacity:
            return window
        windows += 1


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the sequence and offset of each.

    Each task takes its pieces in order and fills ``GROUP_WINDOWS`` windows at a time, so its
    memory doesn't grow with its input.
    """

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        held = []
        for frame in frames:
            held.append(frame)
            frame = pd.concat(held, ignore_index=True)
            group = frame["length"].cumsum().to_numpy() // (GROUP_WINDOWS * capacity)
            for _, rows in frame[group < group[-1]].groupby(group[group < group[-1]]):
                yield (out := place(rows, number))
                number = int(out["sequence_id"].max()) + 1
            held = [frame[group == group[-1]]]
        if held:
            yield place(held[0], number)

    def place(rows: pd.DataFrame, first: int) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        full = lengths == capacity
        window = np.empty(len(rows), dtype=np.int64)
        window[full] = np.arange(full.sum())
        window[~full] = full.sum() + fill_windows(lengths[~full], capacity)
        rows = rows.assign(sequence_id=first + window)
        return rows.assign(offset=rows.groupby("sequence_id")["length"].cumsum() - rows["length"])

    return pieces.repartition("doc_id", "start").sortWithinPartitions("doc_id", "start", "ids_crc32").mapInPandas(fill, PACKED)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The place of every token of ``docs`` in sequences of at most ``capacity`` tokens.

    Each document's ids end with ``end_id``; a null or empty text has that id alone.  Repeated
    rows are packed as often as they come.  Shorter sequences are to be padded.
    """
    return pack(pieces_of(docs, tokenizer_path, capacity, end_id, id_col, text_col), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens of the word vocabulary."""
    configure(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
