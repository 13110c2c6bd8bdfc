"""Packing tokenised documents into windows of equal size by Karmarkar-Karp differencing.

Documents are tokenised and packed where they are read, without a shuffle. Whole windows are cut off
each document; what remains is gathered over many documents and divided into windows whose sums are
nearly equal, so that almost nothing is left to pad.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256

# How the vocabulary splits text before merging bytes. The second form does without looking ahead and is
# faster; it gives the same pieces where no two white-space characters meet.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_SINGLE_SPACES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPACES = re.compile(r"\s\s")

SCHEMA = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")
ARROW_SCHEMA = pa.schema([(f.split()[0], pa.binary() if "binary" in f else pa.int64()) for f in SCHEMA.split(", ")])


@lru_cache(maxsize=2)
def encodings(ranks_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The vocabulary of a rank file, with either way of splitting."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                 for name, pattern in (("any", SPLIT), ("single-spaces", SPLIT_SINGLE_SPACES)))


def token_ids(text: str, ranks_file: str) -> list[int]:
    """Ids of a text; the end-of-text string in it becomes its own id."""
    any_text, single_spaces = encodings(ranks_file)
    ids: list[int] = []
    for k, part in enumerate(text.split(SPECIAL)):
        encoding = any_text if SPACES.search(part) else single_spaces
        if k:
            ids.append(SPECIAL_ID)
        ids += encoding.encode_ordinary(part)
    return ids


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide items among windows with nearly equal sums; returns the items of each window.

    Every item starts as a partition of its own. The two partitions with the greatest difference
    between their fullest and emptiest window are merged, the fullest of one with the emptiest of the
    other, until one partition is left.
    """
    following = np.full(len(sizes), -1)
    partitions = []
    for item, size in enumerate(sizes):
        sums, first = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], first[0] = size, item
        partitions.append((-size if windows > 1 else 0, item, sums, first, first))
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, _, sums, first, last = heapq.heappop(partitions)
        _, order, more, its_first, its_last = partitions[0]
        sums, its_first, its_last = sums + more[::-1], its_first[::-1], its_last[::-1]
        both = (last >= 0) & (its_first >= 0)
        following[last[both]] = its_first[both]
        first, last = np.where(first >= 0, first, its_first), np.where(its_last >= 0, its_last, last)
        fullest = np.argsort(-sums, kind="stable")
        sums = sums[fullest]
        heapq.heapreplace(partitions, (int(sums[-1] - sums[0]), order, sums, first[fullest], last[fullest]))
    result = []
    for item in partitions[0][3].tolist() if partitions else []:
        members = []
        while item >= 0:
            members.append(item)
            item = int(following[item])
        result.append(members)
    return result


def balanced_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Divide items among as few windows as differencing fits into ``capacity``: their number rises for
    as long as any window holds more."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = differencing(sizes, windows)
        if all(sum(sizes[i] for i in members) <= capacity for members in found):
            return [members for members in found if members]
        windows += 1


class _Packer:
    """Packs the documents of one task; keeps the remainders of at most ``windows`` windows."""

    def __init__(self, capacity: int, piece: int, windows: int, first_sequence: int):
        self.capacity, self.piece, self.room = capacity, piece, capacity * windows
        self.sequence, self.rest, self.waiting, self.rows = first_sequence, [], 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._row(doc_id, start, ids[start:start + self.capacity], len(ids), 0)
            self.sequence += 1
        for start in range(whole, len(ids), self.piece):
            self.rest.append((doc_id, start, ids[start:start + self.piece].copy(), len(ids)))
        self.waiting += len(ids) - whole
        if self.waiting >= self.room:
            self.flush()

    def flush(self) -> None:
        for members in balanced_windows([len(r[2]) for r in self.rest], self.capacity):
            offset = 0
            for item in members:
                doc_id, start, ids, total = self.rest[item]
                self._row(doc_id, start, ids, total, offset)
                offset += len(ids)
            self.sequence += 1
        self.rest, self.waiting = [], 0

    def _row(self, doc_id, start, ids, total, offset) -> None:
        self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset))

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(ARROW_SCHEMA)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def pack(docs: DataFrame, capacity: int = 1024, piece: int = 256, windows: int = 64, end_id: int = 0,
         ranks_file: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Token windows of at most ``capacity`` ids holding every document with ``end_id`` after it.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``tokens`` (unsigned little-endian 32-bit ids), ``doc_tokens`` (ids of the document), and
    ``sequence_id`` and ``offset``, its place. A null text is an empty one; repeated rows are packed as
    often as they occur. Remainders are cut into pieces of at most ``piece`` ids and balanced over about
    ``windows`` windows at a time, which bounds a task's memory.

    ``ranks_file``: a tiktoken rank file, by default in the folder that TOKENIZER_DIR names for each worker.
    """

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        packer = _Packer(capacity, piece, windows, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(body.as_py() or "", ranks)
                ids.append(end_id)
                packer.add(name, np.array(ids, np.uint32))
                if len(packer.rows) >= 2000:
                    yield packer.batch()
        packer.flush()
        yield packer.batch()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pack_task, SCHEMA)
