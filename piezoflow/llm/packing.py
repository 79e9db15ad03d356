"""Packing of token ids into fixed windows by best-fit decreasing.

Each task packs its own documents, a few million ids at a time, so nothing is
shuffled. Documents longer than a window are first cut into full windows. The
rests, longest first, each go to the open window with the least room that still
holds them, which a segment tree over the remaining room finds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from piezoflow.llm.tokens import default_tokenizer, text_encoder
from piezoflow.llm.workers import acyclic, ship_package

WINDOW = 2048
END_OF_DOCUMENT = 1
IDS_AT_ONCE = 4_000_000  # ids packed together; 16 MB in a worker's memory
ENCODED_AT_ONCE = 1000
# Windows with at most this share of padding are left as they are.
SPARE = 1 / 128

Piece = tuple[int, int, int]  # document, first id, number of ids

_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
           "ids binary")


class OpenWindows:
    """Open windows by remaining room; finds the tightest one for a length."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, room: int, window: int) -> None:
        self._windows[room].append(window)
        node = self._leaves + room
        while node:
            self._count[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the least room of at least ``length``."""
        node = self._leaves + length
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        while node:
            self._count[node] -= 1
            node >>= 1
        return room, self._windows[room].pop()


def split_window(window: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``length`` ids of a window, and the rest."""
    first: list[Piece] = []
    for at, (doc, start, size) in enumerate(window):
        if size > length:
            head = [(doc, start, length)] if length else []
            return first + head, [(doc, start + length, size - length), *window[at + 1:]]
        first.append((doc, start, size))
        length -= size
    return first, []


def pack(lengths: list[int], capacity: int = WINDOW) -> list[list[Piece]]:
    """Windows that hold each document's ids exactly once."""
    full = [[(doc, start, capacity)] for doc, n in enumerate(lengths)
            for start in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, doc) for doc, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    windows: list[list[Piece]] = []
    opened = OpenWindows(capacity)
    for size, doc in rests:
        room, at = opened.take_tightest(size) or (capacity, len(windows))
        if at == len(windows):
            windows.append([])
        windows[at].append((doc, lengths[doc] - size, size))
        opened.add(room - size, at)
    return full + top_up(windows, capacity)


def top_up(windows: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fill windows with much padding from the emptiest ones, which are cut for it.

    What is left at the end is cut at powers of two, lengths that need no padding.
    """
    filled = lambda window: sum(size for _, _, size in window)
    done = [w for w in windows if capacity - filled(w) <= capacity * SPARE]
    loose = sorted((w for w in windows if capacity - filled(w) > capacity * SPARE), key=filled)
    while len(loose) > 1:
        window = loose.pop()
        while len(loose) and filled(window) < capacity:
            head, rest = split_window(loose[0], capacity - filled(window))
            window = window + head
            if rest:
                loose[0] = rest
            else:
                loose.pop(0)
        (done if filled(window) == capacity else loose).append(window)
    for window in loose:
        while window:
            head, window = split_window(window, 1 << (filled(window).bit_length() - 1))
            done.append(head)
    return done


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_OF_DOCUMENT,
                   capacity: int = WINDOW) -> DataFrame:
    """Encode whole texts and pack their ids, ended by ``end_id``, into windows.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per
    piece: ``start`` counts the document's ids before it, ``offset`` those before
    it in its sequence, ``ids`` holds its ids as little-endian unsigned 32-bit
    integers. A null or empty text has only the end id; repeated rows are packed
    each time; an empty table gives no rows.
    """
    tokenizer = tokenizer or default_tokenizer()

    def rows(doc_ids: list, packed: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        windows = pack([len(x) // 4 for x in packed], capacity)
        columns: list[list] = [[] for _ in range(7)]
        for at, window in enumerate(windows):
            offset = 0
            for doc, start, size in window:
                piece = (doc_ids[doc], start, size, len(packed[doc]) // 4, first + at, offset,
                         packed[doc][4 * start:4 * (start + size)])
                for column, value in zip(columns, piece):
                    column.append(value)
                offset += size
        arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays(arrays, names=names), len(windows)

    def run(batches):
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        doc_ids, packed, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                part = batch.slice(at, ENCODED_AT_ONCE)
                doc_ids += part.column(0).to_pylist()
                new = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                packed += new
                size += sum(map(len, new)) // 4
                if size >= IDS_AT_ONCE:
                    found, n = rows(doc_ids, packed, sequence)
                    yield found
                    doc_ids, packed, size, sequence = [], [], 0, sequence + n
        if doc_ids:
            yield rows(doc_ids, packed, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(acyclic(run), _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids."""
    ship_package(spark)
    return (pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))
