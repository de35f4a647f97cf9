"""Pack tokenized documents into fixed-length training sequences of balanced cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tiffin.llm.tokens import encoder

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
ID_BYTES = 4
POOL = 4096
ROWS_AT_ONCE = 1024


def attention_cost(length: int, capacity: int) -> float:
    """Estimated cost of a piece: linear layers plus attention within the piece."""
    return length + length * length / capacity


def balanced(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces shorter than ``capacity`` in as few sequences as hold them.

    Longest first, each piece goes to the cheapest sequence with room for all
    of it. Pieces that fit nowhere whole are cut at the end and fill the gaps,
    so all sequences together hold less padding than one sequence. Returns
    (piece, start within the piece, length, sequence, offset).
    """
    count = -(-sum(lengths) // capacity)
    open_by_room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    open_by_room[capacity] = [(0.0, s) for s in range(count)]
    cheapest = np.full(capacity + 1, np.inf)
    cheapest[capacity] = 0.0 if count else np.inf
    placed = []

    def place(piece: int, start: int, length: int, room: int) -> None:
        cost, sequence = heapq.heappop(open_by_room[room])
        cheapest[room] = open_by_room[room][0][0] if open_by_room[room] else np.inf
        placed.append((piece, start, length, sequence, capacity - room))
        left = room - length
        if left:
            heapq.heappush(open_by_room[left],
                           (cost + attention_cost(length, capacity), sequence))
            cheapest[left] = open_by_room[left][0][0]

    uncut = []
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room = lengths[piece] + int(np.argmin(cheapest[lengths[piece]:]))
        if np.isfinite(cheapest[room]):
            place(piece, 0, lengths[piece], room)
        else:
            uncut.append(piece)
    for piece in uncut:
        start = 0
        while start < lengths[piece]:
            room = int(np.argmin(cheapest))
            length = min(lengths[piece] - start, room)
            place(piece, start, length, room)
            start += length
    return placed


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0,
                   capacity: int = 1024) -> DataFrame:
    """Tokenize all documents and cut and pack them into sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``definition`` is the content of a tokenizer file. Every document becomes
    its ids followed by ``end_id``; a null or empty text is that id alone.
    Returns one row per piece: its document, the document's ids before it,
    its length and ids (little-endian unsigned 32-bit), the document's length,
    its sequence and its place there. Each row of ``docs`` is packed, repeated
    ones too; an empty table gives an empty result.

    Whole sequences are cut off long documents first. What remains is pooled,
    a few thousand documents at a time, within the task that read them:
    nothing is shuffled, and a pool leaves less than one sequence of padding.
    """
    text = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    size = capacity * ID_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(text.value)
        sequence = TaskContext.get().partitionId() << 32
        pool: list[tuple[int | None, int, int, bytes]] = []
        rows: list[tuple] = []

        def packed() -> None:
            nonlocal sequence
            found = balanced([len(x[3]) // ID_BYTES for x in pool], capacity)
            for piece, start, length, at, offset in found:
                doc, before, total, ids = pool[piece]
                rows.append((doc, before + start, length,
                             ids[start * ID_BYTES:(start + length) * ID_BYTES], total,
                             sequence + at, offset))
            sequence += 1 + max((x[3] for x in found), default=-1)
            pool.clear()

        def written(least: int) -> Iterator[pa.RecordBatch]:
            while len(rows) >= least:
                part = rows[:ROWS_AT_ONCE]
                del rows[:ROWS_AT_ONCE]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.binary() if k == 3 else pa.int64())
                     for k, x in enumerate(zip(*part, strict=True))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids_of = tokens.encode(part.column("text").to_pylist())
                for doc, ids in zip(part.column("doc_id").to_pylist(), ids_of, strict=True):
                    ids += end
                    total, whole = len(ids) // ID_BYTES, len(ids) // size
                    for k in range(whole):
                        rows.append((doc, k * capacity, capacity, ids[k * size:(k + 1) * size],
                                     total, sequence, 0))
                        sequence += 1
                    if len(ids) > whole * size:
                        pool.append((doc, whole * capacity, total, ids[whole * size:]))
                    if len(pool) == POOL:
                        packed()
                    yield from written(ROWS_AT_ONCE)
        packed()
        yield from written(1)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
