"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.tokens import encoder

BLOCK_IDS = 1 << 20
ROWS_AT_ONCE = 256
SELECT_EVERY = 256
BLOCKS = ("part int, block int, before long, n_ids long, id_bytes int, ids binary, "
          "doc_ids array<long>, low_bits int, low binary, high binary, marks binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence in about 2 + log2(largest / count) bits per value.

    The lower ``low_bits`` bits of every value are stored as they are; the
    upper parts are the positions of ones in ``high``. ``marks`` holds the
    position of every 256th one, so that reading a value scans only a short stretch.
    """

    low_bits: int
    low: bytes
    high: bytes
    marks: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        low_bits = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(),
                   ones[::SELECT_EVERY].astype("<u4").tobytes())

    def select(self, first: int, count: int = 1) -> np.ndarray:
        """The values at ``first`` and the places after it."""
        marks = np.frombuffer(self.marks, "<u4")
        mark, stop = first // SELECT_EVERY, (first + count - 1) // SELECT_EVERY + 1
        start = int(marks[mark])
        end = int(marks[stop]) // 8 + 1 if stop < len(marks) else len(self.high)
        bits = np.frombuffer(self.high, np.uint8)[start // 8:end]
        ones = np.flatnonzero(np.unpackbits(bits, bitorder="little")) + start // 8 * 8
        ones = ones[ones >= start][first % SELECT_EVERY:][:count]
        upper = ones - np.arange(first, first + count)
        at = first * self.low_bits
        low = np.unpackbits(np.frombuffer(self.low, np.uint8)[
            at // 8:(at + count * self.low_bits + 7) // 8], bitorder="little")
        low = low[at % 8:at % 8 + count * self.low_bits].reshape(count, self.low_bits)
        return (upper << self.low_bits) + (low.astype(np.int64) << np.arange(self.low_bits)).sum(1)


def write_id_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Tokenize all documents and write their ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, null and
    empty texts give the end id alone, and repeated rows are written again
    (a null ``doc_id`` comes first). ``path`` must be a new folder. It receives
    Parquet files whose rows are blocks of about a million ids: the ids as one
    little-endian array (two bytes each if all fit), the document ids, and the
    end of every document as an Elias-Fano sequence. ``before`` counts the ids
    of the same file part before the block.
    """
    text = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder(text.value), TaskContext.get().partitionId()
        ids: list[bytes] = []
        names: list[int | None] = []
        block = before = held = 0

        def written() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            data = np.frombuffer(b"".join(ids), "<u4")
            kind = "<u2" if data.max() < 1 << 16 else "<u4"
            bounds = EliasFano.encode(ends)
            row = {"part": part, "block": block, "before": before, "n_ids": len(data),
                   "id_bytes": int(kind[-1]), "ids": data.astype(kind).tobytes(),
                   "doc_ids": names, "low_bits": bounds.low_bits, "low": bounds.low,
                   "high": bounds.high, "marks": bounds.marks}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()),
                ("doc_ids", pa.list_(pa.int64())), ("low_bits", pa.int32()),
                ("low", pa.binary()), ("high", pa.binary()), ("marks", pa.binary())]))

        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                found = tokens.encode(rows.column("text").to_pylist())
                for doc, own in zip(rows.column("doc_id").to_pylist(), found, strict=True):
                    ids.append(own + end)
                    names.append(doc)
                    held += len(own) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield written()
                        block, before, held = block + 1, before + held, 0
                        ids, names = [], []
        if ids:
            yield written()

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(path))


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of id files back.

    Returns per document ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit, with the end
    id). The offset of each file part is a running sum over one row per part.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n"))
                         .alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (x for k in range(len(batch)) for x in batch.slice(k, 1).to_pylist()):
                count = len(row["doc_ids"])
                bounds = EliasFano(row["low_bits"], row["low"], row["high"], row["marks"])
                ends = bounds.select(0, count)
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["part_start"] + row["before"], pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)],
                             pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    # One row per file part, so the blocks stay where they are read.
    return blocks.join(F.broadcast(parts), "part").mapInArrow(documents, DOCUMENTS)
