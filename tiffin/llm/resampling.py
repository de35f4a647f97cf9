"""Resample documents towards a target distribution of word sequences.

Every run of one to three words falls into a bucket by its CRC. The text is
scanned once: a running CRC is stored at every word end, and the CRC of any
run of words follows from the two stored values at its ends. Appending n bytes
to a text multiplies its CRC by x^(8n) modulo the CRC polynomial over GF(2)
before the CRC of those bytes is added, so shifting the earlier value by n
bytes and adding it again cancels everything before the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import text_slices
from tiffin.llm.components import staged
from tiffin.operators.ids import assign_dense_ids

LONGEST_RUN = 3
BUCKETS = 10_000

# Letters, digits and all bytes above 127 belong to words; A-Z become a-z, the rest blanks.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
               for c in range(256))


@lru_cache(maxsize=8)
def _shifts(digit: int) -> np.ndarray:
    """Tables that shift a CRC by k * 64**digit zero bytes, for k from 0 to 63.

    A shift is linear, so that of a 32-bit value is the sum of those of its bytes.
    """
    identity = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if digit:
        lower = _shifts(digit - 1)
        one = _looked_up(_looked_up(identity, lower[63]), lower[1])
    else:
        # A zero byte after a one-byte text; the two final complements cancel in the sum.
        zero = np.uint32(crc32(b"\0"))
        table = np.array([crc32(bytes([c])) for c in range(256)], np.uint32) ^ zero
        one = table[identity & 255] ^ (identity >> np.uint32(8))
    tables = [identity]
    while len(tables) < 64:
        tables.append(_looked_up(tables[-1], one))
    return np.array(tables)


def _looked_up(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][crcs & 255] ^ table[1][crcs >> np.uint32(8) & 255]
            ^ table[2][crcs >> np.uint32(16) & 255] ^ table[3][crcs >> np.uint32(24)])


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs after as many further zero bytes as ``lengths`` says, without their complements."""
    out, digit = crcs.copy(), 0
    while lengths.any():
        some = np.flatnonzero(lengths & 63)
        tables = _shifts(digit)
        k, c = lengths[some] & 63, out[some]
        out[some] = (tables[k, 0, c & 255] ^ tables[k, 1, c >> np.uint32(8) & 255]
                     ^ tables[k, 2, c >> np.uint32(16) & 255] ^ tables[k, 3, c >> np.uint32(24)])
        lengths, digit = lengths >> 6, digit + 1
    return out


def run_crcs(texts: list[bytes]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Word counts of texts, and the text and CRC of every run of words, shortest runs first.

    The words of a run are in lower case and joined by one space.
    """
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        found = text.translate(NORMAL).split()
        counts[k] = len(found)
        words += found
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(b" " + word, crc), initial=0),
                       np.uint32, len(words) + 1)
    # The value before a word includes the space in front of it.
    starts = shifted(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    places = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    before = places - np.diff(places, prepend=0) + 1
    owner = np.repeat(np.arange(len(texts)), counts)

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n in range(1, LONGEST_RUN + 1):
            first = np.arange(max(0, len(words) - n + 1))
            first = first[owner[first] == owner[first + n - 1]]
            last = first + n - 1
            crcs = ends[last + 1] ^ shifted(starts[first], places[last] - before[first])
            yield owner[first], crcs

    return counts, runs()


def _texts(column: pa.Array) -> Iterator[list[bytes]]:
    for part in text_slices(column):
        yield part.cast(pa.large_binary() if pa.types.is_large_string(part.type)
                        else pa.binary()).to_pylist()


def bucket_counts(docs: DataFrame) -> DataFrame:
    """How many runs of words of all texts fall into each bucket: ``bucket`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in _texts(batch.column("text")):
                for _, crcs in run_crcs(texts)[1]:
                    total += np.bincount(crcs % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the documents.

    Every bucket counts one more than it holds. Only one number per bucket
    comes to the driver.
    """
    found = np.zeros((2, BUCKETS))
    for side, table in enumerate((docs, target)):
        for row in bucket_counts(table).collect():
            found[side, row.bucket] = row.n
    (s, t), (all_s, all_t) = found, found.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (all_s + BUCKETS) / ((s + 1) * (all_t + BUCKETS))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             seed: int = 42) -> DataFrame:
    """Draw the share of documents whose word sequences resemble those of the target texts.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. A document's ``weight`` is the sum of the gains of its
    ``n_features`` runs of words. Noise that depends on the seed and the id
    alone is added to give ``score``, so that taking the highest scores draws
    documents without replacement in proportion to exp(weight / 1000). ``rank``
    counts the drawn ones from 1; it is null for the others.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    ties to the smaller id. Null and empty texts have no words and weight 0;
    a null id draws its noise as an empty one; repeated rows are documents of
    their own. Empty tables give no gains or no rows.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in _texts(batch.column("text")):
                counts, runs = run_crcs(texts)
                features, weight = np.zeros(len(texts)), np.zeros(len(texts))
                for owner, crcs in runs:
                    features += np.bincount(owner, minlength=len(texts))
                    weight += np.bincount(owner, gains.value[crcs % BUCKETS], len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(counts),
                     pa.array(features.astype(np.int64)), pa.array(weight.astype(np.int64))],
                    ["doc_id", "n_words", "n_features", "weight"])
                first += len(texts)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))
    scored = staged(
        docs.select("doc_id", "text")
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
        .select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                (F.col("n_words") < least_words).alias("short")), "weights")
    taken = scored.where("NOT short").count() * percent // 100
    ranked = assign_dense_ids(scored.withColumn("low", -F.col("score")),
                              ["short", "low", "doc_id", "n_features"], "place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= taken, F.col("place")).alias("rank"))
