"""Find stretches of text that repeat the same words over and over.

A run with period q and at least four periods holds, for the power of two B
with B <= q < 2B, a whole block of B words that occurs again q words later.
Blocks of each such size are therefore compared with the 2B words after them.
The sum of squared differences between a block and every place of its window
is a convolution, computed exactly with a number-theoretic transform; where it
is zero, the distance is a candidate period, and the run is extended from there
by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiffin.llm.batches import text_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4

# A prime of the form 15 * 2**27 + 1, and a generator of its multiplicative group.
PRIME = np.uint64(2_013_265_921)
GENERATOR = 31
# Words become numbers below this, so that sums of squares stay below the prime for blocks
# of up to 30,000 words. Beyond that, extending the run sorts out false zeros.
CODES = 256
VALUES_AT_ONCE = 1 << 18

RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


@lru_cache(maxsize=64)
def _roots(size: int, backward: bool) -> np.ndarray:
    """The first half of all powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (int(PRIME) - 1) // size * (-1 if backward else 1), int(PRIME))
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), int(PRIME)))
                                 % PRIME])
    return powers


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    rows, size = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([(a + b) % PRIME, (a + PRIME - b) * _roots(2 * half, False) % PRIME], axis=2)
        half //= 2
    return x.reshape(rows, size)


def transform_back(x: np.ndarray) -> np.ndarray:
    """Inverse of ``transform``."""
    rows, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        x = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], axis=2)
        half *= 2
    return x.reshape(rows, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Where blocks of ``size`` codes occur again ``size`` to 2 * ``size`` - 1 places later.

    Returns rows of block start and distance. ``codes`` must go on for three
    times the size after each start.
    """
    found = [np.zeros((0, 2), np.int64)]
    at_once = max(1, VALUES_AT_ONCE // size)
    for k in range(0, len(starts), at_once):
        some = starts[k:k + at_once]
        block = codes[some[:, None] + np.arange(size)]
        window = codes[some[:, None] + np.arange(size, 3 * size)]
        # Turned round, the block's transform gives the sums of products at every place.
        turned = np.zeros_like(window)
        turned[:, 0], turned[:, size + 1:] = block[:, 0], block[:, :0:-1]
        products = transform_back(transform(turned) * transform(window) % PRIME)[:, :size]
        squares = np.cumsum(window * window, axis=1)
        squares = squares[:, size - 1:-1] - squares[:, :size] + window[:, :size] ** 2
        own = (block * block).sum(axis=1, keepdims=True)
        row, place = np.nonzero((squares + own) % PRIME == 2 * products % PRIME)
        found.append(np.stack([some[row], place + size], axis=1))
    return np.concatenate(found)


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two sequences agree."""
    done, step, least = 0, 64, min(len(a), len(b))
    while done < least:
        end = min(done + step, least)
        differ = np.flatnonzero(a[done:end] != b[done:end])
        if differ.size:
            return done + int(differ[0])
        done, step = end, 2 * step
    return done


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as (start, length, period), in order.

    ``longest`` bounds the length of a run. Only blocks whose every word occurs
    again soon enough are compared, and none that lies deep inside a run with
    a shorter period: there, only multiples of that period can be found.
    """
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gaps = np.full(len(words), len(words))
    gaps[order[:-1][again]] = np.diff(order)[again]
    reach, shortest = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    runs: dict[tuple[int, int], int] = {}
    size = 1
    while size * LEAST_PERIODS <= longest:
        starts = np.flatnonzero(gaps < 2 * size) * size
        starts = starts[reach[starts] < starts + 3 * size]
        if len(starts):
            codes = np.concatenate([words % CODES, np.zeros(3 * size, np.int64)])
            seeds = occurrences(codes.astype(np.uint64), starts, size)
            start, distance = seeds[np.lexsort(seeds.T)].T
            new = ((start + distance + size <= len(words))
                   & ~((reach[start] >= start + distance + size)
                       & (distance % shortest[start] == 0)))
            before = (0, 0)
            for a, d in zip(start[new].tolist(), distance[new].tolist(), strict=True):
                if before[0] == d and a < before[1]:
                    continue
                end = a + _same(words[a:], words[a + d:])
                first = a - _same(words[:a][::-1], words[:a + d][::-1])
                before = (d, end)
                if end + d - first >= max(LEAST_WORDS, LEAST_PERIODS * d):
                    runs.setdefault((first, end + d), d)
                    inside = np.arange(first, end + d)
                    inside = inside[reach[inside] < end + d]
                    reach[inside], shortest[inside] = end + d, d
        whole = len(gaps) // 2 * 2
        gaps = np.maximum(gaps[:whole:2], gaps[1:whole:2])
        size *= 2
    return sorted((a, b - a, d) for (a, b), d in runs.items())


def _collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and its words without the repeats."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    owner = pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")
    words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    counts = np.bincount(owner, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    # A number of its own after every text keeps runs apart.
    numbers = -1 - np.arange(len(words) + len(texts))
    places = np.arange(len(words)) + owner
    numbers[places] = words.dictionary_encode().indices.to_numpy()
    heads = firsts + np.arange(len(texts))
    runs = find_runs(numbers, int(counts.max(initial=0)))
    start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
    text = np.searchsorted(heads, start, side="right") - 1
    kept = np.ones(len(numbers), bool)
    for a, n, q in runs:
        kept[a + q:a + n] = False
    kept = kept[places]
    left = np.bincount(owner[kept], minlength=len(texts))

    def lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)

    found = pa.StructArray.from_arrays(
        [pa.array(start - heads[text]), pa.array(length), pa.array(period)],
        ["start", "length", "period"])
    return (lists(found, np.bincount(text, minlength=len(texts))),
            pc.binary_join(lists(words.filter(pa.array(kept)), left), " "))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text, and the text with each run cut to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A run is
    a stretch of words with a smallest period q (words q apart are the same),
    at least four periods and six words long, which no neighbouring word
    extends. ``runs`` lists them by start, then period; words count from 0 and
    end at ASCII white space. ``collapsed`` joins with single spaces the words
    that are left when each run keeps its first period only.

    Every row gives one row, repeated ones too. Null and empty texts have no
    runs and an empty ``collapsed``. A text is searched within one task, in
    time that grows a little faster than its length.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), *_collapsed(texts)],
                    ["doc_id", "runs", "collapsed"])
                first += len(texts)

    return docs.select("doc_id", "text").mapInArrow(search, RESULT)
