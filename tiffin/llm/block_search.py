"""Nearest vectors by inner product: tiles of small integers first, doubles for what is left."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.components import staged
from tiffin.llm.vectors import matrix, usable

# Numbers in a block of vectors, and queries that are compared with a block at once.
BLOCK_NUMBERS = 1 << 19
QUERIES_AT_ONCE = 256
# Products of two bytes, so many at a time, have exact sums in single precision.
EXACT_SUM = 1024

FIELDS = ("ids", "codes", "scales", "errors", "vectors")


@dataclass(frozen=True)
class Block:
    """Vectors of equal length, each also as one scale times a byte per component.

    ``errors`` holds the distance between a vector and its bytes, ``lengths``
    that of the bytes from zero.
    """

    ids: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Block:
        scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(np.float64).tiny)
        codes = np.rint(vectors / scales[:, None])
        errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
        return cls(ids, codes.astype(np.int8), scales, errors, vectors)

    def row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in FIELDS}

    @classmethod
    def read(cls, row: dict[str, bytes]) -> Block:
        ids, scales, errors = (np.frombuffer(row[name], kind) for name, kind in
                               (("ids", "<i8"), ("scales", "<f8"), ("errors", "<f8")))
        return cls(ids, np.frombuffer(row["codes"], np.int8).reshape(len(ids), -1), scales, errors,
                   np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1))

    def lengths(self) -> np.ndarray:
        codes = self.codes.astype(np.float64)
        return np.sqrt((codes * codes).sum(axis=1)) * self.scales


def bounded_products(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of all pairs by their bytes, and how far these can be off.

    With x = x' + e and y = y' + f, the products x.y and x'.y' differ by at most
    |x| |f| + |e| |y'|.
    """
    width = a.codes.shape[1]
    products = np.zeros((len(a.ids), len(b.ids)))
    for k in range(0, width, EXACT_SUM):
        products += (a.codes[:, k:k + EXACT_SUM].astype(np.float32)
                     @ b.codes[:, k:k + EXACT_SUM].astype(np.float32).T)
    products *= a.scales[:, None]
    products *= b.scales
    norms, lengths = np.linalg.norm(a.vectors, axis=1), b.lengths()
    off = np.outer(norms, b.errors + 1e-12 * lengths) + np.outer(a.errors, lengths)
    return products, off


class Best:
    """The k nearest candidates so far of every query in a block, each in a heap."""

    def __init__(self, queries: Block, k: int) -> None:
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]

    def search(self, others: Block) -> None:
        """Compare all queries with a block and keep what is nearer than the k-th so far."""
        for first in range(0, len(self.heaps), QUERIES_AT_ONCE):
            part = slice(first, first + QUERIES_AT_ONCE)
            asked = Block(*(getattr(self.queries, x)[part] for x in FIELDS))
            products, off = bounded_products(asked, others)
            own = asked.ids[:, None] == others.ids
            products[own] = -np.inf
            # Of the k candidates with the highest lower bounds, none is below the k-th.
            least = (np.partition(products - off, -self.k, axis=1)[:, -self.k]
                     if len(others.ids) >= self.k else np.full(len(asked.ids), -np.inf))
            heaps = self.heaps[part]
            least = np.maximum(least, [x[0][0] if len(x) == self.k else -np.inf for x in heaps])
            left = (products + off >= least[:, None]) & ~own
            for query, heap, row in zip(asked.vectors, heaps, left, strict=True):
                some = np.flatnonzero(row)
                scores = (others.vectors[some] * query).sum(axis=1)
                names = others.ids[some]
                order = np.lexsort((names, -scores))[:self.k]
                for score, name in zip(scores[order].tolist(), names[order].tolist(), strict=True):
                    if len(heap) < self.k:
                        heapq.heappush(heap, (score, -name))
                    elif (score, -name) > heap[0]:
                        heapq.heapreplace(heap, (score, -name))
                    else:
                        break

    def rows(self) -> Iterator[pa.RecordBatch]:
        counts = [len(x) for x in self.heaps]
        if sum(counts):
            scores, names = zip(*(x for heap in self.heaps for x in heap), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(self.queries.ids, counts)), pa.array([-x for x in names]),
                 pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, longest: int) -> tuple[DataFrame, int]:
    """Vectors dealt into numbered blocks of about equal size, a row per block and length."""

    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_numpy()
        rows = []
        for size in np.unique(sizes).tolist():
            own = table.filter(pa.array(sizes == size))
            x = matrix(own.column("embedding"))
            rows.append({"block": own.column("block")[0].as_py(), "size": size}
                        | Block.of(own.column("vec_id").to_numpy(), x).row())
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("block", pa.int64()), ("size", pa.int32())]
            + [(x, pa.binary()) for x in FIELDS]))

    count = max(1, -(-vectors.count() * longest // BLOCK_NUMBERS))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    schema = "block long, size int, " + ", ".join(f"{x} binary" for x in FIELDS)
    return staged(dealt.groupBy("block").applyInArrow(pack, schema), "blocks"), count


def nearest_by_blocks(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for every query vector, nearest first.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Queries are the vectors whose id is divisible by ``every``; each is compared
    with all other vectors of its length. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score`` in double precision, ties to the smaller id, and
    fewer than k rows where there are fewer vectors. Null and zero vectors, those
    with null or non-finite components and those without an id take no part; of
    rows with the same id the smallest vector counts. An empty table gives an
    empty result.

    Queries and vectors are packed into blocks of a fixed size. Every pair of
    blocks is a row of its own that Spark deals to a task. There, products of
    single bytes bound all inner products from both sides, and only candidates
    that can be among the k nearest are computed in double precision. The bounds
    are strict, so nothing is lost.
    """
    known = staged(
        vectors.where(usable("embedding") & F.col("vec_id").isNotNull()
                      & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")), "vectors")
    longest = known.agg(F.max("size")).first()[0] or 1
    others, parts = _blocks(known, longest)
    asked, groups = _blocks(known.where(F.col("vec_id") % every == 0), longest)

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def side(prefix: str) -> list[Column]:
        return [F.col(x).alias(prefix + x) for x in FIELDS]

    pairs = (asked.select(F.col("block").alias("group"), "size", numbers(parts).alias("part"),
                          *side("q_"))
             .join(others.select(numbers(groups).alias("group"), "size",
                                 F.col("block").alias("part"), *side("v_")),
                   ["group", "size", "part"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, at = None, None
        for batch in batches:
            for row in (x for i in range(len(batch)) for x in batch.slice(i, 1).to_pylist()):
                if at != (row["group"], row["size"]):
                    if best:
                        yield from best.rows()
                    at = (row["group"], row["size"])
                    best = Best(Block.read({x[2:]: row[x] for x in row if x[:2] == "q_"}), k)
                best.search(Block.read({x[2:]: row[x] for x in row if x[:2] == "v_"}))
        if best:
            yield from best.rows()

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
