"""Exact search for the highest inner products with a pivot table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.components import staged
from tiffin.llm.vectors import matrix, usable

PIVOTS = 24
PIVOT_SAMPLE = 2048
# Numbers in a block of vectors, and queries that are compared with some of them at once.
BLOCK_NUMBERS = 1 << 19
QUERIES_AT_ONCE = 512
# Sums of integers are exact in single precision up to here.
EXACT_SUM = 1 << 24


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors of a sample that lie far from each other, each the farthest from those before."""
    chosen = [0]
    far = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


@dataclass(frozen=True)
class Block:
    """Integer vectors of equal length with their distances to the pivots.

    Vectors with the same nearest pivot lie side by side.
    """

    ids: np.ndarray
    vectors: np.ndarray
    far: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> Block:
        far = np.sqrt(np.maximum(0, (vectors * vectors).sum(1)[:, None]
                                 + (pivots * pivots).sum(1) - 2 * (vectors @ pivots.T)))
        order = np.argsort(far.argmin(axis=1), kind="stable")
        return cls(ids[order], vectors[order], far[order])

    def row(self) -> dict[str, bytes]:
        with np.errstate(over="ignore"):
            short = self.vectors.astype(np.float32)
        return {"ids": self.ids.tobytes(), "far": self.far.tobytes(),
                "vectors": (short if (short == self.vectors).all() else self.vectors).tobytes()}

    @classmethod
    def read(cls, row: dict[str, bytes], size: int) -> Block:
        ids = np.frombuffer(row["ids"], np.int64)
        short = len(row["vectors"]) == 4 * size * len(ids)
        return cls(ids, np.frombuffer(row["vectors"], np.float32 if short else np.float64)
                   .reshape(len(ids), size), np.frombuffer(row["far"]).reshape(len(ids), -1))

    def squares(self) -> np.ndarray:
        return np.square(self.vectors, dtype=np.float64).sum(axis=1)

    def cells(self) -> list[slice]:
        """The stretches of vectors that share their nearest pivot."""
        ends = np.flatnonzero(np.diff(self.far.argmin(axis=1))) + 1
        return [slice(a, b) for a, b in zip([0, *ends], [*ends, len(self.ids)], strict=True)]


class Candidates:
    """The k best candidates so far of every query in a block, best first."""

    def __init__(self, queries: Block, k: int) -> None:
        self.queries, self.k, self.squares = queries, k, queries.squares()
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.names = np.zeros((len(queries.ids), k), np.int64)

    def search(self, others: Block) -> None:
        """Compare the queries with those vectors of a block whose bounds can win.

        The distance between a query and the vectors around a pivot is at least
        the gap between its distance to any pivot and theirs. With the lengths
        this bounds their inner products from above.
        """
        squares = others.squares()
        exact = np.sqrt(self.squares.max() * squares.max()) <= EXACT_SUM
        kind = np.float32 if exact else np.float64
        queries, vectors = (x.vectors.astype(kind, copy=False) for x in (self.queries, others))
        for cell in others.cells():
            low, high = others.far[cell].min(axis=0), others.far[cell].max(axis=0)
            gap = np.maximum(low - self.queries.far, self.queries.far - high).max(axis=1)
            lengths = self.squares + squares[cell].max()
            # The margin covers rounding in the distances.
            bound = (lengths - np.square(np.maximum(gap, 0))) / 2 + 1e-6 * lengths
            left = np.flatnonzero(bound >= self.scores[:, -1])
            for first in range(0, len(left), QUERIES_AT_ONCE):
                some = left[first:first + QUERIES_AT_ONCE]
                self._keep(some, queries[some] @ vectors[cell].T, others.ids[cell])

    def _keep(self, some: np.ndarray, products: np.ndarray, names: np.ndarray) -> None:
        least = self.scores[some, -1]
        if len(names) > self.k and np.isneginf(least).any():
            # One more than k, as a query may be among the vectors itself.
            least = np.maximum(least, np.partition(products, -self.k - 1, axis=1)[:, -self.k - 1])
        at, found = np.nonzero(products >= least[:, None].astype(products.dtype))
        other = self.queries.ids[some[at]] != names[found]
        at, found = at[other], found[other]
        if not len(at):
            return
        changed = np.unique(at)
        rows = np.concatenate([np.repeat(changed, self.k), at])
        scores = np.concatenate([self.scores[some[changed]].ravel(), products[at, found]])
        ids = np.concatenate([self.names[some[changed]].ravel(), names[found]])
        order = np.lexsort((ids, -scores, rows))
        starts = np.searchsorted(rows[order], changed)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[some[changed]], self.names[some[changed]] = scores[best], ids[best]

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The candidates kept for every query."""
        found = self.scores > -np.inf
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.queries.ids, found.sum(axis=1))), pa.array(self.names[found]),
             pa.array(self.scores[found].astype(np.int64))], ["query_id", "vec_id", "score"])


def packed_blocks(vectors: DataFrame, pivots: dict[int, np.ndarray], blocks: int) -> DataFrame:
    """Vectors dealt into blocks, with their distances to the pivots of their length.

    A row holds the vectors of one block and length.
    """
    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_numpy()
        rows = []
        for size in np.unique(sizes).tolist():
            own = table.filter(pa.array(sizes == size))
            x = np.floor(256 * matrix(own.column("embedding")))
            # Without a sampled vector of this length, zero is the only pivot.
            at = pivots.get(size, np.zeros((1, size)))
            rows.append({"block": own.column("block")[0].as_py(), "size": size}
                        | Block.of(own.column("vec_id").to_numpy(), x, at).row())
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("block", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()),
             ("vectors", pa.binary()), ("far", pa.binary())]))

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(
        pack, "block long, size int, ids binary, vectors binary, far binary")


def highest_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k vectors with the highest integer inner product for every query vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Each component x counts as floor(256 x). Queries are the vectors whose id
    is divisible by ``every``; a query is compared with all other vectors of its
    length. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    ties to the smaller id, fewer than k rows where there are fewer vectors.
    Vectors without an id, null ones and those with null or non-finite components
    take no part; of rows with the same id the smallest vector counts. An empty
    table gives an empty result.

    Distances to two dozen pivots, chosen from 2,048 sampled vectors, are
    computed once for all vectors and stored. Queries and vectors are packed into
    blocks of a fixed size, and every pair of blocks is a row that Spark deals to
    a task. There, the distances rule out the vectors around a pivot together,
    and what is left is multiplied as matrices. A task keeps its k best per query,
    and these meet at the end.
    """
    spark = vectors.sparkSession
    known = (vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .withColumn("size", F.size("embedding")))
    known = staged(known, "vectors")
    sample: dict[int, list] = {}
    for row in (known.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE)
                .select("size", "embedding").collect()):
        sample.setdefault(row["size"], []).append(row["embedding"])
    pivots = {size: choose_pivots(np.floor(256 * np.array(own, np.float64)))
              for size, own in sample.items()}
    queries = known.where(F.col("vec_id") % every == 0)
    longest = known.agg(F.max("size")).first()[0] or 1
    parts, groups = (max(1, -(-x.count() * longest // BLOCK_NUMBERS)) for x in (known, queries))
    others = staged(packed_blocks(known, pivots, parts), "pivot-table")
    asked = staged(packed_blocks(queries, pivots, groups), "queries")

    def numbers(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    content = F.struct("ids", "vectors", "far")
    pairs = (asked.select("size", F.col("block").alias("group"), numbers(parts).alias("part"),
                          content.alias("asked"))
             .join(others.select("size", numbers(groups).alias("group"),
                                 F.col("block").alias("part"), content.alias("others")),
                   ["size", "group", "part"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best so far of the queries at hand; later blocks of a task have to beat them.
        at, best = None, None
        for row in (x for b in batches for i in range(len(b)) for x in b.slice(i, 1).to_pylist()):
            if at != (row["size"], row["group"]):
                if best:
                    yield from best.rows()
                at = (row["size"], row["group"])
                best = Candidates(Block.read(row["asked"], row["size"]), k)
            best.search(Block.read(row["others"], row["size"]))
        if best:
            yield from best.rows()

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
