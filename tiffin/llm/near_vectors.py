"""All pairs of near-duplicate embeddings by dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components, staged
from tiffin.llm.vectors import matrix, usable

CELL_VECTORS = 4096
MOST_CELLS = 1024
BLOCK_VECTORS = 2048
RADII = (1.0, 0.5, 0.25)
# Allowance for rounding in distances; links themselves are decided by the cosine.
SLACK = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two matrices of unit vectors."""
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


@dataclass(frozen=True)
class Level:
    """Nodes of one tree level: the centre, covering radius and members of each."""

    centres: np.ndarray
    radius: np.ndarray
    members: list[np.ndarray]


def cover_tree(x: np.ndarray) -> list[Level]:
    """Nested levels with halving radii over unit vectors, from coarse to fine.

    A node holds the vectors within its level's radius of its centre that no
    earlier node of the same parent took. Its covering radius is the distance
    of the farthest one.
    """
    levels: list[Level] = []
    groups = [np.arange(len(x))]
    for limit in RADII:
        centres, radius, members = [], [], []
        for rest in groups:
            left = x[rest]
            while len(rest):
                far = distances(left[:1], left)[0] if len(rest) > 1 else np.zeros(1)
                far[0] = 0.0
                own = far <= limit
                centres.append(rest[0])
                radius.append(far[own].max())
                members.append(rest[own])
                if len(members[-1]) == 1:
                    rest, left = rest[1:], left[1:]
                else:
                    rest, left = rest[~own], left[~own]
        levels.append(Level(np.array(centres, int), np.array(radius), members))
        groups = members
    return levels


def children(levels: list[Level], k: int) -> list[np.ndarray]:
    """The nodes of level k + 1 below every node of level k."""
    ends = np.cumsum([len(m) for m in levels[k].members])
    fine = np.cumsum([0, *(len(m) for m in levels[k + 1].members)])[:-1]
    return np.split(np.arange(len(fine)), np.searchsorted(fine, ends[:-1]))


def partners(pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The second nodes of all pairs, for each first node."""
    if len(pairs):
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        first, at = np.unique(pairs[:, 0], return_index=True)
        yield from zip(first.tolist(), np.split(pairs[:, 1], at[1:]), strict=True)


def close_pairs(x: np.ndarray, y: np.ndarray, cosine: float,
                same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Descend two cover trees together; yield members of close nodes and which of them link.

    A pair of nodes is dropped when their centres are farther apart than both
    covering radii and the wanted distance together, as then no members can link.
    """
    reach = np.sqrt(2.0 - 2.0 * cosine) + SLACK
    one = cover_tree(x)
    two = one if same else cover_tree(y)
    far = distances(x[one[0].centres], y[two[0].centres])
    pairs = np.argwhere(far <= one[0].radius[:, None] + two[0].radius[None, :] + reach)
    for k in range(1, len(RADII)):
        below_one, below_two = children(one, k - 1), children(two, k - 1)
        found = []
        for a, others in partners(pairs):
            i, j = below_one[a], np.concatenate([below_two[b] for b in others])
            far = distances(x[one[k].centres[i]], y[two[k].centres[j]])
            near = np.argwhere(far <= one[k].radius[i][:, None] + two[k].radius[j][None, :] + reach)
            found.append(np.column_stack([i[near[:, 0]], j[near[:, 1]]]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), int)
    for a, others in partners(pairs):
        i, j = one[-1].members[a], np.concatenate([two[-1].members[b] for b in others])
        yield i, j, x[i] @ y[j].T >= cosine


def linked_groups(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member of every item's group under the links a-b."""
    group = np.arange(count)
    while True:
        least = group.copy()
        np.minimum.at(least, a, group[b])
        np.minimum.at(least, b, group[a])
        least = least[least]
        if (least == group).all():
            return group
        group = least


def block_links(table: pa.Table, cosine: float, same: bool) -> pa.Table:
    """Links within one block of vectors (``same``), or between the two blocks of a task.

    Only vectors within reach of the other block come to a task, so one of two
    blocks may be absent; then there are no links. Returns for each vector how
    many vectors it links with here (copies included) and the first vector of
    its group.
    """
    names, copies = (table.column(c).to_numpy() for c in ("least", "copies"))
    x = matrix(table.column("unit"))
    first = table.column("first").to_numpy(zero_copy_only=False).astype(bool)
    one = np.flatnonzero(first)
    two = one if same else np.flatnonzero(~first)
    links, a, b = np.zeros(len(names), np.int64), [np.zeros(0, int)], [np.zeros(0, int)]
    for i, j, linked in close_pairs(x[one], x[two], cosine, same) if len(two) and len(one) else ():
        i, j = one[i], two[j]
        if same:
            linked = linked & (i[:, None] != j[None, :])
        links[i] += linked @ copies[j]
        if not same:
            links[j] += copies[i] @ linked
        left, right = np.nonzero(linked)
        a.append(i[left])
        b.append(j[right])
    group = linked_groups(len(names), np.concatenate(a), np.concatenate(b))
    return pa.table({"least": names, "links": links, "root": names[group]})


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link all embeddings of equal label whose cosine reaches a threshold.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored. Returns per row ``vec_id``, ``n_links`` (how many other
    vectors it links with), ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether that is the vector itself). Vectors without
    an id or a label, null or zero ones, and those with null or non-finite
    components link with nothing, and neither do vectors of unequal length. A
    repeated row counts once.

    Equal vectors are merged first. The top level of the tree is shared: up to
    1,024 sampled centres, one for about 4,096 vectors, split the vectors into
    cells, and a vector meets another cell only if it lies within that cell's
    covering radius and the link distance. Large cells are dealt into blocks;
    each task descends the trees of two blocks.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))
    key = ["label", "size", "one", "two"]
    keyed = vectors.select(
        "vec_id", "label", "embedding", F.size("embedding").alias("size"),
        F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two"),
        (usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .alias("usable")).withColumn("usable", F.when(F.col("usable"), norm > 0).otherwise(False))
    classes = staged(
        keyed.where("usable").dropDuplicates(["vec_id", *key]).groupBy(*key)
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"),
             F.first("embedding").alias("embedding"))
        .withColumn("unit", F.transform("embedding", lambda x: x.cast("double") / norm))
        .drop("embedding"), "vectors")
    sampled = (classes.where(F.pmod(F.xxhash64("least"), F.lit(CELL_VECTORS)) == 0)
               .orderBy(F.xxhash64("least")).limit(MOST_CELLS).select("label", "size", "unit")
               .collect())
    centres: dict[tuple, tuple[list[int], np.ndarray]] = {}
    for group in {(r["label"], r["size"]) for r in sampled}:
        own = [k for k, r in enumerate(sampled) if (r["label"], r["size"]) == group]
        centres[group] = own, np.array([sampled[k]["unit"] for k in own])
    reach = float(np.sqrt(2.0 - 2.0 * cosine)) + SLACK

    def assigned(radii: dict[int, float] | None) -> DataFrame:
        """Every vector with its cell; once radii are known, also with the cells it may link to."""
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = []
                for row in zip(*(batch.column(c).to_pylist() for c in ("label", "size", "unit")),
                               strict=True):
                    numbers, at = centres.get(row[:2], ([], None))
                    if not numbers:
                        cells.append((-1, 0.0, [-1]))
                        continue
                    far = distances(np.array([row[2]]), at)[0]
                    home = int(far.argmin())
                    near = {numbers[home], *(c for c, d in zip(numbers, far, strict=True)
                                             if d <= (radii or {}).get(c, 0.0) + reach)}
                    cells.append((numbers[home], float(far[home]), sorted(near)))
                cell, far, near = zip(*cells, strict=True) if cells else [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell, pa.int32()), pa.array(far, pa.float64()),
                     pa.array(near, pa.list_(pa.int32()))],
                    [*batch.schema.names, "cell", "far", "near"])

        kept = classes.select("label", "size", "least", "copies", "unit")
        label = dict(kept.dtypes)["label"]
        return kept.mapInArrow(assign, f"label {label}, size int, least long, copies long, "
                                       "unit array<double>, cell int, far double, near array<int>")

    radii = {r["cell"]: r["far"] for r in assigned(None).where("cell >= 0").groupBy("cell")
             .agg(F.max("far").alias("far")).collect()} if sampled else {}
    cells = staged(assigned(radii), "cells")
    blocks = cells.groupBy("label", "size", "cell").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))

    def block(of: str) -> F.Column:
        return F.pmod(F.xxhash64("least"), F.col(of)).cast("int")

    own = F.struct(F.col("cell"), F.col("block"))
    other = F.struct(F.col("other").alias("cell"), F.col("to").cast("int").alias("block"))
    tasks = (cells.join(blocks, ["label", "size", "cell"]).withColumn("block", block("blocks"))
             .drop("blocks").withColumn("other", F.explode("near"))
             .join(blocks.withColumnRenamed("cell", "other"), ["label", "size", "other"])
             .withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("label", "size", F.least(own, other).alias("i"),
                     F.greatest(own, other).alias("j"), (own <= other).alias("first"),
                     "least", "copies", "unit"))
    found = staged(tasks.groupBy("label", "size", "i", "j").applyInArrow(
        lambda key, table: block_links(table, cosine, key[2] == key[3]), "least long, links long, root long"), "found")
    groups = connected_components(found.select(F.col("least").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("least").agg(F.sum("links").alias("links"))
    results = (classes.join(totals, "least")
               .join(groups.withColumnRenamed("node", "least"), "least", "left")
               .select(*key, (F.col("links") + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "least").alias("component"),
                       F.lit(True).alias("usable")))
    component = F.coalesce("component", "vec_id")
    return (keyed.drop("embedding").join(results, [*key, "usable"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
