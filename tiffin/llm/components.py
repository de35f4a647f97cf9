"""Tables staged on shared storage, and connected components of a link table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import checkpoint_dir

FREQUENT_KEYS = 1000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the shared checkpoint folder and read it back.

    Later steps then reread the files instead of computing the plan again,
    and an executor that is lost takes nothing with it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join rows with the one row of ``table`` for their key, however frequent a key is.

    ``table`` counts in its column ``n`` the rows of every key. Its 1,000 most
    frequent keys go to all tasks, so their rows stay where they are; only the
    others are shuffled by key. Drops ``n``; rows without a match go.
    """
    frequent = F.broadcast(table.orderBy(F.desc("n"), key).limit(FREQUENT_KEYS))
    return (rows.join(frequent, key)
            .union(rows.join(frequent, key, "left_anti").join(table, key)).drop("n"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``; repeated links, links in
    both directions and links of a node to itself change nothing, and rows
    with a null are ignored. Returns ``node`` and ``component``, one row per
    node linked with another one; an empty table gives an empty result.

    Alternates the large-star and small-star steps: every node hands its
    larger, then its smaller neighbours to the smallest one it knows, until
    each component is a star around its smallest id. The number of rounds
    grows with the logarithm of the longest chain. Links of a node with very
    many of them are not gathered in one place.
    """
    def stars(edges: DataFrame) -> tuple[DataFrame, tuple]:
        written = staged(edges.distinct(), "links")
        return written, tuple(written.agg(
            F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())

    def with_least(edges: DataFrame) -> DataFrame:
        return spread_join(edges, edges.groupBy("node").agg(
            F.least(F.min("low"), "node").alias("least"), F.count("*").alias("n")), "node")

    edges, before = stars(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                     F.least("a", "b").alias("low")))
    while True:
        large = staged(with_least(edges.union(edges.select("low", "node"))).where("low > node")
                       .select(F.col("low").alias("node"), F.col("least").alias("low"))
                       .distinct(), "large-stars")
        small = with_least(large).select(
            F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low"))
            .alias("node"), F.col("least").alias("low"))
        edges, after = stars(small)
        if after == before:
            break
        before = after
    return (edges.select("node", F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))
