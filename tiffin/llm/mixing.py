"""Mix document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
SIZE_STEPS = 16
SALTS = 256


def n_words(text: str = "text") -> F.Column:
    """Number of words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most_copies: int = 3) -> DataFrame:
    """Share the total size among the sources by weight, within ``most_copies`` times their own.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources take
    the weights in turn, by code point with null last. What a full source
    cannot take goes to the others by weight. With the sources in the order in
    which they fill up, the share per weight after filling the first k is a
    quotient of running sums, and the first k that fills no further source
    is the answer. Adds ``target``.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    rising = Window.orderBy("_full", "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    limits = (sizes.withColumn("_weight", weight.cast("double"))
              .withColumn("_limit", F.col("source_size") * float(most_copies))
              .withColumn("_full", F.col("_limit") / F.col("_weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("_limit").over(before), F.lit(0.0))
    unfilled = F.sum("_weight").over(everything) - F.coalesce(
        F.sum("_weight").over(before), F.lit(0.0))
    share = F.min(F.when(F.col("_share") <= F.col("_full"), F.struct("_full", "_share"))
                  ).over(everything)["_share"]
    return (limits.withColumn("_share", left / unfilled)
            .withColumn("target", F.least("_limit", share * F.col("_weight")))
            .drop("_weight", "_limit", "_full", "_share"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
                seed: int = 0) -> DataFrame:
    """Decide how many copies of every document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``size``; its other columns stay.
    Adds or replaces ``source_size``, ``target`` and ``copies`` (0 to ``most_copies``).

    Every document of a source is expected target / source_size times. The
    documents of a source are put in order, from small to large; their
    expected copies are summed up, one random offset per source is added, and
    a document is emitted once for each whole number its step crosses. The
    taken size therefore differs from the target by about one long document
    at most. The running sum is taken over a fixed grid of size steps and hash
    salts per source, and then within each cell, so no task sees a whole
    source. Reruns agree. An empty table, a null source, null or equal ids and
    sources without words are handled like any others.
    """
    docs = docs.drop("source_size", "target", "copies")
    cell = ["source", "_step", "_salt"]
    graded = (docs.withColumn("_step", F.floor(F.log2(F.col("size") + 1.0) * SIZE_STEPS))
              .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("_salt", F.pmod("_order", F.lit(SALTS))))
    cells = graded.groupBy(*cell).agg(F.count("*").alias("_n"), F.sum("size").alias("_size"))
    sources = source_targets(
        cells.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most_copies)
    earlier = (Window.partitionBy("source").orderBy("_step", "_salt")
               .rowsBetween(Window.unboundedPreceding, -1))
    cells = (cells.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
             .join(sources.withColumnRenamed("source", "_source"),
                   F.col("source").eqNullSafe(F.col("_source")))
             .select(*(F.col(c).alias(f"_c{c}") for c in cell), "_before", "source_size",
                     "target"))
    within = Window.partitionBy(*cell).orderBy("size", "_order", "doc_id")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")
                      ).otherwise(0.0)
    same_cell = [F.col(c).eqNullSafe(F.col(f"_c{c}")) for c in cell]
    place = F.col("_before") + F.row_number().over(within)
    return (graded.join(cells, same_cell)
            .withColumn("_place", place)
            .withColumn("copies", (F.floor(expected * F.col("_place") + offset)
                                   - F.floor(expected * (F.col("_place") - 1) + offset)))
            .select(*docs.columns, "source_size", "target", "copies"))
