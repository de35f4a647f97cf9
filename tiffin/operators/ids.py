"""Gap-free surrogate keys numbered in a sort order.

``row_number()`` over an unpartitioned window would pull every row into a
single task. Instead rows are range-partitioned on the sort key and sorted
inside each partition; each row's position inside its partition plus the
number of rows in all earlier partitions gives its global number. The sorted
data is checkpointed to the shared checkpoint folder first, so that the
counted partitions and the numbered partitions are the same rows even if a
task or an executor is lost and recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33.

def assign_dense_ids(df: DataFrame, order_by: list[str], id_col: str, start: int = 1,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` by ``order_by``.

    The sort key must be unique per row; ties would be numbered in an
    arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [F.col(c) for c in order_by]
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions
              else df.repartitionByRange(*keys))
    ranged = (ranged.sortWithinPartitions(*keys)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    # One row per partition, so the single-task window and the broadcast are
    # bounded by the partition count, not by the data.
    offsets = (ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_offset"))
    position = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (ranged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(id_col, (F.col("_offset") + position + F.lit(start)).cast("bigint"))
            .drop("_row_tag", "_part", "_offset"))
