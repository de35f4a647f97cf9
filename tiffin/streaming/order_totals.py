"""Running per-order totals of partner order lines as raw lines arrive.

Raw order-line files land in a folder; a Structured Streaming query reads
them in arrival order, keeps partner lines (a stream-static semi join on the
exact restaurant name) and maintains one aggregate per order in the state
store. Lines can arrive any time after their order's other lines, so there
is no watermark: every order stays in state (use the RocksDB state store
provider for large state).

Exactly-once: the source offsets and the aggregation state live in the
query's checkpoint, and every micro-batch writes the orders it changed to
``<output>/updates/batch=<id>/<attempt>/`` through Spark's output committer.
A batch replayed after a restart writes the same rows again, so readers take,
per order, the row of the highest batch id; a replay never adds a second
count and a restart never loses a line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions import pricing
from tiffin.sources import schemas

TOTALS_SCHEMA = (
    "order_id BIGINT, restaurant STRING, order_date DATE, lines BIGINT, units BIGINT, "
    "gross_amount DECIMAL(18,2), first_src_order BIGINT, last_src_order BIGINT"
)


def order_totals(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Per-order totals of partner lines; works on a stream or a static table."""
    kept = lines.join(partners.select("restaurant"), "restaurant", "left_semi")
    agg = kept.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(pricing.line_total(F.col("quantity"), F.col("price"))).alias("gross"),
        F.min("src_order").alias("first_src_order"),
        F.max("src_order").alias("last_src_order"),
        F.min(F.struct("src_order", "restaurant", "order_date")).alias("first"))
    return agg.select(
        "order_id", F.col("first.restaurant").alias("restaurant"),
        F.col("first.order_date").alias("order_date"),
        F.col("lines").cast("bigint"), F.col("units").cast("bigint"),
        F.col("gross").cast("decimal(18,2)").alias("gross_amount"),
        "first_src_order", "last_src_order")


def start_order_totals(spark: SparkSession, source_dir: str, partners: DataFrame,
                       checkpoint: str, output: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the streaming query over the Parquet order-line files in ``source_dir``."""
    reader = spark.readStream.schema(schemas.ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = order_totals(reader.parquet(source_dir), partners)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.parquet(f"{output}/updates/batch={batch_id}/{uuid.uuid4().hex}"))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _columns() -> list[str]:
    return [c.split()[0] for c in TOTALS_SCHEMA.split(", ")]


def _updates(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA + ", batch_id BIGINT").parquet(
        f"{output}/updates/*/*")


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[int, str] | None:
    """(last batch covered, folder) of the newest committed snapshot, if any."""
    marks = spark.read.schema("upto BIGINT, path STRING").json(f"{output}/snapshots/*/_mark")
    rows = marks.orderBy(F.desc("upto")).limit(1).collect()
    return (rows[0].upto, rows[0].path) if rows else None


def read_order_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: for each order, its row from the latest batch that changed it.

    Starts from the newest compacted snapshot, if any, and applies the
    batches written after it.
    """
    _ensure_layout(spark, output)
    columns = _columns()
    updates = _updates(spark, output)
    snapshot = _latest_snapshot(spark, output)
    if snapshot is not None:
        upto, path = snapshot
        base = spark.read.schema(TOTALS_SCHEMA + ", batch_id BIGINT").parquet(path)
        updates = base.unionByName(updates.filter(F.col("batch_id") > upto))
    latest = updates.groupBy("order_id").agg(
        F.max_by(F.struct(*columns[1:]), "batch_id").alias("row"))
    return latest.select("order_id", *[F.col(f"row.{c}").alias(c) for c in columns[1:]])


def compact_order_totals(spark: SparkSession, output: str) -> int:
    """Write the current totals as a snapshot so readers skip older batches.

    The snapshot is a new folder plus a small marker written after it; batch
    folders and older snapshots are left as they are. Returns the last batch
    id the snapshot covers (-1 when there is nothing yet).
    """
    _ensure_layout(spark, output)
    upto = _updates(spark, output).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    current = read_order_totals(spark, output).withColumn("batch_id", F.lit(upto).cast("bigint"))
    folder = f"{output}/snapshots/upto={upto}-{uuid.uuid4().hex}"
    current.write.parquet(f"{folder}/data")
    (spark.createDataFrame([(int(upto), f"{folder}/data")], "upto BIGINT, path STRING")
     .coalesce(1).write.json(f"{folder}/_mark"))
    return int(upto)


def _ensure_layout(spark: SparkSession, output: str) -> None:
    # Empty first folders so that reads find the globs even before the first
    # batch or snapshot; "ignore" leaves existing ones alone.
    spark.createDataFrame([], TOTALS_SCHEMA + ", batch_id BIGINT").write.mode("ignore") \
        .parquet(f"{output}/updates/batch=none/empty")
    spark.createDataFrame([], "upto BIGINT, path STRING").coalesce(1).write.mode("ignore") \
        .json(f"{output}/snapshots/none/_mark")


def run_until_caught_up(spark: SparkSession, source_dir: str, partners: DataFrame,
                        checkpoint: str, output: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every file present now, resuming from the checkpoint, then stop."""
    query = start_order_totals(spark, source_dir, partners, checkpoint, output,
                               max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
