"""Alerts for restaurants whose deliveries run late, kept up to date as order lines arrive.

Raw order-line files land in a folder in the order of their lines. A Structured
Streaming query keeps, for every timed order of a partner restaurant and day,
the first line that gave a delivery time and the first that gave a slow one,
and for every day its first line. All of these are minima, so copies, replayed
batches and restarts change nothing, and neither does the way in which the
lines are cut into batches.

A line is too late if its day lies more than ``days`` before a day seen earlier
in the stream. The watermark drops such lines and forgets days that no further
line can change, so the state holds only the orders of recent days. It moves
between batches only; lines that were too late within their batch are left out
when the alerts are read, by the first line of each day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.sources import schemas

ALLOWED_DAYS = 60
SLOW_MINUTES = 45
FEWEST_ORDERS = 3
FIRST_LINES = ("order_date DATE, restaurant STRING, order_id BIGINT, first_timed BIGINT, "
               "first_slow BIGINT")


def first_lines(lines: DataFrame, partners: DataFrame, days: int = ALLOWED_DAYS) -> DataFrame:
    """First timed and first slow line of every partner order and day; works on streams and tables.

    Rows without a restaurant hold the first line of a day over all restaurants.
    """
    known = partners.select("restaurant").distinct().withColumn("_known", F.lit(True))
    whole_day = F.struct(F.lit(None).cast("string").alias("restaurant"),
                         F.lit(None).cast("bigint").alias("order_id"),
                         F.lit(None).cast("boolean").alias("slow"))
    order = F.struct("restaurant", "order_id",
                     (F.col("delivery_time_min") > SLOW_MINUTES).alias("slow"))
    timed = F.col("_known") & F.col("delivery_time_min").isNotNull()
    # A day counts as passed when the watermark reaches it, hence one day more.
    return (lines.withColumn("day", F.col("order_date").cast("timestamp"))
            .withWatermark("day", f"{days + 1} days").join(known, "restaurant", "left")
            .select("day", "src_order", F.explode(
                F.when(timed, F.array(whole_day, order)).otherwise(F.array(whole_day))).alias("of"))
            .groupBy("day", F.col("of.restaurant").alias("restaurant"),
                     F.col("of.order_id").alias("order_id"))
            .agg(F.min("src_order").alias("first_timed"),
                 F.min(F.when(F.col("of.slow"), F.col("src_order"))).alias("first_slow"))
            .select(F.col("day").cast("date").alias("order_date"), "restaurant", "order_id",
                    "first_timed", "first_slow"))


def start_delivery_alerts(spark: SparkSession, source_dir: str, partners: DataFrame,
                          checkpoint: str, output: str, days: int = ALLOWED_DAYS,
                          available_now: bool = True) -> StreamingQuery:
    """Start the streaming query over the Parquet order-line files in ``source_dir``.

    All files present form one batch, so files may land together in any order
    as long as no later file holds earlier lines.
    """
    lines = spark.readStream.schema(schemas.ORDER_LINES).parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{output}/updates/batch={batch_id}/{uuid.uuid4().hex}")

    writer = (first_lines(lines, partners, days).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def catch_up_delivery_alerts(spark: SparkSession, source_dir: str, partners: DataFrame,
                             checkpoint: str, output: str, days: int = ALLOWED_DAYS) -> None:
    """Process every file present now, resuming from the checkpoint, then stop."""
    query = start_delivery_alerts(spark, source_dir, partners, checkpoint, output, days)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored(spark: SparkSession, output: str) -> DataFrame:
    # An empty first folder lets the pattern match before the first batch.
    (spark.createDataFrame([], FIRST_LINES).write.mode("ignore")
     .parquet(f"{output}/updates/batch=none/empty"))
    return (spark.read.schema(FIRST_LINES).parquet(f"{output}/updates/*/*")
            .groupBy("order_date", "restaurant", "order_id")
            .agg(F.min("first_timed").alias("first_timed"), F.min("first_slow").alias("first_slow")))


def _last_lines(first: DataFrame, days: int) -> DataFrame:
    """For every day, the line after which lines of that day are too late, or null.

    ``first`` has one row per day, so one task orders them all.
    """
    ahead = (Window.orderBy(F.unix_date("order_date"))
             .rangeBetween(days + 1, Window.unboundedFollowing))
    return first.select("order_date", F.min("first_timed").over(ahead).alias("last_line"))


def read_delivery_alerts(spark: SparkSession, output: str, days: int = ALLOWED_DAYS) -> DataFrame:
    """Timed and late orders per restaurant and day, and whether they call for an alert.

    There is an alert if at least half of three or more timed orders took over
    45 minutes.
    """
    stored = _stored(spark, output)
    limits = _last_lines(stored.where("restaurant IS NULL"), days)

    def in_time(line: str) -> F.Column:
        return F.count_if(F.col(line) <= F.coalesce("last_line", F.col(line)))

    return (stored.where("restaurant IS NOT NULL").join(limits, "order_date")
            .groupBy("restaurant", "order_date")
            .agg(in_time("first_timed").alias("timed_orders"),
                 in_time("first_slow").alias("late_orders"))
            .where("timed_orders > 0")
            .withColumn("alert", (F.col("timed_orders") >= FEWEST_ORDERS)
                        & (2 * F.col("late_orders") >= F.col("timed_orders"))))


def too_late_lines(lines: DataFrame, output: str, days: int = ALLOWED_DAYS) -> DataFrame:
    """Those of the given order lines that came too late to count, for a closer look."""
    seen = _stored(lines.sparkSession, output).where("restaurant IS NULL")
    every = (seen.select("order_date", "first_timed")
             .unionByName(lines.select("order_date").distinct(), allowMissingColumns=True)
             .groupBy("order_date").agg(F.min("first_timed").alias("first_timed")))
    return (lines.join(_last_lines(every, days), "order_date")
            .where("src_order > last_line").select(lines.columns))
