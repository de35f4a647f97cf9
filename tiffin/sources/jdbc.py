"""Relational database source and sink through Spark's JDBC data source.

Reads are split into parallel range queries on a numeric key so no single
task pulls a whole table; writes go out in batches. A query can stand in
for a table (it is wrapped as a subquery).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table_or_query: str,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int | None = None,
                  properties: Mapping[str, str] | None = None) -> DataFrame:
    """A table, or the result of a SELECT, from a JDBC database."""
    source = table_or_query
    if table_or_query.lstrip().lower().startswith("select"):
        source = f"({table_or_query}) AS q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and "
                             "num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_database(df: DataFrame, url: str, table: str, mode: str = "append",
                   batch_size: int = 5000, truncate: bool = False,
                   properties: Mapping[str, str] | None = None) -> None:
    """Write a DataFrame to a JDBC table in batches.

    ``mode="overwrite"`` with ``truncate`` keeps the table definition and
    empties it instead of dropping it, where the database allows it.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
