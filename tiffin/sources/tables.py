"""Readers for the tables in a data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each reader applies the declared schema, so a missing or retyped column fails
at the scan instead of deep inside a job, and Catalyst can still prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources import schemas
from tiffin.sources.csv_io import read_exported


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Star:
    """The stored warehouse tables the analytics read."""

    dim_customer: DataFrame
    dim_restaurant: DataFrame
    dim_food_item: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.STAR_TABLES}


def read_star(spark: SparkSession, folder: str, fmt: str = "parquet") -> Star:
    """The five stored star tables of a folder.

    ``fmt="parquet"`` reads ``<table>.parquet`` datasets; ``fmt="csv"`` reads
    headered CSV folders named after the tables (as ``export_star`` writes).
    """
    if fmt == "csv":
        return Star(**{name: read_exported(spark, folder, name)
                       for name in schemas.STAR_TABLES})
    if fmt != "parquet":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    return Star(**{name: read_table(spark, folder, name) for name in schemas.STAR_TABLES})


@dataclass(frozen=True)
class RawInputs:
    """The raw layer a star load starts from."""

    order_lines: DataFrame
    listings: DataFrame
    partners: DataFrame
    offers: DataFrame
    seasons: DataFrame


def read_raw_inputs(spark: SparkSession, folder: str) -> RawInputs:
    return RawInputs(**{name: read_table(spark, folder, name)
                        for name in ("order_lines", "listings", "partners", "offers",
                                     "seasons")})
