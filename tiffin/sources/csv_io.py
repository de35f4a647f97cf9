"""CSV sources and sinks.

Reading applies a declared schema (no inference) in permissive mode, so a
record that does not fit goes to quarantine with its raw text instead of
failing the job. File order is kept as a position column derived from the
file name, the block offset inside the file and the row's place in its
block, then turned into gap-free numbers without a one-task sort.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tiffin.operators.ids import assign_dense_ids
from tiffin.sources import schemas

CORRUPT = "_corrupt_record"

# RFC 4180 style: fields holding commas or quotes are quoted, quotes doubled.
# Writers put a null as an empty field and an empty string as "".
# Spaces around values are data (names differ by stray spaces), so none are trimmed.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Readers turn a quoted empty field into this marker first (Spark would
# otherwise read it as null like an unquoted empty field), then back into ''.
_EMPTY_MARK = "\u0000empty\u0000"


def _reader(spark: SparkSession):
    return spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Map the empty-string marker back to '' in every string column."""
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name != CORRUPT else F.col(f.name)
        for f in df.schema.fields])


def _each_string(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in df.schema.fields])


def escape_line_breaks(df: DataFrame) -> DataFrame:
    r"""Write line breaks within strings as \n and \r, and backslashes twice, so that
    every record stays on one line and large files can be split."""
    return _each_string(df, lambda c: F.replace(F.replace(F.replace(
        c, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")))


def restore_line_breaks(df: DataFrame) -> DataFrame:
    """Undo ``escape_line_breaks``."""
    held = F.lit("\u0000")  # stands for a doubled backslash meanwhile
    return _each_string(df, lambda c: F.replace(F.replace(F.replace(F.replace(
        c, F.lit("\\\\"), held), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
        held, F.lit("\\")))


def read_csv_with_positions(spark: SparkSession, path: str, schema: StructType,
                            position_col: str = "src_order", multi_line: bool = False
                            ) -> tuple[DataFrame, DataFrame]:
    """Read headered CSV files with ``schema``; number records in file order.

    Files are taken in name order and records in their order inside a file.
    Returns (rows, quarantine): rows carry ``position_col``; quarantined
    records carry the file name, their position and the raw text. Set
    ``multi_line`` for files whose quoted fields hold line breaks; each file
    is then read by one task.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    raw = (_reader(spark)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("enforceSchema", "true").option("multiLine", multi_line)
           .schema(with_corrupt).csv(path)
           .select("*", F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_in_block")))
    numbered = assign_dense_ids(raw, ["_file", "_block", "_in_block"], position_col)
    columns = [f.name for f in schema.fields]
    rows = restore_empty_strings(
        numbered.filter(F.col(CORRUPT).isNull()).select(*columns, position_col))
    quarantine = numbered.filter(F.col(CORRUPT).isNotNull()).select(
        F.col("_file").alias("file_name"), position_col,
        F.col(CORRUPT).alias("raw_record"))
    return rows, quarantine


def ingest_order_line_files(spark: SparkSession, path: str, multi_line: bool = False
                            ) -> tuple[DataFrame, DataFrame]:
    """Raw order-line CSV exports (without a position column) as typed rows with
    a fresh ``src_order``, plus quarantined malformed records."""
    declared = StructType([f for f in schemas.struct_of("order_lines").fields
                           if f.name != "src_order"])
    return read_csv_with_positions(spark, path, declared, multi_line=multi_line)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> int:
    """Write a headered CSV folder (sorted when ``order_by`` is given).

    The folder must not exist yet. Returns the rows written, counted while
    writing. Sorted output is range-partitioned, so part files in name order
    hold the rows in order.
    """
    obs = Observation(f"csv_rows_{uuid.uuid4().hex[:8]}")
    out = df.orderBy(*order_by) if order_by else df
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_folder: str
                  ) -> tuple[DataFrame, str]:
    """Dump tables to headered CSV folders under a new export folder.

    Each call writes ``<out_folder>/<run>/<table>/``; the newest run is the
    current export and earlier runs are left untouched. Nulls are written as
    empty fields and empty strings as ``""``, so they stay distinguishable;
    line breaks within strings are escaped.
    Returns (table_name, rows) and the export folder.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{out_folder.rstrip('/')}/{run}"
    counts = [(name, write_csv(escape_line_breaks(df), f"{folder}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT"), folder


def read_exported(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported table back with its declared schema."""
    return restore_line_breaks(restore_empty_strings(_reader(spark).schema(
        schemas.TABLES[name]).csv(f"{folder.rstrip('/')}/{name}")))


RAW_KINDS = ("order_lines", "listings")


def read_raw_csv(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Headered raw CSV of order lines or listings, typed by the declared
    schema, with ``src_order`` from file order; malformed records to quarantine."""
    if kind not in RAW_KINDS:
        raise ValueError(f"kind must be one of {RAW_KINDS}")
    declared = StructType([f for f in schemas.struct_of(kind).fields if f.name != "src_order"])
    return read_csv_with_positions(spark, path, declared)
