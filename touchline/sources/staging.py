"""Readers for the flat staging table of match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.schema import CSV_HEADERS, RAW_TEXT_COLUMNS
from touchline.sources.csv_records import fields_named, read_records, record_fields
from touchline.sources.tables import new_run_folder, write_table


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table: one row per imported CSV line, all text columns nullable strings."""
    return read_table(spark, tables_dir, "match_rows")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load flat CSV files as a staging table, each file by its own header record.

    Cells are read as strings: an empty cell is NULL, ``""`` is the empty string, and
    quoted fields may hold line breaks. Files may list the fields in any order; a
    field that a file lacks is NULL. ``source_order`` counts the records from 1, by
    file path and then by position in the file. A large file is read by many tasks
    (see :func:`touchline.sources.csv_records.read_records`).
    """
    records = read_records(spark, path)
    earlier_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = records.groupBy("file").agg((F.max("number") - 1).alias("size"))
    before = sizes.select("file", F.coalesce(F.sum("size").over(earlier_files), F.lit(0)).alias("before"))
    headers = records.filter("number = 1").select("file", record_fields("text").alias("header"))
    return (
        records.filter("number > 1")
        .select("file", "number", record_fields("text").alias("fields"))
        .join(F.broadcast(headers.join(before, "file")), "file")
        .withColumn("cells", fields_named(CSV_HEADERS, "header", "fields"))
        .select(
            (F.col("before") + F.col("number") - 1).alias("source_order"),
            *[F.get("cells", F.lit(i)).alias(column) for i, column in enumerate(RAW_TEXT_COLUMNS)],
            F.current_timestamp().alias("received_at"),
        )
    )


def import_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Write the flat CSV files at ``path`` as a staging table in a new run folder; returns the stored table."""
    return write_table(read_raw_csv(spark, path), f"{new_run_folder(spark, 'staging')}/match_rows.parquet")
