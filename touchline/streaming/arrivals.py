"""Staging rows counted per hour of arrival, as a stream.

Each micro-batch stores the counts of its own rows under its number, and
reading adds them up. So no hour is ever closed: a row counts however late it
arrives, and a batch replayed after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.schema import RAW_TEXT_COLUMNS
from touchline.streaming.matches import staging_stream, store_batch, stored_batches

COUNTS_DDL = "window_start timestamp, rows bigint, empty_rows bigint"


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Per UTC hour of ``received_at``: all rows, and rows whose 20 text columns are NULL."""
    empty = F.lit(True)
    for c in RAW_TEXT_COLUMNS:
        empty = empty & F.col(c).isNull()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    return rows.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(empty).alias("empty_rows")
    )


def run_hourly_arrivals(spark: SparkSession, table: str, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """Count every staging file at ``table`` that ``folder`` hasn't seen yet; return all counts so far."""
    counts_path = f"{folder}/hourly_counts"
    query = (
        staging_stream(spark, table, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: store_batch(hourly_counts(batch), batch_id, counts_path))
        .option("checkpointLocation", f"{folder}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return (
        stored_batches(spark, counts_path, COUNTS_DDL)
        .groupBy("window_start")
        .agg(F.sum("rows").alias("rows"), F.sum("empty_rows").alias("empty_rows"))
    )
