"""Streaming intake of staging rows: new matches, quarantine and team totals.

One streaming query reads the staging table. Each micro-batch is validated and
stored under its own number, once as checked rows and once as the earliest
usable row of each match id in it. Reading the stored batches back gives the
earliest arrival over all of them, so neither the order nor the grouping in
which files arrive changes the result, and no batch reads earlier ones.

A batch that is replayed after a failure is stored again under the same number,
and readers take its latest copy only. The checkpoint makes a restarted query
resume where it stopped.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import int_prefix, is_blank, real_prefix, trim_spaces
from touchline.operators.keys import keep_first_per_key
from touchline.plans.schema import RAW_TEXT_COLUMNS, STAGING_DDL

CHECKED_DDL = (
    "source_order bigint, received_at timestamp, reason string, match_id bigint, year bigint, "
    "stage string, home_team string, away_team string, home_goals bigint, away_goals bigint, "
    "attendance double"
)
MATCH_COLUMNS = (
    "match_id",
    "year",
    "stage",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "attendance",
    "received_at",
)


def staging_stream(spark: SparkSession, table: str, files_per_trigger: int = 1000) -> DataFrame:
    """The staging table at ``table``, one Parquet file or a folder of them, read as a stream."""
    # A stream takes a folder or a pattern; as a pattern, the path of a single file works too.
    pattern = f"{table[:-1]}[{table[-1]}]"
    return spark.readStream.schema(STAGING_DDL).option("maxFilesPerTrigger", files_per_trigger).parquet(pattern)


def store_batch(batch: DataFrame, batch_id: int, path: str) -> str:
    """Store a micro-batch's rows with its number and a name for this attempt at it; returns their own folder."""
    name = uuid.uuid4().hex
    attempt = f"{datetime.now(timezone.utc).isoformat()}-{name}"
    folder = f"{path}/{name}"
    batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}).write.parquet(folder)
    return folder


def stored_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The rows of all stored micro-batches, each from the latest attempt at it.

    The attempts are one row for each batch and go to the rows. Dealing the rows out by
    batch instead would bring a whole batch into one task.
    """
    rows = spark.read.schema(f"{ddl}, batch_id bigint, attempt string").option("recursiveFileLookup", True).parquet(path)
    latest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(latest), ["batch_id", "attempt"]).drop("batch_id", "attempt")


def validate(rows: DataFrame) -> DataFrame:
    """Staging rows with their parsed fields and the first reason they are unusable (NULL if usable)."""
    empty = F.lit(True)
    for c in RAW_TEXT_COLUMNS:
        empty = empty & F.col(c).isNull()
    missing = (
        is_blank("stage")
        | is_blank("stadium")
        | is_blank("city")
        | is_blank("home_team_name")
        | is_blank("away_team_name")
    )
    goals_null = int_prefix("home_team_goals").isNull() | int_prefix("away_team_goals").isNull()
    reason = (
        F.when(empty, F.lit("empty_row"))
        .when(int_prefix("match_id").isNull() | is_blank("match_id") | is_blank("year"), F.lit("blank_key"))
        .when(missing, F.lit("missing_field"))
        .when(goals_null, F.lit("null_goals"))
    )
    return rows.select(
        "source_order",
        "received_at",
        reason.alias("reason"),
        int_prefix("match_id").alias("match_id"),
        int_prefix("year").alias("year"),
        trim_spaces("stage").alias("stage"),
        trim_spaces("home_team_name").alias("home_team"),
        trim_spaces("away_team_name").alias("away_team"),
        int_prefix("home_team_goals").alias("home_goals"),
        int_prefix("away_team_goals").alias("away_goals"),
        real_prefix("attendance").alias("attendance"),
    )


def earliest(usable: DataFrame) -> DataFrame:
    """The usable row of each match id that arrived first, ties to the lowest source_order."""
    return keep_first_per_key(usable, ["match_id"], ["received_at", "source_order"])


def run_match_intake(
    spark: SparkSession, table: str, folder: str, files_per_trigger: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Take in every staging file at ``table`` that ``folder`` hasn't seen yet.

    ``folder`` holds the stored batches and the checkpoint; a run with the folder
    of an earlier one resumes it. Returns the kept matches and the quarantined
    rows (every other row, with its reason) of all runs so far.
    """
    rows_path, first_path = f"{folder}/checked_rows", f"{folder}/first_arrivals"

    def take_in(batch: DataFrame, batch_id: int) -> None:
        # Read back rather than cached: a cached part is as large as the part of the input it
        # came from, while stored rows are cut into even parts again.
        checked = spark.read.schema(CHECKED_DDL).parquet(store_batch(validate(batch), batch_id, rows_path))
        store_batch(earliest(checked.filter("reason IS NULL")), batch_id, first_path)

    query = (
        staging_stream(spark, table, files_per_trigger)
        .writeStream.foreachBatch(take_in)
        .option("checkpointLocation", f"{folder}/_checkpoints/intake")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    kept = earliest(stored_batches(spark, first_path, CHECKED_DDL))
    checked, columns = stored_batches(spark, rows_path, CHECKED_DDL), ["source_order", "received_at"]
    unusable = checked.filter(F.col("reason").isNotNull()).select(*columns, "reason")
    repeated = checked.filter(F.col("reason").isNull()).join(kept, ["match_id", "source_order"], "left_anti")
    return kept.select(*MATCH_COLUMNS), unusable.unionByName(repeated.select(*columns, F.lit("repeat").alias("reason")))


def team_entries(matches: DataFrame) -> DataFrame:
    """One entry per team and match: home always, away unless the team played itself."""
    home = F.struct(
        F.col("home_team").alias("team"),
        F.col("home_goals").alias("goals_for"),
        F.col("away_goals").alias("goals_against"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.col("away_goals").alias("goals_for"),
        F.col("home_goals").alias("goals_against"),
    )
    entries = F.when(F.col("home_team") == F.col("away_team"), F.array(home)).otherwise(
        F.array(home, away)
    )
    return matches.select(F.inline(entries))


def team_totals(matches: DataFrame) -> DataFrame:
    """Matches and goals of every team over the kept matches."""
    return team_entries(matches).groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
