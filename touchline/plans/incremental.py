"""Append a delivery to a stored model without changing any existing row.

New dimension members and new matches are found with the same rules as the
full rebuild, resolving against existing plus new members. Each table's
additions are computed as an anti join against what the table already holds,
so re-running (or resuming after a stop between two tables) adds only what is
still missing. New ids continue after the table's current maximum in the
builder's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.keys import assign_dense_ids
from touchline.operators.relational import insert_if_absent
from touchline.plans.model import (
    build_cities,
    build_editions,
    build_matches,
    build_stages,
    build_teams,
    build_venues,
    official_cells,
)
from touchline.plans.rebuild import check_initials
from touchline.plans.schema import TABLE_NAMES, Model
from touchline.sources.tables import read_model


def _max_id(df: DataFrame, id_col: str) -> int:
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def _new_members(existing: DataFrame, built: DataFrame, id_col: str, keys: list[str], order: list[str]) -> DataFrame:
    """Members of ``built`` whose natural key is new, numbered after the existing maximum."""
    fresh = insert_if_absent(existing, built.drop(id_col), keys)
    start = _max_id(existing, id_col)
    numbered = assign_dense_ids(fresh, order, id_col)
    return numbered.select(
        (F.col(id_col) + F.lit(start)).alias(id_col), *[c for c in existing.columns if c != id_col]
    )


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def staging_after(existing_staging_max: int, records: DataFrame) -> DataFrame:
    """Delivery records as staging rows ordered after ``existing_staging_max`` by (file, line)."""
    numbered = assign_dense_ids(records, ["file_name", "line_no"], "_pos")
    cols = [c for c in records.columns if c not in ("file_name", "line_no")]
    return numbered.select(
        (F.col("_pos") + F.lit(existing_staging_max)).alias("source_order"),
        *cols,
        F.current_timestamp().alias("received_at"),
    )


def append_delivery(spark: SparkSession, folder: str, incoming: DataFrame) -> DataFrame:
    """Append new members and matches from the staging-shaped ``incoming`` rows to the model in ``folder``.

    Returns one row per table: ``table_name``, ``rows_before``, ``rows_added``.
    """
    check_initials(incoming)
    before = read_model(spark, folder)
    counts_before = {name: before.tables()[name].count() for name in TABLE_NAMES}

    def step(name: str, additions: DataFrame) -> DataFrame:
        _append(additions, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    editions = step(
        "editions",
        _new_members(before.editions, build_editions(incoming), "edition_id", ["year"], ["year"]),
    )
    cities = step(
        "cities", _new_members(before.cities, build_cities(incoming), "city_id", ["city"], ["city"])
    )
    venues = step(
        "venues",
        _new_members(
            before.venues,
            build_venues(incoming, cities),
            "venue_id",
            ["venue", "city_id"],
            ["venue", "city_id"],
        ),
    )
    teams = step(
        "teams", _new_members(before.teams, build_teams(incoming), "team_id", ["team"], ["team"])
    )
    stages = step(
        "stages", _new_members(before.stages, build_stages(incoming), "stage_id", ["stage"], ["stage"])
    )
    officials_built = _officials_with_role(incoming)
    officials = step(
        "officials",
        _new_members(
            before.officials.withColumn("role", F.lit(0)),
            officials_built,
            "official_id",
            ["official"],
            ["role", "official"],
        ).drop("role"),
    )
    new_matches = insert_if_absent(
        before.matches,
        build_matches(incoming, editions, stages, cities, venues, teams, officials),
        ["match_id"],
    )
    step("matches", new_matches)
    after = read_model(spark, folder)
    rows = [
        (name, counts_before[name], after.tables()[name].count() - counts_before[name])
        for name in TABLE_NAMES
    ]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint")


def _officials_with_role(incoming: DataFrame) -> DataFrame:
    """New-official candidates with the winning role kept, so ids follow (role, name)."""
    first = official_cells(incoming).groupBy("official").agg(
        F.min(F.struct("role", "source_order", "country")).alias("first")
    )
    return first.select(
        F.lit(None).cast("bigint").alias("official_id"),
        "official",
        F.col("first.country").alias("country"),
        F.col("first.role").alias("role"),
    )


def copy_model(model: Model, folder: str) -> None:
    """Write a copy of every table of ``model`` under the new ``folder``."""
    for name, table in model.tables().items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
