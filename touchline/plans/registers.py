"""Merge teams and officials seen in staging into registers published by an earlier load.

Existing ids never change. New names get ids after the register's current
maximum, in binary name order. Both merges are idempotent: merging the merged
register with the same staging rows adds and updates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.keys import assign_dense_ids
from touchline.plans.model import build_officials, team_cells


def _after_max(register: DataFrame, id_col: str, fresh: DataFrame, order: list[str]) -> DataFrame:
    """``fresh`` numbered max(register id)+1, +2, ... in ``order``."""
    start = register.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = assign_dense_ids(fresh, order, "_n")
    return numbered.withColumn(id_col, F.col("_n") + F.lit(start)).drop("_n")


def merge_team_register(register: DataFrame, raw: DataFrame) -> DataFrame:
    """The register plus one row per new trimmed team name of the staging rows.

    A new team's initials are the trimmed initials of its earliest cell
    (lowest source_order, home before away on the same row).
    """
    first = team_cells(raw).groupBy("team").agg(
        F.min(F.struct("source_order", "side", "initials")).alias("first")
    )
    seen = first.select("team", F.col("first.initials").alias("initials"))
    fresh = seen.join(register.select("team"), "team", "left_anti")
    added = _after_max(register, "team_id", fresh, ["team"])
    return register.select("team_id", "team", "initials").unionByName(
        added.select("team_id", "team", "initials")
    )


def merge_official_register(register: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert officials built from staging into the register, with a ``change`` label.

    ``unchanged`` when absent from staging or with the same (or a NULL) staging
    country, ``updated`` when staging gives another non-NULL country (which
    replaces it), ``inserted`` for new names.
    """
    staged = build_officials(raw).select(
        "official", F.col("country").alias("staged_country")
    )
    existing = register.select("official_id", "official", "country").join(
        staged, "official", "left"
    )
    changed = F.col("staged_country").isNotNull() & (
        F.col("country").isNull() | (F.col("staged_country") != F.col("country"))
    )
    kept = existing.select(
        "official_id",
        "official",
        F.when(changed, F.col("staged_country")).otherwise(F.col("country")).alias("country"),
        F.when(changed, F.lit("updated")).otherwise(F.lit("unchanged")).alias("change"),
    )
    fresh = staged.join(register.select("official"), "official", "left_anti")
    added = _after_max(register, "official_id", fresh, ["official"]).select(
        "official_id",
        "official",
        F.col("staged_country").alias("country"),
        F.lit("inserted").alias("change"),
    )
    return kept.unionByName(added)
