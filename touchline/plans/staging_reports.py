"""Profiles and typed views of the raw staging table.

These jobs read the staging rows directly: typing, blank profiles,
repeated match ids and label, name and official variants. Group-level
counts are always aggregated in two steps (first by the finest key, then by
the reported key), so a key shared by a third of the rows is combined
map-side instead of being collected into one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from touchline.functions import (
    blank_to_null,
    int_prefix,
    not_blank,
    real_prefix,
    trim_spaces,
)
from touchline.operators.checks import check_not_null
from touchline.plans.model import official_cells, team_cells, team_initials_variants
from touchline.plans.schema import FINAL_STAGE, GROUP_STAGES, RAW_TEXT_COLUMNS


def typed_staging(raw: DataFrame) -> DataFrame:
    """Every staging row, trimmed (blank as NULL) and with numbers cast by their numeric prefix."""
    return raw.select(
        "source_order",
        int_prefix("year").alias("year"),
        blank_to_null("datetime").alias("kickoff_text"),
        blank_to_null("stage").alias("stage"),
        blank_to_null("stadium").alias("stadium"),
        blank_to_null("city").alias("city"),
        blank_to_null("home_team_name").alias("home_team"),
        blank_to_null("home_team_initials").alias("home_initials"),
        blank_to_null("away_team_name").alias("away_team"),
        blank_to_null("away_team_initials").alias("away_initials"),
        int_prefix("home_team_goals").alias("home_goals"),
        int_prefix("away_team_goals").alias("away_goals"),
        int_prefix("half_time_home_goals").alias("home_ht_goals"),
        int_prefix("half_time_away_goals").alias("away_ht_goals"),
        real_prefix("attendance").alias("attendance"),
        blank_to_null("win_conditions").alias("win_note"),
        blank_to_null("referee").alias("referee"),
        blank_to_null("assistant_1").alias("assistant_1"),
        blank_to_null("assistant_2").alias("assistant_2"),
        int_prefix("round_id").alias("round_id"),
        int_prefix("match_id").alias("match_id"),
        "received_at",
    )


def check_required_columns(raw: DataFrame) -> DataFrame:
    """NULL and blank counts of each of the 20 raw text columns, over every row."""
    return check_not_null(raw, RAW_TEXT_COLUMNS)


def duplicate_match_report(raw: DataFrame) -> DataFrame:
    """Match ids on two or more staging rows: rows, distinct trimmed versions, first source_order.

    A version is known by a hash of its trimmed cells, so rows are counted without
    moving their text. Each cell enters with its length, and NULL without one.
    Half of a SHA-256 hash tells versions apart, and nearly every row moves one.
    """
    cells = [trim_spaces(c) for c in RAW_TEXT_COLUMNS]
    version = F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in cells])
    per_version = (
        raw.filter(not_blank("match_id"))
        .groupBy(int_prefix("match_id").alias("match_id"), F.substring(F.unhex(F.sha2(version, 256)), 1, 16).alias("version"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("source_order").alias("first_source_order"))
    )
    return (
        per_version.groupBy("match_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"), F.min("first_source_order").alias("first_source_order"))
        .filter(F.col("rows") >= 2)
    )


def stage_label_report(raw: DataFrame) -> DataFrame:
    """Per trimmed stage label: rows, raw spellings, and whether it is a group stage or the final."""
    per_spelling = (
        raw.filter(not_blank("stage"))
        .groupBy(trim_spaces("stage").alias("stage"), F.col("stage").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_spelling.groupBy("stage").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("raw_variants"),
    ).select(
        "stage",
        "rows",
        "raw_variants",
        F.col("stage").isin(GROUP_STAGES).alias("is_group_stage"),
        (F.col("stage") == F.lit(FINAL_STAGE)).alias("is_final"),
    )


def team_initials_conflicts(raw: DataFrame) -> DataFrame:
    """Trimmed team names with more than one distinct trimmed initials value (NULL counts)."""
    return team_initials_variants(raw).filter(F.col("variants") > 1).select("team", "variants")


def official_country_conflicts(raw: DataFrame) -> DataFrame:
    """Officials whose cells give two or more countries: sorted countries and cell count."""
    per_country = official_cells(raw).groupBy("official", "country").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_country.groupBy("official")
        .agg(
            F.array_sort(F.collect_list("country")).alias("countries"),
            F.sum("n").cast("bigint").alias("cells"),
            F.count(F.lit(1)).alias("variants"),
        )
        .filter(F.col("variants") >= 2)
        .select("official", "countries", "cells")
    )


def name_normal_form(name: str | None) -> str | None:
    """NFKC, full case folding, then every run of white space made one space and trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@pandas_udf(StringType())
def _normal_form(names: pd.Series) -> pd.Series:
    return names.map(name_normal_form)


def team_name_variants(raw: DataFrame) -> DataFrame:
    """Trimmed team names that share a normal form (case, Unicode form, white space) with another.

    The normal form is computed once per distinct trimmed name (a vectorised
    pandas function over Arrow batches); the cells are counted by Spark first.
    """
    cells = raw.select(F.inline(F.array(
        F.struct(F.col("home_team_name").alias("cell")),
        F.struct(F.col("away_team_name").alias("cell")),
    ))).filter(F.col("cell").isNotNull())
    per_variant = cells.groupBy(trim_spaces("cell").alias("variant")).agg(
        F.count(F.lit(1)).alias("cells")
    )
    normal = per_variant.withColumn("normal_form", _normal_form("variant")).filter(
        F.col("normal_form") != F.lit("")
    )
    shared = (
        normal.groupBy("normal_form")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select("normal_form")
    )
    return normal.join(shared, "normal_form").select("normal_form", "variant", "cells")
