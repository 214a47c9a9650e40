"""Flat-to-dimensional normalisation: staging rows to the seven-table match model.

Dimensions are built from every staging row (rows that never become a match
still contribute members), each keyed 1..n in its natural order. The fact table
resolves every natural key to its id, casts the measures, drops unusable rows
and then keeps the first surviving row per match id.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    blank_to_null,
    has_open_paren,
    int_prefix,
    is_blank,
    not_blank,
    official_country,
    official_name,
    real_prefix,
    trim_spaces,
)
from touchline.operators.keys import assign_dense_ids, mark_members
from touchline.plans.schema import Model
from touchline.sources.tables import new_run_folder, write_table

OFFICIAL_ROLES = [(1, "referee"), (2, "assistant_1"), (3, "assistant_2")]
# A match's id columns for venue, teams and officials, with the column that names each.
MEMBER_ROLES = {
    "venue": {"venue_id": "venue"},
    "team": {"home_team_id": "home_team", "away_team_id": "away_team"},
    "official": {"referee_id": "referee", "assistant1_id": "assistant_1", "assistant2_id": "assistant_2"},
}


def build_editions(raw: DataFrame) -> DataFrame:
    """Distinct integer years of non-blank year cells, ``edition_id`` in year order."""
    years = (
        raw.filter(not_blank("year"))
        .select(int_prefix("year").alias("year"))
        .filter(F.col("year").isNotNull())
        .distinct()
    )
    return assign_dense_ids(years, ["year"], "edition_id").select("edition_id", "year")


def build_cities(raw: DataFrame) -> DataFrame:
    """Distinct trimmed city names, ``city_id`` in binary name order."""
    return _label_dimension(raw, "city", "city", "city_id")


def build_stages(raw: DataFrame) -> DataFrame:
    """Distinct trimmed stage labels, ``stage_id`` in binary label order."""
    return _label_dimension(raw, "stage", "stage", "stage_id")


def _label_dimension(raw: DataFrame, source: str, name: str, id_col: str) -> DataFrame:
    labels = raw.filter(not_blank(source)).select(trim_spaces(source).alias(name)).distinct()
    return assign_dense_ids(labels, [name], id_col).select(id_col, name)


def build_venues(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (trimmed stadium, city id) pairs; a stadium whose city is not a city gives none."""
    pairs = (
        raw.filter(not_blank("stadium"))
        .select(trim_spaces("stadium").alias("venue"), trim_spaces("city").alias("city"))
        .join(cities, "city")
        .select("venue", "city_id")
        .distinct()
    )
    return assign_dense_ids(pairs, ["venue", "city_id"], "venue_id").select(
        "venue_id", "venue", "city_id"
    )


def team_cells(raw: DataFrame) -> DataFrame:
    """One row per home or away team cell with a non-blank name.

    Columns: ``source_order``, ``side`` (0 home, 1 away), ``team`` and
    ``initials`` (both trimmed; NULL initials stay NULL).
    """
    sides = F.array(
        F.struct(
            F.lit(0).alias("side"),
            F.col("home_team_name").alias("name"),
            F.col("home_team_initials").alias("initials"),
        ),
        F.struct(
            F.lit(1).alias("side"),
            F.col("away_team_name").alias("name"),
            F.col("away_team_initials").alias("initials"),
        ),
    )
    return (
        raw.select("source_order", F.inline(sides))
        .filter(not_blank("name"))
        .select(
            "source_order",
            "side",
            trim_spaces("name").alias("team"),
            trim_spaces("initials").alias("initials"),
        )
    )


def team_initials_variants(raw: DataFrame) -> DataFrame:
    """Per trimmed team name: the number of distinct trimmed initials (NULL counts) and one of them."""
    pairs = team_cells(raw).select("team", "initials").distinct()
    return pairs.groupBy("team").agg(
        F.count(F.lit(1)).alias("variants"), F.first("initials").alias("initials")
    )


def build_teams(raw: DataFrame) -> DataFrame:
    """One row per trimmed team name with its initials, ``team_id`` in binary name order.

    A name that carries two distinct initials values (NULL counts as one) makes
    the build fail with an error naming the team; the check is part of the plan,
    so every query that reads the model fails the same way.
    """
    checked = team_initials_variants(raw).select(
        F.when(
            F.col("variants") > 1,
            F.raise_error(
                F.concat(
                    F.lit("team initials conflict: "),
                    F.col("team"),
                    F.lit(" carries "),
                    F.col("variants").cast("string"),
                    F.lit(" distinct initials"),
                )
            ),
        )
        .otherwise(F.col("team"))
        .cast("string")
        .alias("team"),
        "initials",
    )
    return assign_dense_ids(checked, ["team"], "team_id").select("team_id", "team", "initials")


def official_cells(raw: DataFrame) -> DataFrame:
    """One row per referee or assistant cell that is not blank and contains ``(``.

    Columns: ``source_order``, ``role`` (1 referee, 2 assistant 1, 3 assistant 2),
    ``official`` (trimmed text before the first ``(``) and ``country``.
    """
    cells = F.array(
        *[F.struct(F.lit(role).alias("role"), F.col(col).alias("cell")) for role, col in OFFICIAL_ROLES]
    )
    return (
        raw.select("source_order", F.inline(cells))
        .filter(not_blank("cell") & has_open_paren("cell"))
        .select(
            "source_order",
            "role",
            official_name("cell").alias("official"),
            official_country("cell").alias("country"),
        )
    )


def build_officials(raw: DataFrame) -> DataFrame:
    """One row per official name; the country comes from the lowest (role, source_order) cell.

    ``official_id`` is ordered by that winning role, then by name.
    """
    first = official_cells(raw).groupBy("official").agg(
        F.min(F.struct("role", "source_order", "country")).alias("first")
    )
    winners = first.select(
        "official",
        F.col("first.role").alias("role"),
        F.col("first.country").alias("country"),
    )
    return assign_dense_ids(winners, ["role", "official"], "official_id").select(
        "official_id", "official", "country"
    )


def check_rows(raw: DataFrame) -> DataFrame:
    """Every staging row with its cleaned names, its typed measures and why it can't be a match.

    ``reason`` is the first that applies, NULL for a usable row: ``blank_key``
    (match id or year blank, or a match id too large for a number),
    ``unresolved_dimension`` (no number for the year, or stage, stadium, city, home or
    away team blank) or ``null_goals``. ``raw_match_id`` keeps the cell as it came.

    The dimensions hold every member that the rows name, so a row tells by itself
    whether it has them all, and only matches look up their ids.
    """
    keyed = raw.select(
        "source_order",
        F.col("match_id").alias("raw_match_id"),
        (is_blank("match_id") | int_prefix("match_id").isNull() | is_blank("year")).alias("blank_key"),
        int_prefix("match_id").alias("match_id"),
        int_prefix("year").alias("year"),
        blank_to_null("stage").alias("stage"),
        blank_to_null("stadium").alias("venue"),
        blank_to_null("city").alias("city"),
        blank_to_null("home_team_name").alias("home_team"),
        blank_to_null("away_team_name").alias("away_team"),
        official_name("referee").alias("referee"),
        official_name("assistant_1").alias("assistant_1"),
        official_name("assistant_2").alias("assistant_2"),
        trim_spaces("datetime").alias("kickoff_text"),
        int_prefix("home_team_goals").alias("home_goals"),
        int_prefix("away_team_goals").alias("away_goals"),
        int_prefix("half_time_home_goals").alias("home_ht_goals"),
        int_prefix("half_time_away_goals").alias("away_ht_goals"),
        real_prefix("attendance").alias("attendance"),
        blank_to_null("win_conditions").alias("win_note"),
    )
    unresolved = reduce(or_, [F.col(c).isNull() for c in ("year", "stage", "venue", "city", "home_team", "away_team")])
    reason = (
        F.when(F.col("blank_key"), F.lit("blank_key"))
        .when(unresolved, F.lit("unresolved_dimension"))
        .when(F.col("home_goals").isNull() | F.col("away_goals").isNull(), F.lit("null_goals"))
    )
    return keyed.withColumn("reason", reason).drop("blank_key")


def usable_rows(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first usable row of each match id, and the usable rows that repeat one.

    Most ids come once, and their rows need no comparing: only rows whose id may come
    again are brought together.
    """
    usable = checked.filter(F.col("reason").isNull())
    counts = usable.groupBy("match_id").agg(F.min("source_order").alias("source_order"), F.count(F.lit(1)).alias("n"))
    again = counts.filter("n > 1").select("match_id", "source_order")
    again = write_table(again, f"{new_run_folder(checked.sparkSession, 'repeated-matches')}/first_rows")
    marked = mark_members(usable, F.col("match_id"), again.select("match_id"), "_again")
    once, several = [marked.filter(rows).drop("_again") for rows in (~F.col("_again"), F.col("_again"))]
    first_order = again.withColumnRenamed("source_order", "first_order")
    compared = several.join(first_order, "match_id", "left")
    later = F.coalesce(F.col("source_order") > F.col("first_order"), F.lit(False))
    first, repeated = [compared.filter(rows).select(usable.columns) for rows in (~later, later)]
    return once.unionByName(first), repeated


def _member_ids(first: DataFrame, cities: DataFrame, venues: DataFrame, teams: DataFrame, officials: DataFrame) -> DataFrame:
    """Per match id and role: the id of the venue, team or official.

    Names are looked up by themselves, one narrow row for each, so the other columns of
    a match need not follow each name to its dimension.
    """
    cells = [(kind, role, column) for kind, roles in MEMBER_ROLES.items() for role, column in roles.items()]
    # Kinds and roles go by number, which keeps the many rows small.
    kinds = {kind: F.lit(number) for number, kind in enumerate(MEMBER_ROLES)}
    # Venues of one name lie in several cities; the other names stand alone.
    named = first.select(
        "match_id",
        F.inline(F.array(*[
            F.struct(kinds[kind].alias("kind"), F.lit(number).alias("role"), F.col(column).alias("name"), (F.col("city") if kind == "venue" else F.lit("")).alias("place"))
            for number, (kind, _, column) in enumerate(cells)
        ])),
    ).filter(F.col("name").isNotNull())

    def members(kind: str, table: DataFrame, name: str, place: Column) -> DataFrame:
        return table.select(kinds[kind].alias("kind"), F.col(name).alias("name"), place.alias("place"), F.col(f"{kind}_id").alias("id"))

    known = (
        members("venue", venues.join(cities, "city_id"), "venue", F.col("city"))
        .unionByName(members("team", teams, "team", F.lit("")))
        .unionByName(members("official", officials, "official", F.lit("")))
    )
    found = named.join(known, ["kind", "name", "place"])
    return found.groupBy("match_id").agg(
        *[F.min(F.when(F.col("role") == number, F.col("id"))).alias(role) for number, (_, role, _) in enumerate(cells)]
    )


def matches_from_checked(checked: DataFrame, editions, stages, cities, venues, teams, officials) -> DataFrame:
    """The match fact table: the usable row with the lowest ``source_order`` of each match id.

    The dimensions hold every member that the rows name.
    """
    first, _ = usable_rows(checked)
    members = _member_ids(first, cities, venues, teams, officials)
    rest = first.drop(*[column for roles in MEMBER_ROLES.values() for column in roles.values()])
    matches = rest.join(members, "match_id", "left").join(editions, "year", "left").join(stages, "stage", "left")
    return matches.select(
        "match_id",
        "edition_id",
        "stage_id",
        *[role for roles in MEMBER_ROLES.values() for role in roles],
        "kickoff_text",
        "home_goals",
        "away_goals",
        "home_ht_goals",
        "away_ht_goals",
        "attendance",
        "win_note",
    )


def rejected_from_checked(checked: DataFrame) -> DataFrame:
    """Every staging row that did not become a match, with the first reason it fails.

    Beside the reasons of :func:`check_rows`: ``duplicate_key``, a usable row
    whose match id a row with a lower ``source_order`` already took.
    """
    columns = ["source_order", F.col("raw_match_id").alias("match_id")]
    unusable = checked.filter(F.col("reason").isNotNull()).select(*columns, "reason")
    _, repeated = usable_rows(checked)
    return unusable.unionByName(repeated.select(*columns, F.lit("duplicate_key").alias("reason")))


def build_matches(raw: DataFrame, editions, stages, cities, venues, teams, officials) -> DataFrame:
    """The match fact table straight from staging rows and the dimensions."""
    return matches_from_checked(check_rows(raw), editions, stages, cities, venues, teams, officials)


def normalize(raw: DataFrame) -> Model:
    """Build all seven tables lazily from the staging table, in dependency order."""
    editions = build_editions(raw)
    cities = build_cities(raw)
    venues = build_venues(raw, cities)
    teams = build_teams(raw)
    stages = build_stages(raw)
    officials = build_officials(raw)
    matches = build_matches(raw, editions, stages, cities, venues, teams, officials)
    return Model(editions, cities, venues, teams, officials, stages, matches)
