"""Each team's view of each match.

A team joins a match when it is either participant. Rather than a disjunctive
join (which Spark can only run as a nested loop), every match is unpivoted into
its home and away side with ``inline``; a team that plays itself keeps only the
home side, with ``won`` and ``lost`` both true when the goals differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.schema import Model


def side_rows(matches: DataFrame) -> DataFrame:
    """Unpivot a match table into one row per match and distinct participant.

    Keeps every match column not named here and adds ``team_id``,
    ``opponent_id``, ``is_home``, ``goals_for``, ``goals_against``,
    ``ht_for``, ``ht_against``, ``won`` and ``lost``.
    """
    self_match = F.col("home_team_id") == F.col("away_team_id")
    differ = F.col("home_goals") != F.col("away_goals")
    home = F.struct(
        F.col("home_team_id").alias("team_id"),
        F.col("away_team_id").alias("opponent_id"),
        F.lit(True).alias("is_home"),
        F.col("home_goals").alias("goals_for"),
        F.col("away_goals").alias("goals_against"),
        F.col("home_ht_goals").alias("ht_for"),
        F.col("away_ht_goals").alias("ht_against"),
        F.when(self_match, differ).otherwise(F.col("home_goals") > F.col("away_goals")).alias("won"),
        F.when(self_match, differ).otherwise(F.col("home_goals") < F.col("away_goals")).alias("lost"),
    )
    away = F.struct(
        F.col("away_team_id").alias("team_id"),
        F.col("home_team_id").alias("opponent_id"),
        F.lit(False).alias("is_home"),
        F.col("away_goals").alias("goals_for"),
        F.col("home_goals").alias("goals_against"),
        F.col("away_ht_goals").alias("ht_for"),
        F.col("home_ht_goals").alias("ht_against"),
        (F.col("away_goals") > F.col("home_goals")).alias("won"),
        (F.col("away_goals") < F.col("home_goals")).alias("lost"),
    )
    participants = F.when(self_match, F.array(home)).otherwise(F.array(home, away))
    return matches.select("*", F.inline(participants))


def match_context(model: Model) -> DataFrame:
    """Matches with their edition year and stage label attached."""
    return model.matches.join(model.editions, "edition_id").join(model.stages, "stage_id")


def sides(model: Model) -> DataFrame:
    """One row per match and distinct team, with year and stage label."""
    return side_rows(match_context(model))


def named_sides(model: Model) -> DataFrame:
    """The public view of ``sides``: names instead of ids."""
    team = model.teams.select(F.col("team_id"), F.col("team"))
    opponent = model.teams.select(F.col("team_id").alias("opponent_id"), F.col("team").alias("opponent"))
    return (
        sides(model)
        .join(team, "team_id")
        .join(opponent, "opponent_id")
        .select(
            "match_id",
            "year",
            "stage",
            "team",
            "opponent",
            "is_home",
            "goals_for",
            "goals_against",
            "won",
            "lost",
            "attendance",
            "win_note",
        )
    )
