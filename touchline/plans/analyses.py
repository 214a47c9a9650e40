"""The fifteen ranking analyses over the match model.

Each takes a :class:`Model` and returns a DataFrame. Aggregations run on ids
(so the partial aggregate before the shuffle stays small) and names are joined
in afterwards. Ties are broken by the columns listed in each docstring, so
every result, including the cut at ``k``, is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import exact, half_up_ratio, mentions
from touchline.operators.relational import top_k
from touchline.plans.schema import FINAL_STAGE, GROUP_STAGES, Model
from touchline.plans.sides import match_context, sides


def _team_names(model: Model, id_col: str = "team_id", name: str = "team") -> DataFrame:
    return model.teams.select(F.col("team_id").alias(id_col), F.col("team").alias(name))


def top_scoring_teams(m: Model, year_from: int = 2002, year_to: int = 2010, k: int = 10) -> DataFrame:
    """Goals scored per team in editions ``year_from``..``year_to``; by goals desc, team."""
    goals = (
        sides(m)
        .filter(F.col("year").between(year_from, year_to))
        .groupBy("team_id")
        .agg(F.sum("goals_for").alias("goals"))
    )
    named = goals.join(_team_names(m), "team_id").select("team", "goals")
    return top_k(named, [F.col("goals").desc(), F.col("team").asc()], k)


def underdog_winners(m: Model, max_editions: int = 3, k: int = 10) -> DataFrame:
    """Teams with at most ``max_editions`` editions and a win on goals.

    Attendance is averaged over all their matches with known attendance and
    rounded half up to 0 places. By wins desc, avg_attendance desc (NULL last), team.
    """
    per_edition = (
        sides(m)
        .groupBy("team_id", "edition_id")
        .agg(
            F.count_if("won").alias("wins"),
            F.sum(exact("attendance")).alias("att_sum"),
            F.count("attendance").alias("att_n"),
        )
    )
    per_team = per_edition.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("editions"),
        F.sum("wins").alias("wins"),
        F.sum("att_sum").alias("att_sum"),
        F.sum("att_n").alias("att_n"),
    )
    kept = per_team.filter((F.col("editions") <= max_editions) & (F.col("wins") >= 1))
    named = kept.join(_team_names(m), "team_id").select(
        "team",
        "editions",
        F.col("wins").cast("bigint").alias("wins"),
        half_up_ratio("att_sum", "att_n", 0).alias("avg_attendance"),
    )
    return top_k(
        named,
        [F.col("wins").desc(), F.col("avg_attendance").desc_nulls_last(), F.col("team").asc()],
        k,
    )


def best_debuts(m: Model, min_goals: int = 5, k: int = 10) -> DataFrame:
    """Each team's totals in its first edition, if it scored at least ``min_goals`` there.

    By goals_for desc, avg_attendance desc (NULL last), team.
    """
    per_year = (
        sides(m)
        .groupBy("team_id", "year")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            F.sum(exact("attendance")).alias("att_sum"),
            F.count("attendance").alias("att_n"),
        )
    )
    debut = per_year.groupBy("team_id").agg(
        F.min(F.struct("year", "matches", "goals_for", "goals_against", "att_sum", "att_n")).alias("d")
    )
    flat = debut.select("team_id", "d.*").filter(F.col("goals_for") >= min_goals)
    named = flat.join(_team_names(m), "team_id").select(
        "team",
        F.col("year").alias("debut_year"),
        "matches",
        "goals_for",
        "goals_against",
        half_up_ratio("att_sum", "att_n", 0).alias("avg_attendance"),
    )
    return top_k(
        named,
        [F.col("goals_for").desc(), F.col("avg_attendance").desc_nulls_last(), F.col("team").asc()],
        k,
    )


def most_conceded_in_edition(m: Model, k: int = 10) -> DataFrame:
    """Goals conceded per team and edition; by goals_against desc, team, year."""
    per = sides(m).groupBy("team_id", "year").agg(F.sum("goals_against").alias("goals_against"))
    named = per.join(_team_names(m), "team_id").select("team", "year", "goals_against")
    return top_k(
        named, [F.col("goals_against").desc(), F.col("team").asc(), F.col("year").asc()], k
    )


def _per_edition(m: Model, *aggs) -> DataFrame:
    per = m.matches.groupBy("edition_id").agg(*aggs)
    return per.join(m.editions, "edition_id")


def highest_scoring_editions(m: Model, k: int = 10) -> DataFrame:
    """Matches, goals and goals per match (2 places, half up) per edition; by goals desc, year."""
    per = _per_edition(
        m,
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals") + F.col("away_goals")).alias("goals"),
    ).select(
        "year", "matches", "goals", half_up_ratio("goals", "matches", 2).alias("goals_per_match")
    )
    return top_k(per, [F.col("goals").desc(), F.col("year").asc()], k)


def best_attended_matches(m: Model, k: int = 10) -> DataFrame:
    """Matches with the largest known attendance, with names; by attendance desc, match_id.

    The top k is taken on the fact table first, so only k rows are joined to names.
    """
    best = top_k(
        m.matches.filter(F.col("attendance").isNotNull()),
        [F.col("attendance").desc(), F.col("match_id").asc()],
        k,
    )
    named = (
        best.join(m.editions, "edition_id")
        .join(_team_names(m, "home_team_id", "home_team"), "home_team_id")
        .join(_team_names(m, "away_team_id", "away_team"), "away_team_id")
        .join(m.venues, "venue_id")
        .join(m.cities, "city_id")
        .select(
            "match_id",
            "year",
            "home_team",
            "away_team",
            "home_goals",
            "away_goals",
            "venue",
            "city",
            "attendance",
        )
    )
    return named.orderBy(F.col("attendance").desc(), F.col("match_id").asc())


def _final_sides(m: Model, stage: str) -> DataFrame:
    return sides(m).filter(F.col("stage") == F.lit(stage))


def unbeaten_finalists(m: Model, stage: str = FINAL_STAGE) -> DataFrame:
    """Finalists never defeated in a final, with finals and titles; by titles desc, team.

    A final is a title if the team scored more, or if the note names it; it is
    a defeat if the team scored fewer, or if a note exists that does not name
    it. Both can hold for one final. Names are matched A-Z case-insensitively.
    """
    finals = _final_sides(m, stage).join(_team_names(m), "team_id")
    named = F.col("win_note").isNotNull() & mentions("win_note", "team")
    unnamed = F.col("win_note").isNotNull() & ~mentions("win_note", "team")
    per = finals.groupBy("team").agg(
        F.count(F.lit(1)).alias("finals"),
        F.count_if(F.col("won") | named).alias("titles"),
        F.count_if(F.col("lost") | unnamed).alias("defeats"),
    )
    return top_k(
        per.filter(F.col("defeats") == 0), [F.col("titles").desc(), F.col("team").asc()], None
    )


def best_away_teams(m: Model, min_matches: int = 5, k: int = 10) -> DataFrame:
    """Matches and wins as the listed away team, given ``min_matches``; by away_wins desc, team."""
    per = m.matches.groupBy(F.col("away_team_id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("away_matches"),
        F.count_if(F.col("away_goals") > F.col("home_goals")).alias("away_wins"),
    )
    kept = per.filter(F.col("away_matches") >= min_matches)
    named = kept.join(_team_names(m), "team_id").select("team", "away_matches", "away_wins")
    return top_k(named, [F.col("away_wins").desc(), F.col("team").asc()], k)


def biggest_home_wins(m: Model, k: int = 10) -> DataFrame:
    """Largest winning margins among home wins only (away wins never count); by margin desc, match_id."""
    wins = m.matches.filter(F.col("home_goals") > F.col("away_goals")).withColumn(
        "margin", F.col("home_goals") - F.col("away_goals")
    )
    best = top_k(wins, [F.col("margin").desc(), F.col("match_id").asc()], k)
    named = (
        best.join(m.editions, "edition_id")
        .join(_team_names(m, "home_team_id", "winner"), "home_team_id")
        .join(_team_names(m, "away_team_id", "loser"), "away_team_id")
        .join(m.stages, "stage_id")
        .select(
            "match_id",
            "year",
            "winner",
            "loser",
            F.col("home_goals").alias("winner_goals"),
            F.col("away_goals").alias("loser_goals"),
            "margin",
            "stage",
        )
    )
    return named.orderBy(F.col("margin").desc(), F.col("match_id").asc())


def most_frequent_rivalries(m: Model, min_meetings: int = 3, k: int = 10) -> DataFrame:
    """Meetings and total goals per unordered pair, given ``min_meetings``.

    ``team_a`` has the lower id, which is the name first in binary order.
    By meetings desc, team_a, team_b.
    """
    pairs = m.matches.select(
        F.least("home_team_id", "away_team_id").alias("a_id"),
        F.greatest("home_team_id", "away_team_id").alias("b_id"),
        (F.col("home_goals") + F.col("away_goals")).alias("g"),
    )
    per = pairs.groupBy("a_id", "b_id").agg(
        F.count(F.lit(1)).alias("meetings"), F.sum("g").alias("goals")
    )
    kept = per.filter(F.col("meetings") >= min_meetings)
    named = (
        kept.join(_team_names(m, "a_id", "team_a"), "a_id")
        .join(_team_names(m, "b_id", "team_b"), "b_id")
        .select("team_a", "team_b", "meetings", "goals")
    )
    return top_k(
        named, [F.col("meetings").desc(), F.col("team_a").asc(), F.col("team_b").asc()], k
    )


def draw_rate_by_edition(m: Model, k: int = 10) -> DataFrame:
    """Draws on goals and their percentage (1 place, half up) per edition; by draw_pct desc, year."""
    per = _per_edition(
        m,
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("home_goals") == F.col("away_goals")).alias("draws"),
    ).select(
        "year", "matches", "draws", half_up_ratio("draws", "matches", 1, scale=100).alias("draw_pct")
    )
    return top_k(per, [F.col("draw_pct").desc(), F.col("year").asc()], k)


def most_editions_scored_in(m: Model, k: int = 10) -> DataFrame:
    """Distinct editions in which a team scored, and its goals; by editions desc, goals desc, team."""
    per_edition = (
        sides(m)
        .filter(F.col("goals_for") > 0)
        .groupBy("team_id", "edition_id")
        .agg(F.sum("goals_for").alias("goals"))
    )
    per = per_edition.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("editions_scored"), F.sum("goals").alias("goals")
    )
    named = per.join(_team_names(m), "team_id").select(
        "team", "editions_scored", F.col("goals").cast("bigint").alias("goals")
    )
    return top_k(
        named,
        [F.col("editions_scored").desc(), F.col("goals").desc(), F.col("team").asc()],
        k,
    )


def finalists_without_title(m: Model, stage: str = FINAL_STAGE) -> DataFrame:
    """Finalists that are champion of no final; by finals desc, team.

    The champion is the home team if it scored more, otherwise the away team,
    so a drawn final goes to the away team whatever the note says.
    """
    finals = match_context(m).filter(F.col("stage") == F.lit(stage))
    champions = finals.select(
        F.when(F.col("home_goals") > F.col("away_goals"), F.col("home_team_id"))
        .otherwise(F.col("away_team_id"))
        .alias("team_id")
    ).distinct()
    per = (
        _final_sides(m, stage)
        .join(champions, "team_id", "left_anti")
        .groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("finals"))
    )
    named = per.join(_team_names(m), "team_id").select("team", "finals")
    return top_k(named, [F.col("finals").desc(), F.col("team").asc()], None)


def lowest_attendance_editions(m: Model, k: int = 10) -> DataFrame:
    """Known-attendance count, mean (0 places, half up), min and max per edition.

    By avg_attendance asc, year.
    """
    known = m.matches.filter(F.col("attendance").isNotNull())
    per = (
        known.groupBy("edition_id")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum(exact("attendance")).alias("att_sum"),
            F.min("attendance").alias("min_attendance"),
            F.max("attendance").alias("max_attendance"),
        )
        .join(m.editions, "edition_id")
        .select(
            "year",
            "matches",
            half_up_ratio("att_sum", "matches", 0).alias("avg_attendance"),
            "min_attendance",
            "max_attendance",
        )
    )
    return top_k(per, [F.col("avg_attendance").asc(), F.col("year").asc()], k)


def best_group_stage_teams(
    m: Model, stages: list[str] | None = None, min_matches: int = 6, k: int = 10
) -> DataFrame:
    """Group-stage matches and wins on goals, given ``min_matches``; by wins desc, team."""
    labels = GROUP_STAGES if stages is None else stages
    per = (
        sides(m)
        .filter(F.col("stage").isin(labels))
        .groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if("won").alias("wins"))
    )
    kept = per.filter(F.col("matches") >= min_matches)
    named = kept.join(_team_names(m), "team_id").select("team", "matches", "wins")
    return top_k(named, [F.col("wins").desc(), F.col("team").asc()], k)


# The fifteen analyses with their default parameters, in report order.
ANALYSES = {
    "top_scoring_teams": top_scoring_teams,
    "underdog_winners": underdog_winners,
    "best_debuts": best_debuts,
    "most_conceded_in_edition": most_conceded_in_edition,
    "highest_scoring_editions": highest_scoring_editions,
    "best_attended_matches": best_attended_matches,
    "unbeaten_finalists": unbeaten_finalists,
    "best_away_teams": best_away_teams,
    "biggest_home_wins": biggest_home_wins,
    "most_frequent_rivalries": most_frequent_rivalries,
    "draw_rate_by_edition": draw_rate_by_edition,
    "most_editions_scored_in": most_editions_scored_in,
    "finalists_without_title": finalists_without_title,
    "lowest_attendance_editions": lowest_attendance_editions,
    "best_group_stage_teams": best_group_stage_teams,
}
