"""Reports over the stored match model: checks, flat views, standings and profiles.

Aggregates are computed on ids and the names joined in afterwards. Distinct
counts are written as two grouped aggregates (finest key first), which Spark
combines map-side, instead of one ``count(DISTINCT ...)`` per hot group.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import exact, half_up_ratio
from touchline.operators.checks import check_unique, count_orphans
from touchline.operators.relational import union_all
from touchline.plans.match_details import match_decisions
from touchline.plans.schema import (
    FINAL_STAGE,
    FOREIGN_KEYS,
    GROUP_STAGES,
    NATURAL_KEYS,
    PRIMARY_KEYS,
    TABLE_NAMES,
    Model,
)
from touchline.plans.sides import match_context, sides

THIRD_PLACE_STAGES = ["Match for third place", "Play-off for third place"]

# How far a team can come in an edition, best first.
FINISHES = ["champion", "runner-up", "third", "fourth", "semi-finals", "quarter-finals", "round of 16", "group stage"]

ROLE_COLUMNS = [
    ("referee", "referee_id"),
    ("assistant_1", "assistant1_id"),
    ("assistant_2", "assistant2_id"),
]


def _names(m: Model, id_col: str = "team_id", name: str = "team") -> DataFrame:
    return m.teams.select(F.col("team_id").alias(id_col), F.col("team").alias(name))


def check_unique_keys(m: Model) -> DataFrame:
    """Every primary or unique key value held by two or more rows of its table."""
    checks = []
    tables = m.tables()
    for table in TABLE_NAMES:
        key_sets = [PRIMARY_KEYS[table]] + ([NATURAL_KEYS[table]] if table in NATURAL_KEYS else [])
        for keys in key_sets:
            repeated = check_unique(tables[table], keys)
            checks.append(
                repeated.select(
                    F.lit(table).alias("table_name"),
                    F.lit(",".join(keys)).alias("key_columns"),
                    F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]).alias(
                        "key_value"
                    ),
                    F.col("occurrences"),
                )
            )
    return union_all(checks)


def check_foreign_keys(m: Model) -> DataFrame:
    """Per foreign key: the number of non-NULL references without a parent row."""
    return count_orphans(m.tables(), FOREIGN_KEYS)


def flat_match_view(m: Model) -> DataFrame:
    """One denormalised row per match, with names instead of ids."""
    officials = {
        role: m.officials.select(
            F.col("official_id").alias(id_col),
            F.col("official").alias(role),
            F.col("country").alias(f"{role}_country"),
        )
        for role, id_col in ROLE_COLUMNS
    }
    teams_home = m.teams.select(
        F.col("team_id").alias("home_team_id"),
        F.col("team").alias("home_team"),
        F.col("initials").alias("home_initials"),
    )
    teams_away = m.teams.select(
        F.col("team_id").alias("away_team_id"),
        F.col("team").alias("away_team"),
        F.col("initials").alias("away_initials"),
    )
    joined = (
        m.matches.join(m.editions, "edition_id")
        .join(m.stages, "stage_id")
        .join(m.venues, "venue_id")
        .join(m.cities, "city_id")
        .join(teams_home, "home_team_id")
        .join(teams_away, "away_team_id")
    )
    for role, id_col in ROLE_COLUMNS:
        joined = joined.join(officials[role], id_col, "left")
    return joined.select(
        "match_id",
        "year",
        "stage",
        "venue",
        "city",
        "home_team",
        "home_initials",
        "away_team",
        "away_initials",
        "referee",
        "referee_country",
        "assistant_1",
        "assistant_2",
        "kickoff_text",
        "home_goals",
        "away_goals",
        "home_ht_goals",
        "away_ht_goals",
        "attendance",
        "win_note",
    )


def _appearance_ids(m: Model) -> DataFrame:
    roles = F.array(
        *[F.struct(F.lit(role).alias("role"), F.col(id_col).alias("official_id")) for role, id_col in ROLE_COLUMNS]
    )
    return m.matches.select("match_id", "edition_id", F.inline(roles)).filter(
        F.col("official_id").isNotNull()
    )


def official_appearances(m: Model) -> DataFrame:
    """One row per match and official role, with the official's name and country."""
    return _appearance_ids(m).join(m.officials, "official_id").select(
        "match_id", "role", "official", "country"
    )


def official_workload(m: Model) -> DataFrame:
    """Per official and role: appearances, distinct editions, first and last year."""
    per_year = (
        _appearance_ids(m)
        .join(m.editions, "edition_id")
        .groupBy("official_id", "role", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = per_year.groupBy("official_id", "role").agg(
        F.sum("n").cast("bigint").alias("matches"),
        F.count(F.lit(1)).alias("editions"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per.join(m.officials, "official_id").select(
        "official", "role", "matches", "editions", "first_year", "last_year"
    )


def referee_home_bias(m: Model) -> DataFrame:
    """Per referee: home win share of the matches refereed against the share expected.

    A referee's expected home wins are, for each edition refereed in, the
    matches refereed there times that edition's home win share, summed; so a
    referee who worked in home-friendly editions is not flagged for it.
    ``excess_home_wins`` is actual minus expected (positive leans home).
    Counts are aggregated per (referee, edition) before the edition shares
    (one row per edition) are joined in.
    """
    home_won = F.col("home_goals") > F.col("away_goals")
    per_edition = m.matches.groupBy("edition_id").agg(
        (F.count_if(home_won) / F.count(F.lit(1))).alias("edition_home_share")
    )
    per = (
        m.matches.filter(F.col("referee_id").isNotNull())
        .groupBy(F.col("referee_id").alias("official_id"), "edition_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(home_won).alias("h"))
        .join(per_edition, "edition_id")
        .groupBy("official_id")
        .agg(
            F.sum("n").cast("bigint").alias("matches"),
            F.count(F.lit(1)).alias("editions"),
            F.sum("h").cast("bigint").alias("home_wins"),
            F.sum(F.col("n") * F.col("edition_home_share")).alias("expected"),
        )
    )
    return per.join(m.officials, "official_id").select(
        F.col("official").alias("referee"),
        "country",
        "matches",
        "editions",
        "home_wins",
        half_up_ratio("home_wins", "matches", 1, scale=100).alias("home_win_pct"),
        F.round(F.col("expected") * 100 / F.col("matches"), 1).alias("expected_home_win_pct"),
        F.round(F.col("home_wins") - F.col("expected"), 2).alias("excess_home_wins"),
    )


def _record(prefix_played: str = "played"):
    drawn = F.col("goals_for") == F.col("goals_against")
    return [
        F.count(F.lit(1)).alias(prefix_played),
        F.count_if("won").alias("won"),
        F.count_if(drawn).alias("drawn"),
        F.count_if("lost").alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    ]


def team_edition_standings(m: Model) -> DataFrame:
    """Per team and edition: played, won, drawn, lost, goals and points (3 per win, 1 per draw)."""
    per = sides(m).groupBy("team_id", "year").agg(*_record())
    return per.join(_names(m), "team_id").select(
        "team",
        "year",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        (F.col("won") * 3 + F.col("drawn")).alias("points"),
    )


def edition_final_ranking(m: Model) -> DataFrame:
    """Each team's final place in each edition: by how far it came, then points, goal difference and goals.

    Shoot-outs count for who won a final. Equal teams share a place and the next
    ones are skipped.
    """
    deciding_stages = m.stages.filter(F.col("stage").isin(FINAL_STAGE, *THIRD_PLACE_STAGES))
    deciding = replace(m, matches=m.matches.join(deciding_stages, "stage_id", "left_semi"))
    winners = match_decisions(deciding).join(m.teams, F.col("winner") == F.col("team")).select("match_id", "team_id")
    stage = F.col("stage")
    # Only deciding matches meet their winners; all others are added up where they lie.
    wins = sides(deciding).join(winners, ["match_id", "team_id"]).groupBy("team_id", "year").agg(
        F.min(F.when(stage == FINAL_STAGE, 0).otherwise(2)).alias("won_at")
    )
    played_at = (
        F.when(stage == FINAL_STAGE, 1)
        .when(stage.isin(*THIRD_PLACE_STAGES), 3)
        .when(stage == "Semi-finals", 4)
        .when(stage == "Quarter-finals", 5)
        .when(stage == "Round of 16", 6)
        .otherwise(7)
    )
    records = sides(m).groupBy("team_id", "year").agg(*_record(), F.min(played_at).alias("played_at"))
    per = records.join(wins, ["team_id", "year"], "left").withColumn("reached", F.least("played_at", "won_at"))
    merits = ["reached", "points", "goal_difference", "goals_for"]
    teams = per.select(
        "team_id",
        "year",
        "reached",
        (F.col("won") * 3 + F.col("drawn")).alias("points"),
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        "goals_for",
    )
    # Equal teams are counted first, so an edition's task orders different records and not all teams.
    better = Window.partitionBy("year").orderBy("reached", *[F.desc(c) for c in merits[1:]]).rowsBetween(Window.unboundedPreceding, -1)
    places = teams.groupBy("year", *merits).agg(F.count(F.lit(1)).alias("equal")).select(
        "year", *merits, (F.coalesce(F.sum("equal").over(better), F.lit(0)) + 1).alias("place")
    )
    finish = F.element_at(F.array(*[F.lit(f) for f in FINISHES]), F.col("reached") + 1)
    return teams.join(places, ["year", *merits]).join(_names(m), "team_id").select(
        "year", "team", finish.alias("finish"), "place", "points", "goal_difference", "goals_for"
    )


def team_career_summary(m: Model) -> DataFrame:
    """All-time record of every team that played: editions, years, results, goals and finals."""
    per_year = sides(m).groupBy("team_id", "year").agg(
        *_record(), F.count_if(F.col("stage") == F.lit(FINAL_STAGE)).alias("finals")
    )
    per = per_year.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("editions"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("played", "won", "drawn", "lost", "goals_for", "goals_against", "finals")],
    )
    return per.join(_names(m), "team_id").select(
        "team",
        "editions",
        "first_year",
        "last_year",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "finals",
    )


def edition_summary(m: Model) -> DataFrame:
    """One row per edition: matches, goals, draws, teams, finals and attendance figures."""
    ctx = match_context(m)
    per = ctx.groupBy("edition_id", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals") + F.col("away_goals")).alias("goals"),
        F.count_if(F.col("home_goals") == F.col("away_goals")).alias("draws"),
        F.count_if(F.col("stage") == F.lit(FINAL_STAGE)).alias("finals"),
        F.count("attendance").alias("attendance_known"),
        F.sum(exact("attendance")).alias("att_sum"),
    )
    teams = (
        sides(m)
        .groupBy("edition_id", "team_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("edition_id")
        .agg(F.count(F.lit(1)).alias("teams"))
    )
    total = F.col("att_sum").cast("double")
    return per.join(teams, "edition_id").select(
        "year",
        "matches",
        "goals",
        "draws",
        "teams",
        "finals",
        "attendance_known",
        total.alias("total_attendance"),
        F.when(F.col("attendance_known") > 0, total / F.col("attendance_known")).alias(
            "avg_attendance"
        ),
    )


def head_to_head_records(m: Model) -> DataFrame:
    """Record of every pair of distinct teams that met; team_a is the name first in binary order."""
    games = m.matches.filter(F.col("home_team_id") != F.col("away_team_id"))
    a_home = F.col("home_team_id") < F.col("away_team_id")
    a_goals = F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    b_goals = F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    pairs = games.select(
        F.least("home_team_id", "away_team_id").alias("a_id"),
        F.greatest("home_team_id", "away_team_id").alias("b_id"),
        a_goals.alias("ag"),
        b_goals.alias("bg"),
    )
    per = pairs.groupBy("a_id", "b_id").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("ag") > F.col("bg")).alias("team_a_wins"),
        F.count_if(F.col("ag") < F.col("bg")).alias("team_b_wins"),
        F.count_if(F.col("ag") == F.col("bg")).alias("draws"),
        F.sum("ag").alias("team_a_goals"),
        F.sum("bg").alias("team_b_goals"),
    )
    return (
        per.join(_names(m, "a_id", "team_a"), "a_id")
        .join(_names(m, "b_id", "team_b"), "b_id")
        .select(
            "team_a",
            "team_b",
            "meetings",
            "team_a_wins",
            "team_b_wins",
            "draws",
            "team_a_goals",
            "team_b_goals",
        )
    )


def venue_usage(m: Model) -> DataFrame:
    """Per venue: matches, distinct editions and attendance figures."""
    per_year = m.matches.groupBy("venue_id", "edition_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("attendance").alias("known"),
        F.sum(exact("attendance")).alias("att_sum"),
        F.max("attendance").alias("att_max"),
    )
    per = per_year.groupBy("venue_id").agg(
        F.sum("n").cast("bigint").alias("matches"),
        F.count(F.lit(1)).alias("editions"),
        F.sum("known").cast("bigint").alias("attendance_known"),
        F.sum("att_sum").cast("double").alias("total_attendance"),
        F.max("att_max").alias("max_attendance"),
    )
    return (
        per.join(m.venues, "venue_id")
        .join(m.cities, "city_id")
        .select(
            "venue",
            "city",
            "matches",
            "editions",
            "attendance_known",
            "total_attendance",
            "max_attendance",
        )
    )


def stage_kind(col: str = "stage"):
    """'group', 'final' or 'other' for a trimmed stage label (exact, case-sensitive)."""
    return (
        F.when(F.col(col).isin(GROUP_STAGES), F.lit("group"))
        .when(F.col(col) == F.lit(FINAL_STAGE), F.lit("final"))
        .otherwise(F.lit("other"))
    )


def scoreline_distribution(m: Model) -> DataFrame:
    """How often each full-time score occurs per stage kind, with its share of that kind."""
    per = (
        m.matches.join(m.stages, "stage_id")
        .groupBy(stage_kind().alias("stage_kind"), "home_goals", "away_goals")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    totals = per.groupBy("stage_kind").agg(F.sum("matches").alias("kind_total"))
    return per.join(totals, "stage_kind").select(
        "stage_kind",
        "home_goals",
        "away_goals",
        "matches",
        (F.col("matches") / F.col("kind_total")).alias("share"),
    )


def halftime_comebacks(m: Model) -> DataFrame:
    """Per team: sides won from behind at half-time and sides lost from ahead."""
    known = sides(m).filter(F.col("ht_for").isNotNull() & F.col("ht_against").isNotNull())
    per = known.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if((F.col("ht_for") < F.col("ht_against")) & F.col("won")).alias("comebacks"),
        F.count_if((F.col("ht_for") > F.col("ht_against")) & F.col("lost")).alias("collapses"),
    )
    return (
        per.filter(F.col("comebacks") + F.col("collapses") >= 1)
        .join(_names(m), "team_id")
        .select("team", "matches", "comebacks", "collapses")
    )


def home_advantage_by_edition(m: Model) -> DataFrame:
    """Per edition: home wins, draws and away wins, with percentages to 1 place (half up)."""
    per = m.matches.groupBy("edition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("home_goals") > F.col("away_goals")).alias("home_wins"),
        F.count_if(F.col("home_goals") == F.col("away_goals")).alias("draws"),
        F.count_if(F.col("home_goals") < F.col("away_goals")).alias("away_wins"),
    )
    return per.join(m.editions, "edition_id").select(
        "year",
        "matches",
        "home_wins",
        "draws",
        "away_wins",
        half_up_ratio("home_wins", "matches", 1, scale=100).alias("home_win_pct"),
        half_up_ratio("draws", "matches", 1, scale=100).alias("draw_pct"),
        half_up_ratio("away_wins", "matches", 1, scale=100).alias("away_win_pct"),
    )


def edition_leading_teams(m: Model) -> DataFrame:
    """The top-scoring team or teams of each edition, with the number of teams tied."""
    per = sides(m).groupBy("year", "team_id").agg(F.sum("goals_for").alias("goals"))
    best = per.groupBy("year").agg(F.max("goals").alias("goals"))
    leaders = per.join(best, ["year", "goals"])
    tied = leaders.groupBy("year").agg(F.count(F.lit(1)).alias("teams_tied"))
    return (
        leaders.join(tied, "year")
        .join(_names(m), "team_id")
        .select("year", "team", "goals", "teams_tied")
    )


def approx_teams_per_edition(m: Model, relative_error: float = 0.01) -> DataFrame:
    """Per edition: exact match count and a HyperLogLog++ estimate of distinct teams."""
    per_match = m.matches.select(
        "edition_id", F.inline(F.array(F.struct(F.col("home_team_id").alias("t")), F.struct(F.col("away_team_id").alias("t"))))
    )
    teams = per_match.groupBy("edition_id").agg(
        F.approx_count_distinct("t", relative_error).alias("teams")
    )
    matches = m.matches.groupBy("edition_id").agg(F.count(F.lit(1)).alias("matches"))
    return (
        matches.join(teams, "edition_id")
        .join(m.editions, "edition_id")
        .select("year", "matches", F.greatest(F.col("teams"), F.lit(1)).cast("bigint").alias("teams"))
    )


def attendance_quantiles(m: Model, accuracy: int = 10000) -> DataFrame:
    """Per edition: known-attendance count and approximate quartiles (values from the data)."""
    known = m.matches.filter(F.col("attendance").isNotNull())
    per = known.groupBy("edition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx("attendance", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return per.join(m.editions, "edition_id").select(
        "year",
        "matches",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def sample_matches_by_edition(m: Model, fraction: float = 0.1, seed: int = 20260) -> DataFrame:
    """A Bernoulli sample: every match kept independently with probability ``fraction``."""
    return (
        m.matches.select("match_id", "edition_id")
        .sample(withReplacement=False, fraction=fraction, seed=seed)
        .join(m.editions, "edition_id")
        .select("match_id", "year")
    )
