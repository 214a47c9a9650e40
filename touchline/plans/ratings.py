"""Attack and defence of every team, fitted to the goals of all matches at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.plans.schema import Model
from touchline.sources.tables import new_run_folder, write_table

TOLERANCE = 1e-10
MOST_ROUNDS = 500
LEAP_EVERY = 4  # rounds


def team_attack_defence(m: Model) -> DataFrame:
    """Each team's attack and defence, where 1 is about average and higher is better in both.

    The home side is expected to score ``exp(m + h + a(home) - d(away))`` goals and the away
    side ``exp(m + a(away) - d(home))``. The numbers a and d of every team and the shared m and h
    minimise the sum of expected goals - goals * ln(expected goals) over both sides of all
    matches, plus half the squares of all a and d. The result holds exp(a) and exp(d).
    Matches of a team against itself don't count.

    Matches are first folded to one row for each two teams. Then all a are solved for
    exactly, given all d, then all d given all a, and so on until nothing changes.
    Shifting all a or all d alike changes no expected goals once m and h make up for it,
    so both are centred at 0 and m and h follow from the goals scored at home and away;
    without this the shifts would take most of the rounds. Teams stay a distributed
    table; the driver sees a few sums for each step.
    """
    spark = m.matches.sparkSession
    folder = new_run_folder(spark, "team-ratings")
    games = m.matches.filter(F.col("home_team_id") != F.col("away_team_id")).select("home_team_id", "away_team_id", "home_goals", "away_goals")
    home = F.struct(
        F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"), F.lit(1).alias("at_home"), F.lit(0).alias("away"),
        F.col("home_goals").alias("scored"), F.col("away_goals").alias("conceded"),
    )
    away = F.struct(
        F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"), F.lit(0).alias("at_home"), F.lit(1).alias("away"),
        F.col("away_goals").alias("scored"), F.col("home_goals").alias("conceded"),
    )
    counts = ("at_home", "away", "scored", "conceded")
    links = write_table(
        games.select(F.inline(F.array(home, away))).groupBy("team_id", "opponent_id").agg(*[F.sum(c).alias(c) for c in counts]), f"{folder}/links"
    )
    # Both unknowns enter the other side's expected goals as a factor exp(x): x is a for attack, -d for defence.
    start = links.groupBy("team_id").agg((F.sum("at_home") + F.sum("away")).alias("matches"), F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded"))
    teams = write_table(start.withColumns({"attack": F.lit(0.0), "weakness": F.lit(0.0), "earlier": F.lit(0.0)}), f"{folder}/start")
    home_goals, away_goals = games.agg(F.sum("home_goals"), F.sum("away_goals")).first()
    home_games = links.agg(F.sum("at_home")).first()[0] or 1
    home_rate, away_rate = (home_goals or 0) / home_games, (away_goals or 0) / home_games
    for step in range(2 * MOST_ROUNDS):
        attacking = step % 2 == 0
        own, other, goals = ("attack", "weakness", "scored") if attacking else ("weakness", "attack", "conceded")
        rates = (home_rate, away_rate) if attacking else (away_rate, home_rate)
        opponents = teams.select(F.col("team_id").alias("opponent_id"), F.exp(other).alias("factor"))
        faced = links.join(opponents, "opponent_id").groupBy("team_id").agg(
            F.sum(F.col("at_home") * F.col("factor")).alias("at_home"), F.sum(F.col("away") * F.col("factor")).alias("away")
        )
        solved = teams.join(faced, "team_id").withColumn("solved", _balance(F.col("at_home") * rates[0] + F.col("away") * rates[1], F.col(goals)))
        sums = Observation()
        observed = solved.observe(
            sums,
            F.avg("solved").alias("centre"),
            F.sum(F.col("at_home") * F.exp("solved")).alias("at_home"),
            F.sum(F.col("away") * F.exp("solved")).alias("away"),
            F.min(F.col("solved") - F.col(own)).alias("low"),
            F.max(F.col("solved") - F.col(own)).alias("high"),
        )
        # A step reads only the step before it, so two folders of this run are used in turn.
        stored = write_table(observed, f"{folder}/step-{step % 2}", mode="overwrite")
        centre, at_home, away, low, high = [sums.get[name] for name in ("centre", "at_home", "away", "low", "high")]
        if centre is None:
            break
        expected = [total * math.exp(-centre) for total in ((at_home, away) if attacking else (away, at_home))]
        home_rate, away_rate = home_goals / expected[0], away_goals / expected[1]
        now = F.col("solved") - centre
        if attacking:
            leap = _leap(F.col("earlier"), F.col("attack"), now) if step // 2 % LEAP_EVERY == LEAP_EVERY - 1 else F.lit(0.0)
            teams = stored.withColumns({"earlier": F.col("attack"), "attack": now + leap}).select(teams.columns)
        else:
            teams = stored.withColumn("weakness", now).select(teams.columns)
        change = max(abs(low - centre), abs(high - centre))
        if step and change < TOLERANCE and previous_change < TOLERANCE:
            break
        previous_change = change
    else:
        raise RuntimeError(f"team ratings did not settle in {MOST_ROUNDS} rounds")
    return teams.join(m.teams, "team_id").select("team", "matches", F.exp("attack").alias("attack"), F.exp(-F.col("weakness")).alias("defence"))


def _leap(earlier: Column, before: Column, now: Column) -> Column:
    """How far steps that shrink like the last two would still lead; 0 where they don't shrink."""
    ratio = F.try_divide(now - before, before - earlier)
    steady = (F.abs(before - earlier) > 1e-13) & (ratio > 0) & (ratio < 0.9999)
    return F.when(steady, (now - before) * ratio / (1 - ratio)).otherwise(F.lit(0.0))


def _balance(exposure: Column, goals: Column) -> Column:
    """The x with ``exposure * exp(x) + x = goals``, 0 where the exposure is 0.

    With u = x + ln(exposure) this is exp(u) + u = goals + ln(exposure), which Newton's method
    solves from above within a few steps.
    """
    target = goals + F.ln(exposure)
    start = F.when(target < 1, target).otherwise(F.ln(F.greatest(target, F.lit(1.0))))
    steps = F.sequence(F.lit(1), F.lit(8))
    root = F.aggregate(steps, start, lambda u, _: u - (F.exp(u) + u - target) / (F.exp(u) + 1))
    return F.when(exposure > 0, root - F.ln(exposure)).otherwise(F.lit(0.0))
