"""The fit of attack and defence: the laws of its minimum, on real and on odd matches."""

from __future__ import annotations

import math

import numpy as np

from touchline import jobs
from touchline.plans.ratings import team_attack_defence
from touchline.plans.schema import TABLE_DDL, Model


def _expected(matches: np.ndarray, attack: np.ndarray, defence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected goals of both sides; the shared rates follow from the goals scored at home and away."""
    home, away = attack[matches[:, 0]] / defence[matches[:, 1]], attack[matches[:, 1]] / defence[matches[:, 0]]
    return home * matches[:, 2].sum() / home.sum(), away * matches[:, 3].sum() / away.sum()


def test_ratings_lie_at_the_minimum(spark, tables_small):
    model = jobs.model_from_tables(spark, tables_small)
    got = {r.team: r for r in jobs.team_attack_defence(spark, tables_small).collect()}
    ids = {r.team_id: r.team for r in model.teams.collect()}
    place = {team: i for i, team in enumerate(got)}
    rows = model.matches.filter("home_team_id != away_team_id").select("home_team_id", "away_team_id", "home_goals", "away_goals").collect()
    matches = np.array([(place[ids[r[0]]], place[ids[r[1]]], r[2], r[3]) for r in rows])
    attack, defence = np.array([[r.attack, r.defence] for r in got.values()]).T
    home, away = _expected(matches, attack, defence)
    teams = len(got)

    def by_team(at_home, as_guest):
        return np.bincount(matches[:, 0], at_home, teams) + np.bincount(matches[:, 1], as_guest, teams)

    # Where the sum is smallest, its slope along every team's a and d is 0.
    assert np.abs(by_team(home - matches[:, 2], away - matches[:, 3]) + np.log(attack)).max() < 1e-8
    assert np.abs(by_team(matches[:, 3] - away, matches[:, 2] - home) + np.log(defence)).max() < 1e-8
    assert by_team(np.ones(len(rows)), np.ones(len(rows))).tolist() == [r.matches for r in got.values()]
    # A shift of all a or all d is made up for by the shared rates, so only their squares decide on it.
    assert abs(np.log(attack).sum()) < 1e-8 and abs(np.log(defence).sum()) < 1e-8


def _model(spark, matches) -> Model:
    tables = {"teams": [(i, f"T{i}", None) for i in range(1, 5)], "matches": matches}
    return Model(**{name: spark.createDataFrame(tables.get(name, []), ddl) for name, ddl in TABLE_DDL.items()})


def test_odd_match_lists_have_ratings_too(spark):
    def match(match_id, home, away, goals):
        return (match_id, 1, 1, 1, home, away, None, None, None, None, *goals, 0, 0, None, None)

    assert team_attack_defence(_model(spark, [])).collect() == []
    only_self = _model(spark, [match(1, 1, 1, (3, 0))])
    assert team_attack_defence(only_self).collect() == []
    goalless = team_attack_defence(_model(spark, [match(1, 1, 2, (0, 0)), match(2, 2, 3, (0, 0))])).collect()
    assert {(r.team, r.matches, r.attack, r.defence) for r in goalless} == {("T1", 1, 1.0, 1.0), ("T2", 2, 1.0, 1.0), ("T3", 1, 1.0, 1.0)}
    uneven = {r.team: r for r in team_attack_defence(_model(spark, [match(1, 1, 2, (90, 0)), match(2, 2, 1, (0, 1))])).collect()}
    assert uneven["T1"].attack > 1 > uneven["T2"].attack and uneven["T1"].defence > 1 > uneven["T2"].defence
    assert all(math.isfinite(r.attack + r.defence) for r in uneven.values())
