"""Corrections, winners, rest times, CSV import and model comparison on small rows made up for the tests."""

from __future__ import annotations

import datetime
import random

import uuid
from pathlib import Path

from conftest import spark_rows
from pyspark.sql import functions as F
from touchline.operators.keys import mark_members
from touchline.plans import reports
from touchline.plans.model import usable_rows
from touchline.plans.republish import compare_models
from touchline.plans.schema import CSV_HEADERS, TABLE_DDL, Model
from touchline.sources.staging import read_raw_csv


def _model(spark, **tables) -> Model:
    return Model(**{name: spark.createDataFrame(tables.get(name, []), ddl) for name, ddl in TABLE_DDL.items()})


def _match(match_id, home, away, goals=(0, 0), kickoff=None, note=None, edition=1):
    return (match_id, edition, 1, 1, home, away, None, None, None, kickoff, *goals, 0, 0, None, note)


def test_final_places_follow_stage_then_record(spark):
    stages = ["Final", "Play-off for third place", "Semi-finals", "Quarter-finals", "Round of 16", "Group A", "final"]
    stage_at = [f.name for f in _model(spark).matches.schema].index("stage_id")
    games = [
        ("Group A", 5, 6, (1, 1), None), ("Group A", 7, 8, (0, 2), None), ("final", 7, 9, (3, 1), None), ("Round of 16", 5, 1, (0, 1), None),
        ("Quarter-finals", 6, 2, (0, 3), None), ("Semi-finals", 1, 3, (2, 0), None), ("Semi-finals", 2, 4, (2, 0), None),
        ("Play-off for third place", 3, 4, (1, 2), None), ("Final", 1, 2, (1, 1), "T2 win on penalties (4 - 3) "), ("Group A", 10, 11, (0, 0), None),
    ]
    matches = []
    for number, (stage, home, away, goals, note) in enumerate(games, start=1):
        match = list(_match(number, home, away, goals, note=note))
        match[stage_at] = stages.index(stage) + 1
        matches.append(tuple(match))
    model = _model(spark, matches=matches, stages=list(enumerate(stages, start=1)), editions=[(1, 1998)], teams=[(i, f"T{i}", f"T{i}") for i in range(1, 12)])
    found = {r.team: (r.finish, r.place, r.points, r.goal_difference, r.goals_for) for r in reports.edition_final_ranking(model).collect()}
    assert found == {
        "T2": ("champion", 1, 7, 5, 6), "T1": ("runner-up", 2, 7, 3, 4), "T4": ("third", 3, 3, -1, 2), "T3": ("fourth", 4, 0, -3, 1),
        "T6": ("quarter-finals", 5, 1, -3, 1), "T5": ("round of 16", 6, 1, -1, 1), "T8": ("group stage", 7, 3, 2, 2), "T7": ("group stage", 8, 3, 0, 3),
        "T10": ("group stage", 9, 1, 0, 0), "T11": ("group stage", 9, 1, 0, 0), "T9": ("group stage", 11, 0, -2, 1),
    }


def test_final_places_bring_only_deciding_matches_to_their_winners(spark):
    stages = [(1, "Final"), (2, "Group A")]
    stage_at = [f.name for f in _model(spark).matches.schema].index("stage_id")
    matches = []
    for number in range(1, 201):
        match = list(_match(number, 1, 2, (1, 0)))
        match[stage_at] = 1 if number == 1 else 2
        matches.append(tuple(match))
    model = _model(spark, matches=matches, stages=stages, editions=[(1, 1998)], teams=[(1, "A", None), (2, "B", None)])
    plan = reports.edition_final_ranking(model)._jdf.queryExecution().optimizedPlan().toString()
    # A join that keeps matches without a winner would have to move all of them.
    assert not [line for line in plan.splitlines() if "LeftOuter" in line and "match_id" in line]
    assert [r.finish for r in reports.edition_final_ranking(model).orderBy("place").collect()] == ["champion", "runner-up"]


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    folder = Path(scratch) / uuid.uuid4().hex
    folder.mkdir()
    (folder / "a.csv").write_text(",".join(CSV_HEADERS) + "\n" + '1998,"a ""b"", c\nd",""' + "," * 17 + "\n" + "," * 19 + "\n")
    (folder / "b.csv").write_text(",".join(reversed(CSV_HEADERS)) + "\n" + "XYZ" + "," * 18 + ", 2002\n")
    got = read_raw_csv(spark, str(folder)).orderBy("source_order").collect()
    assert [(r.source_order, r.year, r.datetime, r.stage, r.stadium, r.away_team_initials) for r in got] == [
        (1, "1998", 'a "b", c\nd', "", None, None),
        (2, None, None, None, None, None),
        (3, " 2002", None, None, None, "XYZ"),
    ]


def test_comparison_tells_added_removed_and_changed_keys(spark):
    shared = {"editions": [(1, 1998)], "stages": [(1, "Final")], "cities": [(1, "X")], "venues": [(1, "V", 1)]}
    before = _model(spark, **shared, teams=[(1, "A", None), (2, "B", "BBB")], matches=[_match(1, 1, 2), _match(2, 1, 2)])
    after = _model(
        spark, **shared, teams=[(5, "A", None), (6, "B", "B"), (7, "C", None)], matches=[_match(1, 5, 6), _match(2, 5, 7), _match(3, 5, 7)]
    )
    got = {r[0]: r[1:] for r in spark_rows(compare_models(before, after))}
    assert got["teams"] == (2, 3, 1, 0, 1)
    assert got["matches"] == (2, 3, 1, 0, 1)
    assert got["venues"] == (1, 1, 0, 0, 0)
    assert got["officials"] == (0, 0, 0, 0, 0)


def test_csv_files_with_fewer_fields_do_not_narrow_the_others(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Year,Stage\n1930,Final\n')
    (tmp_path / "b.csv").write_text('Stage,Year,City\nGroup 1,1934,"Rome, Italy"\n')
    (tmp_path / "c.csv").write_text('City\nBern\n')
    got = read_raw_csv(spark, str(tmp_path)).orderBy("source_order").select("source_order", "year", "stage", "city").collect()
    assert [tuple(r) for r in got] == [(1, "1930", "Final", None), (2, "1934", "Group 1", "Rome, Italy"), (3, None, None, "Bern")]


def test_matches_that_come_once_stay_out_of_the_shuffle(spark):
    ids = spark.range(5_000).select("id")
    members = ids.filter("id % 50 = 0")
    marked = {r.id: r.again for r in mark_members(ids, F.col("id"), members, "again").collect()}
    assert len(marked) == 5_000
    assert all(marked[i] for i in range(0, 5_000, 50))
    assert sum(marked.values()) < 1_000
    assert all(r.again for r in mark_members(members, F.col("id"), members, "again", most_bits=8).collect())
    assert not any(r.again for r in mark_members(ids, F.col("id"), members.limit(0), "again").collect())


def test_rows_that_repeat_a_match_are_told_from_its_first(spark):
    rows = [(i, i, None) for i in range(1, 200)] + [(7, 300, None), (7, 301, None), (9, 302, None), (500, 303, "null_goals")]
    first, repeated = usable_rows(spark.createDataFrame(rows, "match_id bigint, source_order bigint, reason string"))
    assert sorted((r.match_id, r.source_order) for r in first.collect()) == [(i, i) for i in range(1, 200)]
    assert sorted((r.match_id, r.source_order) for r in repeated.collect()) == [(7, 300), (7, 301), (9, 302)]
