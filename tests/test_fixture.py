"""Hand-computed cases: a tiny staging table whose every result was worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import analyses
from touchline.plans.rebuild import InitialsConflictError, materialize_model
from touchline.plans.schema import STAGING_DDL
from touchline.plans.sides import side_rows
from touchline.sources.tables import new_run_folder

COLUMNS = [c.split(" ")[0] for c in STAGING_DDL.split(", ")]


def _row(order, match_id, year, stage, stadium, city, home, away, hg, ag, attendance=None,
         note=None, referee=None, assistant_1=None):
    values = dict.fromkeys(COLUMNS)
    values.update(
        source_order=order, match_id=match_id, year=year, stage=stage, stadium=stadium, city=city,
        home_team_name=home, away_team_name=away,
        home_team_initials=home[:3].upper() if home else None,
        away_team_initials=away[:3].upper() if away else None,
        home_team_goals=hg, away_team_goals=ag, attendance=attendance,
        win_conditions=note, referee=referee, assistant_1=assistant_1,
    )
    return values


# Made-up match records for the test, including a re-sent row, a row with
# NULL goals that sorts before the good copy, a blank stadium, a note naming
# the winner in capitals, a referee cell without a country and an empty row.
ROWS = [
    _row(1, "1", "2002", "Group A", "Park", "Alton ", "Avia", "Bora", "3", "0", "1000", " ",
         "ROE Sam (AAA)", "DOE Kim (BBB)"),
    _row(2, "1", "2002", "Group A", "Park", "Alton", "Avia", "Bora", "3", "0", "9"),
    _row(3, "2", "2002", "Final", "Park", "Brill", "Avia", "Cora", "1", "1", "3000",
         "AVIA win on penalties", "DOE Kim (CCC)"),
    _row(4, "3", "2006", "Group 1", "Dome", "Brill", "Bora", "Avia", "0", "5", None, None, "ROE Sam"),
    _row(5, "4", "2006", "Final", "Dome", "Brill", "Bora", "Cora", None, "1", "7"),
    _row(6, "4", "2006", "Final", "Dome", "Brill", "Bora", "Cora", "2", "1", "2001"),
    _row(7, "5", "2010", "Group A", " ", "Alton", "Dova", "Avia", "1", "0", "500"),
    dict.fromkeys(COLUMNS) | {"source_order": 8},
]


@pytest.fixture(scope="module")
def model(spark):
    raw = spark.createDataFrame(ROWS, STAGING_DDL)
    return materialize_model(raw, new_run_folder(spark, "fixture"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_model_sizes(model):
    counts = {name: t.count() for name, t in model.tables().items()}
    assert counts == {
        "editions": 3, "cities": 2, "venues": 3, "teams": 4, "officials": 2, "stages": 3, "matches": 4,
    }


def test_referee_role_wins_the_country_and_cells_without_parenthesis_name_nobody(model):
    assert sorted(rows(model.officials)) == [(1, "DOE Kim", "CCC"), (2, "ROE Sam", "AAA")]
    referee = {r["match_id"]: r["referee_id"] for r in model.matches.collect()}
    assert referee == {1: 2, 2: 1, 3: None, 4: None}


def test_cells_without_parenthesis_name_the_official_without_a_name(spark):
    game = ("2002", "Final", "Park", "Alton", "Avia", "Bora", "1", "0", None, None)
    rows_ = [_row(1, "1", *game, "(BRA)"), _row(2, "2", *game, "NAME", " "), _row(3, "3", *game, None, "ROE Sam (AAA)")]
    model = materialize_model(spark.createDataFrame(rows_, STAGING_DDL), new_run_folder(spark, "unnamed"))
    assert sorted(rows(model.officials)) == [(1, "", "BRA"), (2, "ROE Sam", "AAA")]
    assert sorted(rows(model.matches.select("match_id", "referee_id", "assistant1_id"))) == [(1, 1, None), (2, 1, 1), (3, None, 2)]


def test_first_surviving_row_wins(model):
    attendance = {r["match_id"]: r["attendance"] for r in model.matches.collect()}
    assert attendance == {1: 1000.0, 2: 3000.0, 3: None, 4: 2001.0}


def test_top_scoring_teams(model):
    assert rows(analyses.top_scoring_teams(model)) == [("Avia", 9), ("Bora", 2), ("Cora", 2)]


def test_underdog_winners(model):
    assert rows(analyses.underdog_winners(model)) == [("Avia", 2, 2, 2000.0), ("Bora", 2, 1, 1501.0)]


def test_best_debuts(model):
    assert rows(analyses.best_debuts(model)) == []
    assert rows(analyses.best_debuts(model, min_goals=4)) == [("Avia", 2002, 2, 4, 1, 2000.0)]


def test_most_conceded_in_edition(model):
    assert rows(analyses.most_conceded_in_edition(model)) == [
        ("Bora", 2006, 6), ("Bora", 2002, 3), ("Cora", 2006, 2),
        ("Avia", 2002, 1), ("Cora", 2002, 1), ("Avia", 2006, 0),
    ]


def test_highest_scoring_editions(model):
    assert rows(analyses.highest_scoring_editions(model)) == [(2006, 2, 8, 4.0), (2002, 2, 5, 2.5)]


def test_best_attended_matches(model):
    assert [r[0] for r in rows(analyses.best_attended_matches(model))] == [2, 4, 1]


def test_unbeaten_finalists_read_the_note(model):
    assert rows(analyses.unbeaten_finalists(model)) == [("Avia", 1, 1, 0), ("Bora", 1, 1, 0)]


def test_best_away_teams(model):
    assert rows(analyses.best_away_teams(model)) == []
    assert rows(analyses.best_away_teams(model, min_matches=1)) == [
        ("Avia", 1, 1), ("Bora", 1, 0), ("Cora", 2, 0),
    ]


def test_biggest_home_wins_ignore_away_wins(model):
    assert [r[0] for r in rows(analyses.biggest_home_wins(model))] == [1, 4]


def test_most_frequent_rivalries(model):
    assert rows(analyses.most_frequent_rivalries(model)) == []
    assert rows(analyses.most_frequent_rivalries(model, min_meetings=1)) == [
        ("Avia", "Bora", 2, 8), ("Avia", "Cora", 1, 2), ("Bora", "Cora", 1, 3),
    ]


def test_draw_rate_by_edition(model):
    assert rows(analyses.draw_rate_by_edition(model)) == [(2002, 2, 1, 50.0), (2006, 2, 0, 0.0)]


def test_most_editions_scored_in(model):
    assert rows(analyses.most_editions_scored_in(model)) == [("Avia", 2, 9), ("Cora", 2, 2), ("Bora", 1, 2)]


def test_finalists_without_title_give_a_drawn_final_to_the_away_team(model):
    assert rows(analyses.finalists_without_title(model)) == [("Avia", 1)]


def test_lowest_attendance_editions(model):
    assert rows(analyses.lowest_attendance_editions(model)) == [
        (2002, 2, 2000.0, 1000.0, 3000.0), (2006, 1, 2001.0, 2001.0, 2001.0),
    ]


def test_best_group_stage_teams(model):
    assert rows(analyses.best_group_stage_teams(model)) == []
    assert rows(analyses.best_group_stage_teams(model, min_matches=1)) == [("Avia", 2, 2), ("Bora", 2, 0)]


def test_every_analysis_of_an_empty_model_is_empty_with_the_same_schema(spark, model):
    empty = type(model)(**{name: t.limit(0) for name, t in model.tables().items()})
    for name, analysis in analyses.ANALYSES.items():
        full, none = analysis(model), analysis(empty)
        assert none.schema == full.schema, name
        assert none.count() == 0, name


def test_conflicting_initials_stop_the_rebuild_and_name_the_team(spark):
    conflict = [
        _row(1, "1", "2002", "Group A", "Park", "Alton", "Avia", "Bora", "1", "0"),
        _row(2, "2", "2002", "Group A", "Park", "Alton", "Bora", "Avia", "1", "0"),
    ]
    conflict[1]["away_team_initials"] = "AVX"
    raw = spark.createDataFrame(conflict, STAGING_DDL)
    with pytest.raises(InitialsConflictError, match="Avia"):
        materialize_model(raw, new_run_folder(spark, "conflict"))


def test_a_team_against_itself_is_one_side_that_both_wins_and_loses(spark):
    match = spark.createDataFrame(
        [(1, 7, 7, 2, 1, None, None)],
        "match_id bigint, home_team_id bigint, away_team_id bigint, home_goals bigint, "
        "away_goals bigint, home_ht_goals bigint, away_ht_goals bigint",
    )
    sides = side_rows(match).collect()
    assert len(sides) == 1
    s = sides[0]
    assert (s["team_id"], s["goals_for"], s["goals_against"], s["won"], s["lost"]) == (7, 2, 1, True, True)


def test_a_win_with_a_note_that_does_not_name_the_winner_is_title_and_defeat(spark):
    made_up = [
        _row(1, "1", "2002", "Final", "Park", "Alton", "Avia", "Bora", "2", "1", "10", "after extra time"),
        _row(2, "2", "2002", "Group 7", "Park", "Alton", "Avia", "Bora", "2", "1", "10"),
    ]
    model = materialize_model(spark.createDataFrame(made_up, STAGING_DDL), new_run_folder(spark, "note"))
    assert rows(analyses.unbeaten_finalists(model)) == []
    assert rows(analyses.best_group_stage_teams(model, min_matches=1)) == []
    final = analyses.unbeaten_finalists(model)
    assert final.filter(F.col("team") == "Avia").count() == 0
