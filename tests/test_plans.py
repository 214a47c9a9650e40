"""Physical plan shape: no nested loops, no Cartesian products, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from touchline import jobs
from touchline.plans import model
from touchline.plans.schema import RAW_TEXT_COLUMNS, STAGING_DDL
from touchline.sources.staging import read_match_rows

FORBIDDEN = ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")

PLANNED = [
    "top_scoring_teams",
    "underdog_winners",
    "best_debuts",
    "most_conceded_in_edition",
    "highest_scoring_editions",
    "best_attended_matches",
    "unbeaten_finalists",
    "best_away_teams",
    "biggest_home_wins",
    "most_frequent_rivalries",
    "draw_rate_by_edition",
    "most_editions_scored_in",
    "finalists_without_title",
    "lowest_attendance_editions",
    "best_group_stage_teams",
    "match_sides",
    "flat_match_view",
    "team_edition_standings",
    "edition_summary",
    "head_to_head_records",
    "check_foreign_keys",
    "check_required_columns",
    "typed_staging",
    "duplicate_match_report",
    "delivery_file_summary",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_nested_loop_cartesian_or_python(spark, tables_small, name):
    text = plan_text(getattr(jobs, name)(spark, tables_small))
    assert not [f for f in FORBIDDEN if f in text], text


def test_staging_scan_reads_only_the_needed_columns(spark, tables_small):
    text = plan_text(jobs.stage_label_report(spark, tables_small))
    assert "ReadSchema: struct<stage:string>" in text


def test_stored_model_scans_are_pruned(spark, tables_small):
    text = plan_text(jobs.highest_scoring_editions(spark, tables_small))
    assert "ReadSchema: struct<edition_id:bigint,home_goals:bigint,away_goals:bigint>" in text


def test_staging_rows_are_checked_where_they_lie(spark, tables_small):
    assert "Exchange" not in plan_text(model.check_rows(read_match_rows(spark, tables_small)))


def test_venues_of_one_name_are_told_apart_by_city(spark):
    """Three matches made up for this test."""
    rows = []
    for order, city in enumerate(["X", " Y ", "X"], start=1):
        cells = dict.fromkeys(RAW_TEXT_COLUMNS) | {
            "match_id": str(order), "year": "1998", "stage": "Final", "stadium": "Park", "city": city,
            "home_team_name": "A", "away_team_name": "B", "home_team_goals": "1", "away_team_goals": "0",
        }
        rows.append((order, *cells.values(), None))
    built = model.normalize(spark.createDataFrame(rows, STAGING_DDL))
    found = built.matches.join(built.venues, "venue_id").join(built.cities, "city_id").select("match_id", "venue", "city")
    assert sorted(map(tuple, found.collect())) == [(1, "Park", "X"), (2, "Park", "Y"), (3, "Park", "X")]


def test_duplicate_report_moves_short_hashes(spark, tables_small):
    assert "substring(unhex(sha2(" in plan_text(jobs.duplicate_match_report(spark, tables_small))
