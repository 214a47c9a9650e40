"""Each job against its independent DuckDB statement, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import duckdb_rows, normalise, spark_rows
from touchline import jobs
from touchline.plans import reference_sql as ref

ORDERED = {
    "top_scoring_teams": ref.TOP_SCORING_TEAMS,
    "underdog_winners": ref.UNDERDOG_WINNERS,
    "best_debuts": ref.BEST_DEBUTS,
    "most_conceded_in_edition": ref.MOST_CONCEDED_IN_EDITION,
    "highest_scoring_editions": ref.HIGHEST_SCORING_EDITIONS,
    "best_attended_matches": ref.BEST_ATTENDED_MATCHES,
    "unbeaten_finalists": ref.UNBEATEN_FINALISTS,
    "best_away_teams": ref.BEST_AWAY_TEAMS,
    "biggest_home_wins": ref.BIGGEST_HOME_WINS,
    "most_frequent_rivalries": ref.MOST_FREQUENT_RIVALRIES,
    "draw_rate_by_edition": ref.DRAW_RATE_BY_EDITION,
    "most_editions_scored_in": ref.MOST_EDITIONS_SCORED_IN,
    "finalists_without_title": ref.FINALISTS_WITHOUT_TITLE,
    "lowest_attendance_editions": ref.LOWEST_ATTENDANCE_EDITIONS,
    "best_group_stage_teams": ref.BEST_GROUP_STAGE_TEAMS,
}

UNORDERED = {
    "build_editions": ref.BUILD_EDITIONS,
    "build_cities": ref.BUILD_CITIES,
    "build_venues": ref.BUILD_VENUES,
    "build_teams": ref.BUILD_TEAMS,
    "build_stages": ref.BUILD_STAGES,
    "build_officials": ref.BUILD_OFFICIALS,
    "build_matches": ref.BUILD_MATCHES,
    "match_sides": ref.MATCH_SIDES,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ranked_result_matches_reference_in_order(spark, tables_medium, name):
    got = spark_rows(getattr(jobs, name)(spark, tables_medium))
    want = duckdb_rows(tables_medium, ORDERED[name])
    assert [normalise([r])[0] for r in got] == [normalise([r])[0] for r in want]


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_table_matches_reference(spark, tables_medium, name):
    got = spark_rows(getattr(jobs, name)(spark, tables_medium))
    want = duckdb_rows(tables_medium, UNORDERED[name])
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)


REPORTS = {
    "typed_staging": ref.TYPED_STAGING,
    "check_required_columns": ref.CHECK_REQUIRED_COLUMNS,
    "rejected_rows": ref.REJECTED_ROWS,
    "duplicate_match_report": ref.DUPLICATE_MATCH_REPORT,
    "stage_label_report": ref.STAGE_LABEL_REPORT,
    "team_initials_conflicts": ref.TEAM_INITIALS_CONFLICTS,
    "official_country_conflicts": ref.OFFICIAL_COUNTRY_CONFLICTS,
    "table_row_counts": ref.TABLE_ROW_COUNTS,
    "flat_match_view": ref.FLAT_MATCH_VIEW,
    "official_appearances": ref.OFFICIAL_APPEARANCES,
    "official_workload": ref.OFFICIAL_WORKLOAD,
    "team_edition_standings": ref.TEAM_EDITION_STANDINGS,
    "team_career_summary": ref.TEAM_CAREER_SUMMARY,
    "edition_summary": ref.EDITION_SUMMARY,
    "head_to_head_records": ref.HEAD_TO_HEAD_RECORDS,
    "venue_usage": ref.VENUE_USAGE,
    "scoreline_distribution": ref.SCORELINE_DISTRIBUTION,
    "halftime_comebacks": ref.HALFTIME_COMEBACKS,
    "home_advantage_by_edition": ref.HOME_ADVANTAGE_BY_EDITION,
    "edition_leading_teams": ref.EDITION_LEADING_TEAMS,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference(spark, tables_medium, name):
    got = spark_rows(getattr(jobs, name)(spark, tables_medium))
    want = duckdb_rows(tables_medium, REPORTS[name])
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)


STREAMS = {
    "stream_new_matches": ref.STREAM_NEW_MATCHES,
    "stream_quarantine": ref.STREAM_QUARANTINE,
    "stream_team_goal_totals": ref.STREAM_TEAM_GOAL_TOTALS,
    "stream_hourly_arrivals": ref.STREAM_HOURLY_ARRIVALS,
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_result_matches_reference(spark, tables_medium, name):
    got = spark_rows(getattr(jobs, name)(spark, tables_medium))
    want = duckdb_rows(tables_medium, STREAMS[name])
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)


def test_stream_keeps_plus_quarantine_cover_every_row(spark, tables_medium):
    kept = jobs.stream_new_matches(spark, tables_medium).count()
    quarantined = jobs.stream_quarantine(spark, tables_medium).count()
    staged = spark.read.parquet(f"{tables_medium}/match_rows.parquet").count()
    assert kept + quarantined == staged
