"""Jobs on the odd tables: NULL cells, repeated rows, repeated keys and conflicting initials.

Those tables give some team names two sets of initials, so the model cannot be
built from them: the rebuild must refuse, naming the teams, while every job
that works on the staging rows alone still agrees with its SQL statement.
"""

from __future__ import annotations

import pytest

from conftest import duckdb_rows, normalise, spark_rows
from touchline import jobs
from touchline.plans import reference_sql as ref
from touchline.plans.rebuild import InitialsConflictError

STAGING_ONLY = {
    "build_editions": ref.BUILD_EDITIONS,
    "build_cities": ref.BUILD_CITIES,
    "build_venues": ref.BUILD_VENUES,
    "build_stages": ref.BUILD_STAGES,
    "build_officials": ref.BUILD_OFFICIALS,
    "typed_staging": ref.TYPED_STAGING,
    "check_required_columns": ref.CHECK_REQUIRED_COLUMNS,
    "duplicate_match_report": ref.DUPLICATE_MATCH_REPORT,
    "stage_label_report": ref.STAGE_LABEL_REPORT,
    "team_initials_conflicts": ref.TEAM_INITIALS_CONFLICTS,
    "official_country_conflicts": ref.OFFICIAL_COUNTRY_CONFLICTS,
    "stream_new_matches": ref.STREAM_NEW_MATCHES,
    "stream_quarantine": ref.STREAM_QUARANTINE,
    "stream_team_goal_totals": ref.STREAM_TEAM_GOAL_TOTALS,
    "stream_hourly_arrivals": ref.STREAM_HOURLY_ARRIVALS,
}


@pytest.mark.parametrize("name", sorted(STAGING_ONLY))
def test_staging_job_matches_reference_on_odd_rows(spark, tables_odd, name):
    got = spark_rows(getattr(jobs, name)(spark, tables_odd))
    want = duckdb_rows(tables_odd, STAGING_ONLY[name])
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)


def test_rebuild_refuses_conflicting_initials_naming_the_teams(spark, tables_odd):
    conflicts = sorted(r["team"] for r in jobs.team_initials_conflicts(spark, tables_odd).collect())
    assert conflicts
    with pytest.raises(InitialsConflictError) as raised:
        jobs.full_rebuild(spark, tables_odd)
    assert raised.value.teams == conflicts
    assert all(repr(team) in str(raised.value) for team in conflicts)


def test_build_teams_refuses_conflicting_initials(spark, tables_odd):
    with pytest.raises(Exception, match="initials"):
        jobs.build_teams(spark, tables_odd).collect()
