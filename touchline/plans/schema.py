"""Names, schemas and declared keys of the staging table and the seven model tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# The 20 raw text columns of the staging table, in the delivery files' standard order.
RAW_TEXT_COLUMNS = [
    "year",
    "datetime",
    "stage",
    "stadium",
    "city",
    "home_team_name",
    "home_team_goals",
    "away_team_goals",
    "away_team_name",
    "win_conditions",
    "attendance",
    "half_time_home_goals",
    "half_time_away_goals",
    "referee",
    "assistant_1",
    "assistant_2",
    "round_id",
    "match_id",
    "home_team_initials",
    "away_team_initials",
]

# Header names of the delivery files, in the same standard order as RAW_TEXT_COLUMNS.
CSV_HEADERS = [
    "Year",
    "Datetime",
    "Stage",
    "Stadium",
    "City",
    "Home Team Name",
    "Home Team Goals",
    "Away Team Goals",
    "Away Team Name",
    "Win conditions",
    "Attendance",
    "Half-time Home Goals",
    "Half-time Away Goals",
    "Referee",
    "Assistant 1",
    "Assistant 2",
    "RoundID",
    "MatchID",
    "Home Team Initials",
    "Away Team Initials",
]

STAGING_DDL = (
    "source_order bigint, "
    + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
    + ", received_at timestamp"
)

TABLE_NAMES = ["editions", "cities", "venues", "teams", "officials", "stages", "matches"]

TABLE_DDL = {
    "editions": "edition_id bigint, year bigint",
    "cities": "city_id bigint, city string",
    "venues": "venue_id bigint, venue string, city_id bigint",
    "teams": "team_id bigint, team string, initials string",
    "officials": "official_id bigint, official string, country string",
    "stages": "stage_id bigint, stage string",
    "matches": (
        "match_id bigint, edition_id bigint, stage_id bigint, venue_id bigint, "
        "home_team_id bigint, away_team_id bigint, referee_id bigint, "
        "assistant1_id bigint, assistant2_id bigint, kickoff_text string, "
        "home_goals bigint, away_goals bigint, home_ht_goals bigint, away_ht_goals bigint, "
        "attendance double, win_note string"
    ),
}

# Primary key and unique natural keys of each table.
PRIMARY_KEYS = {
    "editions": ["edition_id"],
    "cities": ["city_id"],
    "venues": ["venue_id"],
    "teams": ["team_id"],
    "officials": ["official_id"],
    "stages": ["stage_id"],
    "matches": ["match_id"],
}
NATURAL_KEYS = {
    "editions": ["year"],
    "cities": ["city"],
    "venues": ["venue", "city_id"],
    "teams": ["team"],
    "officials": ["official"],
    "stages": ["stage"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("venues", "city_id", "cities", "city_id"),
    ("matches", "edition_id", "editions", "edition_id"),
    ("matches", "stage_id", "stages", "stage_id"),
    ("matches", "venue_id", "venues", "venue_id"),
    ("matches", "home_team_id", "teams", "team_id"),
    ("matches", "away_team_id", "teams", "team_id"),
    ("matches", "referee_id", "officials", "official_id"),
    ("matches", "assistant1_id", "officials", "official_id"),
    ("matches", "assistant2_id", "officials", "official_id"),
]

# Stage labels that count as group stage: Group 1 to Group 6, Group A to Group H,
# First round and Preliminary round (exact, case-sensitive).
GROUP_STAGES = [
    "Group 1",
    "Group 2",
    "Group 3",
    "Group 4",
    "Group 5",
    "Group 6",
    "Group A",
    "Group B",
    "Group C",
    "Group D",
    "Group E",
    "Group F",
    "Group G",
    "Group H",
    "First round",
    "Preliminary round",
]
FINAL_STAGE = "Final"


@dataclass(frozen=True)
class Model:
    """The seven tables of the match model."""

    editions: DataFrame
    cities: DataFrame
    venues: DataFrame
    teams: DataFrame
    officials: DataFrame
    stages: DataFrame
    matches: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}
