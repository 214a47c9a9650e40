"""Independent DuckDB statements that state what the model and the analyses return.

They are written as plain SQL over the staging view ``match_rows`` (membership
joins and correlated-style windows rather than the unpivots the Spark plans
use), so a shared mistake is unlikely. Tests run them with DuckDB and compare.
"""

from __future__ import annotations


def _int(x: str) -> str:
    """int(x): leading spaces, sign and digits; no digits gives 0; NULL stays NULL."""
    digits = rf"regexp_extract({x}, '^\s*([+-]?[0-9]+)', 1)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {digits} = '' THEN 0 "
        f"ELSE try_cast({digits} AS BIGINT) END)"
    )


def _real(x: str) -> str:
    """real(x): the decimal-number prefix; no digits gives 0.0; NULL stays NULL."""
    number = rf"regexp_extract({x}, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {number} = '' THEN 0.0 "
        f"ELSE try_cast({number} AS DOUBLE) END)"
    )


def _t(x: str) -> str:
    return f"trim({x}, ' ')"


def _filled(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}, ' ') <> '')"


def _round_half_up(num: str, den: str, places: int, scale: int = 1) -> str:
    """Half-up rounding of scale * num / den on exact integers of the sixth decimal."""
    factor = scale * 10**places
    n = f"CAST(abs(CAST({num} AS DECIMAL(38,6))) * 1000000 * {factor} AS HUGEINT)"
    d = f"(CAST({den} AS HUGEINT) * 1000000)"
    q = f"((2 * {n} + {d}) // (2 * {d}))"
    return (
        f"(CASE WHEN {den} > 0 THEN (CASE WHEN {num} < 0 THEN -1 ELSE 1 END) "
        f"* CAST({q} AS DOUBLE) / {float(10**places)} END)"
    )


def _official(x: str) -> str:
    return f"(CASE WHEN instr({x}, '(') > 0 THEN trim(substr({x}, 1, instr({x}, '(') - 1), ' ') WHEN {x} IS NOT NULL THEN '' END)"


MODEL_CTES = f"""
raw AS (SELECT * FROM match_rows),
editions AS (
  SELECT CAST(row_number() OVER (ORDER BY year) AS BIGINT) AS edition_id, year
  FROM (SELECT DISTINCT {_int('year')} AS year FROM raw WHERE {_filled('year')})
  WHERE year IS NOT NULL
),
cities AS (
  SELECT CAST(row_number() OVER (ORDER BY city) AS BIGINT) AS city_id, city
  FROM (SELECT DISTINCT {_t('city')} AS city FROM raw WHERE {_filled('city')})
),
venues AS (
  SELECT CAST(row_number() OVER (ORDER BY venue, city_id) AS BIGINT) AS venue_id, venue, city_id
  FROM (SELECT DISTINCT {_t('r.stadium')} AS venue, c.city_id
        FROM raw r JOIN cities c ON c.city = {_t('r.city')}
        WHERE {_filled('r.stadium')})
),
team_pairs AS (
  SELECT {_t('home_team_name')} AS team, {_t('home_team_initials')} AS initials
  FROM raw WHERE {_filled('home_team_name')}
  UNION
  SELECT {_t('away_team_name')}, {_t('away_team_initials')}
  FROM raw WHERE {_filled('away_team_name')}
),
teams AS (
  SELECT CAST(row_number() OVER (ORDER BY team) AS BIGINT) AS team_id, team, initials FROM team_pairs
),
stages AS (
  SELECT CAST(row_number() OVER (ORDER BY stage) AS BIGINT) AS stage_id, stage
  FROM (SELECT DISTINCT {_t('stage')} AS stage FROM raw WHERE {_filled('stage')})
),
official_cells AS (
  SELECT 1 AS role, source_order, referee AS cell FROM raw
  UNION ALL SELECT 2, source_order, assistant_1 FROM raw
  UNION ALL SELECT 3, source_order, assistant_2 FROM raw
),
official_split AS (
  SELECT role, source_order, {_official('cell')} AS official,
         trim(replace(replace(substr(cell, instr(cell, '(')), '(', ''), ')', ''), ' ') AS country
  FROM official_cells WHERE {_filled('cell')} AND instr(cell, '(') > 0
),
official_first AS (
  SELECT official, role, country FROM (
    SELECT *, row_number() OVER (PARTITION BY official ORDER BY role, source_order) AS rn
    FROM official_split) WHERE rn = 1
),
officials AS (
  SELECT CAST(row_number() OVER (ORDER BY role, official) AS BIGINT) AS official_id, official, country
  FROM official_first
),
typed AS (
  SELECT source_order, {_int('match_id')} AS match_id, {_int('year')} AS year,
         {_t('stage')} AS stage, {_t('stadium')} AS venue, {_t('city')} AS city,
         {_t('home_team_name')} AS home_team, {_t('away_team_name')} AS away_team,
         {_official('referee')} AS referee, {_official('assistant_1')} AS assistant_1,
         {_official('assistant_2')} AS assistant_2,
         {_t('datetime')} AS kickoff_text,
         {_int('home_team_goals')} AS home_goals, {_int('away_team_goals')} AS away_goals,
         {_int('half_time_home_goals')} AS home_ht_goals, {_int('half_time_away_goals')} AS away_ht_goals,
         {_real('attendance')} AS attendance,
         nullif({_t('win_conditions')}, '') AS win_note
  FROM raw WHERE {_filled('match_id')} AND {_filled('year')}
),
usable AS (
  SELECT t.*, e.edition_id, s.stage_id, v.venue_id, h.team_id AS home_team_id, a.team_id AS away_team_id
  FROM typed t
  JOIN editions e ON e.year = t.year
  JOIN stages s ON s.stage = t.stage
  JOIN cities c ON c.city = t.city
  JOIN venues v ON v.venue = t.venue AND v.city_id = c.city_id
  JOIN teams h ON h.team = t.home_team
  JOIN teams a ON a.team = t.away_team
  WHERE t.home_goals IS NOT NULL AND t.away_goals IS NOT NULL
),
first_usable AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY source_order) AS rn FROM usable
  ) WHERE rn = 1
),
matches AS (
  SELECT f.match_id, f.edition_id, f.stage_id, f.venue_id, f.home_team_id, f.away_team_id,
         o1.official_id AS referee_id, o2.official_id AS assistant1_id, o3.official_id AS assistant2_id,
         f.kickoff_text, f.home_goals, f.away_goals, f.home_ht_goals, f.away_ht_goals,
         f.attendance, f.win_note
  FROM first_usable f
  LEFT JOIN officials o1 ON o1.official = f.referee
  LEFT JOIN officials o2 ON o2.official = f.assistant_1
  LEFT JOIN officials o3 ON o3.official = f.assistant_2
),
match_years AS (
  SELECT m.*, e.year, s.stage FROM matches m
  JOIN editions e USING (edition_id) JOIN stages s USING (stage_id)
),
sides AS (
  SELECT m.match_id, m.edition_id, m.year, m.stage, t.team_id, t.team,
         (t.team_id = m.home_team_id) AS is_home,
         CASE WHEN t.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END AS opponent_id,
         CASE WHEN t.team_id = m.home_team_id THEN m.home_goals ELSE m.away_goals END AS goals_for,
         CASE WHEN t.team_id = m.home_team_id THEN m.away_goals ELSE m.home_goals END AS goals_against,
         CASE WHEN t.team_id = m.home_team_id THEN m.home_ht_goals ELSE m.away_ht_goals END AS ht_for,
         CASE WHEN t.team_id = m.home_team_id THEN m.away_ht_goals ELSE m.home_ht_goals END AS ht_against,
         CASE WHEN m.home_team_id = m.away_team_id THEN m.home_goals <> m.away_goals
              WHEN t.team_id = m.home_team_id THEN m.home_goals > m.away_goals
              ELSE m.away_goals > m.home_goals END AS won,
         CASE WHEN m.home_team_id = m.away_team_id THEN m.home_goals <> m.away_goals
              WHEN t.team_id = m.home_team_id THEN m.home_goals < m.away_goals
              ELSE m.away_goals < m.home_goals END AS lost,
         m.attendance, m.win_note
  FROM match_years m JOIN teams t ON t.team_id IN (m.home_team_id, m.away_team_id)
)
"""


def with_model(select: str) -> str:
    """A full statement: the model CTEs followed by ``select``."""
    return f"WITH {MODEL_CTES.strip()}\n{select.strip()}\n"


GROUP_STAGE_LIST = (
    "'Group 1', 'Group 2', 'Group 3', 'Group 4', 'Group 5', 'Group 6', "
    "'Group A', 'Group B', 'Group C', 'Group D', 'Group E', 'Group F', 'Group G', 'Group H', "
    "'First round', 'Preliminary round'"
)

TOP_SCORING_TEAMS = with_model("""
SELECT team, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides
WHERE year BETWEEN 2002 AND 2010 GROUP BY team
ORDER BY goals DESC, team LIMIT 10
""")

UNDERDOG_WINNERS = with_model(f"""
SELECT team, CAST(count(DISTINCT year) AS BIGINT) AS editions,
       CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       {_round_half_up('sum(CAST(attendance AS DECIMAL(38,6)))', 'count(attendance)', 0)} AS avg_attendance
FROM sides GROUP BY team
HAVING count(DISTINCT year) <= 3 AND sum(CASE WHEN won THEN 1 ELSE 0 END) >= 1
ORDER BY wins DESC, avg_attendance DESC NULLS LAST, team LIMIT 10
""")

BEST_DEBUTS = with_model(f"""
SELECT s.team, s.year AS debut_year, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
       {_round_half_up('sum(CAST(attendance AS DECIMAL(38,6)))', 'count(attendance)', 0)} AS avg_attendance
FROM sides s
WHERE s.year = (SELECT min(s2.year) FROM sides s2 WHERE s2.team_id = s.team_id)
GROUP BY s.team, s.year
HAVING sum(goals_for) >= 5
ORDER BY goals_for DESC, avg_attendance DESC NULLS LAST, team LIMIT 10
""")

MOST_CONCEDED_IN_EDITION = with_model("""
SELECT team, year, CAST(sum(goals_against) AS BIGINT) AS goals_against FROM sides
GROUP BY team, year ORDER BY goals_against DESC, team, year LIMIT 10
""")

HIGHEST_SCORING_EDITIONS = with_model(f"""
SELECT year, CAST(count(*) AS BIGINT) AS matches, CAST(sum(home_goals + away_goals) AS BIGINT) AS goals,
       {_round_half_up('sum(home_goals + away_goals)', 'count(*)', 2)} AS goals_per_match
FROM match_years GROUP BY year ORDER BY goals DESC, year LIMIT 10
""")

BEST_ATTENDED_MATCHES = with_model("""
SELECT m.match_id, m.year, h.team AS home_team, a.team AS away_team, m.home_goals, m.away_goals,
       v.venue, c.city, m.attendance
FROM match_years m
JOIN teams h ON h.team_id = m.home_team_id JOIN teams a ON a.team_id = m.away_team_id
JOIN venues v ON v.venue_id = m.venue_id JOIN cities c ON c.city_id = v.city_id
WHERE m.attendance IS NOT NULL
ORDER BY m.attendance DESC, m.match_id LIMIT 10
""")

_FOLD = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNBEATEN_FINALISTS = with_model(f"""
SELECT team, CAST(count(*) AS BIGINT) AS finals,
  CAST(sum(CASE WHEN won OR (win_note IS NOT NULL AND instr({_FOLD.format('win_note')}, {_FOLD.format('team')}) > 0)
           THEN 1 ELSE 0 END) AS BIGINT) AS titles,
  CAST(sum(CASE WHEN lost OR (win_note IS NOT NULL AND instr({_FOLD.format('win_note')}, {_FOLD.format('team')}) = 0)
           THEN 1 ELSE 0 END) AS BIGINT) AS defeats
FROM sides WHERE stage = 'Final' GROUP BY team
HAVING defeats = 0 ORDER BY titles DESC, team
""")

BEST_AWAY_TEAMS = with_model("""
SELECT t.team, CAST(count(*) AS BIGINT) AS away_matches,
       CAST(sum(CASE WHEN m.away_goals > m.home_goals THEN 1 ELSE 0 END) AS BIGINT) AS away_wins
FROM matches m JOIN teams t ON t.team_id = m.away_team_id
GROUP BY t.team HAVING count(*) >= 5 ORDER BY away_wins DESC, t.team LIMIT 10
""")

BIGGEST_HOME_WINS = with_model("""
SELECT m.match_id, m.year, h.team AS winner, a.team AS loser, m.home_goals AS winner_goals,
       m.away_goals AS loser_goals, m.home_goals - m.away_goals AS margin, m.stage
FROM match_years m JOIN teams h ON h.team_id = m.home_team_id JOIN teams a ON a.team_id = m.away_team_id
WHERE m.home_goals > m.away_goals ORDER BY margin DESC, m.match_id LIMIT 10
""")

MOST_FREQUENT_RIVALRIES = with_model("""
SELECT ta.team AS team_a, tb.team AS team_b, CAST(count(*) AS BIGINT) AS meetings,
       CAST(sum(m.home_goals + m.away_goals) AS BIGINT) AS goals
FROM matches m
JOIN teams ta ON ta.team_id = least(m.home_team_id, m.away_team_id)
JOIN teams tb ON tb.team_id = greatest(m.home_team_id, m.away_team_id)
GROUP BY ta.team, tb.team HAVING count(*) >= 3
ORDER BY meetings DESC, team_a, team_b LIMIT 10
""")

DRAW_RATE_BY_EDITION = with_model(f"""
SELECT year, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(CASE WHEN home_goals = away_goals THEN 1 ELSE 0 END) AS BIGINT) AS draws,
       {_round_half_up('sum(CASE WHEN home_goals = away_goals THEN 1 ELSE 0 END)', 'count(*)', 1, 100)} AS draw_pct
FROM match_years GROUP BY year ORDER BY draw_pct DESC, year LIMIT 10
""")

MOST_EDITIONS_SCORED_IN = with_model("""
SELECT team, CAST(count(DISTINCT year) AS BIGINT) AS editions_scored, CAST(sum(goals_for) AS BIGINT) AS goals
FROM sides WHERE goals_for > 0 GROUP BY team
ORDER BY editions_scored DESC, goals DESC, team LIMIT 10
""")

FINALISTS_WITHOUT_TITLE = with_model("""
SELECT team, CAST(count(*) AS BIGINT) AS finals FROM sides
WHERE stage = 'Final' AND team_id NOT IN (
  SELECT CASE WHEN home_goals > away_goals THEN home_team_id ELSE away_team_id END
  FROM match_years WHERE stage = 'Final')
GROUP BY team ORDER BY finals DESC, team
""")

LOWEST_ATTENDANCE_EDITIONS = with_model(f"""
SELECT year, CAST(count(*) AS BIGINT) AS matches,
       {_round_half_up('sum(CAST(attendance AS DECIMAL(38,6)))', 'count(*)', 0)} AS avg_attendance,
       min(attendance) AS min_attendance, max(attendance) AS max_attendance
FROM match_years WHERE attendance IS NOT NULL GROUP BY year
ORDER BY avg_attendance, year LIMIT 10
""")

BEST_GROUP_STAGE_TEAMS = with_model(f"""
SELECT team, CAST(count(*) AS BIGINT) AS matches, CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins
FROM sides WHERE stage IN ({GROUP_STAGE_LIST}) GROUP BY team
HAVING count(*) >= 6 ORDER BY wins DESC, team LIMIT 10
""")

BUILD_EDITIONS = with_model("SELECT edition_id, year FROM editions")
BUILD_CITIES = with_model("SELECT city_id, city FROM cities")
BUILD_VENUES = with_model("SELECT venue_id, venue, city_id FROM venues")
BUILD_TEAMS = with_model("SELECT team_id, team, initials FROM teams")
BUILD_STAGES = with_model("SELECT stage_id, stage FROM stages")
BUILD_OFFICIALS = with_model("SELECT official_id, official, country FROM officials")
BUILD_MATCHES = with_model("SELECT * FROM matches")
MATCH_SIDES = with_model("""
SELECT s.match_id, s.year, s.stage, s.team, o.team AS opponent, s.is_home, s.goals_for, s.goals_against,
       s.won, s.lost, s.attendance, s.win_note
FROM sides s JOIN teams o ON o.team_id = s.opponent_id
""")

_RAW_COLUMNS = [
    "year", "datetime", "stage", "stadium", "city", "home_team_name", "home_team_goals",
    "away_team_goals", "away_team_name", "win_conditions", "attendance", "half_time_home_goals",
    "half_time_away_goals", "referee", "assistant_1", "assistant_2", "round_id", "match_id",
    "home_team_initials", "away_team_initials",
]


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


TYPED_STAGING = f"""
SELECT source_order, {_int('year')} AS year, nullif({_t('datetime')}, '') AS kickoff_text,
  nullif({_t('stage')}, '') AS stage, nullif({_t('stadium')}, '') AS stadium, nullif({_t('city')}, '') AS city,
  nullif({_t('home_team_name')}, '') AS home_team, nullif({_t('home_team_initials')}, '') AS home_initials,
  nullif({_t('away_team_name')}, '') AS away_team, nullif({_t('away_team_initials')}, '') AS away_initials,
  {_int('home_team_goals')} AS home_goals, {_int('away_team_goals')} AS away_goals,
  {_int('half_time_home_goals')} AS home_ht_goals, {_int('half_time_away_goals')} AS away_ht_goals,
  {_real('attendance')} AS attendance, nullif({_t('win_conditions')}, '') AS win_note,
  nullif({_t('referee')}, '') AS referee, nullif({_t('assistant_1')}, '') AS assistant_1,
  nullif({_t('assistant_2')}, '') AS assistant_2, {_int('round_id')} AS round_id,
  {_int('match_id')} AS match_id, received_at
FROM match_rows
"""

CHECK_REQUIRED_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {_blank(c)}) AS BIGINT) AS blank_count FROM match_rows"
    for c in _RAW_COLUMNS
)

REJECTED_ROWS = with_model(f"""
, flagged AS (
  SELECT r.source_order, r.match_id AS raw_match_id, {_int('r.match_id')} AS mid,
    CASE WHEN {_blank('r.match_id')} OR {_blank('r.year')} THEN 'blank_key'
         WHEN NOT EXISTS (SELECT 1 FROM editions e WHERE e.year = {_int('r.year')})
           OR NOT EXISTS (SELECT 1 FROM stages s WHERE s.stage = {_t('r.stage')})
           OR NOT EXISTS (SELECT 1 FROM venues v JOIN cities c USING (city_id)
                          WHERE v.venue = {_t('r.stadium')} AND c.city = {_t('r.city')})
           OR NOT EXISTS (SELECT 1 FROM teams t WHERE t.team = {_t('r.home_team_name')})
           OR NOT EXISTS (SELECT 1 FROM teams t WHERE t.team = {_t('r.away_team_name')})
           THEN 'unresolved_dimension'
         WHEN {_int('r.home_team_goals')} IS NULL OR {_int('r.away_team_goals')} IS NULL THEN 'null_goals'
    END AS reason
  FROM raw r
)
SELECT source_order, raw_match_id AS match_id,
  coalesce(reason, CASE WHEN source_order <> (SELECT min(f2.source_order) FROM flagged f2
                                              WHERE f2.reason IS NULL AND f2.mid = f.mid)
                        THEN 'duplicate_key' END) AS reason
FROM flagged f
WHERE reason IS NOT NULL OR source_order <> (SELECT min(f2.source_order) FROM flagged f2
                                             WHERE f2.reason IS NULL AND f2.mid = f.mid)
""")

_VERSION = ", ".join(f"coalesce({_t(c)}, chr(0))" for c in _RAW_COLUMNS)
_VERSION_NULLS = " || ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in _RAW_COLUMNS)

DUPLICATE_MATCH_REPORT = f"""
SELECT {_int('match_id')} AS match_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT ({_VERSION}, {_VERSION_NULLS})) AS BIGINT) AS versions,
  min(source_order) AS first_source_order
FROM match_rows WHERE {_filled('match_id')}
GROUP BY 1 HAVING count(*) >= 2
"""

STAGE_LABEL_REPORT = f"""
SELECT {_t('stage')} AS stage, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT stage) AS BIGINT) AS raw_variants,
  {_t('stage')} IN ({GROUP_STAGE_LIST}) AS is_group_stage, {_t('stage')} = 'Final' AS is_final
FROM match_rows WHERE {_filled('stage')} GROUP BY 1
"""

TEAM_INITIALS_CONFLICTS = f"""
WITH pairs AS (
  SELECT {_t('home_team_name')} AS team, {_t('home_team_initials')} AS initials FROM match_rows WHERE {_filled('home_team_name')}
  UNION ALL
  SELECT {_t('away_team_name')}, {_t('away_team_initials')} FROM match_rows WHERE {_filled('away_team_name')})
SELECT team, CAST(count(DISTINCT coalesce(initials, chr(0) || 'null')) AS BIGINT) AS variants
FROM pairs GROUP BY team HAVING variants > 1
"""

OFFICIAL_COUNTRY_CONFLICTS = with_model("""
SELECT official, list_sort(list(DISTINCT country)) AS countries, CAST(count(*) AS BIGINT) AS cells
FROM official_split GROUP BY official HAVING count(DISTINCT country) >= 2
""")

TABLE_ROW_COUNTS = with_model("""
SELECT 'editions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM editions
UNION ALL SELECT 'cities', count(*) FROM cities UNION ALL SELECT 'venues', count(*) FROM venues
UNION ALL SELECT 'teams', count(*) FROM teams UNION ALL SELECT 'officials', count(*) FROM officials
UNION ALL SELECT 'stages', count(*) FROM stages UNION ALL SELECT 'matches', count(*) FROM matches
""")

FULL_REBUILD = TABLE_ROW_COUNTS

FLAT_MATCH_VIEW = with_model("""
SELECT m.match_id, m.year, m.stage, v.venue, c.city, h.team AS home_team, h.initials AS home_initials,
  a.team AS away_team, a.initials AS away_initials, o1.official AS referee, o1.country AS referee_country,
  o2.official AS assistant_1, o3.official AS assistant_2, m.kickoff_text, m.home_goals, m.away_goals,
  m.home_ht_goals, m.away_ht_goals, m.attendance, m.win_note
FROM match_years m JOIN venues v USING (venue_id) JOIN cities c ON c.city_id = v.city_id
JOIN teams h ON h.team_id = m.home_team_id JOIN teams a ON a.team_id = m.away_team_id
LEFT JOIN officials o1 ON o1.official_id = m.referee_id
LEFT JOIN officials o2 ON o2.official_id = m.assistant1_id
LEFT JOIN officials o3 ON o3.official_id = m.assistant2_id
""")

_APPEARANCES = """
appearances AS (
  SELECT m.match_id, m.year, 'referee' AS role, m.referee_id AS official_id FROM match_years m WHERE m.referee_id IS NOT NULL
  UNION ALL SELECT m.match_id, m.year, 'assistant_1', m.assistant1_id FROM match_years m WHERE m.assistant1_id IS NOT NULL
  UNION ALL SELECT m.match_id, m.year, 'assistant_2', m.assistant2_id FROM match_years m WHERE m.assistant2_id IS NOT NULL
)"""

OFFICIAL_APPEARANCES = with_model(f""", {_APPEARANCES.strip()}
SELECT a.match_id, a.role, o.official, o.country FROM appearances a JOIN officials o USING (official_id)
""")

OFFICIAL_WORKLOAD = with_model(f""", {_APPEARANCES.strip()}
SELECT o.official, a.role, CAST(count(*) AS BIGINT) AS matches, CAST(count(DISTINCT a.year) AS BIGINT) AS editions,
  min(a.year) AS first_year, max(a.year) AS last_year
FROM appearances a JOIN officials o USING (official_id) GROUP BY o.official, a.role
""")

TEAM_EDITION_STANDINGS = with_model("""
SELECT team, year, CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won,
  CAST(count(*) FILTER (WHERE goals_for = goals_against) AS BIGINT) AS drawn,
  CAST(count(*) FILTER (WHERE lost) AS BIGINT) AS lost,
  CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
  CAST(3 * count(*) FILTER (WHERE won) + count(*) FILTER (WHERE goals_for = goals_against) AS BIGINT) AS points
FROM sides GROUP BY team, year
""")

TEAM_CAREER_SUMMARY = with_model("""
SELECT team, CAST(count(DISTINCT year) AS BIGINT) AS editions, min(year) AS first_year, max(year) AS last_year,
  CAST(count(*) AS BIGINT) AS played, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won,
  CAST(count(*) FILTER (WHERE goals_for = goals_against) AS BIGINT) AS drawn,
  CAST(count(*) FILTER (WHERE lost) AS BIGINT) AS lost,
  CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
  CAST(count(*) FILTER (WHERE stage = 'Final') AS BIGINT) AS finals
FROM sides GROUP BY team
""")

EDITION_SUMMARY = with_model("""
SELECT m.year, CAST(count(*) AS BIGINT) AS matches, CAST(sum(home_goals + away_goals) AS BIGINT) AS goals,
  CAST(count(*) FILTER (WHERE home_goals = away_goals) AS BIGINT) AS draws,
  (SELECT CAST(count(DISTINCT s.team_id) AS BIGINT) FROM sides s WHERE s.year = m.year) AS teams,
  CAST(count(*) FILTER (WHERE stage = 'Final') AS BIGINT) AS finals,
  CAST(count(attendance) AS BIGINT) AS attendance_known,
  CAST(sum(CAST(attendance AS DECIMAL(38,6))) AS DOUBLE) AS total_attendance,
  CAST(sum(CAST(attendance AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(attendance), 0) AS avg_attendance
FROM match_years m GROUP BY m.year
""")

HEAD_TO_HEAD_RECORDS = with_model("""
, games AS (
  SELECT ta.team AS team_a, tb.team AS team_b,
    CASE WHEN ta.team_id = m.home_team_id THEN m.home_goals ELSE m.away_goals END AS ag,
    CASE WHEN ta.team_id = m.home_team_id THEN m.away_goals ELSE m.home_goals END AS bg
  FROM matches m
  JOIN teams ta ON ta.team_id IN (m.home_team_id, m.away_team_id)
  JOIN teams tb ON tb.team_id IN (m.home_team_id, m.away_team_id) AND tb.team > ta.team
  WHERE m.home_team_id <> m.away_team_id)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS meetings,
  CAST(count(*) FILTER (WHERE ag > bg) AS BIGINT) AS team_a_wins, CAST(count(*) FILTER (WHERE ag < bg) AS BIGINT) AS team_b_wins,
  CAST(count(*) FILTER (WHERE ag = bg) AS BIGINT) AS draws, CAST(sum(ag) AS BIGINT) AS team_a_goals, CAST(sum(bg) AS BIGINT) AS team_b_goals
FROM games GROUP BY team_a, team_b
""")

VENUE_USAGE = with_model("""
SELECT v.venue, c.city, CAST(count(*) AS BIGINT) AS matches, CAST(count(DISTINCT m.year) AS BIGINT) AS editions,
  CAST(count(m.attendance) AS BIGINT) AS attendance_known,
  CAST(sum(CAST(m.attendance AS DECIMAL(38,6))) AS DOUBLE) AS total_attendance, max(m.attendance) AS max_attendance
FROM match_years m JOIN venues v USING (venue_id) JOIN cities c ON c.city_id = v.city_id
GROUP BY v.venue, c.city
""")

_KIND = f"CASE WHEN stage IN ({GROUP_STAGE_LIST}) THEN 'group' WHEN stage = 'Final' THEN 'final' ELSE 'other' END"

SCORELINE_DISTRIBUTION = with_model(f"""
SELECT {_KIND} AS stage_kind, home_goals, away_goals, CAST(count(*) AS BIGINT) AS matches,
  count(*) / sum(count(*)) OVER (PARTITION BY {_KIND}) AS share
FROM match_years GROUP BY 1, 2, 3
""")

HALFTIME_COMEBACKS = with_model("""
SELECT team, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(*) FILTER (WHERE ht_for < ht_against AND won) AS BIGINT) AS comebacks,
  CAST(count(*) FILTER (WHERE ht_for > ht_against AND lost) AS BIGINT) AS collapses
FROM sides WHERE ht_for IS NOT NULL AND ht_against IS NOT NULL GROUP BY team
HAVING comebacks + collapses >= 1
""")

HOME_ADVANTAGE_BY_EDITION = with_model(f"""
SELECT year, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(*) FILTER (WHERE home_goals > away_goals) AS BIGINT) AS home_wins,
  CAST(count(*) FILTER (WHERE home_goals = away_goals) AS BIGINT) AS draws,
  CAST(count(*) FILTER (WHERE home_goals < away_goals) AS BIGINT) AS away_wins,
  {_round_half_up('count(*) FILTER (WHERE home_goals > away_goals)', 'count(*)', 1, 100)} AS home_win_pct,
  {_round_half_up('count(*) FILTER (WHERE home_goals = away_goals)', 'count(*)', 1, 100)} AS draw_pct,
  {_round_half_up('count(*) FILTER (WHERE home_goals < away_goals)', 'count(*)', 1, 100)} AS away_win_pct
FROM match_years GROUP BY year
""")

EDITION_LEADING_TEAMS = with_model("""
, per AS (SELECT year, team, CAST(sum(goals_for) AS BIGINT) AS goals FROM sides GROUP BY year, team),
ranked AS (SELECT *, max(goals) OVER (PARTITION BY year) AS best FROM per)
SELECT year, team, goals, CAST(count(*) OVER (PARTITION BY year) AS BIGINT) AS teams_tied
FROM ranked WHERE goals = best
""")

_STREAM_CHECKED = f"""
checked AS (
  SELECT source_order, received_at,
    CASE WHEN {' AND '.join(f'{c} IS NULL' for c in _RAW_COLUMNS)} THEN 'empty_row'
         WHEN {_blank('match_id')} OR {_blank('year')} THEN 'blank_key'
         WHEN {_blank('stage')} OR {_blank('stadium')} OR {_blank('city')}
              OR {_blank('home_team_name')} OR {_blank('away_team_name')} THEN 'missing_field'
         WHEN {_int('home_team_goals')} IS NULL OR {_int('away_team_goals')} IS NULL THEN 'null_goals'
    END AS reason,
    {_int('match_id')} AS match_id, {_int('year')} AS year, {_t('stage')} AS stage,
    {_t('home_team_name')} AS home_team, {_t('away_team_name')} AS away_team,
    {_int('home_team_goals')} AS home_goals, {_int('away_team_goals')} AS away_goals,
    {_real('attendance')} AS attendance
  FROM match_rows
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY received_at, source_order) AS rn
  FROM checked WHERE reason IS NULL
)"""

STREAM_NEW_MATCHES = f"""WITH {_STREAM_CHECKED.strip()}
SELECT match_id, year, stage, home_team, away_team, home_goals, away_goals, attendance, received_at
FROM ranked WHERE rn = 1
"""

STREAM_QUARANTINE = f"""WITH {_STREAM_CHECKED.strip()}
SELECT source_order, received_at, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT source_order, received_at, 'repeat' FROM ranked WHERE rn > 1
"""

STREAM_TEAM_GOAL_TOTALS = f"""WITH {_STREAM_CHECKED.strip()},
kept AS (SELECT * FROM ranked WHERE rn = 1),
entries AS (
  SELECT home_team AS team, home_goals AS gf, away_goals AS ga FROM kept
  UNION ALL
  SELECT away_team, away_goals, home_goals FROM kept WHERE away_team <> home_team
)
SELECT team, CAST(count(*) AS BIGINT) AS matches, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(ga) AS BIGINT) AS goals_against
FROM entries GROUP BY team
"""

_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in _RAW_COLUMNS)

STREAM_HOURLY_ARRIVALS = f"""
SELECT date_trunc('hour', received_at) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_ALL_NULL}) AS BIGINT) AS empty_rows
FROM match_rows GROUP BY 1
"""
