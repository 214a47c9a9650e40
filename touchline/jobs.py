"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

These are the entry points a scheduler calls. They read the staging tables
from ``tables_dir`` (``match_rows.parquet``, ``match_csv_lines.parquet``,
``team_register.parquet``, ``official_register.parquet``), build what they
need with Spark, and return the result as a DataFrame. Jobs that also write
tables do so under :func:`touchline.sources.tables.output_root`, each run in a
new folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from touchline.operators.relational import union_all
from touchline.plans import analyses, learning, linking, match_details, rankings, ratings, registers, reports, staging_reports
from touchline.plans.incremental import append_delivery, copy_model, staging_after
from touchline.sources import deliveries
from touchline.plans.model import (
    build_cities as _build_cities,
    build_editions as _build_editions,
    build_officials as _build_officials,
    build_stages as _build_stages,
    build_teams as _build_teams,
    build_venues as _build_venues,
)
from touchline.plans.rebuild import (
    REJECTED_ROWS,
    check_initials,
    full_rebuild as _full_rebuild,
    remember_model,
    stored_model,
    stored_model_and_folder,
    table_row_counts as _table_row_counts,
)
from touchline.plans.republish import compare_models
from touchline.plans.schema import Model
from touchline.plans.sides import named_sides
from touchline.sources.staging import read_match_rows, read_table, table_path
from touchline.streaming import arrivals
from touchline.streaming import matches as streams
from touchline.sources.tables import lasting_folder, new_run_folder, publish, published, read_model, state_root


def model_from_tables(spark: SparkSession, tables_dir: str) -> Model:
    """The stored seven-table model of the staging table in ``tables_dir``.

    Built and written once per session (see :func:`touchline.plans.rebuild.stored_model`).
    """
    return stored_model(spark, tables_dir)


# ---------------------------------------------------------------- model tables


def build_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions dimension: distinct integer years with dense ids in year order."""
    return _build_editions(read_match_rows(spark, tables_dir))


def build_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities dimension: distinct trimmed city names, ids in binary name order."""
    return _build_cities(read_match_rows(spark, tables_dir))


def build_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venues dimension: distinct (stadium, city id) pairs."""
    raw = read_match_rows(spark, tables_dir)
    return _build_venues(raw, _build_cities(raw))


def build_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams dimension from home and away columns; fails on conflicting initials, naming all such teams."""
    raw = read_match_rows(spark, tables_dir)
    check_initials(raw)
    return _build_teams(raw)


def build_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages dimension: distinct trimmed stage labels, ids in binary order."""
    return _build_stages(read_match_rows(spark, tables_dir))


def build_officials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Officials dimension split from referee and assistant cells."""
    return _build_officials(read_match_rows(spark, tables_dir))


def build_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match fact table: resolved ids, typed measures, first usable row per match id."""
    return model_from_tables(spark, tables_dir).matches


def match_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match and distinct participant, with names."""
    return named_sides(model_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- analyses


def top_scoring_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 teams by goals scored in editions 2002 to 2010."""
    return analyses.top_scoring_teams(model_from_tables(spark, tables_dir))


def underdog_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 teams with at most three editions and at least one win."""
    return analyses.underdog_winners(model_from_tables(spark, tables_dir))


def best_debuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 first-edition records with at least five goals."""
    return analyses.best_debuts(model_from_tables(spark, tables_dir))


def most_conceded_in_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 (team, edition) pairs by goals conceded."""
    return analyses.most_conceded_in_edition(model_from_tables(spark, tables_dir))


def highest_scoring_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 editions by goals, with goals per match."""
    return analyses.highest_scoring_editions(model_from_tables(spark, tables_dir))


def best_attended_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 matches by known attendance."""
    return analyses.best_attended_matches(model_from_tables(spark, tables_dir))


def unbeaten_finalists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalists never defeated in a final."""
    return analyses.unbeaten_finalists(model_from_tables(spark, tables_dir))


def best_away_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 away teams by away wins, given five away matches."""
    return analyses.best_away_teams(model_from_tables(spark, tables_dir))


def biggest_home_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 home wins by margin."""
    return analyses.biggest_home_wins(model_from_tables(spark, tables_dir))


def most_frequent_rivalries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 unordered team pairs by meetings, given three meetings."""
    return analyses.most_frequent_rivalries(model_from_tables(spark, tables_dir))


def draw_rate_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 editions by share of drawn matches."""
    return analyses.draw_rate_by_edition(model_from_tables(spark, tables_dir))


def most_editions_scored_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 teams by editions in which they scored."""
    return analyses.most_editions_scored_in(model_from_tables(spark, tables_dir))


def finalists_without_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalists that never won a final."""
    return analyses.finalists_without_title(model_from_tables(spark, tables_dir))


def lowest_attendance_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 editions with the lowest average known attendance."""
    return analyses.lowest_attendance_editions(model_from_tables(spark, tables_dir))


def best_group_stage_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 teams by group-stage wins, given six group-stage matches."""
    return analyses.best_group_stage_teams(model_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- rebuild and checks


def full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all seven tables into a new run folder and report each table's row count.

    Fails before writing anything if a team name carries two sets of initials.
    The new model becomes the one later jobs of this session read.
    """
    model, folder = _full_rebuild(spark, read_match_rows(spark, tables_dir))
    remember_model(spark, tables_dir, model, folder)
    return _table_row_counts(model)


def republish_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published model by one built from the staging table and report what changed.

    The earlier copy is the model published last in the state folder; the first time, or
    without such a folder, it is built from the CSV deliveries and published before. If the
    rebuild fails, the earlier copy stays the published one.
    """
    place, name = lasting_folder(spark, "published_model"), "match_model"
    if published(spark, name, place) is None:
        classified = deliveries.classify_lines(read_table(spark, tables_dir, "match_csv_lines"))
        publish(spark, name, _full_rebuild(spark, staging_after(0, deliveries.records_by_header(classified)))[1], place)
    before = read_model(spark, published(spark, name, place))
    publish(spark, name, _full_rebuild(spark, read_match_rows(spark, tables_dir))[1], place)
    return compare_models(before, read_model(spark, published(spark, name, place)))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each of the seven model tables."""
    return _table_row_counts(model_from_tables(spark, tables_dir))


def all_analyses_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the model, run the fifteen analyses, write each result, report row counts."""
    model, folder = _full_rebuild(spark, read_match_rows(spark, tables_dir))
    remember_model(spark, tables_dir, model, folder)
    out = new_run_folder(spark, "analyses", root=None)
    counts = []
    for name, analysis in analyses.ANALYSES.items():
        path = f"{out}/{name}"
        analysis(model).write.mode("errorifexists").parquet(path)
        counts.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("analysis"), "row_count")
        )
    return union_all(counts)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows that did not become matches, with the first reason; stored beside the model."""
    _, folder = stored_model_and_folder(spark, tables_dir)
    return spark.read.parquet(f"{folder}/{REJECTED_ROWS}")


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and unique key values that occur more than once (none on a sound model)."""
    return reports.check_unique_keys(model_from_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphaned references per foreign key (nine zeros on a sound model)."""
    return reports.check_foreign_keys(model_from_tables(spark, tables_dir))


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank cell counts of every raw staging column."""
    return staging_reports.check_required_columns(read_match_rows(spark, tables_dir))


def typed_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row trimmed and typed by numeric prefix."""
    return staging_reports.typed_staging(read_match_rows(spark, tables_dir))


def duplicate_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids repeated on several staging rows, with how many versions disagree."""
    return staging_reports.duplicate_match_report(read_match_rows(spark, tables_dir))


def stage_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage label spellings, row counts and their group-stage or final status."""
    return staging_reports.stage_label_report(read_match_rows(spark, tables_dir))


def team_initials_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names carrying more than one set of initials."""
    return staging_reports.team_initials_conflicts(read_match_rows(spark, tables_dir))


def official_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Officials whose cells give more than one country."""
    return staging_reports.official_country_conflicts(read_match_rows(spark, tables_dir))


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names that differ only in case, Unicode form or white space."""
    return staging_reports.team_name_variants(read_match_rows(spark, tables_dir))


def match_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every match that was sent again with corrections."""
    return match_details.match_version_history(read_match_rows(spark, tables_dir))


# ---------------------------------------------------------------- model reports


def match_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's real winner: by goals, in extra time or on penalties."""
    return match_details.match_decisions(model_from_tables(spark, tables_dir))


def team_rest_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kick-off times and hours of rest of each team and its opponent before every match."""
    return match_details.team_rest_times(model_from_tables(spark, tables_dir))


def flat_match_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One denormalised row per match with names instead of ids."""
    return reports.flat_match_view(model_from_tables(spark, tables_dir))


def official_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match and official role."""
    return reports.official_appearances(model_from_tables(spark, tables_dir))


def official_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches officiated per official and role, with editions covered."""
    return reports.official_workload(model_from_tables(spark, tables_dir))


def referee_home_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per referee: home win share refereed against the share of the editions worked in."""
    return reports.referee_home_bias(model_from_tables(spark, tables_dir))


def team_edition_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and edition: results, goals and points."""
    return reports.team_edition_standings(model_from_tables(spark, tables_dir))


def edition_final_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's final place in every edition, from champion to the last of the group stage."""
    return reports.edition_final_ranking(model_from_tables(spark, tables_dir))


def team_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time record of every team."""
    return reports.team_career_summary(model_from_tables(spark, tables_dir))


def edition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per edition."""
    return reports.edition_summary(model_from_tables(spark, tables_dir))


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-to-head record of every pair of distinct teams that met."""
    return reports.head_to_head_records(model_from_tables(spark, tables_dir))


def venue_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue: matches, editions and attendance figures."""
    return reports.venue_usage(model_from_tables(spark, tables_dir))


def scoreline_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each full-time score per stage kind."""
    return reports.scoreline_distribution(model_from_tables(spark, tables_dir))


def halftime_comebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams that turned half-time deficits into wins or leads into defeats."""
    return reports.halftime_comebacks(model_from_tables(spark, tables_dir))


def home_advantage_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of home wins, draws and away wins per edition."""
    return reports.home_advantage_by_edition(model_from_tables(spark, tables_dir))


def edition_leading_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-scoring team or teams of each edition."""
    return reports.edition_leading_teams(model_from_tables(spark, tables_dir))


def approx_teams_per_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct teams per edition (HyperLogLog++)."""
    return reports.approx_teams_per_edition(model_from_tables(spark, tables_dir))


def attendance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of known attendance per edition."""
    return reports.attendance_quantiles(model_from_tables(spark, tables_dir))


def sample_matches_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 10% Bernoulli sample of matches."""
    return reports.sample_matches_by_edition(model_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- deliveries and registers


def ingest_csv_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivery lines into staging records by each file's header.

    Writes the staged records and the quarantined lines (wrong field count,
    with file and line) to a new run folder and returns the staged records.
    """
    classified = deliveries.classify_lines(read_table(spark, tables_dir, "match_csv_lines")).persist()
    out = new_run_folder(spark, "deliveries")
    try:
        deliveries.records_by_header(classified).write.mode("errorifexists").parquet(f"{out}/records")
        deliveries.quarantined_lines(classified).write.mode("errorifexists").parquet(f"{out}/quarantine")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out}/records")


def delivery_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: lines, records, blank, malformed and repeated lines, header order, CRLF."""
    classified = deliveries.classify_lines(read_table(spark, tables_dir, "match_csv_lines"))
    return deliveries.delivery_file_summary(classified)


def incremental_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the CSV deliveries to the published model, or to a copy if there is no state folder.

    Only new dimension members and new matches are appended; existing rows never
    change, and running the load again with the same delivery adds nothing.
    """
    model, folder = stored_model_and_folder(spark, tables_dir)
    lasting = state_root(spark) is not None
    if not lasting:
        folder = new_run_folder(spark, "incremental")
        copy_model(model, folder)
    raw = read_match_rows(spark, tables_dir)
    last = raw.agg(F.coalesce(F.max("source_order"), F.lit(0))).first()[0]
    classified = deliveries.classify_lines(read_table(spark, tables_dir, "match_csv_lines"))
    incoming = staging_after(last, deliveries.records_by_header(classified))
    added = append_delivery(spark, folder, incoming)
    if lasting:
        remember_model(spark, tables_dir, read_model(spark, folder), folder)
    return added


def _current_register(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The register as the last merge left it, or the given table before the first one."""
    last = published(spark, name)
    register = read_table(spark, tables_dir, name)
    return spark.read.parquet(last).select(register.columns) if last else register


def _store_register(spark: SparkSession, merged: DataFrame, name: str) -> DataFrame:
    out = new_run_folder(spark, name)
    merged.write.mode("errorifexists").parquet(out)
    publish(spark, name, out)
    return spark.read.parquet(out)


def merge_team_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team register with new staging teams appended; written to a new run folder."""
    merged = registers.merge_team_register(
        _current_register(spark, tables_dir, "team_register"), read_match_rows(spark, tables_dir)
    )
    return _store_register(spark, merged, "team_register")


def merge_official_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official register after inserting new and updating changed officials; written to a new run folder."""
    merged = registers.merge_official_register(
        _current_register(spark, tables_dir, "official_register"), read_match_rows(spark, tables_dir)
    )
    return _store_register(spark, merged, "official_register")


# ---------------------------------------------------------------- streams


def _intake(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Kept matches and quarantined rows after streaming what is new in the staging table."""
    return streams.run_match_intake(spark, table_path(tables_dir, "match_rows"), lasting_folder(spark, "stream_intake"))


def stream_new_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the staging table and return each match id's first usable arrival."""
    return _intake(spark, tables_dir)[0]


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the staging table and return every row diverted to quarantine."""
    return _intake(spark, tables_dir)[1]


def stream_team_goal_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match and goal totals of each team over the streamed, deduplicated matches."""
    return streams.team_totals(_intake(spark, tables_dir)[0])


def stream_hourly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows per UTC hour of arrival, counted as a stream."""
    return arrivals.run_hourly_arrivals(
        spark, table_path(tables_dir, "match_rows"), lasting_folder(spark, "stream_hourly")
    )


# ---------------------------------------------------------------- graphs and sequences


def team_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the 'played each other' graph."""
    return rankings.team_components(model_from_tables(spark, tables_dir))


def team_strength_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary link score of every team on the who-beat-whom graph."""
    return rankings.team_strength_rank(model_from_tables(spark, tables_dir))


def team_strength_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link score of every team within each edition it played in."""
    return rankings.team_strength_by_edition(model_from_tables(spark, tables_dir))


def team_attack_defence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's attack and defence, fitted to the goals of all matches at once."""
    return ratings.team_attack_defence(model_from_tables(spark, tables_dir))


def longest_unbeaten_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's longest run of matches without a defeat."""
    return rankings.longest_unbeaten_runs(model_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- learned estimates and linking


def outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome probabilities for every match of the latest edition, learned from earlier ones."""
    return learning.outcome_model(model_from_tables(spark, tables_dir))


def attendance_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance estimates where it is unknown or held out for checking."""
    return learning.attendance_imputation(model_from_tables(spark, tables_dir))


def fuzzy_team_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links from staging team names to register teams, exact, normalised or fuzzy."""
    return linking.fuzzy_team_matching(
        read_table(spark, tables_dir, "team_register"), read_match_rows(spark, tables_dir)
    )
