"""Full rebuild: normalise the staging table and store the seven model tables.

Dimensions are written first and read back, so the fact table is built from
the stored dimensions (a written table cuts the lineage; every later query
starts from small Parquet scans instead of re-deriving each dimension from the
staging table). A team with conflicting initials stops the rebuild before
anything is written.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.relational import union_all
from touchline.plans.model import (
    build_cities,
    build_editions,
    build_officials,
    build_stages,
    build_teams,
    build_venues,
    check_rows,
    matches_from_checked,
    rejected_from_checked,
    team_initials_variants,
)
from touchline.plans.schema import TABLE_NAMES, Model
from touchline.sources.staging import read_match_rows, table_path
from touchline.sources.tables import ensure_checkpoint_dir, new_run_folder, publish, published, read_model, write_table

# Folder, beside the seven tables, that holds the staging rows that did not become matches.
REJECTED_ROWS = "rejected_rows"


class InitialsConflictError(ValueError):
    """Raised when some team names carry more than one set of initials; names them all."""

    def __init__(self, teams: list[str]):
        self.teams = teams
        super().__init__(f"{len(teams)} team name(s) carry more than one set of initials: {', '.join(map(repr, teams))}")


def check_initials(raw: DataFrame) -> None:
    """Fail, naming the teams, if a trimmed name carries two distinct initials."""
    conflicts = team_initials_variants(raw).filter(F.col("variants") > 1).select("team").orderBy("team")
    teams = [row.team for row in conflicts.toLocalIterator()]
    if teams:
        raise InitialsConflictError(teams)


def materialize_model(raw: DataFrame, folder: str) -> Model:
    """Build the seven tables from ``raw`` and store them under ``folder`` (which must be new).

    The dimensions do not depend on one another (venues aside, which follow
    their cities), so they are submitted as concurrent Spark jobs: each is a
    small distinct-and-number job that alone would leave most task slots idle.
    The staging rows are then checked once and stored; matches and rejected rows
    both come from that table.
    """
    check_initials(raw)
    ensure_checkpoint_dir(raw.sparkSession)

    def store(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{folder}/{name}")

    def cities_then_venues() -> tuple[DataFrame, DataFrame]:
        cities = store("cities", build_cities(raw))
        return cities, store("venues", build_venues(raw, cities))

    with ThreadPoolExecutor(max_workers=5) as pool:
        jobs = {
            "editions": lambda: store("editions", build_editions(raw)),
            "cities_venues": cities_then_venues,
            "teams": lambda: store("teams", build_teams(raw)),
            "officials": lambda: store("officials", build_officials(raw)),
            "stages": lambda: store("stages", build_stages(raw)),
        }
        inherit = inheritable_thread_target(raw.sparkSession)
        running = {name: pool.submit(inherit(job)) for name, job in jobs.items()}
        done = {name: future.result() for name, future in running.items()}
    editions, teams, officials, stages = (done[n] for n in ("editions", "teams", "officials", "stages"))
    cities, venues = done["cities_venues"]
    checked = store("checked_rows", check_rows(raw))
    matches = store("matches", matches_from_checked(checked, editions, stages, cities, venues, teams, officials))
    store(REJECTED_ROWS, rejected_from_checked(checked))
    return Model(editions, cities, venues, teams, officials, stages, matches)


def table_row_counts(model: Model) -> DataFrame:
    """One (table_name, row_count) row per model table."""
    return union_all(
        model.tables()[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLE_NAMES
    )


def full_rebuild(spark: SparkSession, staging: DataFrame, folder: str | None = None) -> tuple[Model, str]:
    """Rebuild the model into a new run folder; returns the stored model and its folder."""
    target = folder or new_run_folder(spark, "model")
    return materialize_model(staging, target), target


_lock = threading.Lock()
_stored: dict[tuple, tuple[Model, str]] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
        .collect()
    )
    return tuple(sorted((r["path"], r["length"], str(r["modificationTime"])) for r in files))


def _model_name(key: tuple) -> str:
    """What the model of these staging files is published as."""
    return f"model-{hashlib.sha256(repr(key[1:]).encode()).hexdigest()[:16]}"


def stored_model_and_folder(spark: SparkSession, tables_dir: str) -> tuple[Model, str]:
    """The model of the staging table in ``tables_dir`` and its folder, rebuilt once per session.

    Later calls in the same session reuse the stored tables as long as the
    staging files (names, sizes, modification times) are unchanged.
    """
    path = table_path(tables_dir, "match_rows")
    key = (spark.sparkContext.applicationId, path, _fingerprint(spark, path))
    with _lock:
        found = _stored.get(key)
        if found is None:
            current = published(spark, _model_name(key))
            if current is None:
                found = full_rebuild(spark, read_match_rows(spark, tables_dir))
                publish(spark, _model_name(key), found[1])
            else:
                found = read_model(spark, current), current
            _stored[key] = found
        return found


def stored_model(spark: SparkSession, tables_dir: str) -> Model:
    """The stored model of the staging table in ``tables_dir`` (see :func:`stored_model_and_folder`)."""
    return stored_model_and_folder(spark, tables_dir)[0]


def remember_model(spark: SparkSession, tables_dir: str, model: Model, folder: str) -> None:
    """Make a rebuilt or extended model the one that later jobs use."""
    path = table_path(tables_dir, "match_rows")
    key = (spark.sparkContext.applicationId, path, _fingerprint(spark, path))
    with _lock:
        _stored[key] = (model, folder)
    publish(spark, _model_name(key), folder)
