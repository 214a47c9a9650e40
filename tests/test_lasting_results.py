"""Streams over many files and restarts, and jobs that go on from their last run."""

from __future__ import annotations

import shutil
import uuid
from pathlib import Path

import pytest
from conftest import normalise, spark_rows
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans.schema import STAGING_DDL
from touchline.sources.tables import write_table
from touchline.streaming import arrivals
from touchline.streaming import matches as streams


@pytest.fixture(scope="module")
def shuffled(spark, tables_small, scratch) -> str:
    """The staging table dealt to four files in random order."""
    path = f"{scratch}/shuffled/match_rows.parquet"
    spark.read.parquet(f"{tables_small}/match_rows.parquet").repartition(4, F.rand(3)).write.parquet(path)
    return path


def test_four_files_give_what_one_file_gives(spark, tables_small, shuffled):
    folder = str(Path(shuffled).parent)
    for job in (jobs.stream_new_matches, jobs.stream_quarantine, jobs.stream_team_goal_totals, jobs.stream_hourly_arrivals):
        one, four = normalise(spark_rows(job(spark, tables_small))), normalise(spark_rows(job(spark, folder)))
        assert one and one == four, job.__name__


def test_stopped_streams_resume(spark, tables_small, shuffled, scratch):
    landing, state = Path(scratch) / uuid.uuid4().hex, f"{scratch}/{uuid.uuid4().hex}"
    landing.mkdir()
    files = sorted(Path(shuffled).glob("*.parquet"))
    for part in (files[:1], files[1:3], files[3:], []):
        for file in part:
            shutil.copy(file, landing)
        kept, quarantined = streams.run_match_intake(spark, str(landing), f"{state}/intake", files_per_trigger=1)
        hours = arrivals.run_hourly_arrivals(spark, str(landing), f"{state}/hours", files_per_trigger=1)
    assert normalise(spark_rows(kept)) == normalise(spark_rows(jobs.stream_new_matches(spark, tables_small)))
    assert normalise(spark_rows(quarantined)) == normalise(spark_rows(jobs.stream_quarantine(spark, tables_small)))
    assert normalise(spark_rows(hours)) == normalise(spark_rows(jobs.stream_hourly_arrivals(spark, tables_small)))


def test_a_batch_stored_twice_counts_once(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    for _ in range(2):
        streams.store_batch(spark.range(3), 0, path)
    streams.store_batch(spark.range(2), 1, path)
    assert sorted(r.id for r in streams.stored_batches(spark, path, "id bigint").collect()) == [0, 0, 1, 1, 2]


def test_batches_stored_side_by_side_are_still_read(spark, scratch):
    """State folders may hold batches whose files lie beside the folders of later ones."""
    path = f"{scratch}/{uuid.uuid4().hex}"
    spark.range(3).selectExpr("id", "0L AS batch_id", "'2026' AS attempt").write.parquet(path)
    streams.store_batch(spark.range(5, 7), 1, path)
    assert sorted(r.id for r in streams.stored_batches(spark, path, "id bigint").collect()) == [0, 1, 2, 5, 6]


def test_rows_of_a_large_batch_stay_in_many_tasks(spark, scratch):
    path = f"{scratch}/large-batch"
    streams.store_batch(spark.range(0, 4000, numPartitions=4), 0, path)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "4k"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = streams.stored_batches(spark, path, "id bigint").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) > 1 and sum(r["count"] for r in rows) == 4000


def test_first_arrivals_are_found_in_stored_rows(spark, tables_small, scratch, monkeypatch):
    """Rows of a large batch come in even parts once stored, however its files are cut."""
    read, earliest = [], streams.earliest
    monkeypatch.setattr(streams, "earliest", lambda usable: read.append(usable.inputFiles()) or earliest(usable))
    streams.run_match_intake(spark, f"{tables_small}/match_rows.parquet", f"{scratch}/{uuid.uuid4().hex}")
    assert read[0] and all("/checked_rows/" in file for file in read[0])


def test_hours_do_not_depend_on_the_session_time_zone(spark, tables_small):
    def counts():
        return [(r.s, r.rows) for r in jobs.stream_hourly_arrivals(spark, tables_small).selectExpr("unix_seconds(window_start) s", "rows").orderBy("s").collect()]

    expected = counts()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert counts() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_second_runs_change_nothing(spark, tables_small, scratch):
    spark.conf.set("spark.touchline.state.dir", f"{scratch}/{uuid.uuid4().hex}")
    try:
        first = {r.table_name: r.rows_added for r in jobs.incremental_delivery_load(spark, tables_small).collect()}
        second = {r.table_name: r.rows_added for r in jobs.incremental_delivery_load(spark, tables_small).collect()}
        assert first["matches"] > 0 and set(second.values()) == {0}
        for merge in (jobs.merge_team_register, jobs.merge_official_register):
            once, again = merge(spark, tables_small).toPandas(), merge(spark, tables_small).toPandas()
            changes = [c for c in again.columns if c in ("action", "status", "change")]
            assert len(once) == len(again)
            for column in changes:
                assert set(again[column]) <= {"unchanged", "existing", "kept"}, merge.__name__
        assert normalise(spark_rows(jobs.stream_quarantine(spark, tables_small))) == normalise(spark_rows(jobs.stream_quarantine(spark, tables_small)))
    finally:
        spark.conf.unset("spark.touchline.state.dir")


def test_extreme_cells_stop_nothing(spark, tables_small, scratch):
    """An attendance beyond the decimal range and a match id beyond the long range, made up for this test."""
    folder = f"{scratch}/{uuid.uuid4().hex}"
    rows = spark.read.schema(STAGING_DDL).parquet(f"{tables_small}/match_rows.parquet")
    first, second = (r.source_order for r in rows.filter("trim(match_id) != ''").orderBy("source_order").limit(2).collect())
    rows.withColumns(
        {
            "attendance": F.when(F.col("source_order") == first, "1e40").otherwise(F.col("attendance")),
            "match_id": F.when(F.col("source_order") == second, "9" * 30).otherwise(F.col("match_id")),
        }
    ).write.parquet(f"{folder}/match_rows.parquet")
    assert jobs.lowest_attendance_editions(spark, folder).count() == 10
    matches = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, folder).collect()}["matches"]
    assert matches + jobs.rejected_rows(spark, folder).count() == rows.count()
    assert jobs.stream_new_matches(spark, folder).filter("match_id IS NULL").count() == 0


def test_stored_tables_are_packed_tightly(spark, tmp_path):
    write_table(spark.range(10), str(tmp_path / "numbers"))
    assert list((tmp_path / "numbers").glob("*.zstd.parquet"))
