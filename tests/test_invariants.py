"""Laws the rebuild must keep on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans.rebuild import materialize_model
from touchline.plans.schema import CSV_HEADERS, RAW_TEXT_COLUMNS
from touchline.sources.staging import read_match_rows, read_raw_csv
from touchline.sources.tables import new_run_folder


def _snapshot(model):
    return {name: sorted(map(tuple, t.collect())) for name, t in model.tables().items()}


def test_matches_plus_rejected_rows_equal_staging_rows(spark, tables_medium):
    matches = jobs.build_matches(spark, tables_medium).count()
    rejected = jobs.rejected_rows(spark, tables_medium)
    staged = read_match_rows(spark, tables_medium).count()
    assert matches + rejected.count() == staged
    assert rejected.select("source_order").distinct().count() == rejected.count()


def test_sound_model_passes_its_checks(spark, tables_medium):
    assert jobs.check_unique_keys(spark, tables_medium).count() == 0
    assert {r["orphans"] for r in jobs.check_foreign_keys(spark, tables_medium).collect()} == {0}


def test_rebuild_is_repeatable_and_ignores_input_partitioning(spark, tables_medium):
    raw = read_match_rows(spark, tables_medium)
    first = _snapshot(materialize_model(raw, new_run_folder(spark, "repeat")))
    shuffled = raw.repartition(13, F.rand(seed=3))
    second = _snapshot(materialize_model(shuffled, new_run_folder(spark, "repeat")))
    assert first == second


def test_csv_round_trip_gives_the_same_model(spark, tables_medium):
    raw = read_match_rows(spark, tables_medium)
    folder = new_run_folder(spark, "csv")
    (
        raw.orderBy("source_order")
        .select(*[F.col(c).alias(h) for c, h in zip(RAW_TEXT_COLUMNS, CSV_HEADERS)])
        .coalesce(1)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(folder)
    )
    from_csv = read_raw_csv(spark, folder)
    assert from_csv.count() == raw.count()
    original = _snapshot(materialize_model(raw, new_run_folder(spark, "csv-model")))
    loaded = _snapshot(materialize_model(from_csv, new_run_folder(spark, "csv-model")))
    assert original == loaded
