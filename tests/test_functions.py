"""Edge cases of the column expressions and generic operators."""

from __future__ import annotations

from touchline.functions import (
    int_prefix,
    mentions,
    official_country,
    official_name,
    real_prefix,
    trim_spaces,
)
from touchline.operators.keys import assign_dense_ids, keep_first_per_key
from touchline.operators.relational import insert_if_absent, rows_at_group_min


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_trim_removes_spaces_only(spark):
    got = one_column(spark, [" \ta\t ", " b "]).select(trim_spaces("v")).collect()
    assert [r[0] for r in got] == ["\ta\t", " b"]


def test_integer_prefix(spark):
    values = ["4.0", "12abc", " -3", "1e3", "abc", "", None, "+7", "99999999999999999999"]
    got = [r[0] for r in one_column(spark, values).select(int_prefix("v")).collect()]
    assert got == [4, 12, -3, 1, 0, 0, None, 7, None]


def test_real_prefix(spark):
    values = ["1.5e2x", "NaN", "1e3", ".5", "n/a", None, "12345.6"]
    got = [r[0] for r in one_column(spark, values).select(real_prefix("v")).collect()]
    assert got == [150.0, 0.0, 1000.0, 0.5, 0.0, None, 12345.6]


def test_mentions_folds_a_to_z_only(spark):
    df = spark.createDataFrame(
        [("Nigeria win", "Niger"), ("CÔTE win", "Côte"), ("avia wins", "AVIA")], "text string, needle string"
    )
    assert [r[0] for r in df.select(mentions("text", "needle")).collect()] == [True, False, True]


def test_official_cells_split_into_name_and_country(spark):
    cells = ["A (B) C (D)", "(B)", "A (B", "NO COUNTRY", None]
    got = one_column(spark, cells).select(official_name("v"), official_country("v")).collect()
    assert [tuple(r) for r in got] == [("A", "B C D"), ("", "B"), ("A", "B"), ("", None), (None, None)]


def test_dense_ids_follow_the_order_across_many_ranges(spark):
    names = [f"name {i:05d}" for i in range(2000)]
    df = one_column(spark, names[::-1], "name string")
    numbered = assign_dense_ids(df, ["name"], "id", num_partitions=7).collect()
    assert sorted((r["id"], r["name"]) for r in numbered) == list(enumerate(names, start=1))


def test_first_row_per_key_survives_a_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(3000, 0, -1)] + [(2, 5, "x"), (2, 4, "y")]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v string").repartition(8)
    got = {r["k"]: (r["o"], r["v"]) for r in keep_first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {1: (1, "v1"), 2: (4, "y")}


def test_insert_if_absent_and_group_minimum(spark):
    existing = spark.createDataFrame([(1, "a")], "k bigint, v string")
    incoming = spark.createDataFrame([(1, "b"), (2, "c")], "k bigint, v string")
    assert [tuple(r) for r in insert_if_absent(existing, incoming, ["k"]).collect()] == [(2, "c")]
    df = spark.createDataFrame([("t", 2002, 1), ("t", 2002, 2), ("t", 2006, 3)], "team string, year int, m int")
    kept = rows_at_group_min(df, ["team"], "year").orderBy("m").collect()
    assert [r["m"] for r in kept] == [1, 2]
