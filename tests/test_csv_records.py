"""CSV input: files cut into many pieces, and lines with very many quotes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from touchline.plans.schema import CSV_HEADERS, RAW_TEXT_COLUMNS
from touchline.sources import deliveries
from touchline.sources.csv_records import chain_states
from touchline.sources.staging import read_raw_csv

# Cells as written in a file, and their values.
CELLS = {
    "": None,
    '""': "",
    " ": " ",
    "é": "é",
    '"a,b"': "a,b",
    '"said ""no"", twice"': 'said "no", twice',
    '"\n\n,"': "\n\n,",
    '"line\nbreak, ""x"""': 'line\nbreak, "x"',
    '"two\n""\nlines"': 'two\n"\nlines',
    'six" wide': 'six" wide',
}


@pytest.fixture
def small_splits(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_file_in_many_pieces_gives_every_record_once_and_in_order(spark, tmp_path, small_splits):
    chance = random.Random(3)
    want = []
    for name, ending in (("a", "\n"), ("b", "\r\n")):
        order = chance.sample(range(20), 20)
        lines = [",".join(CSV_HEADERS[i] for i in order)]
        for _ in range(400):
            cells = chance.choices(list(CELLS), k=20)
            by_column = dict(zip(order, cells))
            want.append(tuple(CELLS[by_column[i]] for i in range(20)))
            lines += [",".join(cells)] + [""] * (chance.random() < 0.05)
        (tmp_path / f"{name}.csv").write_bytes(ending.join(lines).encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    got = read_raw_csv(spark, str(tmp_path)).orderBy("source_order").collect()
    assert [r.source_order for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r[c] for c in RAW_TEXT_COLUMNS) for r in got] == want


def test_states_chain_as_if_followed_one_by_one():
    chance = np.random.default_rng(5)
    for _ in range(300):
        ends = chance.integers(0, 2, (2, int(chance.integers(1, 12)))).astype(bool)
        for start in (False, True):
            state, want = start, []
            for step in range(ends.shape[1]):
                state = bool(ends[int(state), step])
                want.append(state)
            assert chain_states(*ends, start).tolist() == want


def test_delivery_lines_with_very_many_quotes_are_read(spark):
    long_cell = '"' + 'say ""so"", ' * 50_000 + '"'
    rows = [("f", 1, "Year,Stage,City"), ("f", 2, f"1998,{long_cell},\r"), ("f", 3, ',"x'), ("f", 4, ',,"open, to the end')]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.kind, r.fields) for r in deliveries.classify_lines(lines).collect()}
    assert got[2] == ("record", ["1998", 'say "so", ' * 50_000, None])
    assert got[3] == ("malformed", [None, '"x'])
    assert got[4] == ("record", [None, None, '"open, to the end'])
