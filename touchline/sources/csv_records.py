"""The records of CSV files, where one file is read by many tasks.

A line break inside a quoted field looks like the end of a record, and only the
quotes before it tell the two apart. So a file's lines are read in pieces, as any
text file, and for each line Spark works out whether it would end inside quotes,
once for a line that starts outside quotes and once for one that starts inside.
Chaining these answers gives the state at every line of a piece for both ways in
which the piece may start. The pieces are then chained alike, one row for each, and
what remains is to join the lines of the few records that have several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.sources.tables import new_run_folder, write_table

# A quote opens a field only where the field begins; inside, "" is one quote. No part of
# these patterns gives back what it has matched, so each line is scanned once.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+'
OPENS = rf"(?s)\A{_FIELDS}{_QUOTED}\z"
STAYS_OPEN = rf'(?s)\A[^"]*+(?:""[^"]*+)*+(?:"[^,]*+,{_FIELDS}{_QUOTED})?+\z'
FIELD = rf',((?:{_QUOTED}(?:"|\z)|(?!"))[^,]*+)'
QUOTED_FIELD = rf'(?s)\A{_QUOTED}"\z'

LINES_DDL = "file string, piece long, line string, place long, " + ", ".join(
    f"inside_{start} boolean, record_{start} long, ends_inside_{start} boolean" for start in (0, 1)
)


def chain_states(if_outside: np.ndarray, if_inside: np.ndarray, start: bool) -> np.ndarray:
    """Whether each step ends inside quotes, given its end for both starts and how the first one starts."""
    fixed = if_outside == if_inside
    flips = np.cumsum(~fixed & if_outside)
    last = np.maximum.accumulate(np.where(fixed, np.arange(len(fixed)), -1))
    known = last >= 0
    base = np.where(known, if_outside[last], start)
    return base ^ ((flips - np.where(known, flips[last], 0)) % 2 == 1)


def _starts(ends: np.ndarray, start: bool) -> np.ndarray:
    return np.concatenate([[start], ends[:-1]])[: len(ends)].astype(bool)


def _follow_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each piece's lines and records, for a piece that starts outside quotes and for one that starts inside."""
    piece, place, state, records = None, 0, [False, True], [0, 0]
    for batch in batches:
        keys = list(zip(batch.column("file").to_pylist(), batch.column("piece").to_pylist(), strict=True))
        first = 0
        while first < len(keys):
            if keys[first] != piece:
                piece, place, state, records = keys[first], 0, [False, True], [0, 0]
            last = first
            while last < len(keys) and keys[last] == piece:
                last += 1
            own = batch.slice(first, last - first)
            *ends, empty = [own.column(c).to_numpy(zero_copy_only=False) for c in ("if_outside", "if_inside", "empty")]
            columns = [own.column("file"), own.column("piece"), own.column("line"), pa.array(np.arange(place, place + last - first))]
            for way in (0, 1):
                after = chain_states(*ends, state[way])
                inside = _starts(after, state[way])
                number = records[way] + np.cumsum(~inside & ~empty)
                columns += [pa.array(inside), pa.array(number), pa.array(after)]
                state[way], records[way] = bool(after[-1]), int(number[-1])
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in LINES_DDL.split(", ")])
            first, place = last, place + last - first


def _place_pieces(pieces: pa.Table) -> pa.Table:
    """For one file's pieces: how each really starts, and how many records begin before it."""
    pieces = pieces.sort_by("piece")
    after = chain_states(*[pieces.column(f"ends_inside_{way}").to_numpy() for way in (0, 1)], False)
    inside = _starts(after, False)
    begun = np.where(inside, pieces.column("record_1").to_numpy(), pieces.column("record_0").to_numpy())
    return pieces.select(["file", "piece"]).append_column("starts_inside", pa.array(inside)).append_column("before", pa.array(np.cumsum(begun) - begun))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV record of the files at ``path``: file, number (from 1 in each file) and text.

    Files are cut into pieces by the session's split size, however few files there are.
    Records end with a line feed, which a carriage return may precede; line breaks in
    quoted fields stay in the text. An empty line is no record. The lines are stored once
    under the session's output folder, because Spark may cut the files into other pieces
    each time it reads them.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.col("value").alias("line"),
        F.rlike("value", F.lit(OPENS)).alias("if_outside"),
        F.rlike("value", F.lit(STAYS_OPEN)).alias("if_inside"),
        F.col("value").isin("", "\r").alias("empty"),
    )
    stored = write_table(lines.mapInArrow(_follow_lines, LINES_DDL), f"{new_run_folder(spark, 'csv-lines')}/lines")
    # The state at a piece's last line, as the lowest bit of a number that grows with the place.
    state = [(F.max(F.col("place") * 2 + F.col(f"ends_inside_{way}").cast("long")) % 2 == 1).alias(f"ends_inside_{way}") for way in (0, 1)]
    last = stored.groupBy("file", "piece").agg(*state, *[F.max(f"record_{way}").alias(f"record_{way}") for way in (0, 1)])
    pieces = last.groupBy("file").applyInArrow(_place_pieces, "file string, piece long, starts_inside boolean, before long")

    def real(name: str) -> Column:
        return F.when(F.col("starts_inside"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))

    # One row for each piece: these go to the lines, which stay where they are.
    followed = stored.join(F.broadcast(pieces), ["file", "piece"]).select(
        "file", "piece", "place", "line", real("inside").alias("inside"), real("ends_inside").alias("ends_inside"), (F.col("before") + real("record")).alias("number")
    )
    alone = ~F.col("inside") & ~F.col("ends_inside") & ~F.col("line").isin("", "\r")
    single = followed.filter(alone).select("file", "number", F.col("line").alias("text"))
    parts = F.sort_array(F.collect_list(F.struct("piece", "place", "line")))
    several = (
        followed.filter(F.col("inside") | F.col("ends_inside"))
        .groupBy("file", "number")
        .agg(F.array_join(F.transform(parts, lambda part: part["line"]), "\n").alias("text"))
    )
    return single.unionByName(several).withColumn("text", F.regexp_replace("text", r"\r\z", ""))


def record_fields(record: str) -> Column:
    """A record's fields as strings: an empty one is NULL, ``""`` the empty string.

    A field with text after its closing quote is kept as written.
    """
    written = F.regexp_extract_all(F.concat(F.lit(","), F.col(record)), F.lit(FIELD), F.lit(1))
    return F.transform(
        written,
        lambda field: F.when(F.rlike(field, F.lit(QUOTED_FIELD)), F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).when(
            field != "", field
        ),
    )


def fields_named(names: list[str], header: str, fields: str) -> Column:
    """The array ``fields`` in the order of ``names``, each found under its name in the array ``header``; NULL where that lacks it."""
    wanted = F.array(*[F.lit(name) for name in names])
    return F.transform(wanted, lambda name: F.get(F.col(fields), F.array_position(header, name).cast("int") - 1))
