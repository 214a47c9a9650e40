"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, by: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``most`` rows for each value of ``by``: those with the lowest hash of their id.

    Meant for narrow tables of ids and labels, to be joined with texts
    afterwards. The rows of a value are first ranked in parts, so the task that ranks
    them all gets no more than ``most`` rows of each part.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.xxhash64(id_column), F.col(id_column)]
    # The salt keeps the parts apart from the order, so each gets its share of the lowest.
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(id_column, F.lit("part")), F.lit(parts)))
    for group in ([by, "_part"], [by]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        dealt = dealt.withColumn("_rank", rank).filter(F.col("_rank") <= most).drop("_rank")
    return dealt.drop("_part")
