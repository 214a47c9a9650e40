"""Groups of rows that must be compared with each other, split where they are large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meet(members: DataFrame, group: str, member: Column, most: int) -> DataFrame:
    """Deal every group to tasks of bounded size in which any two of its members meet.

    A group of up to ``most`` rows stays whole. A larger one is cut into parts by
    the hash of ``member``, and a task gets each two parts (columns ``low`` and
    ``high``), so a row is repeated once for each part. No pairs are listed.
    """
    parts = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("_parts"))
    own, other = F.col("_own"), F.col("_other")
    return (
        members.join(parts, group)
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumns({"low": F.least(own, other), "high": F.greatest(own, other)})
        .drop("_parts", "_own", "_other")
    )
