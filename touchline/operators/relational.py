"""Generic table operators used by the model builder and the analyses.

Each is a thin, named composition of DataFrame calls that knows nothing about
football; column names are parameters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int | None = 10) -> DataFrame:
    """Sort by ``order_by`` and keep the first ``k`` rows (``k=None`` is the plain sort).

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top k and only those rows are merged.
    """
    ordered = df.orderBy(*order_by)
    return ordered if k is None else ordered.limit(k)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Positional union that keeps duplicates."""
    return reduce(DataFrame.union, list(dfs))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``existing`` (existing rows never change)."""
    return incoming.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def rows_at_group_min(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Keep every row whose ``col`` equals the smallest ``col`` of its group.

    The group minimum is computed by an aggregate (combined map-side, so a hot
    group does not end up whole in one task) and joined back on the keys.
    """
    keys = list(keys)
    mins = df.groupBy(*keys).agg(F.min(col).alias("_group_min"))
    return (
        df.join(mins, keys)
        .filter(F.col(col) == F.col("_group_min"))
        .drop("_group_min")
    )
