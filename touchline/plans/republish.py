"""What a new model changes against the copy it replaces, told by names rather than generated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.relational import union_all
from touchline.plans.reports import flat_match_view
from touchline.plans.schema import TABLE_NAMES, Model

# Columns of the flat match view that belong to teams and officials, not to the match.
OTHER_TABLES_COLUMNS = ["home_initials", "away_initials", "referee_country"]


def _by_name(m: Model) -> dict[str, tuple[DataFrame, list[str]]]:
    """Each table with names in place of ids, and the columns that are its key."""
    return {
        "editions": (m.editions.select("year"), ["year"]),
        "cities": (m.cities.select("city"), ["city"]),
        "venues": (m.venues.join(m.cities, "city_id").select("venue", "city"), ["venue", "city"]),
        "teams": (m.teams.select("team", "initials"), ["team"]),
        "officials": (m.officials.select("official", "country"), ["official"]),
        "stages": (m.stages.select("stage"), ["stage"]),
        "matches": (flat_match_view(m).drop(*OTHER_TABLES_COLUMNS), ["match_id"]),
    }


def compare_models(before: Model, after: Model) -> DataFrame:
    """Per table: rows before and after, and how many keys were added, removed or changed.

    A key is changed if any other value differs; NULL equals NULL.
    """
    old, new = _by_name(before), _by_name(after)

    def compare(name: str) -> DataFrame:
        keys = new[name][1]

        def keyed(table: DataFrame, side: str) -> DataFrame:
            values = [c for c in table.columns if c not in keys]
            return table.select(*keys, F.struct(F.lit(True).alias("present"), *values).alias(side))

        pairs = keyed(old[name][0], "old").join(keyed(new[name][0], "new"), keys, "full")
        gone, fresh = F.col("new").isNull(), F.col("old").isNull()
        return pairs.agg(
            F.count("old").alias("rows_before"),
            F.count("new").alias("rows_after"),
            F.count_if(fresh).alias("added"),
            F.count_if(gone).alias("removed"),
            F.count_if(~gone & ~fresh & (F.col("old") != F.col("new"))).alias("changed"),
        ).select(F.lit(name).alias("table_name"), "*")

    return union_all(compare(name) for name in TABLE_NAMES)
