"""Link staging team names to register teams despite spelling differences.

Three passes, each only for names the previous ones left unlinked: an exact
match on the trimmed name, a match on the normal form (Unicode NFKC, case
folding, white space collapsed, accents removed), and a MinHash LSH join on
character trigram sets of the normal forms. The LSH join compares only names
that share a hash band, never all pairs, and the best candidate per name is
kept. A spelling that is only fairly close needs equal initials as well;
initials alone never link two names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from touchline.plans.model import team_cells

# Largest Jaccard distance between trigram sets accepted as a spelling variant,
# by itself and with equal initials.
MAX_DISTANCE = 0.35
MAX_DISTANCE_SAME_INITIALS = 0.6


def linking_form(name: str | None) -> str | None:
    """NFKC, case folding, accents removed, white space collapsed."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).casefold()
    text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return " ".join(text.split())


@pandas_udf(StringType())
def _linking_form(names: pd.Series) -> pd.Series:
    return names.map(linking_form)


def _trigrams(col: str) -> F.Column:
    padded = F.concat(F.lit("  "), F.col(col), F.lit(" "))
    return F.filter(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
            lambda i: F.substring(padded, i, 3),
        ),
        lambda g: F.length(g) == 3,
    )


def fuzzy_team_matching(register: DataFrame, raw: DataFrame, seed: int = 7) -> DataFrame:
    """One row per distinct trimmed staging team name that links to a register team.

    Columns: ``staging_team``, ``team_id``, ``register_team``, ``similarity``
    (1 minus the trigram Jaccard distance; 1.0 for exact and normal-form
    matches) and ``method`` (``exact``, ``normalized`` or ``fuzzy``).
    """
    cells = team_cells(raw)
    names = cells.groupBy("team").agg(
        F.min(F.struct("source_order", "side", "initials")).getField("initials").alias("initials")
    )
    reg = register.select("team_id", F.col("team").alias("register_team"), "initials")

    exact = names.join(reg.drop("initials"), names.team == reg.register_team).select(
        F.col("team").alias("staging_team"), "team_id", "register_team",
        F.lit(1.0).alias("similarity"), F.lit("exact").alias("method"),
    )
    rest = names.join(exact.select(F.col("staging_team").alias("team")), "team", "left_anti")

    staged_forms = rest.withColumn("form", _linking_form("team"))
    reg_forms = reg.withColumn("form", _linking_form("register_team"))
    normal = (
        staged_forms.join(reg_forms.select("form", "team_id", "register_team"), "form")
        .groupBy("team")
        .agg(F.min(F.struct("team_id", "register_team")).alias("r"))
        .select(
            F.col("team").alias("staging_team"), "r.team_id", "r.register_team",
            F.lit(1.0).alias("similarity"), F.lit("normalized").alias("method"),
        )
    )
    rest = staged_forms.join(normal.select(F.col("staging_team").alias("team")), "team", "left_anti")

    tf = HashingTF(inputCol="grams", outputCol="vec", numFeatures=1 << 18, binary=True)
    left = tf.transform(rest.withColumn("grams", _trigrams("form"))).filter(F.size("grams") > 0)
    right = tf.transform(reg_forms.withColumn("grams", _trigrams("form"))).filter(F.size("grams") > 0)
    lsh = MinHashLSH(inputCol="vec", outputCol="hashes", numHashTables=8, seed=seed).fit(right)
    pairs = lsh.approxSimilarityJoin(left, right, MAX_DISTANCE_SAME_INITIALS, distCol="distance")
    same_initials = F.coalesce(F.col("datasetA.initials") == F.col("datasetB.initials"), F.lit(False))
    fuzzy = (
        pairs.filter((F.col("distance") <= MAX_DISTANCE) | same_initials)
        .select(
            F.col("datasetA.team").alias("team"),
            F.col("datasetB.team_id").alias("team_id"),
            F.col("datasetB.register_team").alias("register_team"),
            "distance",
        )
        .groupBy("team")
        .agg(F.min(F.struct("distance", "team_id", "register_team")).alias("b"))
        .select(
            F.col("team").alias("staging_team"), "b.team_id", "b.register_team",
            (F.lit(1.0) - F.col("b.distance")).alias("similarity"), F.lit("fuzzy").alias("method"),
        )
    )
    return exact.unionByName(normal).unionByName(fuzzy)
