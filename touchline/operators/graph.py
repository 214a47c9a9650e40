"""Graph algorithms on edge DataFrames: connected components and a link score.

Both iterate DataFrame rounds until convergence and cut the lineage with
``checkpoint()`` or a table written under the cluster's
``spark.checkpoint.dir``, so neither the plan nor any single task grows with
the number of rounds.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import ensure_checkpoint_dir, write_table

# Group column standing for the whole graph when no grouping is asked for.
_WHOLE = "_whole_graph"

# Link-score rounds between convergence checks; each check is a Spark job of its own.
_CHECK_EVERY = 5


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a round's result and cut its lineage.

    Every round reads the previous one several times, so without a cut the
    plan would grow geometrically with the number of rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a ``node`` column and ``edges`` has ``src`` and ``dst`` (long
    ids, undirected). Uses the alternating large-star / small-star rounds of
    Kiveris et al. (2014), which converge in O(log^2 n) rounds without ever
    gathering a component in one place. Returns ``node`` and ``component``.
    """
    current = _checkpointed(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    for _ in range(max_rounds):
        after = _checkpointed(_small_star(_large_star(current)))
        changed = after.exceptAll(current).limit(1).count() + current.exceptAll(after).limit(1).count()
        current = after
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return (
        nodes.select("node")
        .join(labels.withColumnRenamed("u", "node"), "node", "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(smallest, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).filter(F.col("u") != F.col("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(smallest, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        joined.select("u", F.col("m").alias("v"))
    )
    return moved.filter(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def link_scores(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 500,
    by: Sequence[str] = (),
) -> DataFrame:
    """Stationary link score (PageRank with uniform teleport and dangling mass spread evenly).

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``weight``.
    With ``by``, both also carry those columns and every group is a graph of
    its own, scored in the same rounds: one set of joins per round serves all
    groups, so a thousand small graphs cost what one large graph does.

    Because a group's scores always sum to 1, the mass of its nodes without
    outgoing weight equals one minus the mass passed along edges, so each
    round needs one number per group (a table as small as the group count).
    Iterates until every group's L1 change is below ``tolerance``. Returns the
    ``by`` columns, ``node`` and ``score``.
    """
    keys = list(by)
    if not keys:
        whole = link_scores(
            nodes.withColumn(_WHOLE, F.lit(0)),
            edges.withColumn(_WHOLE, F.lit(0)),
            damping=damping,
            tolerance=tolerance,
            max_rounds=max_rounds,
            by=[_WHOLE],
        )
        return whole.select("node", "score")
    sizes = _checkpointed(nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    out = edges.groupBy(*keys, "src").agg(F.sum("weight").alias("out_weight"))
    shares = _checkpointed(
        edges.groupBy(*keys, "src", "dst")
        .agg(F.sum("weight").alias("w"))
        .join(out, [*keys, "src"])
        .select(*keys, "src", "dst", (F.col("w") / F.col("out_weight")).alias("share"))
    )
    scores = _checkpointed(
        nodes.join(sizes, keys).select(
            *keys, "node", (F.lit(1.0) / F.col("_n")).alias("score"), "_n"
        )
    )
    rounds_folder = f"{ensure_checkpoint_dir(nodes.sparkSession)}/link-scores-{uuid.uuid4().hex}"
    for round_no in range(max_rounds):
        passed = (
            shares.join(scores.select(*keys, F.col("node").alias("src"), "score"), [*keys, "src"])
            .groupBy(*keys, F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
        )
        with_passed = scores.join(passed, [*keys, "node"], "left").select(
            *keys, "node", "score", "_n", F.coalesce(F.col("passed"), F.lit(0.0)).alias("passed")
        )
        base = with_passed.groupBy(*keys).agg(
            ((F.lit(1.0) - F.lit(damping) * F.sum("passed")) / F.max("_n")).alias("_base")
        )
        # Stored as a table rather than checkpointed: a checkpoint keeps the
        # size estimate of the plan it replaced, and with each round's joins
        # multiplying estimates that number would grow without bound. A round
        # reads only the round before it, so two slots (this job's own
        # folders) are reused in turn and the disk holds two rounds at most.
        stored = write_table(
            with_passed.join(base, keys).select(
                *keys,
                "node",
                (F.lit(damping) * F.col("passed") + F.col("_base")).alias("score"),
                "_n",
                F.col("score").alias("old"),
            ),
            f"{rounds_folder}/slot-{round_no % 2}",
            mode="overwrite",
        )
        scores = stored.select(*keys, "node", "score", "_n")
        if (round_no + 1) % _CHECK_EVERY and round_no + 1 < max_rounds:
            continue
        change = (
            stored.groupBy(*keys)
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("_change"))
            .agg(F.max("_change"))
            .first()[0]
        )
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"link scores did not converge in {max_rounds} rounds")
    return scores.select(*keys, "node", "score")
