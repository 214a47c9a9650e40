"""Shard assignment by a weighted hash tree of regions, racks and shards.

A row descends the tree level by level: every child of the node it stands at
draws a number from the row's key, divided by the weight below that child, and
the smallest draw wins. A child's draw depends on nothing but the key, its own
name and its own weight, so when weights change, rows move only into subtrees
that grew or out of subtrees that shrank. A new shard that opens a region of
its own takes rows only into itself.

Everything is column expressions: assignment needs no shuffle, and numbering
the rows of a shard shuffles a few narrow columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ShardTree = Mapping[str, Mapping[str, Mapping[int, float]]]
"""Shard numbers and weights by region and rack, as {region: {rack: {shard: weight}}}."""


def even_tree(regions: int, racks: int, shards: int) -> dict[str, dict[str, dict[int, float]]]:
    """A tree of equal shards, numbered from 0: ``racks`` in each region, ``shards`` in each rack."""
    return {
        f"region-{r}": {
            f"rack-{r}-{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_new_region(tree: ShardTree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard, in a new region and rack named after it."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard number (int) for ``key``; NULL keys share one shard.

    Subtrees without positive weight get no rows. Raises ValueError when the
    whole tree has none.
    """
    regions = {
        region: {rack: {s: w for s, w in shards.items() if w > 0} for rack, shards in racks.items()}
        for region, racks in tree.items()
    }
    return _descend(key, regions, "")


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _descend(key: Column, node: Mapping, path: str) -> Column:
    children = [(name, child) for name, child in node.items() if _weight(child) > 0]
    if not children:
        raise ValueError("the shard tree has no weight")
    draws = [
        F.struct(_draw(key, f"{path}/{name}", _weight(child)).alias("draw"), F.lit(i).alias("child"))
        for i, (name, child) in enumerate(children)
    ]
    chosen = (F.least(*draws) if len(draws) > 1 else draws[0]).getField("child")
    below = [_descend(key, c, f"{path}/{n}") if isinstance(c, Mapping) else F.lit(int(n)) for n, c in children]
    if len(below) == 1:
        return below[0]
    target = F.when(chosen == 0, below[0])
    for i, branch in enumerate(below[1:], start=1):
        target = target.when(chosen == i, branch)
    return target


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential variate with rate ``weight``, fixed by the key and the node's name."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 12)
    return -F.log((bits + F.lit(0.5)) / F.lit(2.0**52)) / F.lit(weight)


def number_within_shards(rows: DataFrame, shard: str, order_by: list[str], slot: str = "slot") -> DataFrame:
    """Add ``slot``: each shard's rows numbered from 0 without gaps.

    A shard's rows are dealt to as many buckets as the session has shuffle
    partitions, numbered within each bucket by ``order_by``, and shifted by the
    row counts of the buckets before. No task sees a whole shard. Which bucket
    a row is in, and so its slot, depends on its ``order_by`` values alone;
    rows equal in all of them take neighbouring slots in any order.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and bucket: small enough to send to every task.
    offsets = (
        dealt.groupBy(shard, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(shard, "_bucket").orderBy(*order_by)
    return (
        dealt.withColumn("_place", F.row_number().over(inside) - 1)
        .join(F.broadcast(offsets), [shard, "_bucket"])
        .withColumn(slot, (F.col("_before") + F.col("_place")).cast("bigint"))
        .drop("_bucket", "_before", "_place")
    )


def shard_documents(documents: DataFrame, tree: ShardTree, grown: ShardTree) -> DataFrame:
    """Place every document in a shard of ``tree``, and tell its shard in ``grown``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, size (UTF-8 bytes of the text plus 1, a NULL text counting 0 bytes),
    text_crc32 (0 for NULL), law (`key`: the id and the tree alone decide),
    shard, slot (0, 1, ... within the shard) and grown_shard. Repeated ids fall
    into the same shard on slots of their own. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return number_within_shards(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
