"""Surrogate keys and first-row-per-key selection.

Both operators are written to stay distributed when a table is large or a key
is hot: dense ids never pull the whole table into one task, and the first row
per key is chosen by an aggregate that combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import ensure_checkpoint_dir

_PART = "_range_part"
_POS = "_range_pos"
_SIZE = "_range_size"
_OFFSET = "_range_offset"

BITS_PER_MEMBER = 16
MOST_BITS = 1 << 27  # 16 MB


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..n in ascending ``order_by`` order (the keys must be unique).

    The table is range-partitioned on the order keys and sorted within each
    range, so a row's position inside its range is its
    ``monotonically_increasing_id`` minus the range's base. A cumulative offset
    per range (one row per range, so bounded by the partition count and safe to
    broadcast) turns local positions into global ids. A global
    ``row_number()`` would instead run in a single task.
    """
    order_by = list(order_by)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
    )
    base = F.col(_PART).cast("bigint") * F.lit(1 << 33)
    # Range bounds come from sampling the input, which need not repeat exactly
    # if the input is recomputed; the numbered rows are read twice below
    # (sizes and ids), so they are checkpointed once to keep both consistent.
    ensure_checkpoint_dir(spark)
    local = ranged.withColumn(_POS, F.monotonically_increasing_id() - base + F.lit(1)).checkpoint(
        eager=True
    )
    sizes = local.groupBy(_PART).agg(F.max(_POS).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFFSET))
    cols = [c for c in df.columns if c != id_col]
    return local.join(F.broadcast(offsets), _PART).select(
        (F.col(_OFFSET) + F.col(_POS)).cast("bigint").alias(id_col), *cols
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order_by`` tuple.

    Ties on the whole ``order_by`` tuple are broken by the remaining columns,
    so the survivor is deterministic. Implemented as ``min`` over a struct
    whose leading fields are the order keys: a plain aggregate, so a key that
    holds a third of the table is combined map-side instead of landing whole
    in one task.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_first")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_first").getField(c).alias(c) for c in order_by + rest]
    ).select(*df.columns)


def mark_members(df: DataFrame, key: Column, members: DataFrame, flag: str, most_bits: int = MOST_BITS) -> DataFrame:
    """``df`` with a column ``flag``: true for every row whose ``key`` is in the only column of ``members``.

    About one other row in 16 is marked too, so this serves to leave out most rows before
    an exact step. The rows are not shuffled: a bitmap of the members' hashes goes to them. It
    takes 2 bytes for each member, but no more than ``most_bits``, from where on more other rows are marked.
    """
    bits = min(BITS_PER_MEMBER * members.count() + 1, most_bits)

    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits))

    member = place(F.col(members.columns[0]))
    bitmaps = members.groupBy(F.bitmap_bucket_number(member).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(member)).alias("_bitmap")
    )
    # The hash and the position are columns of their own, so the key is worked out once for each row.
    placed = df.withColumn("_place", place(key)).withColumns(
        {"_bucket": F.bitmap_bucket_number("_place"), "_position": F.bitmap_bit_position("_place")}
    )
    byte = F.conv(F.hex(F.substr("_bitmap", (F.floor(F.col("_position") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("_position") % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(bitmaps), "_bucket", "left").select(*df.columns, found.alias(flag))
