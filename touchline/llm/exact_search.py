"""The vectors with the highest inner products, exactly, found by narrowing histograms of all scores.

Query vectors are gathered in blocks and scored against blocks of all vectors. The
scores of a query are counted in buckets; the counts of all tasks together show in
which bucket its kth highest score lies. That bucket is divided again until few
enough scores reach its lower edge, or it holds a single value. A last pass takes the
scores from that edge on, of which ties beyond k are settled by id.

Only counts of buckets that can hold the kth score leave a task, at most k for each
query and task, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import new_run_folder, write_table

BUCKETS = 512
ENOUGH = 16  # times k scores from the edge on, beyond which a query's bucket is divided again
BLOCK_ROWS = 2_048
QUERY_ROWS = 512
_BLOCK = "ids binary, vectors binary, dimensions int"


def _blocks(vectors: DataFrame, id_column: str, vector_column: str, extra: list[str], rows: int) -> DataFrame:
    """The rows in blocks: ids and vectors as bytes, and likewise the ``extra`` long columns."""
    names = [field.split()[0] for field in _BLOCK.split(", ")] + extra

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(vector_column)
            sizes = np.diff(lists.offsets.to_numpy())
            # Vectors of other lengths can't be compared, so each length has blocks of its own.
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for first in range(0, len(own), rows):
                    part = batch.take(pa.array(own[first : first + rows]))
                    values = [part.column(id_column), part.column(vector_column).flatten()]
                    packed = [[value.to_numpy(zero_copy_only=False).astype("<i8").tobytes()] for value in values]
                    columns = [*(pa.array(p, pa.binary()) for p in packed), pa.array([size], pa.int32())]
                    columns += [pa.array([part.column(c).to_numpy().astype("<i8").tobytes()], pa.binary()) for c in extra]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.select(id_column, vector_column, *extra).mapInArrow(pack, ", ".join([_BLOCK, *(f"{c} binary" for c in extra)]))


def _scores(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids, their inner products (a row for each query) and which of them count."""
    size = batch.column("dimensions")[row].as_py()
    queries, ids = [np.frombuffer(batch.column(c)[row].as_py(), "<i8") for c in ("query_ids", "ids")]
    left, right = [np.frombuffer(batch.column(c)[row].as_py(), "<i8").reshape(len(i), size) for c, i in (("query_vectors", queries), ("vectors", ids))]
    # Doubles add whole numbers exactly up to 2**53 and are multiplied many times faster.
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * size
    scores = (left.astype(float) @ right.astype(float).T).astype(np.int64) if largest < 2**53 else left @ right.T
    return queries, ids, scores, queries[:, None] != ids[None, :]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner products: query_id, rank, id and score.

    Both tables have a long id and an array of longs; scores must lie within 2**61 of 0. Rows with
    the query's own id are no candidates; a query with fewer candidates returns them all.
    Ties go to the smaller id. Rows without id, vector or one of its numbers take no part, and only vectors of
    equal length are compared. Of several queries with one id, the smallest vector counts;
    repeated candidates count as often as they occur. Stores intermediate tables under the
    session's output folder.
    """
    folder = new_run_folder(vectors.sparkSession, "exact-search")
    whole = f"{id_column} IS NOT NULL AND {vector_column} IS NOT NULL AND forall({vector_column}, x -> x IS NOT NULL)"
    candidates = write_table(_blocks(vectors.filter(whole), id_column, vector_column, [], BLOCK_ROWS), f"{folder}/candidates")
    size = F.aggregate(vector_column, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = (vectors.filter(whole).agg(F.max(size)).first()[0] or 0.0) ** 0.5
    # No inner product exceeds the product of both lengths.
    reach = F.ceil(F.sqrt(size) * F.lit(longest) * 1.000001).cast("long") + 1
    open_queries = (
        queries.filter(whole).groupBy(id_column).agg(F.min(vector_column).alias(vector_column))
        .withColumns({"low": -reach, "top": reach, "above": F.lit(0).cast("long")})
    )
    open_queries = write_table(open_queries, f"{folder}/queries-0")
    settled, round_number = [], 0
    while not open_queries.isEmpty():
        round_number += 1
        counts = _paired(open_queries, candidates, id_column, vector_column).mapInArrow(_count_buckets(k), "query_id long, bucket int, scores long")
        from_top = Window.partitionBy("query_id").orderBy(F.desc("bucket"))
        kth = (
            counts.groupBy("query_id", "bucket").agg(F.sum("scores").alias("scores"))
            .join(open_queries.select(F.col(id_column).alias("query_id"), "above"), "query_id")
            .withColumn("reached", F.col("above") + F.sum("scores").over(from_top))
            .groupBy("query_id")
            .agg(
                # The first bucket with which k scores are reached; the lowest one if there are fewer.
                F.coalesce(F.max(F.when(F.col("reached") >= k, F.col("bucket"))), F.min("bucket")).alias("bucket"),
                F.coalesce(F.min(F.when(F.col("reached") >= k, F.col("reached"))), F.max("reached")).alias("reached"),
                F.coalesce(F.max(F.when(F.col("reached") < k, F.col("reached"))), F.max("above")).alias("higher"),
            )
            .withColumnRenamed("query_id", id_column)
        )
        edge = F.col("low") + F.col("bucket") * F.col("width")
        narrowed = open_queries.withColumn("width", F.expr(f"(top - low - 1) DIV {BUCKETS} + 1")).join(kth, id_column).select(
            id_column,
            vector_column,
            edge.alias("low"),
            F.least(edge + F.col("width"), F.col("top")).alias("top"),
            F.col("higher").alias("above"),
            ((F.col("reached") <= ENOUGH * k) | (F.col("width") == 1)).alias("done"),
        )
        narrowed = write_table(narrowed, f"{folder}/queries-{round_number}")
        settled.append(narrowed.filter("done"))
        open_queries = narrowed.filter("NOT done")
    edges = settled[0] if settled else open_queries
    for more in settled[1:]:
        edges = edges.unionByName(more)
    found = _paired(edges, candidates, id_column, vector_column).mapInArrow(_take_highest(k, id_column), f"query_id long, {id_column} long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_column))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", id_column, "score")


def _paired(queries: DataFrame, candidates: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Each block of queries with each block of candidates.

    The query set is stated, and only blocks are paired: Spark sends the query blocks to
    all tasks if they are small, else it pairs partitions.
    """
    blocks = _blocks(queries, id_column, vector_column, ["low", "top"], QUERY_ROWS)
    own = blocks.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors", "dimensions": "query_dimensions"})
    return candidates.crossJoin(own).filter("dimensions = query_dimensions")


def _count_buckets(k: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                queries, _, scores, valid = _scores(batch, row)
                low, top = [np.frombuffer(batch.column(c)[row].as_py(), "<i8")[:, None] for c in ("low", "top")]
                bucket = (scores - low) // ((top - low - 1) // BUCKETS + 1)
                valid &= (scores >= low) & (scores < top)
                counts = np.bincount((np.arange(len(queries))[:, None] * BUCKETS + bucket)[valid], minlength=len(queries) * BUCKETS).reshape(-1, BUCKETS)
                # Buckets below a task's own kth score can't hold the kth score of all.
                higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                query, place = np.nonzero((counts > 0) & (higher < k))
                columns = [pa.array(queries[query]), pa.array(place, pa.int32()), pa.array(counts[query, place], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "bucket", "scores"])

    return count


def _take_highest(k: int, id_column: str):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                queries, ids, scores, valid = _scores(batch, row)
                query, place = np.nonzero(valid & (scores >= np.frombuffer(batch.column("low")[row].as_py(), "<i8")[:, None]))
                order = np.lexsort((ids[place], -scores[query, place], query))
                query, place = query[order], place[order]
                # Of many ties, a task passes on no more than can be among the k highest.
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                query, place = query[rank < k], place[rank < k]
                columns = [queries[query], ids[place], scores[query, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", id_column, "score"])

    return take
