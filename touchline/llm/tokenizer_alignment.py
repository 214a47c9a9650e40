"""Where the tokens of two tokenizers cover the same text, and which of them go together.

Both token lists of a text are laid over its bytes. Places where a token of each
ends are looked up in one dictionary for each list; they cut both lists into groups
that cover the same bytes. Within a group, tokens whose bytes overlap are linked.

How often two tokens are linked in the whole corpus is counted without moving
single links: each slice of documents keeps one list of its different pairs, and only
those lists are shuffled. Links refer to places in that list.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import ChunkEncoder, load_vocabulary
from touchline.llm.text_batches import schema_with, text_slices
from touchline.sources.tables import new_run_folder, write_table

SLICE_BYTES = 3_000_000
NEW_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string"
_LINK_COLUMNS = "links binary, slice string, pairs array<long>, pair_links array<long>"


class PieceModel:
    """A byte-fallback piece model, whose ids stand for bytes of the text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]
        self.sizes = np.array([len(b) for b in self.bytes], dtype=np.int64)

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=2)
def _piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place where tokens of both lists end, how many tokens of each list lie before it.

    A list's dictionary from end to token is an array with a field for every byte, so
    that a look-up needs no hashing.
    """
    a_at, b_at = [np.zeros(max(a_ends[-1], b_ends[-1]) + 1, np.int32) for _ in range(2)]
    a_at[a_ends], b_at[b_ends] = np.arange(1, len(a_ends) + 1), np.arange(1, len(b_ends) + 1)
    common = a_ends[b_at[a_ends] > 0]
    return a_at[common], b_at[common]


class GroupWriter:
    """Writes groups of ids as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        self._ids = ids
        self._shown = [f"{i}{sign}" for sign in ",|;" for i in range(ids)]

    def write(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """The groups that end after ``a_cuts`` tokens of one list and ``b_cuts`` of the other."""
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        # Every id has its sign after it: a comma, or what ends its side of the group.
        a_shown, b_shown = a_ids.astype(np.int64), b_ids.astype(np.int64)
        a_shown[a_cuts - 1] += self._ids
        b_shown[b_cuts - 1] += 2 * self._ids
        order = np.empty(len(a_shown) + len(b_shown), np.int64)
        order[np.arange(len(a_shown)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a_shown
        order[np.arange(len(b_shown)) + np.repeat(a_cuts, b_sizes)] = b_shown
        return "".join(map(self._shown.__getitem__, order.tolist()))[:-1]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists of all tokens whose byte ranges overlap.

    Between two neighbouring ends of either list lies one token of each, and every
    two tokens that overlap do so in exactly one such stretch.
    """
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def align_documents(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``documents`` with the alignment of their tokens by two tokenizers.

    ``byte_file`` is a byte-level BPE in JSON (A), ``piece_file`` a piece model with byte
    fallback (B). Both encode the text after one space, without special tokens, whose
    strings are ordinary text. Adds n_a, n_b, n_groups, n_links and groups (see
    :class:`GroupWriter`); columns with these names are replaced. A text that is NULL,
    empty, or not given back byte for byte by the tokens of both has none: zeros and ''.
    """
    return _align(documents, byte_file, piece_file).filter("pairs IS NULL").drop("links", "slice", "pairs", "pair_links")


def _align(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Aligned documents with their links, and after each slice a row with nothing but its different pairs.

    A pair is the id of A in the upper half of a long and that of B in the lower. A
    document's links are places in its slice's list of pairs, as unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    byte_vocabulary = load_vocabulary(spark, byte_file, special_tokens=False)
    with open(piece_file, "rb") as file:
        piece_definition = spark.sparkContext.broadcast(file.read())
    new = [field.split()[0] for field in f"{NEW_COLUMNS}, {_LINK_COLUMNS}".split(", ")]
    rest = documents.drop(*new, "_spaced")
    own_columns = rest.columns
    schema = schema_with(rest, f"{NEW_COLUMNS}, {_LINK_COLUMNS}")
    for field in schema.fields:
        field.nullable = True

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = ChunkEncoder(byte_vocabulary.vocabulary()), _piece_model(piece_definition.value)
        writer = GroupWriter(max(len(encoder.vocabulary.bytes), len(pieces.bytes)))
        for batch in batches:
            for part in text_slices(batch, "_spaced", SLICE_BYTES):
                own = batch.slice(part.first, part.last - part.first).select(own_columns)
                counts, groups, links = [], [], []
                whole = part.data.tobytes()
                for begin, end, a_ids in zip(part.bounds.tolist(), part.bounds[1:].tolist(), encoder.encode(part)):
                    spaced = whole[begin:end]
                    b_ids = pieces.model.encode(spaced[1:].decode()) if end - begin > 1 else []
                    if not b_ids or b"".join(map(pieces.bytes.__getitem__, b_ids)) != spaced or encoder.vocabulary.sizes[a_ids].sum() != len(spaced):
                        counts.append((0, 0, 0, 0))
                        groups.append("")
                        links.append(np.zeros(0, np.int64))
                        continue
                    b_array = np.array(b_ids)
                    a_ends, b_ends = np.cumsum(encoder.vocabulary.sizes[a_ids]), np.cumsum(pieces.sizes[b_array])
                    a_cuts, b_cuts = common_ends(a_ends, b_ends)
                    a, b = overlaps(a_ends, b_ends)
                    counts.append((len(a_ids), len(b_ids), len(a_cuts), len(a)))
                    groups.append(writer.write(a_ids, b_array, a_cuts, b_cuts))
                    links.append(a_ids[a].astype(np.int64) << 32 | b_array[b])
                pairs, place, found = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
                places = np.split(place.astype("<u4"), np.cumsum([len(x) for x in links])[:-1])
                name = uuid.uuid4().hex
                size = len(links)
                added = [
                    *(pa.array(column, pa.int64()) for column in zip(*counts)),
                    pa.array(groups, pa.string()),
                    pa.array([p.tobytes() for p in places], pa.binary()),
                    pa.array([name] * size, pa.string()),
                    pa.nulls(size, pa.list_(pa.int64())),
                    pa.nulls(size, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([*own.columns, *added], names=[*own_columns, *new])
                lists = {"slice": pa.array([name]), "pairs": pa.array([pairs], pa.list_(pa.int64())), "pair_links": pa.array([found], pa.list_(pa.int64()))}
                types = [*own.schema.types, *(column.type for column in added)]
                empty = [lists.get(column, pa.nulls(1, kind)) for column, kind in zip([*own_columns, *new], types, strict=True)]
                yield pa.RecordBatch.from_arrays(empty, names=[*own_columns, *new])

    return rest.withColumn("_spaced", F.concat(F.lit(" "), F.coalesce("text", F.lit("")))).mapInArrow(align, schema)


def link_statistics(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Documents aligned as by :func:`align_documents`, with n_best and count_sum, and a checksum of the groups.

    A pair's count is the number of links between its two ids in all documents. count_sum
    adds the counts over a document's links; n_best is the number of its links whose count
    is the highest of their B id, ties included. groups_sha256 stands in place of groups
    ('' without tokens), and the text is left out. Columns with the new names are replaced.
    All other columns are stored under the session's output folder for a while.
    """
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = _align(documents.drop("n_best", "count_sum", "groups_sha256"), byte_file, piece_file).withColumn("groups_sha256", digest).drop("groups", "text")
    stored = write_table(aligned, f"{new_run_folder(documents.sparkSession, 'token-links')}/aligned")
    listed = stored.filter("pairs IS NOT NULL").select("slice", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_links").alias("links"))))
    listed = listed.toDF("slice", "pair", "links")
    totals = listed.groupBy("pair").agg(F.sum("links").alias("count"))
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = totals.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("highest"))
    judged = totals.withColumn("b_id", b_id).join(highest, "b_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = listed.join(judged, "pair").select("slice", "pair", "count", "best")
    documents = stored.filter("pairs IS NULL").drop("pairs", "pair_links")
    kept = [c for c in documents.columns if c not in ("slice", "links")]

    def look_up(own: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs.column("pair").to_numpy())
        count, best = pairs.column("count").to_numpy()[order], pairs.column("best").to_numpy()[order]
        places = [np.frombuffer(links.as_py(), "<u4") for links in own.column("links")]
        result = own.select(kept).append_column("n_best", pa.array([int(best[p].sum()) for p in places], pa.int64()))
        return result.append_column("count_sum", pa.array([int(count[p].sum()) for p in places], pa.int64()))

    schema = schema_with(documents.select(kept), "n_best long, count_sum long")
    return documents.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(look_up, schema)

