"""Token ids of a corpus in compact binary form.

Ids are replaced by their rank in the corpus's frequency order, so that frequent tokens
take one byte and few take more than two.  Values are stored in as many whole bytes as
they need; the byte counts, less one, are kept apart in control bytes of four values each.
A reader turns control bytes into lengths by table lookup and gathers all values at once.

A token file is a folder of two Parquet tables: ``vocabulary`` lists the id of each rank,
and ``blocks`` holds whole documents in ascending ``doc_id``, ordered by ``shard`` and
``block``.  Spark's writers commit them, so a lost executor leaves no partial file.
"""

from __future__ import annotations

import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from urbanflow.llm.common import slices, written
from urbanflow.llm.pretokens import PieceTable, library_encodings, pretokens
from urbanflow.llm.token_counts import read_vocabulary

# Bytes of each of the four values that a control byte describes, and where each value starts.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_KEEP = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

_BLOCKS = "shard int, block int, doc_ids array<long>, sizes array<int>, control binary, data binary"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind control and data bytes."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(raw, 4)[starts] if count else np.zeros((0, 4), np.uint8)
    return np.ascontiguousarray(words).view("<u4").reshape(-1) & _KEEP[lengths - 1]


@lru_cache(maxsize=1)
def _encodings(tokenizer_json: str, id_type: str) -> PieceTable:
    return library_encodings(tokenizer_json, lambda ids: array(id_type, ids).tobytes(), b"".join)


def _encoder(tokenizer_json: Broadcast, end_id: int, id_type: str):
    end = array(id_type, [end_id]).tobytes()

    def encode(batches):
        ids = _encodings(tokenizer_json.value, id_type).__getitem__
        for batch in slices(batches):
            values = [b"".join(map(ids, pretokens(text or ""))) + end for text in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.binary())], names=["doc_id", "ids"])

    return encode


def _counter(id_type: str, vocabulary_size: int):
    def count(batches):
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in slices(batches):
            counts += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), id_type), minlength=vocabulary_size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token_id", "n"])

    return count


def _blocks(ranks: Broadcast, id_type: str, block_tokens: int):
    """Groups of whole documents with their ids replaced by ranks."""

    def block(shard, number, ids, values):
        control, data = pack(ranks.value[np.concatenate(values)])
        columns = ([shard], [number], [ids], [[len(v) for v in values]], [control], [data])
        types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["shard", "block", "doc_ids", "sizes", "control", "data"]
        )

    def run(batches):
        shard, number, ids, values, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in slices(batches):
            for doc_id, ids_of_doc in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                own = np.frombuffer(ids_of_doc, id_type)
                if ids and held + len(own) > block_tokens:
                    yield block(shard, number, ids, values)
                    number, ids, values, held = number + 1, [], [], 0
                ids.append(doc_id)
                values.append(own)
                held += len(own)
        if ids:
            yield block(shard, number, ids, values)

    return run


def _vocabulary_size(tokenizer_json: str) -> int:
    """One more than the largest id, added tokens included."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True).values(), default=0) + 1


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, block_tokens: int = 1 << 20) -> None:
    """Encode every text, end each with ``end_id``, and write them to ``folder`` in ascending ``doc_id``.

    A null text is empty: its only id is ``end_id``.  Rows that repeat a ``doc_id`` are
    written each, in any order; rows without one come first.  Special strings inside a
    text are treated as the tokenizer does by default.  A block holds at most
    ``block_tokens`` ids unless a single document has more.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_path)
    size = max(_vocabulary_size(vocabulary), end_id + 1)
    id_type = "H" if size <= 1 << 16 else "I"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("_text"))
    encode = _encoder(spark.sparkContext.broadcast(vocabulary), end_id, id_type)
    encoded = written(rows.mapInArrow(encode, "doc_id long, ids binary"), "encoded")
    counted = encoded.select("ids").mapInArrow(_counter(id_type, size), "token_id long, n long")
    order = counted.groupBy("token_id").agg(F.sum("n").alias("n")).toPandas().sort_values(["n", "token_id"], ascending=[False, True])
    ids = order["token_id"].to_numpy(np.int64)
    ranks = np.zeros(size, np.uint32)
    ranks[ids] = np.arange(len(ids))
    table = [(rank, token_id) for rank, token_id in enumerate(ids.tolist())]
    spark.createDataFrame(table, "rank int, token_id long").coalesce(1).write.parquet(f"{folder}/vocabulary")
    in_order = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = in_order.mapInArrow(_blocks(spark.sparkContext.broadcast(ranks), id_type, block_tokens), _BLOCKS)
    blocks.write.option("compression", "zstd").parquet(f"{folder}/blocks")


def _reader(token_ids: Broadcast):
    def read(batches):
        for batch in slices(batches):
            for shard, block, doc_ids, sizes, control, data in zip(*(c.to_pylist() for c in batch.columns)):
                values = token_ids.value[unpack(control, data, sum(sizes))]
                ends = np.cumsum(sizes)
                starts = ends - sizes
                n = len(doc_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array([shard] * n, pa.int32()), pa.array([block] * n, pa.int32()),
                     pa.array(starts), pa.ListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int32()), pa.array(values))],
                    names=["doc_id", "shard", "block", "offset", "token_ids"],
                )

    return read


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``shard``, ``block``, ``offset`` (ids before the document in its block) and ``token_ids``."""
    ranked = spark.read.parquet(f"{folder}/vocabulary").toPandas().sort_values("rank")
    token_ids = spark.sparkContext.broadcast(ranked["token_id"].to_numpy(np.int64).astype(np.int32))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    return blocks.mapInArrow(_reader(token_ids), "doc_id long, shard int, block int, offset long, token_ids array<int>")


def block_starts(spark: SparkSession, folder: str) -> DataFrame:
    """``shard``, ``block`` and ``block_start``: how many ids all earlier blocks hold.

    Only the documents' sizes are read.  Totals run within each shard and over the shards.
    """
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks").select("shard", "block", sizes.alias("n"))
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, 0)
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("total"))
    shards = shards.select("shard", (F.sum("total").over(before) - F.col("total")).alias("shard_start"))
    within = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, 0)
    start = F.col("shard_start") + F.sum("n").over(within) - F.col("n")
    return blocks.join(shards, "shard").select("shard", "block", start.alias("block_start"))


def crc32(ids: DataFrame) -> DataFrame:
    """Replaces ``token_ids`` by ``n_tokens`` and ``ids_crc32``, the checksum of the ids as little-endian 32-bit values."""

    def run(batches):
        for batch in slices(batches):
            column = batch.column(batch.num_columns - 1)
            values, ends = column.values.to_numpy().astype("<u4"), column.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            sizes = [b - a for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                names=[*batch.schema.names[:-1], "n_tokens", "ids_crc32"],
            )

    kept = [f for f in ids.schema if f.name != "token_ids"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return ids.select(*[f.name for f in kept], "token_ids").mapInArrow(run, f"{schema}, n_tokens long, ids_crc32 long")
