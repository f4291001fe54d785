"""Byte-level BPE encoding and decoding with a hierarchical-bitmap queue of merge ranks.

Encoding a piece keeps its parts in a linked list.  Every neighbouring pair that the
vocabulary can merge waits in the bucket of its merge rank; a bitmap of two levels marks
the buckets in use, so the lowest rank is found by two find-first-set steps.
Entries that a neighbouring merge has made stale are skipped when their turn comes.
The cost per merge does not depend on the piece's length, which suits very long pieces.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import slices
from urbanflow.llm.pretokens import SPLIT_PATTERN, PieceTable, encodings, pretokens

# Ranks under one bit of the upper level.
_GROUP = 256


class BytePairEncoder:
    """Ids of texts under a vocabulary of mergeable byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split = regex.compile(split_pattern).findall
        # The queue is empty between pieces.  Ranks whose bucket is in use, by group, below ``top``.
        self._low = [0] * (max(ranks.values(), default=0) // _GROUP + 1)
        self._buckets: dict[int, list[int]] = {}

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern: lowest rank first, leftmost among equals."""
        rank_of, low, buckets = self._ranks.get, self._low, self._buckets
        if (rank := rank_of(piece)) is not None:
            return [rank]
        size = len(piece)
        after = list(range(1, size + 1))  # start of the next part, by start of this one
        before = list(range(-1, size))
        waiting = [rank_of(piece[i : i + 2]) for i in range(size - 1)]  # rank at which a part merges with the next
        waiting.append(None)
        changed, top = range(size - 1), 0
        while True:
            for i in changed:
                if (rank := waiting[i]) is not None:
                    if rank in buckets:
                        heappush(buckets[rank], i)
                    else:
                        buckets[rank] = [i]
                        low[rank // _GROUP] |= 1 << rank % _GROUP
                        top |= 1 << rank // _GROUP
            while top:
                group = (top & -top).bit_length() - 1
                bits = low[group]
                rank = group * _GROUP + (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    low[group] = bits = bits & (bits - 1)
                    if not bits:
                        top &= top - 1
                if waiting[i] == rank:
                    break  # others are stale: a neighbour has merged since
            else:
                break
            gone, left = after[i], before[i]
            end = after[i] = after[gone]
            waiting[gone] = waiting[i] = None
            changed = []
            if end < size:
                before[end] = i
                waiting[i] = rank_of(piece[i : after[end]])
                changed.append(i)
            if left >= 0:
                waiting[left] = rank_of(piece[left:end])
                changed.append(left)
        ids, i = [], 0
        while i < size:
            ids.append(self._ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for piece in self._split(text) for i in self.encode_piece(piece.encode())]


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Byte strings and ranks of a vocabulary file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


@lru_cache(maxsize=1)
def _encodings(vocabulary: bytes, split_pattern: str) -> PieceTable:
    encoder = BytePairEncoder(parse_ranks(vocabulary), split_pattern)
    return encodings(lambda piece: array("i", encoder.encode_piece(piece.encode())).tobytes(), b"".join, split_pattern)


@lru_cache(maxsize=1)
def _byte_strings(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(vocabulary).items()}


def _encoder(vocabulary: Broadcast, split_pattern: str):
    def encode(batches):
        table = _encodings(vocabulary.value, split_pattern)
        for batch in slices(batches):
            texts = batch.column(batch.num_columns - 1).to_pylist()
            ids = [b"".join(map(table.__getitem__, pretokens(text))) if text else b"" for text in texts]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=[*batch.schema.names[:-1], "token_ids"],
            )

    return encode


def _decoder(vocabulary: Broadcast):
    def decode(batches):
        token = _byte_strings(vocabulary.value).__getitem__
        for batch in slices(batches):
            column = batch.column(batch.num_columns - 1)
            ids, ends = column.values.to_numpy(), column.offsets.to_pylist()
            texts = [b"".join(map(token, ids[start:end].tolist())) if valid else None
                     for start, end, valid in zip(ends, ends[1:], column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return decode


def _vocabulary(df: DataFrame, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row, special tokens treated as ordinary text.

    ``split_pattern`` must start a new piece at every space that a non-space follows.
    A null text is empty and has no ids.  Repeated rows are encoded each, other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("_text"))
    return rows.mapInArrow(_encoder(_vocabulary(docs, ranks_path), split_pattern), "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``token_ids`` stand for (null for null ids)."""
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(_decoder(_vocabulary(encoded, ranks_path)), "doc_id long, token_ids array<int>, decoded binary")
