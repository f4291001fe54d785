"""SimHash fingerprints of word shingles and groups of documents whose fingerprints nearly agree.

Two fingerprints that differ in at most ``d`` bits agree on at least ``m - d`` of ``m``
blocks of bits, so every such pair meets under one of the keys made of ``m - d`` blocks.
``m`` follows the number of distinct fingerprints, which keeps the groups under a key
small at any size without losing a pair.

Within a key's group only a spanning forest of the links is produced, never all pairs.
A group too large for one task is linked through midpoints instead: two fingerprints
differ in at most ``2r`` bits exactly if some fingerprint lies within ``r`` bits of both,
so each member names everything within ``r`` bits and joins the smallest member that
names the same; the work stays in proportion to the group.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import slices, written
from urbanflow.operators.components import connected_components

_BITS = 64
_SEED = 42
# Shingle hashes whose bits are counted at a time, so that very long texts need little memory.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """64 bits; each is 1 if it is set in more than half of the shingles' hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[shingle - 1 :].tolist() or [len(joined)]
    set_bits = np.zeros(_BITS, np.int64)
    for at in range(0, len(ends), _HASHES_AT_ONCE):
        spans = zip(starts[at : at + _HASHES_AT_ONCE], ends[at : at + _HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(ends), bitorder="little").view("<u8")[0])


def _fingerprinter(shingle: int):
    def run(batches):
        for batch in slices(batches):
            prints = [fingerprint(text, shingle) if text else 0 for text in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"],
            )

    return run


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row (0 for texts without a word)."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("_text"))
    return rows.mapInArrow(_fingerprinter(shingle), "doc_id long, fingerprint long")


def block_masks(distance: int, n_prints: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` bits agree under at least one.

    Uses the fewest blocks whose keys have as many values as there are fingerprints.
    """
    blocks = distance + 1
    while blocks < _BITS and _BITS * (blocks - distance) / blocks < log2(max(n_prints, 2)) + 1:
        blocks += 1
    edges = [round(i * _BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - distance)]


def _signed(mask: int) -> int:
    return mask - (1 << _BITS) if mask >> (_BITS - 1) else mask


def _forest(distance: int):
    """Links of a spanning forest of each group, where a link is at most ``distance`` bits."""

    def run(batches):
        for batch in slices(batches):
            a, b = [], []
            column = batch.column("members")
            prints = column.values.field("fingerprint").to_numpy().view(np.uint64)
            nodes = column.values.field("node").to_numpy()
            ends = column.offsets.to_pylist()
            for start, end in zip(ends, ends[1:]):
                own, names = prints[start:end], nodes[start:end]
                unseen = np.arange(len(own))
                while len(unseen):
                    frontier, unseen = [unseen[0]], unseen[1:]
                    while frontier and len(unseen):
                        at = frontier.pop()
                        near = np.bitwise_count(own[unseen] ^ own[at]) <= distance
                        found = unseen[near]
                        a += [names[at]] * len(found)
                        b += names[found].tolist()
                        frontier += found.tolist()
                        unseen = unseen[~near]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _midpoints(distance: int):
    """Everything within half of ``distance`` bits of each fingerprint (and, if odd, one bit more)."""
    radius = ceil(distance / 2)
    flips = np.array([sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(_BITS), r)],
                     np.uint64)

    def run(batches):
        for batch in slices(batches):
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for node, own in zip(batch.column("node").to_pylist(), prints):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(flips), node)), pa.array((own ^ flips).view(np.int64))],
                    names=["node", "midpoint"],
                )

    return run


def near_links(prints: DataFrame, distance: int, group_limit: int = 2048) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose ``fingerprint`` differ in at most ``distance`` bits.

    Fingerprints must be distinct.  The links have the same connected components as all
    near pairs.  ``group_limit`` is the size from which a group is linked by midpoints,
    which needs an even ``distance``.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    masks = block_masks(distance, prints.count())
    keys = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(masks)
    ])
    keyed = prints.select("node", "fingerprint", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").count()
    large = written(sizes.where(F.col("count") > group_limit).select("key"), "large-groups")
    links = (
        keyed.join(large, "key", "left_anti")
        .groupBy("key").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .where(F.size("members") > 1).select("members")
        .mapInArrow(_forest(distance), "a long, b long")
    )
    if large.isEmpty():
        return links
    crowded = keyed.join(large, "key", "left_semi").select("node", "fingerprint").distinct()
    named = crowded.mapInArrow(_midpoints(distance), "node long, midpoint long")
    first = named.groupBy("midpoint").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    through = named.join(first, "midpoint").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    return links.unionByName(through)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, group_limit: int = 2048) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other.  Rows that repeat a
    ``doc_id`` are each returned.  A row without ``doc_id`` gets a fingerprint but links
    nothing and has a null component.  An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    nodes = written(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-prints"
    )
    links = near_links(nodes, distance, group_limit)
    components = connected_components(nodes, links)
    by_print = nodes.join(components, "node").select("fingerprint", F.col("component").alias("component_id"))
    named = prints.join(by_print, "fingerprint", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return named.select("doc_id", "fingerprint", own.alias("component_id"))
