"""A trie of conversations: which beginnings they share, and how much text that repeats.

A node stands for one sequence of first turns.  Conversations with the same turns are put
together first, so copies cost nothing further on.  The distinct ones are dealt into shards
by how they begin.  Each shard is a double-array trie: a child lies at its parent's BASE plus
the turn's number, and CHECK there names the parent.  Nodes below the beginning that
a shard was dealt by are complete.  The few above are merged from all shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import written

_SHARD_TURNS = 100_000
_NO_CONVERSATIONS = hashlib.sha256(b"").hexdigest()
_NODE = (
    "key string, parent string, above array<string>, depth long, conv_id long, parent_conv_id long, n_convs long, size long, "
    "ends string, n_children long, n_leaves long, saved_tokens long"
)


class DoubleArray:
    """BASE and CHECK over numbered symbols.  Node 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0
        self._free = 1

    def _grow(self, size: int):
        more = max(size, 2 * len(self.base)) - len(self.base)
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add(self, parent: int, symbols: np.ndarray):
        """Place a node's children, given by their symbols in ascending order, where all of them fit."""
        while self._free < len(self.check) and self.check[self._free] >= 0:
            self._free += 1
        slot, reach = self._free, int(symbols[-1] - symbols[0])
        while True:
            if slot + reach >= len(self.check):
                self._grow(slot + reach + 1)
            places = slot + symbols - symbols[0]
            if (self.check[places] < 0).all():
                break
            slot += 1
        self.base[parent] = slot - symbols[0]
        self.check[places] = parent

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The children that the symbols lead to, -1 where there is none."""
        places = self.base[nodes] + symbols
        inside = (places > 0) & (places < len(self.check))
        places = np.where(inside, places, 0)
        return np.where(inside & (self.check[places] == nodes), places, -1)


def _insert(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray, list[np.ndarray]]:
    """The trie of all sequences, the node of every symbol, and the new nodes of each depth."""
    trie = DoubleArray(len(symbols) + 2)
    at, nodes, levels = np.zeros(len(starts), np.int64), np.zeros(len(symbols), np.int64), [np.zeros(1, np.int64)]
    rows, count = np.flatnonzero(lengths > 0), int(symbols.max(initial=0)) + 1
    while len(rows):
        depth = len(levels) - 1
        places = starts[rows] + depth
        parents, children = np.divmod(np.unique(at[rows] * count + symbols[places]), count)
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        for parent, own in zip(parents[first], np.split(children, first[1:])):
            trie.add(parent, own)
        at[rows] = nodes[places] = trie.step(at[rows], symbols[places])
        levels.append(trie.step(parents, children))
        rows = rows[lengths[rows] > depth + 1]
    return trie, nodes, levels


def _build_shard(shard: pa.Table) -> pa.Table:
    """All nodes of a shard's conversations.

    Nodes no deeper than their conversation's ``cut`` get a ``key`` to be merged by; their leaves and saved
    tokens are those of the deeper nodes alone.
    """
    shard = shard.combine_chunks()
    paths, lengths = shard["path"].combine_chunks(), pc.list_value_length(shard["path"]).to_numpy()
    turns = paths.flatten().dictionary_encode()
    symbols, names = turns.indices.to_numpy(zero_copy_only=False).astype(np.int64), turns.dictionary.to_pylist()
    starts = np.cumsum(lengths) - lengths
    trie, nodes, levels = _insert(symbols, starts, lengths)

    size = len(trie.check)
    conv_ids, counts, cuts = (shard[c].to_numpy() for c in ("conv_id", "n_convs", "cut"))
    n_convs, text, symbol = (np.zeros(size, np.int64) for _ in range(3))
    conv_id, merged = np.full(size, np.iinfo(np.int64).max), np.zeros(size, bool)
    np.add.at(n_convs, nodes, np.repeat(counts, lengths))
    np.minimum.at(conv_id, nodes, np.repeat(conv_ids, lengths))
    text[nodes] = shard["sizes"].combine_chunks().flatten().to_numpy()
    symbol[nodes] = symbols
    merged[nodes] = np.arange(len(nodes)) - np.repeat(starts, lengths) < np.repeat(cuts, lengths)
    n_convs[0], conv_id[0], merged[0] = counts.sum(), conv_ids.min(), True

    every = np.concatenate(levels)
    parent, depth = trie.check, np.zeros(size, np.int64)
    depth[every] = np.repeat(np.arange(len(levels)), list(map(len, levels)))
    own = every[~merged[every]]
    n_children = np.bincount(parent[own], minlength=size)
    n_leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64)
    n_leaves[own], saved[own] = n_children[own] == 0, (n_convs[own] - 1) * text[own]
    for level in reversed(levels[1:]):
        np.add.at(n_leaves, parent[level], n_leaves[level])
        np.add.at(saved, parent[level], saved[level])

    ends = dict(zip(np.where(lengths > 0, nodes[np.maximum(starts + lengths - 1, 0)] if len(nodes) else 0, 0).tolist(), shard["ends"].to_pylist()))
    keys, above = {0: ""}, {0: []}
    for node in every[1:][merged[every[1:]]].tolist():
        up = int(parent[node])
        keys[node] = hashlib.md5((keys[up] + names[symbol[node]]).encode()).hexdigest()
        above[node] = [*above[up], keys[up]]
    listed = every.tolist()
    return pa.table({
        "key": pa.array([keys.get(n) for n in listed], pa.string()),
        "parent": pa.array([above[n][-1] if above.get(n) else None for n in listed], pa.string()),
        "above": pa.array([above.get(n) for n in listed], pa.list_(pa.string())),
        "depth": depth[every], "conv_id": conv_id[every], "parent_conv_id": conv_id[parent[every]], "n_convs": n_convs[every],
        "size": text[every], "ends": pa.array([ends.get(n) for n in listed], pa.string()),
        "n_children": n_children[every], "n_leaves": n_leaves[every], "saved_tokens": saved[every],
    })


def _digest_members(batches):
    """One row per run of equal ``path_key``: its first and number of conversations and the digest of their ids."""
    key, first, count, digest = None, None, 0, None
    for batch in batches:
        out = []
        for path_key, conv_id in zip(batch.column("path_key").to_pylist(), batch.column("conv_id").to_pylist()):
            if path_key == key:
                count += 1
                digest.update(b",%d" % conv_id)
                continue
            if key is not None:
                out.append((first, count, digest.hexdigest()))
            key, first, count, digest = path_key, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
        yield _members(out)
    if key is not None:
        yield _members([(first, count, digest.hexdigest())])


def _members(rows: list[tuple]) -> pa.RecordBatch:
    ids, counts, ends = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(ends, pa.string())],
                                      names=["conv_id", "n_convs", "ends"])


def distinct_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of turns: the digests of its turns, their text sizes and its conversations."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("name"),
                    F.length(text).alias("size"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = written(ordered.select("conv_id", F.col("turns.name").alias("path"), F.col("turns.size").alias("sizes")), "conversation-paths")
    keyed = paths.select(F.md5(F.array_join("path", "").cast("binary")).alias("path_key"), "conv_id")
    members = keyed.repartition("path_key").sortWithinPartitions("path_key", "conv_id").mapInArrow(
        _digest_members, "conv_id long, n_convs long, ends string"
    )
    return members.join(paths, "conv_id")


def _dealt(paths: DataFrame, cut: int) -> DataFrame:
    """Paths with their ``shard``.  Those that begin alike share one, unless they are too many: they are dealt by more turns."""
    begun = F.md5(F.concat(F.array_join(F.slice("path", 1, F.col("cut")), "")).cast("binary"))
    paths = written(paths.withColumn("cut", F.lit(cut).cast("long")).withColumn("begun", begun), "trie-paths")
    while True:
        crowded = paths.groupBy("begun").agg(F.sum(F.size("path")).alias("turns"), F.count("*").alias("paths"))
        crowded = crowded.where((F.col("turns") > _SHARD_TURNS) & (F.col("paths") > 1)).select("begun", F.lit(True).alias("crowded"))
        if crowded.isEmpty():
            break
        deeper = paths.join(crowded, "begun", "left").withColumn("cut", F.when(F.col("crowded"), F.col("cut") * 2).otherwise(F.col("cut")))
        paths = written(deeper.withColumn("begun", begun).select(*paths.columns), "trie-paths")
    turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    return paths.withColumn("shard", F.pmod(F.xxhash64("begun"), F.lit(turns // _SHARD_TURNS * 2 + 8)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cut: int = 4) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ``conv_id``
    that have no turns.  Two turns are the same if role and text are.  A node has the smallest ``conv_id`` that
    begins with it, its ``depth`` in turns, its parent's ``parent_conv_id`` (null for the root), the numbers of
    conversations ``n_convs`` and of child nodes ``n_children``, and over its subtree, itself included, the childless
    nodes ``n_leaves`` and the characters ``saved_tokens`` that sharing each node's last text saves.
    ``ends_sha256`` digests the ids of the conversations that end there, ascending and joined by commas.

    Turns follow ``turn``, null first; equal ones come in an order of their content.  A null role or text is empty
    text, rows without ``conv_id`` are left out, and repeated rows are turns of their own.  No conversation gives
    an empty result.  A conversation's turns without their texts must fit into one row.
    """
    shards = _dealt(distinct_paths(turns, conversations), cut).groupBy("shard")
    nodes = written(shards.applyInArrow(_build_shard, _NODE), "trie-nodes")
    upper = written(nodes.where("key is not null").groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.first("size").alias("size"), F.max("ends").alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
    ), "upper-nodes")
    children = upper.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("upper_children"))
    upper = upper.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("upper_children", F.lit(0)))
    own = upper.select(F.explode(F.array_append("above", F.col("key"))).alias("key"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    totals = own.groupBy("key").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    parents = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("upper_conv_id"))
    merged = upper.join(totals, "key").join(parents, "parent", "left").select(
        "conv_id", "depth", F.col("upper_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), "ends",
    )
    whole = nodes.where("key is null").select(*merged.columns).unionByName(merged)
    return whole.withColumn("ends_sha256", F.coalesce("ends", F.lit(_NO_CONVERSATIONS))).drop("ends")
