"""The conversation trie against a plain dictionary of all beginnings."""

import hashlib
import random

import numpy as np
import pytest

from urbanflow.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(rows, silent=()):
    convs = {c: [] for c in silent}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    nodes = {}
    for conv_id, turns in convs.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members, ends = nodes.setdefault(path[:depth], ([], []))
            members.append(conv_id)
            if depth == len(path):
                ends.append(conv_id)
    out = set()
    for path, (members, ends) in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)
        out.add((
            min(members), len(path), min(nodes[path[:-1]][0]) if path else None, len(members), children(path),
            sum(children(p) == 0 for p in below), sum((len(nodes[p][0]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, sorted(ends))).encode()).hexdigest(),
        ))
    return out


def _made_up(seed, convs=60, longest=9):
    """Short invented chats over few words, so that many begin alike; some turns lack role, text or number."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(convs):
        for turn in range(rng.randrange(1, longest)):
            text = rng.choice(["hi", "ok", "", None]) if turn < 5 else rng.choice(["x", "yy"])
            rows.append((conv_id, turn or None, rng.choice(["user", None]) if turn % 4 == 3 else "user", text, "clash"))
    rows += [(500 + i, turn, "user", "same", "clash") for i in range(20) for turn in range(7)]
    return rows + [(None, 1, "user", "no conversation", "clash"), (77, 3, "user", "long " * 5000, "clash")]


@pytest.mark.parametrize("cut, crowd", [(4, 100_000), (1, 20), (2, 3)])
def test_all_beginnings(spark, monkeypatch, cut, crowd):
    monkeypatch.setattr(trie, "_SHARD_TURNS", crowd)
    rows = _made_up(crowd)
    silent = spark.createDataFrame([(900,), (3,), (901,), (None,)], "conv_id long")
    found = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), silent, cut=cut).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows, (900, 3, 901))


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", "")]
    assert {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == _expected(rows)
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_finds_exactly_what_it_holds():
    rng = np.random.default_rng(3)
    array, held = trie.DoubleArray(4), {}
    nodes = [0]
    for parent in nodes[:1] + list(range(200)):
        if parent >= len(nodes) or nodes[parent] in held:
            continue
        symbols = np.unique(rng.integers(0, 50, rng.integers(1, 6)))
        array.add(nodes[parent], symbols)
        held[nodes[parent]] = set(symbols.tolist())
        nodes += array.step(np.full(len(symbols), nodes[parent]), symbols).tolist()
    assert len(set(nodes)) == len(nodes)
    for node in nodes:
        reached = array.step(np.full(50, node), np.arange(50)) >= 0
        assert set(np.flatnonzero(reached).tolist()) == held.get(node, set())
