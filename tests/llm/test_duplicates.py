"""Line dedup and SimHash groups against brute force."""

from collections import defaultdict

import numpy as np
import pytest
import xxhash

from urbanflow.llm import lines, simhash

SPACES = " \t\n\x0b\x0c\r"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _cleaned(docs, min_chars, min_docs):
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[_lower(line.strip(SPACES))].add(doc_id)
    out = []
    for doc_id, text in docs:
        own = (text or "").split("\n")
        keys = [_lower(line.strip(SPACES)) for line in own]
        kept = [line for line, k in zip(own, keys) if len(k) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == doc_id]
        out.append((doc_id, "\n".join(kept) if len(kept) < len(own) else text, len(own), len(own) - len(kept)))
    return out


@pytest.mark.parametrize("source, min_chars, min_docs, batches", [
    ("odd_docs", 1, 2, 3), ("documents", 40, 5, 1), ("documents", 40, 5, 4), ("documents", 8, 2, 6)])
def test_shared_lines_stay_in_one_document(request, source, min_chars, min_docs, batches):
    docs = request.getfixturevalue(source)
    found = lines.without_repeated_lines(docs, min_chars, min_docs, batches)
    assert found.columns == [*docs.columns, "_n_lines", "_n_dropped"]
    expected = _cleaned([(r["doc_id"], r["text"]) for r in docs.collect()], min_chars, min_docs)
    key = lambda r: (r[0], r[1] or "")
    assert sorted((tuple(r) for r in found.select("doc_id", "text", "_n_lines", "_n_dropped").collect()), key=key) == sorted(expected, key=key)


def test_rows_without_id_and_empty_tables(spark):
    line = "a line that is long enough to be looked at, here and there"
    docs = spark.createDataFrame([(None, line)] * 3 + [(i, line) for i in range(6)], "doc_id long, text string")
    found = lines.without_repeated_lines(docs).collect()
    assert sorted(r["text"] for r in found) == [""] * 5 + [line] * 4
    assert lines.without_repeated_lines(docs.where("false")).count() == 0
    groups = simhash.near_duplicates(docs).collect()
    assert [r["component_id"] for r in groups if r["doc_id"] is None] == [None] * 3
    assert {r["component_id"] for r in groups if r["doc_id"] is not None} == {0}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def _fingerprint(text, size=4):
    words = [w for w in "".join(" " if c in SPACES else c for c in _lower(text or "")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance):
    ids = sorted(prints)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    values = np.array([prints[i] for i in ids], np.uint64)
    for at, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[at + 1 :] ^ values[at]) <= distance):
            a, b = sorted((root(i), root(ids[at + 1 + j])))
            parent[b] = a
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("source", ["odd_docs", "documents"])
def test_fingerprints_and_groups(request, source):
    docs = request.getfixturevalue(source)
    prints = {r["doc_id"]: _fingerprint(r["text"]) for r in docs.collect()}
    groups = _groups(prints, 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row["fingerprint"] % 2**64, row["component_id"]) == (prints[row["doc_id"]], groups[row["doc_id"]])


@pytest.mark.parametrize("group_limit", [1, 3, 2048])
def test_large_groups_are_linked_through_midpoints(spark, group_limit):
    rng = np.random.default_rng(1)
    prints = {}
    for i in range(60):
        base = prints[int(rng.integers(i))] if i % 3 else int(rng.integers(2**63))
        prints[i] = base ^ sum(1 << int(b) for b in rng.choice(64, i % 7, replace=False))
    rows = {v: k for k, v in sorted(prints.items(), reverse=True)}
    nodes = spark.createDataFrame([(n, v - 2**64 if v >> 63 else v) for v, n in rows.items()], "node long, fingerprint long")
    links = simhash.near_links(nodes, 4, group_limit)
    found = simhash.connected_components(nodes, links).collect()
    distinct = {n: v for v, n in rows.items()}
    assert {r["node"]: r["component"] for r in found} == _groups(distinct, 4)


@pytest.mark.parametrize("n_prints", [1, 10**5, 10**9, 10**12])
def test_near_fingerprints_agree_under_a_mask(n_prints):
    masks = simhash.block_masks(4, n_prints)
    rng = np.random.default_rng(2)
    for _ in range(200):
        difference = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not difference & mask for mask in masks)
