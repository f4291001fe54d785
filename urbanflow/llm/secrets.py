"""Secrets in documents, judged by who owns them across the corpus.

Candidates are found in every text: assignments to secret-sounding names, access keys,
long hex strings, and other random-looking strings.  Each value is hashed, and hashes are
counted over distinct repositories and owners.  A value that many owners have is a widely
copied example; one that a single owner has and that looks random is probably live.
Copies of one text say nothing about how widely a value is used, so they count once, also
across owners: a page that others mirror still gives away its author's key.
Every candidate is reported with who has it; the short list of spans has only those
random-looking strings that look live.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import slices, written

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_FOUND = """
row long, doc_id long, owner string, repository string, text_hash long, base_spans array<struct<kind: int, start: int, end: int>>,
candidates array<struct<kind: int, start: int, end: int, random: boolean, digest: binary>>
"""
_OWNED = "array<struct<kind: int, start: int, end: int, ownership: string>>"
_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_CANDIDATE = pa.struct([*_SPAN, ("random", pa.bool_()), ("digest", pa.binary())])


def looks_random(value: str) -> bool:
    """Whether the characters vary as in a generated key, not as in a word or placeholder."""
    if not any(map(str.isdigit, value)):
        return False
    size = len(value)
    bits = -sum(n / size * log2(n / size) for n in Counter(value).values())
    return bits >= 3.0


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, value)`` of every candidate, by start and then kind.

    Random-looking strings count only where no other candidate lies.
    """
    found = [(0, *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(1, *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in _HEX.finditer(text)]
    covered = sorted((start, end) for _, start, end, _ in found)
    at = reach = 0
    for match in _RANDOM.finditer(text):
        start, end = match.span()
        while at < len(covered) and covered[at][0] < end:
            reach = max(reach, covered[at][1])
            at += 1
        if reach <= start and looks_random(match[0]):
            found.append((3, start, end, match[0]))
    return sorted(found, key=lambda x: (x[1], x[0]))


def _finder(batches):
    for batch in slices(batches):
        spans, candidates = [], []
        for text in batch.column("_text").to_pylist():
            found = find_candidates(text) if text else []
            spans.append([(kind, start, end) for kind, start, end, _ in found if kind < 3])
            candidates.append([
                (kind, start, end, looks_random(value), blake2b(value.encode(), digest_size=16).digest())
                for kind, start, end, value in found
            ])
        columns = [*batch.columns[:-1], pa.array(spans, pa.list_(_SPAN)), pa.array(candidates, pa.list_(_CANDIDATE))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "base_spans", "candidates"])


def ownership(candidates: DataFrame) -> DataFrame:
    """``digest``, ``n_owners`` and ``n_repositories`` of rows of ``digest``, ``owner`` and ``repository``.

    Repositories are distinct within their owner.  Every step is a grouped count that
    Spark combines before the shuffle, so a value copied everywhere stays cheap.
    """
    by_repository = candidates.groupBy("digest", "owner", "repository").agg(F.count("*").alias("n"))
    by_owner = by_repository.groupBy("digest", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("digest").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))


def _judged_values(candidates: DataFrame, max_repositories: int) -> DataFrame:
    """``_digest`` and ``ownership`` of every value; copies of a text count as one repository of each owner."""
    texts = candidates.groupBy("digest", "owner", "text_hash").agg(F.min("repository").alias("repository"))
    one_text = candidates.groupBy(F.col("digest").alias("_digest")).agg((F.min("text_hash") == F.max("text_hash")).alias("one_text"))
    ownership_class = (
        F.when((F.col("n_owners") == 1) & (F.col("n_repositories") <= max_repositories), "own")
        .when(F.col("n_owners") == 1, "reused").when(F.col("one_text"), "mirrored").otherwise("shared")
    )
    return ownership(texts).join(one_text, F.col("digest") == F.col("_digest")).select("_digest", ownership_class.alias("ownership"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_repositories: int = 5) -> DataFrame:
    """``doc_id``, ``base_spans``, ``spans``, ``owned_spans``, ``n_live`` and ``n_copied`` of every row.

    Spans are ``(kind, start, end)`` in code points, end exclusive, by start and then kind,
    where ``kind`` is an index of ``KINDS``.  ``base_spans`` are the assignments, access
    keys and hex strings; ``spans`` adds the random-looking strings that look live: one
    owner has them, in ``max_repositories`` repositories at most, or a single text does.  ``owned_spans`` are all
    candidates, each with its ``ownership``: ``own`` as just said, ``reused`` by one owner in
    more repositories, ``mirrored`` if several owners have it but only in copies of one
    text, or ``shared``.  ``n_live`` counts all spans that look live and ``n_copied`` those
    that several owners have.

    An owner's copies of one text count as one repository.  Null and empty texts have no
    spans.  A null owner or repository counts as one of its own.  Repeated rows are each
    returned; other columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
        F.xxhash64("text").alias("text_hash"), F.col("text").alias("_text"),
    )
    found = written(rows.mapInArrow(_finder, _FOUND), "secret-candidates")
    each = found.select("row", "owner", "repository", "text_hash", F.explode("candidates").alias("c")).select(
        "row", "owner", "repository", "text_hash", "c.*"
    )
    judged = each.join(_judged_values(each, max_repositories), F.col("digest") == F.col("_digest"))
    per_row = judged.withColumn("live", F.col("random") & F.col("ownership").isin("own", "mirrored")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "ownership", "live"))).alias("all"),
        F.count_if("live").alias("n_live"), F.count_if(F.col("ownership").isin("mirrored", "shared")).alias("n_copied"),
    )
    span = lambda s, *more: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", *more)])
    spans = F.transform(F.filter("all", lambda s: (s["kind"] < KINDS.index("random")) | s["live"]), lambda s: span(s))
    owned = F.transform("all", lambda s: span(s, "ownership"))
    return found.select("row", "doc_id", "base_spans").join(per_row, "row", "left").select(
        "doc_id", "base_spans", F.coalesce(spans, "base_spans").alias("spans"), F.coalesce(owned, F.array().cast(_OWNED)).alias("owned_spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )
