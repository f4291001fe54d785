"""How far the sources of a language differ in their use of words.

Each source's smoothed share of every frequent term is compared with the other sources of
the same language and with the language as a whole.  All figures are whole numbers, in
billionths, so results never depend on the order of additions.

Pairs of sources are compared by count levels.  The terms of a language are dealt into
blocks of similar frequency; a block keeps, for every source and every count that occurs,
a bitmap of the terms with that count.  The common bits of two bitmaps say how many terms
one source has ``a`` times and the other ``b`` times, and all those terms differ by the same
amount.  Terms that a source lacks are what its bitmaps leave over.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from urbanflow.llm.common import slices, written

UNIT = 1_000_000_000
_SMOOTHING = 5
_BLOCK_TERMS = 256
_COUNTERS_HELD = 1 << 19

# Terms are runs of ASCII letters and of anything beyond ASCII.  As UTF-8, those are letters and
# bytes from 128 on; A-Z become lower case and all other bytes separate terms.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _count_terms(batches):
    """Occurrences and documents of each term, added up per task as far as memory allows."""
    counters, held = defaultdict(lambda: (Counter(), Counter())), 0

    def totals():
        for (lang, source), (occurrences, documents) in counters.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(occurrences), pa.string()), "source": pa.array([source] * len(occurrences), pa.string()),
                "term": pa.array(list(occurrences), pa.binary()), "n": pa.array(list(occurrences.values()), pa.int64()),
                "docs": pa.array([documents[t] for t in occurrences], pa.int64()),
            })

    for batch in slices(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            occurrences, documents = counters[lang, source]
            held -= len(occurrences)
            terms = text.translate(_TERM_BYTES).split()
            occurrences.update(terms)
            documents.update(set(terms))
            held += len(occurrences)
            if held > _COUNTERS_HELD:
                yield from totals()
                counters.clear()
                held = 0
    yield from totals()


def frequent_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences of each term per ``lang`` and ``source``, of terms in enough documents of the language.

    ``total`` is the term's count in the whole language, and ``counts_for_lang`` marks one row per term.
    """
    texts = documents.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    # Dealt by language and term, so that the sums per source and per language need one shuffle.
    per_source = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = W.partitionBy("lang", "term")
    return (
        per_source.withColumn("lang_docs", F.sum("docs").over(of_term)).withColumn("total", F.sum("n").over(of_term))
        .withColumn("counts_for_lang", F.min("source").over(of_term) == F.col("source"))
        .where(F.col("lang_docs") >= min_documents)
        .select("lang", "source", F.col("term").cast("string").alias("term"), "n", "total", "counts_for_lang")
    )


def _share(count: Column, size: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, exact for any count."""
    return F.call_function("div", (count + _SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                           (size + _SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _levels(ids: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The counts that occur, and for each the bitmap of the terms that have it."""
    levels, level = np.unique(counts, return_inverse=True)
    bitmaps = np.zeros((len(levels), words), np.uint64)
    np.bitwise_or.at(bitmaps, (level, ids >> 6), np.uint64(1) << (ids & 63).astype(np.uint64))
    return levels, bitmaps


def _distance(one: tuple, other: tuple, terms: int) -> int:
    """Summed differences of two sources over the terms of a block.

    Each source comes as the bitmaps of its count levels, their shares and the share of an absent term.
    """
    (bits, shares, absent), (other_bits, other_shares, other_absent) = one, other
    joint = np.bitwise_count(bits[:, None] & other_bits[None]).sum(axis=2, dtype=np.int64)
    mine = np.bitwise_count(bits).sum(axis=1, dtype=np.int64) - joint.sum(axis=1)
    theirs = np.bitwise_count(other_bits).sum(axis=1, dtype=np.int64) - joint.sum(axis=0)
    neither = terms - joint.sum() - mine.sum() - theirs.sum()
    return int(
        (joint * np.abs(shares[:, None] - other_shares[None])).sum() + (mine * np.abs(shares - other_absent)).sum()
        + (theirs * np.abs(other_shares - absent)).sum() + neither * abs(absent - other_absent)
    )


def _compare_block(block: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of terms.

    Rows without a term name the sources, with their ``size`` and the number of ``terms`` of the language.
    """
    named = pc.is_null(block["term"])
    sources, rows = block.filter(named), block.filter(pc.invert(named))
    encoded = rows["term"].combine_chunks().dictionary_encode()
    ids, counts = encoded.indices.to_numpy().astype(np.int64), rows["n"].to_numpy()
    owner, width = np.array(rows["source"].to_pylist(), object), -(-len(encoded.dictionary) // 64)
    found = []
    for source, size, terms in zip(*(sources[c].to_pylist() for c in ("source", "size", "terms"))):
        share = lambda count: 1 + UNIT * (count + _SMOOTHING) // (size + _SMOOTHING * terms)
        levels, bitmaps = _levels(ids[owner == source], counts[owner == source], width)
        found.append((source, (bitmaps, np.array([share(int(n)) for n in levels], np.int64), share(0))))
    pairs = [(a, b, _distance(x, y, len(encoded.dictionary))) for i, (a, x) in enumerate(found) for b, y in found[:i]]
    one, other, value = zip(*pairs) if pairs else ((), (), ())
    return pa.table({
        "lang": pa.array(block["lang"][:1].to_pylist() * len(pairs), pa.string()), "source": pa.array(one, pa.string()),
        "other": pa.array(other, pa.string()), "value": pa.array(value, pa.int64()),
    })


def _pair_distances(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """``value`` between every two sources of a language: zero where it has no frequent term."""
    banded = terms.withColumn("band", F.floor(F.log2("total")))
    blocks = banded.where("counts_for_lang").groupBy("lang", "band").agg(F.ceil(F.count("*") / _BLOCK_TERMS).alias("parts"))
    key = ["lang", "band", "part"]
    dealt = banded.join(blocks, ["lang", "band"]).withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
    named = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).join(sources, "lang")
    rows = dealt.select(*key, "source", "term", "n").unionByName(named.select(*key, "source", "size", "terms"), allowMissingColumns=True)
    # The join leaves a band's terms together; its blocks go to different tasks.
    compared = rows.repartition(*key).groupBy(*key).applyInArrow(_compare_block, "lang string, source string, other string, value long")
    both = compared.withColumn("way", F.explode(F.array(
        F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))
    ))).groupBy("lang", "way.source", "way.item").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    return pairs.join(both, ["lang", "source", "item"], "left").na.fill(0, ["value"])


def source_divergence(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """How every source differs from the other sources of its language, and by which terms.

    ``documents`` has ``text``, ``lang`` and ``source``.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` (from 1; largest value first, ties by item).  Part ``pair`` has one
    row per other source of the language, with the summed differences of their shares of all terms;
    part ``term`` has the ``top`` terms that the source uses more than the language does.  Shares are
    smoothed and in billionths.  Only terms in at least ``min_documents`` documents of a language count.

    Null texts, languages and sources are read as empty text, so documents without a language form one of
    their own.  A source without terms is compared like any other.  Repeated rows are documents of their own,
    other columns are ignored, and an empty table gives an empty result.
    """
    terms = written(frequent_terms(documents, min_documents), "frequent-terms")
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    whole = terms.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count_if("counts_for_lang").alias("terms"))
    sources = written(
        named.join(sizes, ["lang", "source"], "left").join(whole, "lang", "left").na.fill(0, ["size", "lang_size", "terms"]), "sources"
    )
    share = _share(F.col("n"), F.col("size"), F.col("terms"))
    in_lang = _share(F.col("total"), F.col("lang_size"), F.col("terms"))
    own = terms.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (share - in_lang).alias("value"))
    order = W.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    typical = own.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pair_distances(terms, sources).withColumn("rank", F.row_number().over(order))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).unionByName(typical.select(*columns("term")))
