import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from urbanflow.llm import mixing


def _targets(sizes, weights, share, most):
    """Targets by sharing out the excess again and again."""
    open_sources, target, left = set(sizes), {}, share * sum(sizes.values())
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        tried = {s: left * weights[s] / total for s in open_sources}
        above = {s for s in open_sources if tried[s] > most * sizes[s]}
        if not above:
            return target | tried
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_sources -= above
    return target


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 7, 1000):
        found = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(3)).alias("p")).collect()
        order = [r["p"] for r in found]
        assert sorted(order) == list(range(size))
        assert size < 1000 or order != sorted(order)


def test_targets_and_taken_words(spark, documents):
    docs = documents.withColumn("source", F.when(F.col("source") != "src3", F.col("source")))
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, of_doc = Counter(), {}
    for r in docs.collect():
        of_doc[r["doc_id"]] = words(r["text"])
        sizes[r["source"]] += words(r["text"])
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    own = mixing.sized(docs)
    targets = mixing.source_targets(own, mixing.cyclic_weights(docs)).cache()
    expected = _targets(sizes, weights, 1.5, 2)
    found = {r["source"]: r["target"] for r in targets.collect()}
    assert found == pytest.approx(expected)

    mix = [tuple(r) for r in mixing.mixture(own, targets).collect()]
    assert sorted(mix) == sorted(tuple(r) for r in mixing.mixture(own, targets).collect())
    taken, by_source = Counter(), defaultdict(int)
    source_of = {r["row"]: (r["doc_id"], r["source"]) for r in own.collect()}
    for _, _, row, _, n in mix:
        taken[source_of[row][0]] += n
        by_source[source_of[row][1]] += n
    assert all(taken[d] <= 2 * of_doc[d] for d in of_doc)
    assert all(abs(by_source[s] - expected[s]) <= 2 * 256 for s in expected)


def test_mixed_documents_keep_their_text(spark, documents, odd_docs):
    for docs in (documents, odd_docs):
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        found = mixing.mixed_documents(docs, mixing.cyclic_weights(docs), block_words=16)
        assert found.columns == docs.columns
        times = Counter()
        for r in found.collect():
            times[r["doc_id"]] += 1
            own, whole = r["text"].split(), texts[r["doc_id"]].split()
            assert own and len(own) <= len(whole)
            if len(own) == len(whole):
                assert r["text"] == texts[r["doc_id"]]
            assert not Counter(own) - Counter(whole)
        assert times and max(times.values()) <= 4


def test_empty_table(spark, odd_docs):
    none = odd_docs.where("false")
    assert mixing.mixed_documents(none, mixing.cyclic_weights(none)).count() == 0
    blank = odd_docs.where("doc_id < 4")
    assert mixing.mixed_documents(blank, mixing.cyclic_weights(blank)).count() == 0
