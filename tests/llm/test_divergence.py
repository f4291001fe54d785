"""Comparison of sources by their words against a plain count of every term."""

import re
from collections import Counter, defaultdict

import pytest

from urbanflow.llm.divergence import source_divergence


def _expected(rows, min_documents, top=50):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in c.items() if n >= min_documents] for lang, c in docs.items()}
    out = set()

    def share(count, lang):
        size = sum(count[t] for t in kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // (size + 5 * len(kept[lang])) for t in kept[lang]}

    for (lang, source), count in counts.items():
        own = share(count, lang)
        whole = share(sum((c for (x, _), c in counts.items() if x == lang), Counter()), lang)
        pairs = []
        for (x, other), c in counts.items():
            if x == lang and other != source:
                theirs = share(c, lang)
                pairs.append((-sum(abs(own[t] - theirs[t]) for t in own), other.encode()))
        terms = [(whole[t] - own[t], t.encode()) for t in own if count[t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("table, min_documents", [("documents", 30), ("documents", 3), ("odd_docs", 1), ("odd_docs", 30)])
def test_every_difference_is_exact(request, table, min_documents):
    docs = request.getfixturevalue(table)
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    found = [tuple(r) for r in source_divergence(docs, min_documents).collect()]
    assert set(found) == _expected(rows, min_documents) and len(found) == len(set(found))


def test_no_documents(odd_docs):
    assert source_divergence(odd_docs.where("false")).count() == 0
