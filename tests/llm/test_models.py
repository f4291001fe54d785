"""Language model, quality rules and neighbour search."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanflow.llm import language, neighbours, quality
from urbanflow.llm.common import read_table


def test_language_of_held_out_documents(documents, odd_docs):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(documents.where(~held))
    found = language.predict_language(documents.where(held), model).join(documents, "doc_id").collect()
    right = [r["lang"] == r["lang_pred"] for r in found]
    assert np.mean(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r for r in language.predict_language(odd_docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in range(4))
    kept = language.with_known_language(documents, model)
    assert kept.columns == documents.columns and kept.count() > 0.97 * documents.count()


def test_only_letters_have_a_language(spark, documents):
    model = language.train(documents.limit(100))
    texts = ["½ ² ٣", "1234 _ !?", "Ⅳ ①", "\U0001f600 \u0301", "4 ª", "12 é"]
    found = language.predict_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert [r["lang_pred"] == "und" for r in sorted(found)] == [True] * 4 + [False] * 2


def test_language_without_labels(odd_docs):
    model = language.train(odd_docs.where("false"))
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, model).collect()} == {"und"}


def test_long_texts_count_every_gram(monkeypatch):
    text = "the quick brown fox " * 20
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 7)
    assert (language.gram_counts(text) == whole).all()
    assert whole.sum() == 3 * len(text) - 3


def test_temperature_softens_overconfident_scores():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    said = np.where(rng.random(2000) < 0.8, labels, 1 - labels)
    scores = np.eye(2)[said] * 10
    assert language.softmax(scores / language.fit_temperature(scores, labels)).max(axis=1).mean() == pytest.approx(0.8, abs=0.03)


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 400 else None
    covered = None if twice is None else len({i + j for i, w in enumerate(windows) if w in twice for j in range(3)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), covered)


@pytest.mark.parametrize("source", ["odd_docs", "documents"])
def test_quality_counts(request, source):
    docs = request.getfixturevalue(source)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = quality.quality(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        n_words, chars, symbols, dup_lines, repeated = _counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"]) == (n_words, chars, symbols, dup_lines)
        assert repeated is None or r["n_repeat_words"] == repeated
        assert r["base_failed"] == (n_words < 50 or 100 * r["n_repeat_words"] > 50 * n_words)
        assert not (r["base_failed"] and r["kept"])


def test_outliers_cannot_hide_behind_each_other(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(4000)]
    texts = [" ".join(rng.choice(words, 200)) for _ in range(160)]
    junk = [" ".join(w + "###" for w in rng.choice(words, 200)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts + junk)], "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality.quality(docs).collect()}
    assert all(kept[i] for i in range(160)) and not any(kept[i] for i in range(160, 200))


def test_small_groups_are_judged_by_wider_ones(spark):
    """Texts are made up: clean ones from many small sources, and junk alone in its source or language."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(4000)]
    rows = [(i, " ".join(rng.choice(words, 200)), "en", f"s{i % 20}") for i in range(100)]
    rows += [(100 + i, " ".join(w + "###" for w in rng.choice(words, 200)), lang, source)
             for i, (lang, source) in enumerate([("en", "s0"), ("en", "junk"), ("en", None), ("fr", "junk"), (None, None)])]
    found = {r["doc_id"]: r for r in quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(r["distance"] is not None for r in found.values())
    assert all(found[i]["kept"] for i in range(100)) and not any(found[i]["kept"] for i in range(100, 105))


def test_labelled_documents(spark, documents, data_dir):
    labels = read_table(spark, os.path.join(data_dir, "sf0.01"), "labels")
    found = quality.quality(documents).where("not base_failed").join(labels, "doc_id").collect()
    assert {r["quality"] for r in found} == {0, 1}
    assert all(r["kept"] == (r["quality"] == 1) for r in found)


def test_one_unusual_share_is_enough(spark):
    """Texts are made up: clean ones, one with 5% symbols, one with 40% repeated lines, and a short one with a line twice."""
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(4, 7))) for _ in range(4000)]
    lines = lambda n, size: [" ".join(rng.choice(words, size)) for _ in range(n)]
    texts = ["\n".join(lines(40, 10)) for _ in range(60)]
    symbols = " ".join(w + "#" * (i % 4 == 0) for i, w in enumerate(rng.choice(words, 400)))
    repeated = "\n".join(lines(30, 20) + ["ab cd"] * 21)
    short = lines(2, 25)
    texts += [symbols, repeated, "\n".join([*short, "see the page", "see the page"])]
    rows = [(i, text, "en", "s") for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert [i for i, r in sorted(found.items()) if not r["kept"]] == [60, 61]


def _style_points(spark, values, source="s"):
    rows = [("en", source, *map(float, v)) for v in values]
    return spark.createDataFrame(rows, "lang string, source string, word_length double, marks double, sameness double, dup_lines double")


def test_estimates_of_a_group_with_junk(spark):
    """The estimate equals that of the regular rows alone, although a fifth of the rows is junk."""
    rng = np.random.default_rng(2)
    mixing = np.array([[0.1, 0, 0, 0], [0.05, 0.02, 0, 0], [0, 0.01, 0.03, 0], [0, 0, 0, 0.2]])
    regular = rng.normal(size=(4000, 4)) @ mixing.T + [1.6, 0.2, 0.1, 0.3]
    junk = rng.normal(size=(1000, 4)) * 0.02 + [2.2, 0.6, 0.1, 0.3]
    found = quality.robust_estimates(_style_points(spark, [*regular, *junk]), steps=8).where("level = 2").first()
    assert found["centre"] == pytest.approx(regular.mean(axis=0), abs=0.02)
    shape = np.linalg.solve(np.cov(regular.T), np.array(found["covariance"]).reshape(4, 4))
    assert np.all(np.abs(np.linalg.eigvals(shape) - 1) < 0.35)


def test_small_groups_lean_on_wider_ones(spark):
    """One more row changes a group's estimate a little only, whatever its size."""
    rng = np.random.default_rng(4)
    wide, own = rng.normal(size=(1000, 4)) * 0.1, rng.normal(size=(51, 4)) * 0.1 + 0.5
    centres = []
    for n in (5, 49, 50, 51):
        points = _style_points(spark, wide, "wide").union(_style_points(spark, own[:n], "own"))
        centres.append(quality.robust_estimates(points).where("source = 'own'").first()["centre"][0])
    assert centres[0] < 0.15 < 0.2 < centres[1]
    assert centres[1:] == pytest.approx([centres[2]] * 3, abs=0.03)


def test_what_is_usual_depends_on_the_group(spark):
    """Texts are made up: the same text is regular in a language of many marks, and an outlier in a plain one."""
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(4000)]
    plain = lambda: " ".join(rng.choice(words, 200))
    marked = lambda: " ".join(w + "!?" * (rng.random() < 0.5) for w in rng.choice(words, 200))
    same = marked()
    rows = [(i, plain(), "en", "s") for i in range(300)] + [(300 + i, marked(), "fr", "s") for i in range(300)]
    rows += [(1000, same, "en", "s"), (1001, same, "fr", "s")]
    found = quality.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("doc_id >= 1000")
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {1000: False, 1001: True}


def test_chi_square_quantile():
    assert quality.chi_square_quantile(0.95, 3) == pytest.approx(7.8147, abs=1e-3)
    assert quality.chi_square_quantile(0.95, 4) == pytest.approx(9.4877, abs=1e-3)
    assert quality.chi_square_quantile(0.99, 8) == pytest.approx(20.0902, abs=1e-3)


def _best(vectors, ids, query, own, k):
    scores = vectors @ query
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:k]
    return [(int(ids[i]), scores[i]) for i in order]


@pytest.mark.parametrize("cell_rows", [8192, 300])
def test_recall_of_nearest_vectors(spark, data_dir, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "_CELL_ROWS", cell_rows)
    table = read_table(spark, os.path.join(data_dir, "sf0.1"), "embeddings")
    rows = table.collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = {}
    for r in neighbours.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = []
    for at in np.flatnonzero(ids % 20 == 0):
        own = found[int(ids[at])]
        assert [x[0] for x in own] == list(range(1, 21))
        best = _best(vectors, ids, vectors[at], ids[at], 20)
        hits.append(len({i for i, _ in best} & {x[1] for x in own}) / 20)
        for _, i, score in own:
            assert score == pytest.approx(vectors[ids == i][0] @ vectors[at], abs=1e-12)
    assert np.mean(hits) > 0.93


def test_odd_vectors(spark):
    same = [1.0, 2.0]
    rows = [(0, same), (20, [float("nan"), 1.0]), (40, None), (60, [0.0, 0.0]), (1, same), (3, same), (2, same), (4, [5.0, None]),
            (5, [float("inf"), 1.0]), (6, [9.0, 9.0, 9.0]), (7, [-3.0, 1.0]), (2, same)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cell", F.lit("x"))
    found = neighbours.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 2, 5.0), (0, 4, 3, 5.0), (0, 5, 7, -1.0)]
    assert neighbours.nearest_by_inner_product(table.where("vec_id = 60"), F.lit(True)).count() == 0
