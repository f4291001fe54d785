"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are hashed n-gram counts weighted by TF-IDF.  Weights are learned with the
follow-the-regularised-leader rule per coordinate, with L1 and L2 penalties, so features
that say little stay at zero.  A temperature fitted on documents left out of training
turns the scores into probabilities that can be trusted as such.

Document frequencies cover every labelled document.  The regression itself is fitted on
a bounded sample, evenly over the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import slices

UNKNOWN = "und"

_LONGEST_GRAM = 3
_BUCKETS = 1 << 16
_CHARS_AT_ONCE = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 characters occurs in the lower-case text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    counts = np.zeros(_BUCKETS, np.int64)
    for at in range(0, len(codes), _CHARS_AT_ONCE):
        grams = np.zeros(min(_CHARS_AT_ONCE, len(codes) - at), np.uint32)
        for n in range(_LONGEST_GRAM):
            next_chars = codes[at + n : at + n + len(grams)]
            grams = grams[: len(next_chars)] * np.uint32(1000003) + next_chars + np.uint32(1)
            counts += np.bincount((grams * np.uint32(2654435769)) >> np.uint32(16), minlength=_BUCKETS)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and TF-IDF values of a text, scaled to length 1."""
    counts = gram_counts(text)
    buckets = np.flatnonzero(counts)
    values = (1 + np.log(counts[buckets])) * idf[buckets]
    return buckets.astype(np.int32), (values / max(np.linalg.norm(values), 1e-12)).astype(np.float32)


def _document_frequencies(batches):
    seen = np.zeros(_BUCKETS, np.int64)
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            seen += gram_counts(text) > 0
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["bucket", "n"])


def _featurizer(idf: Broadcast):
    def run(batches):
        for batch in slices(batches):
            pairs = [features(text, idf.value) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([p[0] for p in pairs], pa.list_(pa.int32())),
                 pa.array([p[1] for p in pairs], pa.list_(pa.float32()))],
                names=["lang", "buckets", "values"],
            )

    return run


@dataclass
class FtrlRegression:
    """Multinomial logistic regression trained one document at a time."""

    classes: int
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.002

    def __post_init__(self):
        self.z = np.zeros((_BUCKETS, self.classes))
        self.n = np.zeros((_BUCKETS, self.classes))

    def weights(self, buckets=slice(None)) -> np.ndarray:
        z, n = self.z[buckets], self.n[buckets]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(buckets)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = values[:, None] * error
        n = self.n[buckets]
        step = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        self.z[buckets] += gradient - step * weights
        self.n[buckets] += gradient**2


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, from a fine grid, under which the labels are most likely."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        buckets, values = features(text, self.idf)
        chances = softmax(values @ self.weights[buckets] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def train(labelled: DataFrame, sample_docs: int = 3000, passes: int = 3) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows that have both.

    At most about ``sample_docs`` documents, chosen by a hash of their text and evenly over the
    languages, fit the regression; every fifth of them only the temperature.  Copies of a text count once.
    """
    spark = labelled.sparkSession
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    seen = rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(_BUCKETS)
    for bucket, n in seen.collect():
        frequencies[bucket] = n
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((_BUCKETS, 0)), 1.0)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_docs / len(languages) / sizes[lang])])
    lot = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(lot < F.element_at(share, F.col("lang"))).dropDuplicates().mapInArrow(
        _featurizer(spark.sparkContext.broadcast(idf)), "lang string, buckets array<int>, values array<float>"
    ).toArrow()
    label = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([label[x] for x in sample["lang"].to_pylist()], int)
    docs = [(b.values.to_numpy(), v.values.to_numpy()) for b, v in zip(sample["buckets"], sample["values"])]
    order = np.random.default_rng(0).permutation(len(docs))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    model = FtrlRegression(len(languages))
    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(used):
            model.learn(*docs[i], labels[i])
    weights = model.weights()
    scores = np.array([docs[i][1] @ weights[docs[i][0]] for i in held]).reshape(len(held), len(languages))
    return LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), fit_temperature(scores, labels[held]))


def _predictor(model: Broadcast):
    def run(batches):
        for batch in slices(batches):
            found = [model.value.predict(text) for text in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"],
            )

    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if
    nothing could be learned.  Repeated rows are each returned; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("_text"))
    return rows.mapInArrow(_predictor(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language the model tells with a probability of ``min_score`` or more."""

    def run(batches):
        for batch in slices(batches):
            found = [known.value.predict(text) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([lang != UNKNOWN and score >= min_score for lang, score in found], pa.bool_()))

    known = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(run, docs.schema)
