"""Quality rules: simple limits per document, then robust outliers per language and source.

The outlier rule looks at how a document is written, not how long it is: mean word length,
the share of punctuation marks and symbols, how often two of its words are the same, and
the share of repeated lines.  For every language and source the minimum-covariance-determinant
method finds the centre and covariance of the most compact share of documents, so junk cannot
shift them.  Documents at a large Mahalanobis distance from their group's centre go.

A short text says less about how it is written than a long one.  Each document therefore adds
the sampling variance of its own statistics to its group's covariance.  Small groups lean on
the estimates of their language, and languages on that of all documents, by their size.
"""

from __future__ import annotations

import string
from collections import Counter
from math import erf, exp, gamma, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import SPACES, slices, written

_SPACES = SPACES.encode()
_SYMBOLS = b"#*$%&|<>"
_WINDOW = 3

_MARKS = string.punctuation.encode()
_NO_MARKS = bytes(set(range(256)) - set(_MARKS))

_AXES = ("word_length", "marks", "sameness", "dup_lines")
_NOISE = tuple(f"{a}_noise" for a in _AXES)
# Keeps the covariance of a group invertible whose documents all agree on an axis.
_LEAST_VARIANCE = 1e-9

_GROUP = ("level", "lang", "source")
_ALL = 2

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_marks long"
_STYLE = "length_variance double, same_words double, same_words_variance double"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more, first finds included."""
    if len(words) <= _WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = len(words) - _WINDOW + 1
    windows = np.zeros(size, np.uint64)
    for i in range(_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (codes[i : i + size] ^ (codes[i : i + size] >> np.uint64(29)))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(size, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(_WINDOW):
        covered[i : i + size] |= repeated
    return int(covered.sum())


def word_style(words: list[bytes]) -> tuple[float, float, float]:
    """Variance of the log mean word length, how often two words are the same, and the variance of its root.

    The chance that two words are the same is estimated without bias from all pairs, so it does
    not depend on the length of the text.  The variances are those of a sample of this size.
    """
    n = len(words)
    if n < 2:
        return 0.0, 0.0, 0.0
    lengths = np.fromiter(map(len, words), float, n)
    found = np.fromiter(Counter(words).values(), float)
    same = float(found @ (found - 1)) / (n * (n - 1))
    shares = found / n
    uneven = max(float((shares**3).sum() - (shares**2).sum() ** 2), 0.0)
    return lengths.var() / lengths.mean() ** 2 / n, same, uneven / (n * max(same, n**-2)) + 0.5 / n**2


def text_counts(text: str) -> tuple:
    """The values of ``_COUNTS`` and ``_STYLE`` for one text."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
    without = lambda characters: len(raw) - len(raw.translate(None, characters))
    return (len(words), len(text) - without(_SPACES), without(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(raw.translate(None, _NO_MARKS)), *word_style(words))


def _counter(batches):
    names, types = zip(*(c.split() for c in f"{_COUNTS}, {_STYLE}".split(", ")))
    for batch in slices(batches):
        rows = [text_counts(text) if text else (0,) * len(names) for text in batch.column("_text").to_pylist()]
        columns = [pa.array(c, pa.int64() if t == "long" else pa.float64()) for c, t in zip(zip(*rows), types)]
        if rows:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *names])


def _chi_square(x: float, freedom: int) -> float:
    """Distribution function of the chi-square distribution."""
    below = erf(sqrt(x / 2)) if freedom % 2 else 1 - exp(-x / 2)
    for i in range(2 - freedom % 2, freedom, 2):
        below -= (x / 2) ** (i / 2) * exp(-x / 2) / gamma(i / 2 + 1)
    return below


def chi_square_quantile(p: float, freedom: int) -> float:
    """The value that a chi-square variable exceeds with probability ``1 - p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, freedom) < p else (low, middle)
    return high


def _vectors(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)


def _estimator(core_share: float, prior_rows: int):
    """Turns the moments of each group and of the wider ones around it into its centre and covariance."""
    axes = len(_AXES)
    # Makes the covariance of the compact share estimate that of all regular documents.
    scale = core_share / _chi_square(chi_square_quantile(core_share, axes), axes + 2)

    def blend(moments: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        centre = covariance = None
        for group in reversed(moments):
            own = np.array(group["means"])
            spread = scale * (np.array(group["products"]).reshape(axes, axes) - np.outer(own, own))
            weight = 1.0 if centre is None else group["n"] / (group["n"] + prior_rows)
            centre = own if centre is None else weight * own + (1 - weight) * centre
            covariance = spread if covariance is None else weight * spread + (1 - weight) * covariance
        return centre, covariance + _LEAST_VARIANCE * np.eye(axes)

    def run(batches):
        for batch in slices(batches):
            if not len(batch):
                continue
            centres, covariances = zip(*map(blend, batch.column("moments").to_pylist()))
            matrices = [np.array(covariances), np.linalg.inv(covariances)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, _GROUP), *[pa.array(list(m.reshape(len(batch), -1))) for m in (np.array(centres), *matrices)]],
                names=[*_GROUP, "centre", "covariance", "inverse"],
            )

    return run


def _judge(batches):
    """Squared distance of each document, its own sampling variance included."""
    axes = len(_AXES)
    for batch in batches:
        known = batch.filter(batch.column("centre").is_valid())
        off = _vectors(known.column("point"), axes) - _vectors(known.column("centre"), axes)
        noise = _vectors(known.column("noise"), axes, 1) * np.eye(axes)
        solved = np.linalg.solve(_vectors(known.column("covariance"), axes, axes) + noise, off[:, :, None])
        distance = np.full(len(batch), np.nan)
        distance[batch.column("centre").is_valid().to_numpy(zero_copy_only=False)] = (off * solved[:, :, 0]).sum(axis=1)
        kept = [c for c in batch.schema.names if c not in ("point", "noise", "centre", "covariance")]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(distance, from_pandas=True)], names=[*kept, "distance"])


def _distance(axes: int) -> Column:
    off = [F.col(a) - F.get("centre", F.lit(i)) for i, a in enumerate(_AXES)]
    return sum(off[i] * off[j] * F.get("inverse", F.lit(i * axes + j)) for i in range(axes) for j in range(axes))


def _groups() -> Column:
    """The groups of a document, narrowest first: its language and source, its language, all documents."""
    none = F.lit(None).cast("string")
    names = [(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)]
    return F.array(*[
        F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")) for level, (lang, source) in enumerate(names)
    ])


def _join_groups(rows: DataFrame, values: DataFrame, by: tuple[str, ...] = _GROUP, how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``values`` for the same group, where null names are equal."""
    own = values.withColumnsRenamed({c: f"_{c}" for c in by})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    return rows.join(own, same, how).drop(*[f"_{c}" for c in by])


def _with_wider_groups(moments: DataFrame) -> DataFrame:
    """Each group with the ``moments`` of itself and of the groups around it, narrowest first."""
    own = moments.select(*[F.col(c).alias(f"own_{c}") for c in _GROUP], F.inline(_groups())).where("level >= own_level")
    found = _join_groups(own, moments).groupBy(*[f"own_{c}" for c in _GROUP]).agg(
        F.array_sort(F.collect_list(F.struct("level", "n", "means", "products"))).alias("moments")
    )
    return found.select(*[F.col(f"own_{c}").alias(c) for c in _GROUP], "moments")


def robust_estimates(points: DataFrame, core_share: float = 0.75, steps: int = 4, prior_rows: int = 50) -> DataFrame:
    """``centre``, ``covariance`` and its ``inverse`` for each group: ``level``, ``lang`` and ``source``.

    Level 0 groups share language and source, level 1 the language, and level 2 is all
    documents.  Starts from medians and quartiles.  Every step keeps the ``core_share`` of a
    group that lies nearest to its centre and takes the centre and covariance of these.  All
    sums are grouped aggregates over all documents.  A group's estimate is blended with that
    of the next wider group as if this one added ``prior_rows`` documents.
    """
    axes = len(_AXES)
    members = points.select(F.inline(_groups()), *_AXES)
    quartiles = [F.percentile_approx(a, [0.25, 0.5, 0.75], 1000) for a in _AXES]
    # The quartiles of a normal distribution lie 1.35 standard deviations apart.
    weight = lambda q: 1 / (F.pow((q[2] - q[0]) / 1.35, F.lit(2)) + _LEAST_VARIANCE)
    estimates = members.groupBy(*_GROUP).agg(
        F.array(*[q[1] for q in quartiles]).alias("centre"),
        F.array(*[weight(quartiles[i]) if i == j else F.lit(0.0) for i in range(axes) for j in range(axes)]).alias("inverse"),
    )
    for _ in range(steps):
        estimates = written(estimates, "estimates")
        shapes = estimates.select(*_GROUP, "centre", "inverse")
        near = _join_groups(members, shapes).withColumn("distance", _distance(axes))
        edge = near.groupBy(*_GROUP).agg(F.percentile_approx("distance", core_share, 1000).alias("edge"))
        core = _join_groups(members, _join_groups(shapes, edge)).withColumn("distance", _distance(axes)).where("distance <= edge")
        moments = core.groupBy(*_GROUP).agg(
            F.count("*").alias("n"), F.array(*[F.avg(a) for a in _AXES]).alias("means"),
            F.array(*[F.avg(F.col(a) * F.col(b)) for a in _AXES for b in _AXES]).alias("products"),
        )
        estimates = _with_wider_groups(written(moments, "moments")).mapInArrow(
            _estimator(core_share, prior_rows),
            "level int, lang string, source string, centre array<double>, covariance array<double>, inverse array<double>",
        )
    return written(estimates, "estimates")


def narrowest_estimates(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """``centre`` and ``covariance`` for every ``lang`` and ``source``, from the narrowest group that has an estimate."""
    pairs = points.select("lang", "source").distinct()
    groups = pairs.select(F.col("lang").alias("own_lang"), F.col("source").alias("own_source"), F.inline(_groups()))
    found = _join_groups(groups, estimates).groupBy("own_lang", "own_source").agg(
        F.min_by(F.struct("centre", "covariance"), "level").alias("narrowest")
    )
    return found.select(F.col("own_lang").alias("lang"), F.col("own_source").alias("source"), "narrowest.*")


def quality(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5, regular: float = 0.999) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept`` of every row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``most_repeated`` of them in
    repeated phrases.  Others are kept unless their squared distance from their group's
    centre exceeds the ``regular`` quantile of the chi-square distribution.  Distances are
    null only if no document passes the base rules.  Null texts have no words and fail.  A
    null language or source is a group of its own.  Repeated rows are each judged; other
    columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"), F.col("text").alias("_text"),
    )
    counted = rows.mapInArrow(_counter, f"doc_id long, lang string, source string, {_COUNTS}, {_STYLE}")
    at_least_one = lambda c: F.greatest(F.col(c), F.lit(1))
    share = lambda part, whole: F.sqrt(F.col(part) / at_least_one(whole))
    # The root of a share of n has a variance of about 1 / 4n, whatever the share.
    share_noise = lambda whole: 1 / (4 * at_least_one(whole))
    points = written(
        counted.select(
            "*", F.log(at_least_one("word_chars") / at_least_one("n_words")).alias("word_length"), share("n_marks", "word_chars").alias("marks"),
            F.sqrt("same_words").alias("sameness"), share("n_dup_lines", "n_lines").alias("dup_lines"),
            F.col("length_variance").alias("word_length_noise"), share_noise("word_chars").alias("marks_noise"),
            F.col("same_words_variance").alias("sameness_noise"), share_noise("n_lines").alias("dup_lines_noise"),
            ((F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))).alias("base_failed"),
        ),
        "text-counts",
    )
    estimates = narrowest_estimates(points, robust_estimates(points.where(~F.col("base_failed"))))
    results = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = _join_groups(points, estimates, ("lang", "source"), "left").select(
        *results, F.array(*_AXES).alias("point"), F.array(*_NOISE).alias("noise"), "centre", "covariance"
    )
    types = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
    usual = F.coalesce(F.col("distance") <= chi_square_quantile(regular, len(_AXES)), F.lit(False))
    return judged.mapInArrow(_judge, f"{types}, distance double").select(
        *results, (~F.col("base_failed") & usual).alias("kept"), "distance"
    )
