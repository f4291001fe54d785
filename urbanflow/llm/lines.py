"""Removing lines that many documents share, with levelled sorted runs of line hashes.

The index of lines seen is a set of runs: tables bucketed and sorted by line hash, so a
merge join reads them without a shuffle.  Documents arrive in batches, those with the
largest ids first.  Each batch is merge-anti-joined with the runs, which leaves out lines
whose fate is settled, and the rest becomes a new run.  When a level has gathered several
runs they are compacted into one run of the next level, so that the number of runs grows
with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.common import SPACES, new_folder, slices, written

_SPACES = SPACES.encode()


def line_key(line: str) -> bytes:
    """A line without white space at its ends and with A-Z in lower case."""
    return line.strip(SPACES).encode().lower()


def _long_lines(min_chars: int):
    def run(batches):
        for batch in slices(batches):
            ids, numbers, hashes = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("_text").to_pylist()):
                for number, line in enumerate((text or "").split("\n")):
                    if len(line) >= min_chars and len(line.strip(SPACES)) >= min_chars:
                        ids.append(doc_id)
                        numbers.append(number)
                        hashes.append(xxhash.xxh3_64_intdigest(line_key(line)) - (1 << 63))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(hashes, pa.int64())],
                names=["doc_id", "line_no", "line_hash"],
            )

    return run


def long_lines(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """``doc_id``, ``line_no`` and ``line_hash`` of every line whose key has ``min_chars`` code points or more."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("_text"))
    return rows.mapInArrow(_long_lines(min_chars), "doc_id long, line_no int, line_hash long")


class LineRuns:
    """Lines seen so far: in how many documents (``n_docs``), and the largest ``doc_id`` with them.

    Batches must come in descending order of ``doc_id``.  ``min_docs`` is the number of
    documents from which a line counts as shared.
    """

    def __init__(self, spark: SparkSession, min_docs: int, buckets: int, runs_per_level: int = 4):
        self._spark = spark
        self._min_docs = min_docs
        self._buckets = buckets
        self._runs_per_level = runs_per_level
        # Table name and folder of each run, by level.
        self.levels: list[list[tuple[str, str]]] = []

    def _write(self, lines: DataFrame, level: int) -> None:
        run = f"line_run_{uuid.uuid4().hex}", new_folder(self._spark, "line-run")
        (lines.repartition(self._buckets, "line_hash").write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
         .option("path", run[1]).saveAsTable(run[0]))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self._runs_per_level:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merged(merged), level + 1)
            self._forget(merged)

    def _forget(self, runs: list[tuple[str, str]]) -> None:
        for name, _ in runs:
            self._spark.sql(f"DROP TABLE {name}")

    def _merged(self, runs: list[tuple[str, str]]) -> DataFrame:
        lines = self._spark.read.schema("line_hash long, n_docs long, last_doc long").parquet(*[folder for _, folder in runs])
        return lines.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``doc_id``, ``line_hash``; lines already settled by a run are left out.

        A line is settled once a run has it in ``min_docs`` documents: it is shared, and as
        ids descend, the document that keeps it is known.
        """
        own = lines.select("doc_id", "line_hash").distinct().groupBy("line_hash").agg(
            F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")
        )
        for name, _ in [run for level in self.levels for run in level]:
            settled = self._spark.table(name).where(F.col("n_docs") >= self._min_docs)
            own = own.join(settled.select("line_hash"), "line_hash", "left_anti")
        self._write(own, 0)

    def shared(self) -> DataFrame:
        """``line_hash`` and ``last_doc`` of every line found in ``min_docs`` documents or more."""
        runs = [run for level in self.levels for run in level]
        lines = self._merged(runs).where(F.col("n_docs") >= self._min_docs)
        return written(lines.select("line_hash", "last_doc"), "shared-lines")

    def close(self) -> None:
        """Forget the runs' table names; their files stay in the checkpoint folder."""
        self._forget([run for level in self.levels for run in level])
        self.levels = []


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, buckets: int | None = None) -> DataFrame:
    """``doc_id`` and ``dropped``, the numbers of the lines that a document loses (from 0).

    A line is lost if its key is found in ``min_docs`` documents or more and one of them
    has a larger id.  Documents that lose nothing have no row.
    """
    spark = docs.sparkSession
    lines = written(long_lines(docs, min_chars).where("doc_id is not null"), "long-lines")
    runs = LineRuns(spark, min_docs, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    steps = [i / batches for i in range(1, batches)]
    ends = sorted(set(lines.approxQuantile("doc_id", steps, 0.01)), reverse=True) if steps else []
    above = None
    for end in [*ends, None]:
        batch = lines if above is None else lines.where(F.col("doc_id") <= above)
        runs.add(batch if end is None else batch.where(F.col("doc_id") > end))
        above = end
    shared = runs.shared()
    runs.close()
    lost = lines.join(shared, "line_hash").where(F.col("doc_id") < F.col("last_doc"))
    return lost.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))


def _size_or(array: str, default: int) -> Column:
    return F.when(F.col(array).isNull(), default).otherwise(F.size(array)).cast("long")


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and ``_n_lines`` and ``_n_dropped``.

    Of the documents that hold a shared line, the one with the largest ``doc_id`` keeps it
    wherever it stands; the others lose every occurrence.  Remaining lines stay joined by
    line feeds; a text that loses all its lines becomes empty.  A null text counts as one
    empty line and stays null.  Rows that repeat a ``doc_id`` count as one document and
    should hold the same text; rows without ``doc_id`` are left as they are.  Other columns
    are carried along, and an empty table gives an empty result.
    """
    lost = repeated_lines(docs, min_chars, min_docs, batches).select(F.col("doc_id").alias("_doc"), F.col("dropped").alias("_dropped"))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    cleaned = docs.join(lost, F.col("doc_id") == F.col("_doc"), "left").withColumn("_lines", lines)
    return cleaned.select(
        *[F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(c)
          for c in docs.columns],
        _size_or("_lines", 1).alias("_n_lines"),
        _size_or("_dropped", 0).alias("_n_dropped"),
    )
