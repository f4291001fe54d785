"""Token counts per document without producing token ids.

Each document is reduced to the frequencies of its distinct pretokens.  The pieces of a
pretoken are counted once and kept in the task's piece table; joining the frequencies
to that table and summing gives the document's tokens.  The job is one narrow pass:
no shuffle, and no document's ids are ever held.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache
from operator import mul

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.common import slices
from urbanflow.llm.pretokens import PieceTable, library_encodings, pretokens


@lru_cache(maxsize=1)
def _piece_counts(tokenizer_json: str) -> PieceTable:
    return library_encodings(tokenizer_json, len, sum)


def read_vocabulary(path: str) -> str:
    """A tokenizer file as text; read once, then sent to the executors."""
    with open(os.path.expanduser(path), encoding="utf-8") as file:
        return file.read()


def _counter(tokenizer_json: Broadcast):
    def count(batches):
        pieces = _piece_counts(tokenizer_json.value)
        for batch in slices(batches):
            totals = []
            for text in batch.column("_text").to_pylist():
                frequencies = Counter(pretokens(text)) if text else {}
                totals.append(sum(map(mul, map(pieces.__getitem__, frequencies), frequencies.values())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Counts are those of the byte-level tokenizer in ``tokenizer_path`` (a ``tokenizers``
    JSON file) without added special tokens; special strings inside a text count as the
    library treats them by default.  A null text is empty and has 0 tokens; repeated rows
    are counted each; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        F.col("text").alias("_text"),
    )
    counted = rows.mapInArrow(_counter(vocabulary), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
