"""From raw documents to token ids: the corpus operators in the order a training set is built.

Every stage takes the documents that its predecessor kept and returns documents again,
the last one their token ids.  Results are written between stages, so a lost executor
costs the current stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm import bpe, language, lines, mixing, simhash
from urbanflow.llm.common import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, null and empty texts among them."""
    return language.with_known_language(docs, language.train(docs))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each widely shared line in one document only."""
    return lines.without_repeated_lines(docs).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by a number of their own, so repeated rows and rows without ``doc_id`` are
    copies like any other.  Null and empty texts are copies of each other.
    """
    row = "_row" + "_" * max(map(len, docs.columns))
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), shingle=4, distance=4)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return numbered.join(copies, row, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw a mix half as large again, with each source near its target weight.

    Texts without words are never drawn; rows without ``source`` are a source of their own.
    """
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to; a null text is empty."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near copies", distinct_documents),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
