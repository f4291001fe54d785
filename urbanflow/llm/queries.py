"""The corpus operators applied to whole tables with production settings.

Each function takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm import (
    bpe, divergence, embedding_duplicates, language, lines, mixing, neighbours, quality, secrets, simhash, token_counts, token_files,
)
from urbanflow.llm.common import new_folder, read_table, span_text


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, each document being a repository of its source."""
    found = secrets.find_secrets(read_table(spark, source_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(span_text(F.col("base_spans"), secrets.KINDS), 256).alias("base_sha256"),
        span_text(F.col("spans"), secrets.KINDS).alias("spans"), "n_live", "n_copied",
        F.array_join(F.zip_with(
            F.split(span_text(F.col("owned_spans"), secrets.KINDS), ","), "owned_spans.ownership", lambda span, owners: F.concat_ws(":", span, owners)
        ), ",").alias("owned_spans"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus."""
    docs = read_table(spark, source_dir, "documents")
    sizes = mixing.sized(docs)
    targets = mixing.written(mixing.source_targets(sizes, mixing.cyclic_weights(docs)), "targets")
    taken = mixing.mixture(sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    own = targets.withColumnRenamed("source", "_source")
    return sizes.join(own, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that each document loses to another one, and a digest of what stays."""
    cleaned = lines.without_repeated_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids lie in a token file of the corpus, as read back from it."""
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), folder)
    found = token_files.crc32(token_files.read_tokens(spark, folder))
    return found.join(token_files.block_starts(spark, folder), ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality(read_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_by_inner_product(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 1,024."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links between vectors of a cosine of at least 0.95, and the groups that they form."""
    return embedding_duplicates.near_duplicates(read_table(spark, source_dir, "embeddings"))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and each source's typical words."""
    return divergence.source_divergence(read_table(spark, source_dir, "documents"))
