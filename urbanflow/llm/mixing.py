"""Mixing sources to target weights, with DataFrame operations only.

Each source's documents are laid end to end and packed into blocks of a fixed number of
words.  Every output shard draws how many of its slots each source fills from the
multinomial distribution of the targets.  A source's slots are numbered through all
shards, and a pseudorandom permutation maps the numbers to its blocks, so a block is
used again only after all others of its source.  Slots and blocks then join by index.

Draws scatter around their expectation.  Slots that a source drew beyond its quota,
spread evenly over the shards, go to sources that drew too few; each source's total is
then its quota, and none is used more often than its cap allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from urbanflow.llm.common import WORD_PATTERN, written

# Ranges of hashed document ids within which a source's documents are laid end to end.
_LANES = 1024
# Rounds of the swap-or-not shuffle.
_ROUNDS = 32
# Slots that a task numbers and permutes; their table of counts is small, so Spark would use few tasks.
_TASK_SLOTS = 50_000
# Steps of the index that finds the source of a drawn number.
_DRAW_CELLS = 4096


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. size - 1`` sends ``index``.

    The swap-or-not shuffle: each round pairs the indices around a random pivot and swaps
    a pair if a hash of its larger index says so.  It needs no table and fits any size.
    """
    def swap_or_not(at: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit("pivot"), round_no, *seed), size) - at, size)
        swap = F.xxhash64(F.lit("swap"), round_no, F.greatest(at, partner), *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap_or_not)


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``source`` and ``weight``: the weights in turn over the sources in code-point order, null last."""
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select("source").distinct().withColumn("weight", F.get(values, turn % len(weights)))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``source_no`` of every source with a weight.

    The targets split ``share`` of all words by weight.  A target above ``most`` times its
    source's words stops there and its excess goes to the others by weight, until none is
    above: every target is the smaller of its cap and ``level * weight`` for one level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    held = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    held = held.drop("_source").withColumn("cap", most * F.col("source_size"))
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = W.partitionBy()
    held = (
        held.withColumn("source_no", F.row_number().over(order))
        .withColumn("wanted", share * F.sum("source_size").over(everyone))
        .withColumn("capped", F.sum("cap").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.col("capped")) / F.col("open"))
    )
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("source_no", "level"))
    level = F.min(fits).over(everyone)["level"]
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return held.select("source", "source_no", "source_size", target.alias("target"))


def sized(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``source`` and number of words (``size``) of every row of ``docs``.

    ``row`` tells rows apart that repeat a ``doc_id``; by default they are numbered here.
    """
    size = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(WORD_PATTERN)))
    number = F.monotonically_increasing_id() if row is None else row
    return written(
        docs.select(number.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source",
                    size.cast("long").alias("size")),
        "sizes",
    )


def packed(sizes: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """The part of each document in each block of its source: ``first_word`` and ``words``.

    Documents lie in the order of a hash of their id.  Running totals are taken within
    ranges of the hash and over the ranges' totals, so a large source is not one task.
    """
    own = targets.select("source_no", F.col("source").alias("_source"))
    docs = sizes.where("size > 0").join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    docs = docs.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(_LANES)))
    lanes = docs.groupBy("source_no", "lane").agg(F.sum("size").alias("lane_size"))
    before = W.partitionBy("source_no").orderBy("lane").rowsBetween(W.unboundedPreceding, 0)
    lanes = lanes.select("source_no", "lane", (F.sum("lane_size").over(before) - F.col("lane_size")).alias("lane_start"))
    within = W.partitionBy("source_no", "lane").orderBy("doc_id", "row").rowsBetween(W.unboundedPreceding, 0)
    docs = docs.withColumn("end", F.sum("size").over(within)).join(lanes, ["source_no", "lane"])
    docs = docs.withColumn("end", F.col("end") + F.col("lane_start")).withColumn("start", F.col("end") - F.col("size"))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    parts = docs.withColumn("block", block)
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    return parts.select("row", "source_no", "block", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))


def drawn_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The block that each slot of each output shard takes: ``shard``, ``source_no``, ``pass``, ``block``."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    sources = targets.where("source_size > 0").select("source_no", blocks.alias("blocks"), quota.alias("quota"))
    upto = W.orderBy("source_no").rowsBetween(W.unboundedPreceding, 0)
    sources = written(sources.withColumn("upto", F.sum("quota").over(upto)), "quotas")
    total = sources.agg(F.sum("quota")).first()[0] or 0
    step = max(1, -(-total // _DRAW_CELLS))

    # Every slot draws a number below the total; the source whose quota covers it fills the slot.
    cells = sources.where("quota > 0").select(
        "source_no", "upto", (F.col("upto") - F.col("quota")).alias("from"),
        F.explode(F.sequence(F.floor((F.col("upto") - F.col("quota")) / step), F.floor((F.col("upto") - 1) / step))).alias("cell"),
    )
    draws = spark.range(total).select(
        F.floor(F.col("id") / shard_slots).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1))).alias("draw"),
    ).withColumn("cell", F.floor(F.col("draw") / step))
    counts = draws.join(cells, "cell").where("draw >= from and draw < upto").groupBy("shard", "source_no").count()

    # Number each source's slots through all shards, in an order that spreads the last ones evenly.
    earlier = W.partitionBy("source_no").orderBy("shard").rowsBetween(W.unboundedPreceding, 0)
    whole = W.partitionBy("source_no")
    counts = counts.withColumn("end", F.sum("count").over(earlier)).withColumn("drawn", F.sum("count").over(whole))
    counts = written(counts, "shard-counts")
    number = F.explode(F.sequence(F.col("end") - F.col("count"), F.col("end") - 1))
    dealt = counts.repartition(total // _TASK_SLOTS + 1, "shard", "source_no")
    slots = dealt.select("shard", "source_no", "drawn", number.alias("slot"))
    slots = slots.withColumn("number", permuted(F.col("slot"), F.col("drawn"), F.lit(seed), F.col("source_no")))
    slots = slots.join(sources.select("source_no", "quota"), "source_no")

    # Slots beyond a quota and places still open below a quota are equally many; pair them by index.
    drawn = counts.groupBy("source_no").agg(F.max("drawn").alias("drawn"))
    balance = sources.join(drawn, "source_no", "left").na.fill(0, ["drawn"])
    over, short = F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("drawn"), F.lit(0))
    balance = balance.withColumn("over_from", F.sum(over).over(upto) - over).withColumn("short_from", F.sum(short).over(upto) - short)
    gaps = balance.where("quota > drawn").select(
        F.col("source_no").alias("to_source"), "short_from", "drawn",
        F.explode(F.sequence("drawn", F.col("quota") - 1)).alias("to_number"),
    ).select("to_source", "to_number", (F.col("short_from") + F.col("to_number") - F.col("drawn")).alias("place"))
    surplus = slots.where("number >= quota").join(balance.select("source_no", "over_from"), "source_no")
    surplus = surplus.withColumn("place", F.col("over_from") + F.col("number") - F.col("quota")).join(gaps, "place")
    filled = slots.where("number < quota").select("shard", "source_no", "number").unionByName(
        surplus.select("shard", F.col("to_source").alias("source_no"), F.col("to_number").alias("number"))
    )
    filled = filled.join(sources.select("source_no", "blocks"), "source_no")
    turn = F.floor(F.col("number") / F.col("blocks"))
    block = permuted(F.col("number") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), turn)
    return filled.select("shard", "source_no", turn.alias("pass"), block.alias("block"))


def mixture(sizes: DataFrame, targets: DataFrame, block_words: int = 256, shard_slots: int = 1024, seed: int = 7) -> DataFrame:
    """The mix as parts of documents: ``shard``, ``pass``, ``row``, ``first_word`` and ``words``.

    ``sizes`` comes from :func:`sized` and ``targets`` from :func:`source_targets`.  The
    same input, parameters and seed give the same mix.  Documents without a word and
    sources without a target take no part; an empty table gives an empty mix.
    """
    parts = packed(sizes, targets, block_words)
    slots = drawn_slots(targets, block_words, shard_slots, seed)
    return slots.join(parts, ["source_no", "block"]).select("shard", "pass", "row", "first_word", "words")


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
                    block_words: int = 256, seed: int = 7) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row per pass that takes of a document.

    A row's text holds the parts taken, in order and with their white space; ``n_chars``,
    if there is one, is the new length.  Extra columns are carried along.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-input")
    sizes = sized(rows, F.col("_row"))
    targets = written(source_targets(sizes, weights, share, most), "targets")
    taken = mixture(sizes, targets, block_words, seed=seed).groupBy("row", "pass").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_parts"), F.sum("words").alias("_taken")
    )
    whole = (F.col("_taken") == F.col("size")).alias("_whole")
    taken = taken.join(sizes.select("row", "size"), "row").select(F.col("row").alias("_row"), "_parts", whole)
    # Every element is a word with the white space after it; white space before the first word is an element too.
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 2).otherwise(1)
    part = lambda p: F.slice(F.col("_words"), (p["first_word"] + F.col("_lead")).cast("int"), p["words"].cast("int"))
    chosen = F.flatten(F.transform("_parts", part))
    mixed = rows.join(taken, "_row").withColumn("_words", F.when(~F.col("_whole"), words)).withColumn("_lead", lead)
    mixed = mixed.withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(F.array_join(chosen, "")))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
