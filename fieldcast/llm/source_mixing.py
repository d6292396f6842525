"""Mixing sources to target weights by thresholds on a hash of each document.

Every document has a fixed hash. A source that must give part of its words gives the documents whose
hash lies below a threshold. The threshold comes from a histogram: words are summed by source and hash
bucket, running sums find the bucket in which the budget ends, and only that bucket is summed again by
finer buckets, until it holds single documents. Nothing is sorted, and the documents are filtered in
place. A larger budget moves the threshold up, so a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, SHARE, MOST_TIMES = (3, 1, 2), 1.5, 2
BITS, LEVELS = 10, 5  # hash bits of a histogram, and how many follow one another


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_TIMES) -> DataFrame:
    """Words wanted from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take the weights in
    turn. Together they get ``share`` times all words, by weight, but none more than ``most`` times
    its own; what it can't take goes to the others by weight. Equal to filling all sources to one level
    of words for each unit of weight, which one pass over the sources ordered by their own limit finds.
    """
    every = Window.orderBy(F.col("source").isNull(), F.col("source"))  # one row for each source, not document
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(every) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    full, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(limit).over(full), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    filled = weighted.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= limit)
    final = F.min(F.when(F.col("fits"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(limit, F.coalesce(final * F.col("weight"), limit))
    return filled.select("source", "source_size", target.alias("target"))


def hash_thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, how often all of it is taken (``rounds``) and the hash ``below`` which once more.

    ``docs`` has ``source``, ``size`` and ``place`` (a hash from 0 to 2**50 - 1). The document in which
    the budget ends is taken if that brings the sum nearer to the target.
    """
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        F.struct(F.col("source")).alias("key"), rounds.alias("rounds"), F.lit(0).cast("long").alias("below"),
        (F.col("target") - rounds * F.col("source_size")).alias("budget"),
    )
    for level in range(1, LEVELS + 1):
        width = BITS * (LEVELS - level)
        prefix = F.shiftright("place", width)
        inside = docs.select(F.struct("source").alias("key"), "size", prefix.alias("bucket"))
        if level > 1:
            edge = state.select("key", F.shiftright("below", width + BITS).alias("edge"))
            inside = inside.join(edge, "key").where(F.shiftright("bucket", BITS) == F.col("edge"))
        sums = inside.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        running = sums.withColumn("so_far", so_far)
        over = running.join(state.select("key", "budget"), "key").groupBy("key").agg(
            F.min(F.when(F.col("so_far") > F.col("budget"), F.struct("bucket", "so_far", "words"))).alias("first"),
            F.max("bucket").alias("last"), F.max("so_far").alias("all"),
        )
        first = F.col("first")
        state = state.join(over, "key", "left").select(
            "key", "rounds",
            F.coalesce(F.shiftleft(F.coalesce(first["bucket"], F.col("last") + 1), width), F.col("below")).alias("below"),
            (F.col("budget") - F.coalesce(first["so_far"] - first["words"], F.col("all"), F.lit(0))).alias("budget"),
            first["words"].alias("edge_words"),
        )
        state = tables.stored(state, "mix_thresholds")
    nearer = F.coalesce(2 * F.col("budget") >= F.col("edge_words"), F.lit(False))
    return state.select("key", "rounds", (F.col("below") + nearer.cast("long")).alias("below"))


def hash_place(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A document's place among all, from 0 to 2**50 - 1; rows with the same id and text share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BITS * LEVELS)


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_TIMES) -> DataFrame:
    """What to take from each source: ``key``, ``source_size``, ``target``, ``rounds`` and ``below``.

    ``sized`` has ``source``, ``size`` and ``place``. An empty table gives an empty plan; null is a source of its own.
    """
    targets = tables.stored(source_targets(sized, weights, share, most), "mix_targets")
    plan = targets.withColumn("key", F.struct("source")).drop("source").join(hash_thresholds(sized, targets), "key")
    return tables.stored(plan, "mix_plan")  # its known size lets Spark join it without moving any text


def taken(docs: DataFrame, plan: DataFrame, place: Column, mix: str) -> DataFrame:
    """Adds ``mix``: the plan's ``source_size`` and ``target``, and ``times``, how often the row is taken. ``docs`` has ``source``."""
    (key,) = tables.unused(docs, "key")
    found = plan.select(F.col("key").alias(key), F.struct("source_size", "target", "rounds", "below").alias(mix))
    times = (F.col(f"{mix}.rounds") + (place < F.col(f"{mix}.below")).cast("long")).cast("int")
    joined = docs.withColumn(key, F.struct("source")).join(found, key).drop(key)
    return joined.withColumn(mix, F.struct(f"{mix}.source_size", f"{mix}.target", times.alias("times")))


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``place`` of each document, stored; a null text has no words."""
    return tables.stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), hash_place().alias("place")), "mix_sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, once, or repeated. Texts stay whole, reruns agree, all columns stay."""
    mix, copy = tables.unused(docs, "mix", "copy")
    chosen = taken(docs, plan_mix(sizes(docs)), hash_place(), mix).where(F.col(f"{mix}.times") > 0)
    return chosen.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(f"{mix}.times")))).drop(mix, copy)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: size, its source's size and target, and the words taken from each document."""
    sized = sizes(tables.documents(spark, folder))
    found = taken(sized, plan_mix(sized), F.col("place"), "mix")
    return found.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.times")).alias("taken"))
