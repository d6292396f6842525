"""Global row positions without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.sources.tables import stable


BINS = 4096
ROWS_PER_RANGE = 100_000


def exact_quantile(df: DataFrame, column: str, share: float) -> float | None:
    """The exact quantile of a column of doubles, interpolated like ``percentile``, without holding all values anywhere.

    Values are counted in equal bins between the smallest and largest; then only the bin that holds the wanted place is
    counted again, between its own bounds, until one value is left. Each pass returns at most ``BINS`` rows. Null without values.
    """
    known = df.select(F.col(column).alias("x")).where("x is not null")
    n, least, most = known.agg(F.count("x"), F.min("x"), F.max("x")).first()
    if not n:
        return None

    def at(place: int) -> float:
        before, low, high = 0, least, most
        while low < high:
            width = (high / BINS - low / BINS) or high - low
            bin_of = F.least(F.floor((F.col("x") - low) / width), F.lit(BINS - 1)).alias("bin")
            counted = known.where(F.col("x").between(low, high)).groupBy(bin_of).agg(F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
            for found in sorted(counted.collect()):
                if before + found.n > place:
                    break
                before += found.n
            low, high = found.low, found.high
        return low

    place = (n - 1) * share
    below, above = int(place), min(int(place) + 1, n - 1)
    first = at(below)
    return first if place == below else (above - place) * first + (place - below) * at(above)


def with_positions(df: DataFrame, order: list[Column], name: str = "position", first: int = 1) -> DataFrame:
    """Adds ``name``: the row's 1-based place (plus ``first - 1``) in the total order ``order``.

    Rows are range-partitioned and sorted within partitions; each row takes its partition's
    offset (from per-partition counts, one row per partition) plus its place in the partition.
    The sorted rows are checkpointed so that counting and numbering see the same partitions.
    Rows equal in every ordering column get consecutive positions in any order; their input
    order is the last sort key, so many equal rows can still be split across partitions.

    To find the ranges, Spark sends a few hundred whole keys for each of them to the driver. Keys may hold long texts,
    so the number of ranges follows the rows, up to the session's number of shuffle partitions.
    """
    keys = [*order, F.col("_input_order")]
    ranges = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + df.count() // ROWS_PER_RANGE)
    sorted_rows = stable(
        df.withColumn("_input_order", F.monotonically_increasing_id())
        .repartitionByRange(ranges, *keys)
        .sortWithinPartitions(*keys)
        .drop("_input_order")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_in_partition", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")  # one row per partition
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_in_partition") + F.lit(first)).cast("long"))
        .drop("_pid", "_in_partition", "_offset")
    )
