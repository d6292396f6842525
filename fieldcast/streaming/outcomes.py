"""Outcome events as a stream: the append-only log and running retailer beliefs.

Events arrive as files in a landing folder, read with a declared schema in arrival order.

* The log stream upgrades and validates each micro-batch, quarantines rejects with their reason
  and appends accepted records through ``OutcomeLog``, keyed by the micro-batch id: a batch
  replayed after a restart is already committed and appends nothing, while an event that was
  truly sent twice is two rows and is logged twice. Late events are accepted like any other
  and keep both their queued and sync times.
* The belief stream keeps one running sum per retailer in Spark's checkpointed state store
  (update mode, no watermark: the state is bounded by the number of retailers), in about as many parts as the
  cluster has cores, since every micro-batch opens and saves each of them, and writes each
  micro-batch's changed retailers to its own ``epoch=<id>`` folder; a replayed epoch adds the same
  rows again. The current beliefs are read from the state store itself, however many epochs were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldcast.plans.outcomes import OutcomeLog, belief_columns, belief_sums, upgrade_outcomes, validate_outcomes
from fieldcast.sources.schemas import OUTCOME_EVENTS


def outcome_events_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Outcome event files of ``landing`` as a stream, oldest files first."""
    reader = spark.readStream.schema(OUTCOME_EVENTS).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_outcome_log(events: DataFrame, log_folder: str, checkpoint: str) -> StreamingQuery:
    """Append every micro-batch to the outcome log; runs until the landing folder is drained."""
    spark = events.sparkSession
    log = OutcomeLog(spark, log_folder)

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    return (
        events.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


LEAST_STATE_PARTS = 8


def state_parts(spark: SparkSession) -> int:
    """Parts of a new stream's state: one for each core, but no more than the session's shuffle partitions."""
    cores = max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism)
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)


def start_belief_updates(events: DataFrame, beliefs_folder: str, checkpoint: str) -> StreamingQuery:
    """Keep per-retailer belief sums as streaming state and write each batch's updates."""
    accepted = validate_outcomes(upgrade_outcomes(events)).where(F.col("accepted"))
    sums = belief_sums(accepted)
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed epoch appends the same rows again; readers of the updates keep one row per retailer and epoch.
        belief_columns(batch).withColumn("epoch", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{beliefs_folder}/epoch={batch_id}"
        )

    updates = (
        sums.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    # A stream keeps the settings that the session has when it starts; after a restart, its checkpoint gives the number.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_parts(spark))
    try:
        return updates.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def current_beliefs(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The belief of every retailer after the last finished micro-batch of the belief stream, from its checkpoint folder."""
    state = spark.read.format("statestore").load(checkpoint)
    sums = F.col("value").cast("struct<alpha_h: bigint, beta_h: bigint>")  # in the order in which belief_sums adds them up
    return belief_columns(state.select(F.col("key.retailer_id"), sums.alias("sums")).select("retailer_id", "sums.*"))


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
