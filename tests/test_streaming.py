"""The stream that keeps retailer beliefs."""

from __future__ import annotations

import datetime as dt

from fieldcast.sources.schemas import OUTCOME_EVENTS
from fieldcast.streaming.outcomes import current_beliefs, drain, outcome_events_stream, start_belief_updates


def test_belief_state_has_as_many_parts_as_cores(spark, tmp_path):
    """Micro-batches open every part of the state, so parts follow the cores, not the session's setting for large shuffles."""
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        for day, outcome in ((5, "order_placed"), (6, "no_interest")):  # visits made up for the test; the stream restarts for the second
            event = ("P", "R1", f"2025-10-{day:02d}", None, outcome, "A", None, None, None, dt.datetime(2025, 10, day))
            spark.createDataFrame([event], OUTCOME_EVENTS).write.parquet(f"{landing}/day={day}")
            drain(start_belief_updates(outcome_events_stream(spark, landing), out, checkpoint))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = spark.read.format("state-metadata").load(checkpoint).select("numPartitions").distinct().collect()
    assert [r.numPartitions for r in state] == [max(8, spark.sparkContext.defaultParallelism)]
    assert [(r.retailer_id, r.samples) for r in current_beliefs(spark, checkpoint).collect()] == [("R1", 2)]
