"""Visit outcomes: upgrading old records, validation, the append-only log and retailer beliefs.

Ids in the log follow the order of ``received_at`` (then the record's fields). They are given
by a distributed sort: range-partitioned, sorted within partitions, and numbered from
per-partition offsets, so no step gathers the batch in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fieldcast.config import OUTCOME_UPDATES, VALID_OUTCOMES
from fieldcast.functions.dates import strict_iso_date, utc_timestamp
from fieldcast.operators.ordering import with_positions
from fieldcast.sources.schemas import OUTCOME_LOG, QUARANTINE
from fieldcast.sources.tables import unique_name

LOG_COLUMNS = [f.name for f in OUTCOME_LOG.fields]


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def upgrade_outcomes(events: DataFrame) -> DataFrame:
    """Old-format records brought to the current shape; text is never trimmed or re-cased.

    A null or empty ``visit_date`` falls back to ``date``, a null or empty ``sku_discussed`` to
    ``recommended_sku``, and ``needs_followup`` becomes ``follow_up``.
    """
    return events.select(
        "rep_id",
        "retailer_id",
        F.when(_blank("visit_date"), F.col("date")).otherwise(F.col("visit_date")).alias("visit_date"),
        F.when(F.col("outcome") == "needs_followup", F.lit("follow_up")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(_blank("sku_discussed"), F.col("recommended_sku")).otherwise(F.col("sku_discussed")).alias(
            "sku_discussed"
        ),
        "notes",
        "offline_queued_at",
        "received_at",
    )


def validate_outcomes(upgraded: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (first failing check), ``accepted`` and the typed ``visit_day``.

    An empty rep id is accepted; reps and retailers are not checked against other tables.
    """
    day = strict_iso_date("visit_date")
    reason = (
        F.when(F.col("rep_id").isNull(), "missing_rep")
        .when(F.col("retailer_id").isNull(), "missing_retailer")
        .when(_blank("visit_date"), "missing_date")
        .when(~F.coalesce(F.col("outcome").isin(*VALID_OUTCOMES), F.lit(False)), "bad_outcome")
        .when(day.isNull(), "bad_date")
    )
    return (
        upgraded.withColumn("reject_reason", reason)
        .withColumn("accepted", F.col("reject_reason").isNull())
        .withColumn("visit_day", F.when(F.col("accepted"), day))
    )


LOG_ORDER = ["received_at", "rep_id", "retailer_id", "visit_date", "outcome", "sku_discussed", "notes"]


def log_records(validated: DataFrame, first_id: int = 1) -> DataFrame:
    """Accepted records shaped as log rows, numbered from ``first_id`` in arrival order."""
    accepted = validated.where(F.col("accepted")).select(
        "received_at",
        "rep_id",
        "retailer_id",
        F.col("visit_day").alias("visit_date"),
        "outcome",
        "sku_discussed",
        "notes",
        utc_timestamp("offline_queued_at").alias("offline_queued_at"),
        F.col("received_at").alias("synced_at"),
    )
    numbered = with_positions(accepted, [F.col(c).asc_nulls_first() for c in LOG_ORDER], "id", first_id)
    return numbered.select(*LOG_COLUMNS)


def outcome_log(events: DataFrame) -> DataFrame:
    """The log that one batch of all ``events`` gives when appended to an empty log."""
    return log_records(validate_outcomes(upgrade_outcomes(events)))


def rejected(validated: DataFrame) -> DataFrame:
    """The quarantine: rejected records with their reason."""
    return validated.where(~F.col("accepted")).drop("accepted", "visit_day")


class OutcomeLog:
    """An append-only outcome log in a folder, safe to replay. One writer at a time.

    Each attempt at a batch writes its rows to a new ``attempt=<name>`` folder and is then committed by a marker row
    naming the attempt; readers open the folders of committed attempts only. Replaying a committed batch appends
    nothing; an attempt that stopped before its marker is never read, and the retry writes a new attempt beside it.

    ``compact`` merges all committed folders into one and starts a new generation of markers that points there, so
    readers open one folder for all old batches. Nothing is ever rewritten: until the new generation is opened,
    readers follow the one before.
    """

    COMMITS = "batch_id long, attempt string, last_id long, rows long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.data, self.quarantine = f"{self.folder}/data", f"{self.folder}/quarantine"

    def _generation(self) -> int | None:
        """The newest generation of markers that was opened."""
        try:
            return self.spark.read.text(f"{self.folder}/_commits/*/_OPEN").agg(F.max(F.col("value").cast("int"))).first()[0]
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":  # nothing committed yet
                return None
            raise

    def _markers(self, generation: int) -> str:
        return f"{self.folder}/_commits/gen={generation}"

    def _open(self, generation: int) -> None:
        self.spark.createDataFrame([(str(generation),)], "value string").coalesce(1).write.text(f"{self._markers(generation)}/_OPEN")

    def _committed(self) -> DataFrame | None:
        generation = self._generation()
        return None if generation is None else self.spark.read.schema(self.COMMITS).parquet(self._markers(generation))

    def next_id(self, batch_id: int) -> tuple[int, bool]:
        """The first id of the next batch, and whether ``batch_id`` is already committed."""
        commits = self._committed()
        if commits is None:
            return 1, False
        summary = commits.agg(F.max("last_id"), F.count_if(F.col("batch_id") == batch_id)).first()
        return (summary[0] or 0) + 1, summary[1] > 0

    def append(self, events: DataFrame, batch_id: int) -> int:
        """Upgrade, validate and append one batch of raw events; returns rows appended."""
        first_id, done = self.next_id(batch_id)
        if done:
            return 0
        attempt = unique_name()
        validated = validate_outcomes(upgrade_outcomes(events)).persist()
        rejected(validated).write.parquet(f"{self.quarantine}/attempt={attempt}")
        records = log_records(validated, first_id).persist()
        records.write.parquet(f"{self.data}/attempt={attempt}")
        stats = records.agg(F.count(F.lit(1)), F.max("id")).first()
        rows, last_id = stats[0], (stats[1] if stats[1] is not None else first_id - 1)
        generation = self._generation()
        if generation is None:
            generation = 0
            self._open(generation)
        marker = self.spark.createDataFrame([(batch_id, attempt, last_id, rows)], self.COMMITS)
        marker.coalesce(1).write.mode("append").parquet(self._markers(generation))
        validated.unpersist()
        records.unpersist()
        return rows

    def compact(self) -> None:
        """Merge the folders of all committed batches into one. Ids, rows and committed batches stay as they are."""
        generation = self._generation()
        if generation is None:
            return
        attempt = unique_name()
        self.read().hint("rebalance").write.parquet(f"{self.data}/attempt={attempt}")
        self.read_quarantine().hint("rebalance").write.parquet(f"{self.quarantine}/attempt={attempt}")
        markers = self._committed().withColumn("attempt", F.lit(attempt))
        markers.coalesce(1).write.mode("append").parquet(self._markers(generation + 1))
        self._open(generation + 1)

    def _attempts(self, folder: str, schema: StructType) -> DataFrame:
        commits = self._committed()
        attempts = [] if commits is None else [r.attempt for r in commits.select("attempt").distinct().collect()]  # batches since compaction
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/attempt={a}" for a in sorted(attempts)])

    def read(self) -> DataFrame:
        """Committed log rows."""
        return self._attempts(self.data, OUTCOME_LOG)

    def read_quarantine(self) -> DataFrame:
        """Rejected records of committed batches, with their reason."""
        return self._attempts(self.quarantine, QUARANTINE)


def retailer_beliefs(log: DataFrame, prior_alpha: float = 1.0, prior_beta: float = 1.0) -> DataFrame:
    """Beta belief per retailer that a visit converts.

    Updates are summed in whole hundredths, so the result does not depend on record order and
    ``samples`` (the whole part of the added weight) is exact.
    """
    return belief_columns(belief_sums(log), prior_alpha, prior_beta)


def belief_sums(log: DataFrame) -> DataFrame:
    """Per retailer, the summed alpha and beta updates in hundredths."""
    a = F.create_map(*[x for k, (al, _) in OUTCOME_UPDATES.items() for x in (F.lit(k), F.lit(int(round(al * 100))))])
    b = F.create_map(*[x for k, (_, be) in OUTCOME_UPDATES.items() for x in (F.lit(k), F.lit(int(round(be * 100))))])
    return log.groupBy("retailer_id").agg(
        F.sum(F.coalesce(F.try_element_at(a, F.col("outcome")), F.lit(0))).alias("alpha_h"),
        F.sum(F.coalesce(F.try_element_at(b, F.col("outcome")), F.lit(0))).alias("beta_h"),
    )


def belief_columns(sums: DataFrame, prior_alpha: float = 1.0, prior_beta: float = 1.0) -> DataFrame:
    alpha = (F.col("alpha_h") + int(round(prior_alpha * 100))) / 100.0
    beta = (F.col("beta_h") + int(round(prior_beta * 100))) / 100.0
    return sums.select(
        "retailer_id",
        alpha.alias("alpha"),
        beta.alias("beta"),
        (alpha / (alpha + beta)).alias("posterior_mean"),
        F.floor((F.col("alpha_h") + F.col("beta_h")) / 100).cast("long").alias("samples"),
    )


def top_beliefs(beliefs: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("posterior_mean").desc(), F.col("retailer_id")]
    return beliefs.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "retailer_id", "posterior_mean", "samples"
    )


def recent_outcomes(log: DataFrame, limit: int = 100) -> DataFrame:
    """Each rep's latest records by id, newest first, positions 1 to ``limit``."""
    newest = Window.partitionBy("rep_id").orderBy(F.col("id").desc())
    return (
        log.withColumn("position", F.row_number().over(newest))
        .where(F.col("position") <= limit)
        .select("rep_id", "position", "id", "retailer_id", "visit_date", "outcome")
    )


def acceptance_rate(log: DataFrame) -> DataFrame:
    """Share of each rep's logged visits that ended in an order."""
    return (
        log.groupBy("rep_id")
        .agg(F.count(F.lit(1)).alias("outcomes"), F.count_if(F.col("outcome") == "order_placed").alias("orders"))
        .withColumn("acceptance_rate", F.col("orders") / F.col("outcomes"))
    )


# Reference SQL (DuckDB) stating what the functions above return.

UPGRADE_OUTCOMES_SQL = """
SELECT rep_id, retailer_id,
       CASE WHEN visit_date IS NULL OR visit_date = '' THEN date ELSE visit_date END AS visit_date,
       CASE WHEN outcome = 'needs_followup' THEN 'follow_up' ELSE outcome END AS outcome,
       CASE WHEN sku_discussed IS NULL OR sku_discussed = '' THEN recommended_sku ELSE sku_discussed END AS sku_discussed,
       notes, offline_queued_at, timezone('UTC', received_at) AS received_at
FROM outcome_events
"""

VALIDATED_OUTCOMES_SQL = f"""
WITH u AS ({UPGRADE_OUTCOMES_SQL}),
r AS (
  SELECT u.*,
         CASE WHEN regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN rep_id IS NULL THEN 'missing_rep'
              WHEN retailer_id IS NULL THEN 'missing_retailer'
              WHEN visit_date IS NULL OR visit_date = '' THEN 'missing_date'
              WHEN outcome IS NULL OR outcome NOT IN ('order_placed', 'discussed_only', 'no_interest', 'follow_up')
                THEN 'bad_outcome'
              WHEN regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') IS NOT TRUE
                OR try_strptime(visit_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
         END AS reject_reason
  FROM u
)
SELECT r.*, reject_reason IS NULL AS accepted, CASE WHEN reject_reason IS NULL THEN day END AS visit_day FROM r
"""

VALIDATE_OUTCOMES_SQL = f"""
SELECT rep_id, retailer_id, visit_date, outcome, received_at, accepted, reject_reason, visit_day
FROM ({VALIDATED_OUTCOMES_SQL})
"""

OUTCOME_LOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at NULLS FIRST, rep_id NULLS FIRST, retailer_id NULLS FIRST,
                               visit_day NULLS FIRST, outcome NULLS FIRST, sku_discussed NULLS FIRST,
                               notes NULLS FIRST) AS BIGINT) AS id,
       rep_id, retailer_id, visit_day AS visit_date, outcome, sku_discussed, notes,
       timezone('UTC', try_cast(CASE WHEN regexp_matches(offline_queued_at, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                                     THEN offline_queued_at ELSE offline_queued_at || 'Z' END AS TIMESTAMPTZ))
         AS offline_queued_at,
       received_at AS synced_at
FROM ({VALIDATED_OUTCOMES_SQL})
WHERE accepted
"""

RETAILER_BELIEFS_SQL = f"""
SELECT retailer_id, (100 + a) / 100.0 AS alpha, (100 + b) / 100.0 AS beta,
       ((100 + a) / 100.0) / (((100 + a) / 100.0) + ((100 + b) / 100.0)) AS posterior_mean,
       CAST((a + b) // 100 AS BIGINT) AS samples
FROM (
  SELECT retailer_id,
         sum(CASE outcome WHEN 'order_placed' THEN 100 WHEN 'discussed_only' THEN 25 WHEN 'follow_up' THEN 10 ELSE 0 END) AS a,
         sum(CASE outcome WHEN 'discussed_only' THEN 25 WHEN 'no_interest' THEN 100 ELSE 0 END) AS b
  FROM ({OUTCOME_LOG_SQL}) GROUP BY retailer_id
)
"""

TOP_BELIEFS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posterior_mean DESC, retailer_id) AS INTEGER) AS position,
       retailer_id, posterior_mean, samples
FROM ({RETAILER_BELIEFS_SQL})
QUALIFY position <= 10
"""

RECENT_OUTCOMES_SQL = f"""
SELECT rep_id, position, id, retailer_id, visit_date, outcome FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY rep_id ORDER BY id DESC) AS INTEGER) AS position
  FROM ({OUTCOME_LOG_SQL})
) WHERE position <= 100
"""

ACCEPTANCE_RATE_SQL = f"""
SELECT rep_id, count(*) AS outcomes, count(*) FILTER (WHERE outcome = 'order_placed') AS orders,
       count(*) FILTER (WHERE outcome = 'order_placed') / count(*) AS acceptance_rate
FROM ({OUTCOME_LOG_SQL}) GROUP BY rep_id
"""
