"""What came of campaigns and recommendations: response by campaign, uptake by rep, scorecards by district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.dates import week_ending
from fieldcast.operators.lookup import lookup_join, weeks_literal
from fieldcast.plans.alerts import ALL_ALERTS_SQL
from fieldcast.plans.outcomes import OUTCOME_LOG_SQL
from fieldcast.plans.scoring import KEY, RANK_RETAILERS_SQL, RECOMMEND_SKU_SQL, SIGNALS_SQL


def _days_from(first: Column) -> Column:
    """The seven days from ``first``, one row each."""
    return F.explode(F.sequence(first, F.date_add(first, 6))).alias("day")


def campaign_response(funnel: DataFrame, messages: DataFrame, catalogue: DataFrame, pos: DataFrame) -> DataFrame:
    """Per campaign and week: its online funnel, messages to growers and shop sales of its product.

    Rows that repeat a campaign and week are copies. Messages and sales are summed by day before they meet
    the campaigns' weeks. Campaigns for the same product and crop each show the same messages and sales.
    """
    week = ["campaign_product", "week_start_date"]
    campaigns = funnel.dropDuplicates(["campaign_id", "week_start_date"])
    sent = messages.groupBy("campaign_product", "campaign_crop", F.col("message_sent_date").alias("day")).agg(
        F.count(F.lit(1)).alias("messages_sent"),
        *[F.count_if(F.col(f"{c}_status")).alias(c) for c in ("delivered", "opened", "clicked")],
    )
    counts = ["messages_sent", "delivered", "opened", "clicked"]
    by_crop = campaigns.select(*week, "campaign_crop").distinct().select("*", _days_from(F.col("week_start_date")))
    reached = by_crop.join(sent, ["campaign_product", "campaign_crop", "day"]).groupBy(*week, "campaign_crop").agg(
        *[F.sum(c).alias(c) for c in counts]
    )
    sold = lookup_join(
        pos.groupBy("sku_id", F.col("transaction_date").alias("day")).agg(F.sum("sku_qty").alias("units")),
        catalogue.select("sku_id", F.col("sku_name").alias("campaign_product")), "sku_id", how="inner",
    )
    by_product = campaigns.select(*week).distinct().select("*", _days_from(F.col("week_start_date")))
    sales = by_product.join(sold, ["campaign_product", "day"]).groupBy(*week).agg(F.sum("units").alias("units_sold"))
    visits, leads = F.col("landing_page_visits"), F.col("lead_form_submission")
    return campaigns.join(reached, [*week, "campaign_crop"], "left").join(sales, week, "left").select(
        "campaign_id", "week_start_date", "campaign_product", "campaign_crop",
        F.col("social_post_impression").alias("impressions"), visits.alias("landing_visits"), leads.alias("leads"),
        F.when(visits != 0, leads / visits).alias("lead_rate"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in [*counts, "units_sold"]],
    )


def recommendation_uptake(ranked: DataFrame, log: DataFrame) -> DataFrame:
    """Per rep and week: recommended retailers, those visited in the next seven days, and those that ordered the SKU.

    ``ranked`` has the ranked retailers with their recommended SKU. An order counts if the logged SKU is the
    recommended one by id or by name. Logged visits are reduced to distinct facts and dealt to the seven weeks
    that they can follow, so that both sides meet on equal keys.
    """
    recommended = ranked.select("rep_id", *KEY, "recommended_sku_id", "recommended_sku")
    ordered = F.when(F.col("outcome") == "order_placed", F.col("sku_discussed")).alias("ordered")
    visits = log.select("rep_id", "retailer_id", "visit_date", ordered).distinct().select(
        "rep_id", "retailer_id", "ordered", _days_from(F.date_sub("visit_date", 7)).alias("week_end_date")
    )
    right_sku = (F.col("ordered") == F.col("recommended_sku_id")) | (F.col("ordered") == F.col("recommended_sku"))
    each = (
        recommended.join(visits.withColumn("visited", F.lit(True)), ["rep_id", *KEY], "left")
        .groupBy("rep_id", *KEY)
        .agg(F.max("visited").alias("visited"), F.max(right_sku).alias("accepted"))
    )
    return (
        each.groupBy("rep_id", "week_end_date")
        .agg(
            F.count(F.lit(1)).alias("recommended"),
            F.count_if("visited").alias("visited"),
            F.count_if("accepted").alias("accepted"),
        )
        .withColumn("visit_rate", F.col("visited") / F.col("recommended"))
        .withColumn("uptake_rate", F.col("accepted") / F.col("recommended"))
    )


SCORECARD_COUNTS = ["alerts", "critical_alerts", "high_priority", "covered", "field_days", "field_revenue", "outcomes", "orders"]


def regional_scorecard(
    alerts: DataFrame, scores: DataFrame, retailers: DataFrame, visits: DataFrame, pos: DataFrame, log: DataFrame, weeks: list
) -> DataFrame:
    """Per district and snapshot week: alerts, coverage of high-priority retailers, revenue per field day, and orders.

    Every figure is summed by district and week on its own; the parts are then stacked and summed once.
    """
    place = ["district", "week_end_date"]
    located = retailers.where(F.col("district").isNotNull()).select("retailer_id", "district", "tehsil")
    grid = located.select("district").distinct().select("district", F.explode(weeks_literal(weeks)).alias("week_end_date"))

    raised = alerts.groupBy(*place).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("severity") >= 0.6).alias("critical_alerts")
    )
    days = visits.where(F.col("visit_tehsil").isNotNull() & F.col("visit_date").isNotNull()).select(
        F.col("visit_tehsil").alias("tehsil"), "visit_date", "rep_id", week_ending("visit_date").alias("week_end_date")
    ).distinct()
    followed = days.select("tehsil", F.date_sub("week_end_date", 7).alias("week_end_date"), F.lit(True).alias("followed")).distinct()
    high = lookup_join(scores.where("score > 0.6").select(*KEY), located, "retailer_id", how="inner")
    covered = high.join(followed, ["tehsil", "week_end_date"], "left").groupBy(*place).agg(
        F.count(F.lit(1)).alias("high_priority"), F.count_if("followed").alias("covered")
    )
    worked = days.join(located.select("district", "tehsil").distinct(), "tehsil").groupBy(*place).agg(
        F.count_distinct("rep_id", "visit_date").alias("field_days")
    )
    takings = pos.groupBy("retailer_id", F.col("transaction_date").alias("visit_date")).agg(
        F.sum(F.col("sku_qty") * F.col("sku_price")).alias("revenue")
    )
    visited_days = days.select("tehsil", "visit_date", "week_end_date").distinct()
    earned = lookup_join(takings, located, "retailer_id", how="inner").join(visited_days, ["tehsil", "visit_date"]).groupBy(
        *place
    ).agg(F.sum("revenue").alias("field_revenue"))
    logged = lookup_join(
        log.select("retailer_id", "outcome", week_ending("visit_date").alias("week_end_date")), located, "retailer_id", how="inner"
    ).groupBy(*place).agg(
        F.count(F.lit(1)).alias("outcomes"), F.count_if(F.col("outcome") == "order_placed").alias("orders")
    )

    stacked = grid.withColumn("listed", F.lit(True))
    for part in (raised, covered, worked, earned, logged):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SCORECARD_COUNTS]
    cards = stacked.groupBy(*place).agg(F.max("listed").alias("listed"), *sums).where("listed")
    rate = F.when(F.col("field_days") > 0, F.col("field_revenue") / F.col("field_days")).alias("revenue_per_field_day")
    return cards.select(*place, *SCORECARD_COUNTS[:6], rate, "outcomes", "orders")


def score_option_effects(default: DataFrame, corrected: DataFrame) -> DataFrame:
    """Scores and ranks of every retailer and week under two sets of rules.

    Both sides are scored retailer-weeks. The rank is the place among all of the rep's retailers that week,
    by rounded score and then retailer; retailers without a rep have none.
    """
    both = default.select(*KEY, "rep_id", F.col("score").alias("score_default"), F.col("score_4").alias("a")).join(
        corrected.select(*KEY, F.col("score").alias("score_corrected"), F.col("score_4").alias("b")), KEY
    )
    alone = F.when(F.col("rep_id").isNull(), F.col("retailer_id"))  # so that they don't all meet in one task

    def rank(score: str) -> Column:
        order = Window.partitionBy("week_end_date", "rep_id", alone).orderBy(F.col(score).desc(), "retailer_id")
        return F.when(F.col("rep_id").isNotNull(), F.row_number().over(order))

    return both.select(
        *KEY, "rep_id", "score_default", "score_corrected", rank("a").alias("rank_default"), rank("b").alias("rank_corrected")
    )


# Reference SQL (DuckDB) stating what the functions above return.

CAMPAIGN_RESPONSE_SQL = """
WITH f AS (SELECT DISTINCT ON (campaign_id, week_start_date) * FROM funnel)
SELECT campaign_id, week_start_date, campaign_product, campaign_crop, social_post_impression AS impressions,
       landing_page_visits AS landing_visits, lead_form_submission AS leads,
       CASE WHEN landing_page_visits <> 0 THEN lead_form_submission / landing_page_visits END AS lead_rate,
       m.messages_sent, m.delivered, m.opened, m.clicked,
       coalesce((SELECT sum(p.sku_qty) FROM pos p JOIN catalogue c USING (sku_id)
                 WHERE c.sku_name = f.campaign_product
                   AND p.transaction_date BETWEEN f.week_start_date AND f.week_start_date + 6), 0) AS units_sold
FROM f, LATERAL (
  SELECT count(*) AS messages_sent, count(*) FILTER (WHERE delivered_status) AS delivered,
         count(*) FILTER (WHERE opened_status) AS opened, count(*) FILTER (WHERE clicked_status) AS clicked
  FROM messages s
  WHERE s.campaign_product = f.campaign_product AND s.campaign_crop = f.campaign_crop
    AND s.message_sent_date BETWEEN f.week_start_date AND f.week_start_date + 6) m
"""

RECOMMENDATION_UPTAKE_SQL = f"""
WITH r AS (SELECT * FROM ({RANK_RETAILERS_SQL}) JOIN ({RECOMMEND_SKU_SQL}) USING (retailer_id, week_end_date)),
log AS ({OUTCOME_LOG_SQL}),
m AS (
  SELECT r.rep_id, r.week_end_date, r.retailer_id, count(l.rep_id) > 0 AS visited,
         coalesce(bool_or(l.outcome = 'order_placed' AND l.sku_discussed IN (r.recommended_sku_id, r.recommended_sku)), false)
           AS accepted
  FROM r LEFT JOIN log l ON l.rep_id = r.rep_id AND l.retailer_id = r.retailer_id
    AND l.visit_date > r.week_end_date AND l.visit_date <= r.week_end_date + 7
  GROUP BY 1, 2, 3
)
SELECT rep_id, week_end_date, count(*) AS recommended, count(*) FILTER (WHERE visited) AS visited,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE visited) / count(*) AS visit_rate,
       count(*) FILTER (WHERE accepted) / count(*) AS uptake_rate
FROM m GROUP BY 1, 2
"""

REGIONAL_SCORECARD_SQL = f"""
WITH grid AS (
  SELECT * FROM (SELECT DISTINCT district FROM retailers WHERE district IS NOT NULL), (SELECT DISTINCT week_end_date FROM inventory)
),
a AS (SELECT district, week_end_date, count(*) AS alerts, count(*) FILTER (WHERE severity >= 0.6) AS critical_alerts
      FROM ({ALL_ALERTS_SQL}) GROUP BY 1, 2),
h AS (
  SELECT r.district, s.week_end_date, count(*) AS high_priority,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM visits v WHERE v.visit_tehsil = r.tehsil
           AND v.visit_date > s.week_end_date AND v.visit_date <= s.week_end_date + 7)) AS covered
  FROM ({SIGNALS_SQL}) s JOIN retailers r ON r.retailer_id = s.retailer_id WHERE s.score > 0.6 GROUP BY 1, 2
),
d AS (
  SELECT g.district, g.week_end_date, count(DISTINCT (v.rep_id, v.visit_date)) AS field_days
  FROM grid g JOIN (SELECT DISTINCT district, tehsil FROM retailers) r USING (district)
  JOIN visits v ON v.visit_tehsil = r.tehsil AND v.visit_date > g.week_end_date - 7 AND v.visit_date <= g.week_end_date
  GROUP BY 1, 2
),
m AS (
  SELECT g.district, g.week_end_date, sum(p.sku_qty * p.sku_price) AS field_revenue
  FROM grid g JOIN retailers r USING (district)
  JOIN pos p ON p.retailer_id = r.retailer_id AND p.transaction_date > g.week_end_date - 7 AND p.transaction_date <= g.week_end_date
  WHERE (r.tehsil, p.transaction_date) IN (SELECT (visit_tehsil, visit_date) FROM visits WHERE visit_tehsil IS NOT NULL)
  GROUP BY 1, 2
),
o AS (
  SELECT g.district, g.week_end_date, count(*) AS outcomes, count(*) FILTER (WHERE l.outcome = 'order_placed') AS orders
  FROM grid g JOIN retailers r USING (district) JOIN ({OUTCOME_LOG_SQL}) l ON l.retailer_id = r.retailer_id
    AND l.visit_date > g.week_end_date - 7 AND l.visit_date <= g.week_end_date
  GROUP BY 1, 2
)
SELECT district, week_end_date, coalesce(alerts, 0) AS alerts, coalesce(critical_alerts, 0) AS critical_alerts,
       coalesce(high_priority, 0) AS high_priority, coalesce(covered, 0) AS covered, coalesce(field_days, 0) AS field_days,
       coalesce(field_revenue, 0.0) AS field_revenue,
       CASE WHEN field_days > 0 THEN coalesce(field_revenue, 0.0) / field_days END AS revenue_per_field_day,
       coalesce(outcomes, 0) AS outcomes, coalesce(orders, 0) AS orders
FROM grid LEFT JOIN a USING (district, week_end_date) LEFT JOIN h USING (district, week_end_date)
LEFT JOIN d USING (district, week_end_date) LEFT JOIN m USING (district, week_end_date) LEFT JOIN o USING (district, week_end_date)
"""
