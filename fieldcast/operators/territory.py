"""Retailer and rep geography."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions.json_text import is_string_list


def territory_owner(reps: DataFrame) -> DataFrame:
    """One rep per territory: the smallest ``rep_id`` and its territory name."""
    return (
        reps.groupBy("territory_id")
        .agg(F.min(F.struct("rep_id", "territory_name")).alias("_owner"))
        .select("territory_id", "_owner.rep_id", "_owner.territory_name")
    )


def retailer_dimension(retailers: DataFrame, reps: DataFrame) -> DataFrame:
    """Retailers with the owning rep and territory name; one row per retailer.

    A territory with several reps goes to the smallest rep id; one without a rep gives nulls.
    Both sides are dimension tables, joined on the territory (one row per territory on the right).
    """
    return retailers.join(territory_owner(reps), "territory_id", "left").select(
        "retailer_id", "territory_id", "state", "district", "tehsil", "rep_id", "territory_name"
    )


def tehsil_list(text: str):
    """A JSON list of tehsil names as an array of strings; null when it is not a JSON array of strings."""
    return F.when(is_string_list(F.col(text)), F.from_json(text, "array<string>"))


def territory_tehsils(reps: DataFrame) -> DataFrame:
    """One row per rep and distinct tehsil of its JSON tehsil list; undecodable lists give no rows."""
    return (
        reps.select("rep_id", "territory_id", F.explode(tehsil_list("tehsil_list")).alias("tehsil"))
        .where(F.col("tehsil").isNotNull())
        .distinct()
    )


# Reference SQL (DuckDB) stating what the functions above return.

RETAILER_DIMENSION_SQL = """
WITH owner AS (
  SELECT territory_id, min(rep_id) AS rep_id, arg_min(territory_name, rep_id) AS territory_name
  FROM reps GROUP BY territory_id
)
SELECT r.retailer_id, r.territory_id, r.state, r.district, r.tehsil, o.rep_id, o.territory_name
FROM retailers r LEFT JOIN owner o ON r.territory_id = o.territory_id
"""

TERRITORY_TEHSILS_SQL = """
SELECT DISTINCT rep_id, territory_id, tehsil
FROM (
  SELECT rep_id, territory_id, unnest(from_json(tehsil_list, '["VARCHAR"]')) AS tehsil
  FROM (
    SELECT * FROM reps
    WHERE CASE WHEN json_valid(tehsil_list) THEN json_type(tehsil_list) = 'ARRAY' ELSE false END
  )
)
WHERE tehsil IS NOT NULL
"""
