"""Crop calendar decoding and crop-stage rules, as column expressions.

A grower's calendar is JSON text::

    {"crop": ..., "sowing": {"start", "end"}, "harvest": {"start", "end"},
     "stages": [{"stage", "approx"}, ...]}

with dates as ``YYYY-MM-DD``. Invalid dates (``2026-02-30``) count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldcast.config import OTHER_STAGE_URGENCY, STAGE_URGENCY
from fieldcast.functions.dates import strict_iso_date
from fieldcast.functions.json_text import is_object
from fieldcast.sources.schemas import CROP_CALENDAR


def decode_calendar(text: Column) -> Column:
    """The calendar as a struct with typed dates, or null when the text is not a JSON object.

    Milestones keep their list position (``idx``, from 0) so that ties go to the first listed.
    """
    raw = F.from_json(text, CROP_CALENDAR)
    milestones = F.transform(
        raw["stages"],
        lambda m, i: F.struct(
            strict_iso_date(m["approx"]).alias("approx"), i.alias("idx"), m["stage"].alias("stage")
        ),
    )
    parsed = F.struct(
        raw["crop"].alias("crop"),
        strict_iso_date(raw["sowing"]["start"]).alias("sowing_start"),
        strict_iso_date(raw["sowing"]["end"]).alias("sowing_end"),
        strict_iso_date(raw["harvest"]["start"]).alias("harvest_start"),
        strict_iso_date(raw["harvest"]["end"]).alias("harvest_end"),
        milestones.alias("milestones"),
    )
    return F.when(is_object(text), parsed)


def stage_on(calendar: Column, day: Column) -> Column:
    """Crop stage on ``day`` for a decoded calendar: the first rule that applies wins.

    No calendar: ``unknown``; before sowing starts: ``pre_sowing``; until sowing ends:
    ``sowing``; after harvest ends: ``post_harvest``; from harvest start: ``harvest``; else the
    latest milestone on or before the day (equal dates: first listed), else the first listed
    dated milestone, else ``vegetative``. Rules whose date is missing are skipped.
    """
    dated = F.filter(calendar["milestones"], lambda m: m["approx"].isNotNull())
    # Latest date first, then smallest list position: maximise (approx, -idx).
    reached = F.filter(dated, lambda m: m["approx"] <= day)
    latest = F.array_max(F.transform(reached, lambda m: F.struct(m["approx"], -m["idx"], m["stage"].alias("stage"))))
    first_listed = F.try_element_at(dated, F.lit(1))
    return (
        F.when(calendar.isNull(), F.lit("unknown"))
        .when(day < calendar["sowing_start"], F.lit("pre_sowing"))
        .when(day <= calendar["sowing_end"], F.lit("sowing"))
        .when(day > calendar["harvest_end"], F.lit("post_harvest"))
        .when(day >= calendar["harvest_start"], F.lit("harvest"))
        .when(latest.isNotNull(), latest["stage"])
        .when(first_listed.isNotNull(), first_listed["stage"])
        .otherwise(F.lit("vegetative"))
    )


def stage_urgency_tenths(stage: Column) -> Column:
    """Stage urgency in whole tenths, so that sums and means are exact."""
    table = F.create_map(*[x for k, v in STAGE_URGENCY.items() for x in (F.lit(k), F.lit(int(round(v * 10))))])
    return F.coalesce(F.try_element_at(table, stage), F.lit(int(round(OTHER_STAGE_URGENCY * 10))))


def stage_urgency(stage: Column) -> Column:
    return stage_urgency_tenths(stage) / F.lit(10.0)
