"""Places of regular-expression matches, as column expressions that stay near linear in the length of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1024  # code points


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], nothing: Column) -> Column:
    """For each place of an array, all elements up to there combined. ``nothing`` combined with an element leaves it.

    Each pass adds to every element what stands 1, 2, 4, ... places before it, so that no array is copied once for
    each element.
    """

    def add(done: Column, step: Column) -> Column:
        before = F.concat(F.array_repeat(nothing, step), F.slice(done, F.lit(1), F.size(done) - step))
        return F.zip_with(before, done, combine)

    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values).cast("double"))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    steps = F.filter(steps, lambda step: step < F.size(values))
    return F.when(F.size(values) > 1, F.aggregate(steps, values, add)).otherwise(values)


def matches(text: Column, pattern: str | Column) -> Column:
    """Every match of ``pattern`` from the left, without overlaps: array of (start, end, found, before).

    Places count code points from 0, the end is exclusive. ``before`` is the text between the match
    and the one before it. The pattern must not match an empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["found"])), lambda a, b: a + b, F.lit(0))
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found"), p["before"].alias("before"),
        ))

    return bound(F.filter(parts, lambda p: p["found"].isNotNull()), placed)


def chunks(text: Column) -> Column:
    """``text`` in pieces of 1,024 code points, from which ``part`` takes any part without counting from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def part(chunks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end`` (exclusive), which may lie beyond the last code point."""
    first = F.floor(start / CHUNK).cast("int")
    joined = F.array_join(F.slice(chunks, first + 1, F.greatest(F.ceil(end / CHUNK).cast("int") - first, F.lit(0))), "")
    return F.substr(joined, (start - first * CHUNK + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
