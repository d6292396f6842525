"""Strict checks of JSON text, as column expressions.

Spark's JSON functions accept single quotes and ignore what follows the first value. These checks don't.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_type(text: Column) -> Column:
    """The type of the one JSON value in ``text``, as ``schema_of_variant`` names it; null for anything else."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, F.schema_of_variant(F.try_parse_json(text)))


def is_string_list(text: Column) -> Column:
    """Whether ``text`` is a JSON array of strings; nulls in it and an empty array count. False for null."""
    return F.coalesce(json_type(text).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))


def is_object(text: Column) -> Column:
    """Whether ``text`` is a JSON object, ``{}`` included. False for null."""
    return F.coalesce(json_type(text).startswith("OBJECT"), F.lit(False))
