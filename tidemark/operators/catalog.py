"""Catalog of the fields in event documents, whatever their depth."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.selection import same

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
FIELDS = T.ArrayType(T.StructType().add("path", "string").add("types", T.ArrayType(T.StringType())).add("filled", "boolean"))


def fields(document: str | None, root: str) -> dict[str, set[str]]:
    """Every path below ``root`` in a JSON text, and the types of the values there."""
    found: dict[str, set[str]] = {}
    waiting = [(root, json.loads(document))] if document else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{name}", item) for name, item in value.items()]
        else:
            below = [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
        for place, item in below:
            found.setdefault(place, set()).add(TYPES[type(item)])
        waiting += below
    return found


@F.pandas_udf(FIELDS)
def _fields(properties: pd.Series, context: pd.Series) -> pd.Series:
    def both(p: str | None, c: str | None) -> list[tuple]:
        found = fields(p, "properties") | fields(c, "context")
        return [(path, sorted(types), types != {"null"}) for path, types in found.items()]

    return pd.Series([both(*row) for row in zip(properties, context)])


def event_field_catalog(clean: DataFrame) -> DataFrame:
    """JSON types, filled events and first and last sighting of every path, per event type and name.

    Members of an object add ``.name`` to a path, items of a list add ``[]``.
    """
    keys = ["event_type", "event_name"]
    found = clean.select(*keys, "event_ts", F.explode(_fields("properties", "context")).alias("f")).groupBy(
        *keys, "f.path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("f.types")))).alias("types"),
        F.count_if("f.filled").alias("events"), F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"))
    totals = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    return found.alias("f").join(totals.alias("t"), same(keys, "f", "t")).select(
        *(f"f.{k}" for k in keys), "path", "types", "events", (F.col("events") / F.col("total")).alias("fill"),
        "first_seen", "last_seen")
