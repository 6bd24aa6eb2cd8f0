"""Appending to a table of the session's catalog, in place.

Such a table has no column that tells loads apart, and a crash can leave part of a batch in it.
So the range of keys that a load is about to append is written down first. When the same load is
tried again, the keys that the table already holds in that range are what the first attempt left,
and only the others are appended.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.identifiers import col
from ferry.sources.fs import path_exists, publish_text, read_text

LOAD = "_load"  # column that names the load which a row came in


class CatalogTarget:
    """An existing catalog table with a unique integer ``key``; ``notes`` is a folder for its attempts."""

    def __init__(self, spark: SparkSession, table: str, key: str, notes: str):
        self.spark, self.table, self.key, self.notes = spark, table, key, notes

    def _attempt(self, load: str) -> tuple[int, int] | None:
        """The lowest and the highest key of an earlier attempt at a load."""
        path = f"{self.notes}/{load}.json"
        return tuple(json.loads(read_text(self.spark, path))) if path_exists(self.spark, path) else None

    def _left_by(self, loads: list[str]):
        """True for rows that earlier attempts at ``loads`` may have left."""
        ranges = [r for r in map(self._attempt, loads) if r]
        found = F.lit(False)
        for low, high in ranges:
            found = found | col(self.key).between(low, high)
        return found

    def read(self, schema: T.StructType, without: list[str]) -> DataFrame:
        rows = self.spark.table(self.table).where(~self._left_by(without))
        return rows.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, which name their load, except those that an earlier attempt left here."""
        bounds = rows.groupBy(LOAD).agg(F.min(col(self.key)), F.max(col(self.key))).collect()  # one row for each part
        tried = [load for load, _, _ in bounds if self._attempt(load)]
        for load, low, high in bounds:
            if load not in tried:
                publish_text(self.spark, f"{self.notes}/{load}.json", json.dumps([low, high]))
        stored = self.spark.table(self.table)
        if tried:
            left = stored.where(self._left_by(tried)).select(col(self.key))
            rows = rows.join(left, self.key, "left_anti")
        rows.select(*(col(c) for c in stored.columns)).write.insertInto(self.table)
