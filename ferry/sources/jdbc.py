"""Tables in another database, read over JDBC by parallel key-modulo readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.identifiers import col
from ferry.sources.tables import UnknownTable


def modulo_predicates(key_sql: str, parts: int) -> list[str]:
    """One WHERE clause per part; together they cover every row exactly once.

    The remainder is made non-negative so negative keys land in 0..parts-1,
    and rows with a NULL key go to the first reader.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    if parts == 1:
        return ["1=1"]
    preds = [f"MOD(MOD({key_sql}, {parts}) + {parts}, {parts}) = {p}" for p in range(parts)]
    preds[0] = f"({preds[0]} OR {key_sql} IS NULL)"
    return preds


class ForeignTables:
    """Tables of another database, as sources of copies.

    ``keys`` names the tables that may be copied and the key by whose remainder
    ``parts`` readers share each of them (None: one reader). Conditions and marks
    on a copy are pushed to the database where its dialect allows.
    """

    def __init__(self, spark: SparkSession, url: str, keys: dict[str, str | None], parts: int = 1,
                 properties: dict | None = None, quote_char: str = '"'):
        self.spark = spark
        self.url = url
        self.keys = keys
        self.parts = parts
        self.properties = dict(properties or {})
        self.quote_char = quote_char

    def exists(self, name: str) -> bool:
        return name in self.keys

    def predicates(self, name: str) -> list[str]:
        """The WHERE clause of each reader of a table."""
        key = self.keys[name]
        return modulo_predicates(f"{self.quote_char}{key}{self.quote_char}", self.parts if key else 1)

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise UnknownTable(f"no table named {name!r} at {self.url}")
        return self.spark.read.jdbc(self.url, name, predicates=self.predicates(name), properties=self.properties)


def scan_foreign(spark: SparkSession, url: str, table: str, key: str, parts: int,
                 properties: dict | None = None, quote_char: str = '"') -> DataFrame:
    """Read ``table`` through ``parts`` JDBC readers, one per key-modulo part.

    Each reader pushes its own remainder predicate to the remote database, so
    the parts run as parallel Spark tasks and return disjoint row sets. The
    result carries the ``part`` each row came from.
    """
    key_sql = f"{quote_char}{key}{quote_char}"
    df = spark.read.jdbc(url, table, predicates=modulo_predicates(key_sql, parts),
                         properties=dict(properties or {}))
    return df.withColumn("part", F.pmod(col(key), F.lit(parts)).cast("int"))
