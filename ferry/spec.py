"""Declared tables and transfer specs.

Both are small, bounded metadata (one entry per declared column or config
row), so they are read once on the driver and drive the plans that Spark
then runs over the data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "LONG": T.LongType(),
    "INT": T.IntegerType(),
    "INTEGER": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "SHORT": T.ShortType(),
    "TINYINT": T.ByteType(),
    "BYTE": T.ByteType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    # Declared timestamps are local wall-clock times with no zone.
    "TIMESTAMP": T.TimestampNTZType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "TIMESTAMP_LTZ": T.TimestampType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(),
    "BINARY": T.BinaryType(),
}
_DECIMAL = re.compile(r"^DECIMAL\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$", re.I)


def parse_type(ddl: str) -> T.DataType:
    """Spark type for a declared type written in Spark DDL."""
    text = ddl.strip()
    simple = _SIMPLE_TYPES.get(text.upper())
    if simple is not None:
        return simple
    m = _DECIMAL.match(text)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2) or 0))
    return T.DataType.fromDDL(text)


def type_name(dt: T.DataType) -> str:
    """Spark SQL spelling of a type, as column_catalog writes it."""
    return dt.simpleString().upper() if not isinstance(dt, T.DecimalType) else (
        f"DECIMAL({dt.precision},{dt.scale})"
    )


@dataclass(frozen=True)
class ColumnDecl:
    name: str
    data_type: str
    ordinal: int = 0
    not_null: bool = False
    is_key: bool = False
    char_max: int | None = None
    check_expr: str | None = None
    ref_table: str | None = None
    ref_column: str | None = None
    comment: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return parse_type(self.data_type)


@dataclass(frozen=True)
class TableDecl:
    name: str
    columns: tuple[ColumnDecl, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, True, {"comment": c.comment} if c.comment else {})
             for c in self.columns]
        )

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.is_key]

    def column(self, name: str) -> ColumnDecl | None:
        for c in self.columns:
            if c.name == name:
                return c
        return None

    @staticmethod
    def from_schema(name: str, schema: T.StructType) -> "TableDecl":
        cols = tuple(
            ColumnDecl(f.name, type_name(f.dataType), i + 1,
                       comment=(f.metadata or {}).get("comment"))
            for i, f in enumerate(schema.fields)
        )
        return TableDecl(name, cols)


class Catalog:
    """Declared schemas, looked up by table name without regard to case."""

    def __init__(self, tables: dict[str, TableDecl]):
        self._tables = {k.lower(): v for k, v in tables.items()}

    @staticmethod
    def from_dataframe(df: DataFrame) -> "Catalog":
        """Build from a column_catalog-shaped DataFrame (bounded metadata)."""
        cols = [c for c in ("table_name", "column_name", "ordinal", "data_type", "not_null",
                            "is_key", "char_max", "check_expr", "ref_table", "ref_column",
                            "comment") if c in df.columns]
        by_table: dict[str, list[ColumnDecl]] = {}
        for r in df.select(*cols).dropDuplicates(["table_name", "column_name"]).collect():
            d = r.asDict()
            by_table.setdefault(d["table_name"], []).append(ColumnDecl(
                name=d["column_name"], data_type=d["data_type"], ordinal=d.get("ordinal") or 0,
                not_null=bool(d.get("not_null")), is_key=bool(d.get("is_key")),
                char_max=d.get("char_max"), check_expr=d.get("check_expr"),
                ref_table=d.get("ref_table"), ref_column=d.get("ref_column"),
                comment=d.get("comment")))
        return Catalog({t: TableDecl(t, tuple(sorted(c, key=lambda x: x.ordinal)))
                        for t, c in by_table.items()})

    def get(self, name: str | None) -> TableDecl | None:
        return None if name is None else self._tables.get(name.lower())

    def __contains__(self, name: str) -> bool:
        return name is not None and name.lower() in self._tables

    def tables(self) -> list[TableDecl]:
        return list(self._tables.values())

    def referencing(self, table: str) -> list[tuple[str, ColumnDecl]]:
        """(table, column) pairs whose foreign key points at ``table``."""
        return [(t.name, c) for t in self._tables.values() for c in t.columns
                if c.ref_table is not None and c.ref_table.lower() == table.lower()]
