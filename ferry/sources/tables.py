"""Named tables: one Parquet dataset per name under a folder, or catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ferry.sources.fs import list_names, path_exists


class UnknownTable(LookupError):
    """A table name that resolves to nothing."""


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet`` (a file or a dataset folder).

    Names resolve exactly first, then without regard to case, as catalog names
    do. Reads are lazy, so filters and projections reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._names: dict[str, str] | None = None
        self._schemas: dict[str, StructType] = {}

    def _listing(self) -> dict[str, str]:
        if self._names is None:
            names: dict[str, str] = {}
            for entry in list_names(self.spark, self.folder):
                if entry.endswith(".parquet"):
                    names.setdefault(entry[: -len(".parquet")].lower(), entry[: -len(".parquet")])
            self._names = names
        return self._names

    def resolve(self, name: str) -> str | None:
        """Stored name for ``name``, or None when no such table exists."""
        if name is None:
            return None
        if path_exists(self.spark, f"{self.folder}/{name}.parquet"):
            return name
        return self._listing().get(name.lower())

    def exists(self, name: str) -> bool:
        return self.resolve(name) is not None

    def path(self, name: str) -> str:
        stored = self.resolve(name)
        if stored is None:
            raise UnknownTable(f"no table named {name!r} in {self.folder}")
        return f"{self.folder}/{stored}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame over the files that it has now.

        The footer schema is read once per name.
        """
        path = self.path(name)
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[path]).parquet(path)


class CatalogTables:
    """Tables and views of the session's catalog, as sources of copies.

    ``database`` qualifies the names; without it they resolve as in SQL.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database

    def _full_name(self, name: str) -> str:
        return ".".join(f"`{part.replace('`', '``')}`" for part in (self.database, name) if part)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._full_name(name))

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise UnknownTable(f"no table named {name!r} in the catalog")
        return self.spark.table(self._full_name(name))


def scan_table(spark: SparkSession, name: str, folder: str | None = None) -> DataFrame:
    """Read a named relation with its stored schema and every stored row.

    A catalog table (``spark.table``) wins; otherwise the name is looked up in
    ``folder``. An unknown name is an error, never an empty result.
    """
    if folder is None or spark.catalog.tableExists(name):
        if not spark.catalog.tableExists(name):
            raise UnknownTable(f"no table named {name!r}")
        return spark.table(name)
    return TableFolder(spark, folder).read(name)
