"""Shared set-up for jobs: the table folder, catalog, config and a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.loads.transfer import Transfer
from ferry.loads.warehouse import Warehouse
from ferry.session import new_work_dir
from ferry.sources.tables import TableFolder
from ferry.spec import Catalog

CONFIG = "transfer_config"
CATALOG = "column_catalog"
LEDGER = "job_ledger"


class Tables:
    """The control tables and sources of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.folder = TableFolder(spark, tables_dir)
        self._catalog: Catalog | None = None

    def read(self, name: str) -> DataFrame:
        return self.folder.read(name)

    @property
    def config(self) -> DataFrame:
        return self.read(CONFIG)

    @property
    def column_catalog(self) -> DataFrame:
        return self.read(CATALOG)

    @property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER)

    @property
    def catalog(self) -> Catalog:
        if self._catalog is None:
            self._catalog = Catalog.from_dataframe(self.column_catalog)
        return self._catalog

    def config_row(self, target: str):
        from ferry.plans.config import read_config
        for r in read_config(self.config):
            if r.target.lower() == target.lower():
                return r
        raise LookupError(f"no config row for target {target!r}")


def open_transfer(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                  with_history: bool = True) -> tuple[Tables, Transfer]:
    """A Transfer from ``tables_dir`` into a warehouse at ``work_dir``.

    A new warehouse adopts the declared targets that already exist in the
    folder (their rows become the first load) and continues the folder's job
    ledger, so marks and stage ids carry on from the earlier loads.
    """
    tables = Tables(spark, tables_dir)
    wh = Warehouse(spark, work_dir or new_work_dir(spark, "warehouse"))
    if not wh.target_names():
        for decl in tables.catalog.tables():
            if not decl.name.lower().startswith("src_") and tables.folder.exists(decl.name):
                wh.adopt_when_used(decl.name, tables.read(decl.name), decl)
    if with_history and tables.folder.exists(LEDGER) and not wh.has_ledger():
        wh.link_ledger_history(tables.folder.path(LEDGER))
    return tables, Transfer(spark, tables.folder, wh, tables.catalog)
