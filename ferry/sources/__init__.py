"""Where source rows come from: named tables in a folder or catalog, and JDBC."""

from ferry.sources.jdbc import ForeignTables, scan_foreign
from ferry.sources.tables import CatalogTables, TableFolder, scan_table

__all__ = ["CatalogTables", "ForeignTables", "TableFolder", "scan_foreign", "scan_table"]
