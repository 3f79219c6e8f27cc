"""Readers and writers for the demand tables."""

from demandkit.sources.tables import TABLE_SCHEMAS, Catalog, read_dataset, read_table

__all__ = ["TABLE_SCHEMAS", "Catalog", "read_dataset", "read_table"]
