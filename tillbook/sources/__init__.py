"""Readers for the nine source tables and storage for job results."""

from tillbook.sources.schemas import FACTS, LINE_KEY, SchemaError
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Source, Sources
from tillbook.sources.warehouse import Layout, StoredTable, Warehouse

__all__ = [
    "FACTS",
    "LINE_KEY",
    "Layout",
    "SchemaError",
    "Source",
    "Sources",
    "StoredTable",
    "Warehouse",
    "materialize",
]
