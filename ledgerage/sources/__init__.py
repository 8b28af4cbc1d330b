"""Ledger tables: documented schemas, loading and validation."""

from ledgerage.sources.ledger import Ledger, SchemaMismatch, load_ledger, read_table
from ledgerage.sources.schemas import TABLE_SCHEMAS

__all__ = ["Ledger", "SchemaMismatch", "load_ledger", "read_table", "TABLE_SCHEMAS"]
