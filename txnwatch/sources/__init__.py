"""Readers for the bank tables and the raw transaction feed."""

from txnwatch.sources.tables import BankTables, read_table, stream_table

__all__ = ["BankTables", "read_table", "stream_table"]
