"""Streaming and incremental jobs over the ledger tables."""
