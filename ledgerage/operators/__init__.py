"""Report stages, partner lookups and ledger checks."""
