"""Structured Streaming jobs over the ledger and claims."""
