"""Structured Streaming jobs that keep the ledger's tables up to date as files arrive."""
