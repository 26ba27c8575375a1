"""Readers and writers for input tables, CSV deliveries, layers, extracts, models and the run ledger."""
