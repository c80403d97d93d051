"""Scans of the ledger tables and sinks for derived tables and reports."""
