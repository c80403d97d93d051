"""Whole jobs: each takes a session and a ledger location, runs the operators
and, where the job stores results, writes them under the shared folder."""
