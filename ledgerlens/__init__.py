"""ledgerlens: ledger analytics and address clustering on Apache Spark.

The library reads a transaction ledger (blocks, transaction headers and hashes,
inputs, outputs and the address dictionary) and computes address balances,
transaction and block statistics, ownership clusters ("users") and per-user
statistics.  Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans the whole computation; only the connected-components loop and
the batch/stream jobs run more than one Spark action.
"""

from ledgerlens.model import UNKNOWN_ADDRESS, Ledger
from ledgerlens.session import build_session, shared_dir
from ledgerlens.sources.ledger import load_ledger

__all__ = ["UNKNOWN_ADDRESS", "Ledger", "build_session", "load_ledger", "shared_dir"]
