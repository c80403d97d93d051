"""DataFrame operators over ledger tables: flows, transactions, blocks,
ownership edges, connected components, users, data quality and sketches."""
