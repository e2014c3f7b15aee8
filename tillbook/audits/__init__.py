"""Data quality audits for the sources, the ledger and the comparable performance report."""
