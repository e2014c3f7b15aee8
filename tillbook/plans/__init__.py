"""The cash report: ledger, display table, year-to-date grid and comparable-day metrics."""
