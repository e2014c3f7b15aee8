"""Table maintenance jobs: load, merge, backfill, export and archive."""
