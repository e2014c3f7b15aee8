"""DataFrame operators shared across jobs. None requires a whole group to fit in one task."""
