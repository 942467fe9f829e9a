"""Writers that are safe to retry after an interruption and never delete stored data."""
