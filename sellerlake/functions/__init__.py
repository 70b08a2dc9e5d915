"""Column-level helpers: typed JSON extraction, business dates, safe arithmetic."""
