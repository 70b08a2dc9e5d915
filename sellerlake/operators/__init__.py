"""Generic DataFrame operators: deduplication, as-of join, allocation, windows, sets."""
