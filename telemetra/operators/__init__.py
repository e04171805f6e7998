"""DataFrame operators: validation, windows, presence, encoding, monitoring."""
