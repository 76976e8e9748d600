"""DataFrame operators that integrate, clean, profile, enrich and project panel data."""
