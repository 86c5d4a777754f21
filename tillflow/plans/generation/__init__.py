"""Generate deterministic test data at any scale."""
