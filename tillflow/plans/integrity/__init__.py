"""Enforce and audit key constraints, referential integrity and delete rules on the stored tables."""
