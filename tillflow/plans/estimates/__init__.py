"""Approximate reports computed from bounded-size sketches."""
