"""Validate, price and store point-of-sale orders."""
