"""Exact reports on sales, stores and customers."""
