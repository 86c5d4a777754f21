"""Spark jobs for data loading, order intake, change data capture and reporting for a cafe chain."""

__version__ = "0.2.0"
