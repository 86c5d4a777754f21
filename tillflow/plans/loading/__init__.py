"""Create the tables, and import and export dimension data as CSV."""
