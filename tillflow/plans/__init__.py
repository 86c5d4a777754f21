"""Batch jobs, grouped by domain. A `.sql` file next to a job is an independent reference query used by the tests."""
