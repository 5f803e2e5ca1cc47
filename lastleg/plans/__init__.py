"""Event log views shared across jobs.

The views are lazy and intentionally wide: Spark prunes any columns a job doesn't select.
"""
