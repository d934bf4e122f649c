"""Batch jobs that write to a warehouse: fetch, load, refresh, maintenance and reports."""
