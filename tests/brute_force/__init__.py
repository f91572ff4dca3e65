"""Pure-Python reference implementations of the ingest and extraction rules, used to test the jobs.

Each function takes the raw table rows as dicts and yields the expected rows as tuples.
"""
