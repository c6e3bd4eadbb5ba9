"""Structured Streaming implementations of the jobs.

Each job starts a query and returns it. Results do not depend on arrival order or micro-batch boundaries, and late data
is never dropped, so no job uses a watermark.
"""
