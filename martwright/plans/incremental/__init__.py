"""Idempotent incremental loads that merge a new extract into stored tables without a full rebuild."""
