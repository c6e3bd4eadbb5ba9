"""Sinks that batch-write keyed records to wide-row, graph and key-value stores, backed by a server or by files."""
