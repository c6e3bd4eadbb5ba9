"""Publish the reports to columnar, document, wide-row, graph and key-value targets, and verify the results."""
