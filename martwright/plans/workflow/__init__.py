"""The end-to-end workflow, from CSV files to published reports."""
