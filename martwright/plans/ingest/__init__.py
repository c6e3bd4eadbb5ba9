"""Ingestion: load CSV files into the raw table, and copy tables to and from a relational database."""
