"""Data quality checks on the raw table before modelling, and on the star schema and its reports afterwards."""
