"""Inputs and outputs: declared schemas, parquet tables, delivered CSV lines,
feature-table and prediction sinks, and committed stage storage."""
