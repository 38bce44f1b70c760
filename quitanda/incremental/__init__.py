"""Incremental updates to stored tables and reports from the order change feed."""
