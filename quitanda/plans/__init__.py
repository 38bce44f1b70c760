"""Batch pipeline stages: ingest, clean, enrich, report and export."""
